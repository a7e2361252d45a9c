import hashlib
import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickmill.llm import fragments, induced_sort, queries, spill, suffix_dedup
from clickmill.llm.spill import SpillingQueue, SpillAllocator
from clickmill.llm.suffix_dedup import SuffixDedup
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df, sort_rows, random_text
from tests.support.tables import collect_dicts, values


def brute_force_dedup(rows, window_size):
    """Return each row's ID, its duplicate spans and the bytes that remain after removing them."""
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if data[start : start + window_size] in seen:
                duplicate_mask[start : start + window_size] = b"x" * window_size
            seen.add(data[start : start + window_size])
        deduped = bytes(
            byte
            for byte, is_duplicate in zip(data, duplicate_mask, strict=True)
            if not is_duplicate
        )
        results[doc_id, text] = (
            doc_id,
            [run.span() for run in re.finditer(b"x+", duplicate_mask)],
            deduped,
        )
    return sort_rows(results[row] for row in rows)


def collect_dedup_results(dedup, docs_df):
    rows = collect_dicts(dedup.remove_repeats(docs_df))
    return sort_rows(
        (row["doc_id"], [tuple(span.values()) for span in row["spans"]], row["kept"])
        for row in rows
    )


@settings(max_examples=150, deadline=None, database=None)
@given(st.lists(st.integers(0, 3), max_size=60), st.integers(1, 3), st.booleans())
def test_suffix_and_lcp_arrays_match_reference(
    tmp_path_factory, symbols, repeats, low_memory
):
    data = bytes(symbols) * repeats
    with pytest.MonkeyPatch.context() as patch:
        if low_memory:
            patch.setattr(induced_sort, "_BLOCK", 7)
            patch.setattr(spill, "_BLOCK_ROWS", 3)
            patch.setattr(
                induced_sort,
                "_index_type",
                lambda text: np.int64 if len(text) > 20 else np.int32,
            )
        allocator = (
            SpillAllocator(str(tmp_path_factory.getbasetemp()), 200)
            if low_memory
            else SpillAllocator()
        )
        suffix_array, lcp = induced_sort.build_suffix_array(
            np.frombuffer(data, np.uint8), 4, allocator
        )
    suffixes = sorted(data[start:] for start in range(len(data)))
    assert [data[start:] for start in suffix_array] == suffixes
    assert lcp.tolist() == [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
    ]


def test_peak_memory_stays_bounded_as_shard_grows(tmp_path, monkeypatch):
    monkeypatch.setattr(induced_sort, "_BLOCK", 2048)
    peak_bytes = []
    for length in (30_000, 150_000):
        text = np.random.default_rng(1).integers(0, 200, length, np.uint8)
        tracemalloc.start()
        suffix_array, _ = induced_sort.build_suffix_array(
            text, 256, SpillAllocator(str(tmp_path), 60_000)
        )
        peak_bytes.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    data = text.tobytes()
    assert suffix_array.tolist() == sorted(
        range(len(data)), key=lambda start: data[start : start + 12]
    )
    assert peak_bytes[1] < min(1.5 * peak_bytes[0], 2 * suffix_array.nbytes)
    assert not list(tmp_path.iterdir())


def test_spilling_queue_preserves_insertion_order_for_equal_keys(tmp_path, monkeypatch):
    monkeypatch.setattr(spill, "_BLOCK_ROWS", 4)
    rows = np.column_stack(
        [np.random.default_rng(2).integers(0, 9, 500), np.arange(500)]
    )
    queue = SpillingQueue(SpillAllocator(str(tmp_path), 300), np.int64, columns=2)
    popped = []
    for batch in np.array_split(rows, 70):
        queue.push(batch)
    while len(queue.peek()):
        popped += queue.pop(3).tolist()
    assert popped == sorted(rows.tolist())


def test_equal_windows_share_anchor_and_each_belongs_to_one_fragment(monkeypatch):
    monkeypatch.setattr(fragments, "_WINDOWS_AT_ONCE", 37)
    rng = random.Random(3)
    texts = [bytes(rng.choices(b"ab", k=length)) for length in (0, 11, 12, 400, 3, 900)]
    anchors, positions = {}, []
    for text_idx, start, length, anchor in zip(
        *fragments.split_fragments(pa.array(texts), 12, 4), strict=True
    ):
        starts = range(start, start + length - 11)
        windows = {texts[text_idx][pos : pos + 12] for pos in starts}
        assert len(windows) == len(starts)
        assert {anchors.setdefault(window, anchor) for window in windows} == {anchor}
        positions += [(text_idx, pos) for pos in starts]
    assert positions == [
        (text_idx, pos)
        for text_idx, text in enumerate(texts)
        for pos in range(len(text) - 11)
    ]


def test_finds_duplicate_windows_across_block_boundaries(monkeypatch):
    monkeypatch.setattr(suffix_dedup, "_SUFFIXES_AT_ONCE", 2)
    batch = pa.record_batch(
        {
            "doc_key": range(5),
            "text_key": [0] * 5,
            "start": [10] * 5,
            "anchor": [1, 1, 1, 2, 2],
        }
    )
    batch = batch.append_column("text", pa.array([b"abcd"] * 3 + [b"wxyz"] * 2))
    (spans,) = suffix_dedup._find_duplicate_spans(
        iter([batch[:2], batch[2:]]), 4, 2, SpillAllocator()
    )
    assert [tuple(row.values()) for row in spans.to_pylist()] == [
        (doc_key, 0, 10, 14) for doc_key in (1, 2, 4)
    ]


def test_edge_case_rows_and_window_boundaries_match_reference(spark):
    passage = random_text(9, 60).encode("ascii", "ignore").decode()
    boundary_rows = [
        (20, passage),
        (21, f"1{passage[:99]}2"),
        (22, f"3{passage[50:150]}4"),
        (23, passage[:60]),
    ]
    rows = [*EDGE_CASE_ROWS, *boundary_rows, (24, passage[60:120])]
    assert collect_dedup_results(
        SuffixDedup(), make_documents_df(spark, rows)
    ) == brute_force_dedup(rows, 100)


@pytest.mark.usefixtures("as_if_huge")
def test_skewed_anchors_small_shards_and_spilling_do_not_affect_results(spark):
    rng = random.Random(4)
    rows = [
        (n, "".join(rng.choices(["a", "b", "ab", " a common phrase "], k=25)))
        for n in range(60)
    ]
    low_memory_dedup = SuffixDedup(
        min_bytes=20, shard_bytes=4000, crowd=6, memory_bytes=2000
    )
    assert collect_dedup_results(
        low_memory_dedup, make_documents_df(spark, rows)
    ) == brute_force_dedup(rows, 20)


def test_dedup_preserves_valid_utf8_and_columns(spark):
    passage = "p" + random_text(7, 30) + "q"
    rows = [
        (1, f"é{passage}é"),
        (2, f"<ɩ{passage}è>"),
        (3, passage),
        (4, None),
        (5, ""),
    ]
    docs_df = make_documents_df(spark, rows)
    deduped_df = SuffixDedup().drop_repeated_passages(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert values(deduped_df, "doc_id", "text") == [
        rows[0],
        (2, "<>"),
        (4, None),
        (5, ""),
    ]


def test_empty_input(no_docs):
    assert collect_dedup_results(SuffixDedup(), no_docs) == []


def test_sample_corpus_dedup_matches_reference(spark, corpus_dir, corpus):
    sizes = {doc_id: len(text.encode()) for doc_id, text in corpus}
    assert values(queries.repeated_passages(spark, corpus_dir)) == [
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, spans, deduped in brute_force_dedup(corpus, 100)
    ]
