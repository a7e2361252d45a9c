from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from clickmill.llm import queries
from clickmill.llm.decontamination import (
    Decontamination,
    HammingIndex,
    ItemIndex,
    compute_window_fingerprints,
)
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df, sort_rows, random_text
from tests.support.tables import get_physical_plan, values


def items(spark, *texts):
    return spark.createDataFrame(
        enumerate(texts), "item_id long, text string"
    ).coalesce(1)


def weighted_jaccard(left_words, right_words):
    left, right = (
        {" ".join(words[n : n + 5]).encode() for n in range(len(words) - 4)}
        for words in (left_words, right_words)
    )
    return sum(map(len, left & right)) / sum(map(len, left | right))


@pytest.mark.parametrize("radius", [0, 3, 7, 12])
def test_hamming_index_matches_brute_force_search(radius):
    rng = np.random.default_rng(radius)
    indexed = rng.integers(0, 2**64, 200, np.uint64)
    flip_masks = np.packbits(rng.random((3000, 64)) < (radius + 0.5) / 64).view(
        np.uint64
    )
    probes = rng.choice(indexed, 3000) ^ flip_masks
    matches = {
        pair
        for batch in HammingIndex(indexed, radius).within_radius(probes)
        for pair in zip(*batch[:2], strict=True)
    }
    assert matches == set(
        zip(
            *np.nonzero(np.bitwise_count(probes[:, None] ^ indexed) <= radius),
            strict=True,
        )
    )


def test_hot_key_returns_all_pairs_in_bounded_batches():
    indexed = np.full(300, 5, np.uint64)
    probes = np.full(2000, 4, np.uint64)
    batches = list(HammingIndex(indexed, 1).within_radius(probes))
    assert max(len(distances) for *_, distances in batches) <= (1 << 18) + len(indexed)
    pairs = np.concatenate(
        [probe_ids * len(indexed) + match_ids for probe_ids, match_ids, _ in batches]
    )
    assert np.array_equal(np.sort(pairs), np.arange(len(probes) * len(indexed)))


@pytest.mark.parametrize("edge", [1 << 12, 1 << 16])
def test_finds_item_across_chunk_boundaries(edge):
    item = random_text(20, 30)
    filler = random_text(3, edge).split()
    index = ItemIndex([item], Decontamination())
    for start in (edge - 30, edge - 29, edge - 15, edge - 1, edge):
        assert index.search(pa.array([" ".join([*filler[:start], item])])) == [
            (0, 0, start, 30, 0, 1)
        ]


@pytest.mark.parametrize("sizes", [[1, 4, 255], [300, 701]])
def test_window_fingerprint_is_bitwise_majority_of_word_hashes(sizes):
    hashes = np.random.default_rng(1).integers(0, 2**64, 700, np.uint64) | np.uint64(
        0xFF
    )
    bits = hashes[:, None] >> np.arange(64, dtype=np.uint64) & 1
    for size, fingerprints in zip(
        sizes, compute_window_fingerprints(hashes, sizes), strict=True
    ):
        majorities = (
            2 * bits[start : start + size].sum(axis=0) > size
            for start in range(701 - size)
        )
        assert fingerprints.tolist() == [
            sum(1 << int(bit) for bit in np.flatnonzero(mask)) for mask in majorities
        ]


def test_matching_tolerates_case_punctuation_and_small_edits(spark):
    item = random_text(20, 60).split()
    changed_end = [*item[:-4], *random_text(21, 4).split()]
    changed_middle = [*item[:30], "other", *item[31:]]
    passages = [
        item,
        [f"«{word.upper().replace('SS', 'ß')}»," for word in item],
        changed_end,
        changed_middle,
    ]
    passages += [item[::-1], item[:40]]
    rows = [
        (n, " ".join([random_text(n, 8190), *words, "end"]))
        for n, words in enumerate(passages)
    ]
    rows += [
        (6, " ".join(item[:57])),
        (7, " ".join(item[:30])),
        (8, " ".join(item[30:])),
    ]
    matches_df = Decontamination().matches(
        make_documents_df(spark, rows).coalesce(1).sort("doc_id"),
        items(spark, " ".join(item)),
    )
    assert values(matches_df, "doc_id", "first_word", "n_words", "similarity") == [
        (0, 8190, 60, 1),
        (1, 8190, 60, 1),
        (2, 8190, 60, weighted_jaccard(item, changed_end)),
        (3, 8190, 60, weighted_jaccard(item, changed_middle)),
        (6, 0, 57, weighted_jaccard(item, item[:57])),
    ]


@pytest.mark.parametrize("block_bytes", [200, 1 << 20])
def test_edge_case_matches_are_independent_of_block_size(spark, odd_docs, block_bytes):
    excerpt = " ".join(random_text(1, 120).split()[50:70])
    benchmark_df = items(
        spark,
        None,
        "",
        "?!",
        "ONE",
        excerpt,
        excerpt,
        " ".join(random_text(5, 30_000).split()[-400:]),
    )
    decontamination = replace(Decontamination(), block_bytes=block_bytes)
    expected = [
        (4, 3),
        (-(2**63), 6),
        *((doc_id, item_id) for doc_id in (None, 6, 6, 7) for item_id in (4, 5)),
    ]
    assert values(
        decontamination.matches(odd_docs, benchmark_df), "doc_id", "item_id"
    ) == sort_rows(expected)


@pytest.mark.usefixtures("as_if_huge")
def test_drops_only_contaminated_rows(spark, odd_docs):
    clean_df = Decontamination().drop_contaminated(
        odd_docs, items(spark, random_text(1, 30))
    )
    assert clean_df.columns == odd_docs.columns
    assert values(clean_df, "doc_id", "text") == sort_rows(
        row for row in EDGE_CASE_ROWS if row[1] != random_text(1, 120)
    )


def test_empty_documents_or_benchmark(spark, odd_docs, no_docs):
    assert Decontamination().matches(no_docs, items(spark, "a b")).isEmpty()
    assert Decontamination().drop_contaminated(odd_docs, items(spark)).count() == len(
        EDGE_CASE_ROWS
    )


def test_finds_leaks_in_sample_corpus_without_shuffle(spark, corpus_dir, corpus):
    benchmark = pq.read_table(f"{corpus_dir}/benchmark.parquet").to_pylist()
    expected = [
        (doc_id, item["item_id"])
        for doc_id, text in corpus
        for item in benchmark
        if item["text"] in text
    ]
    assert values(
        queries.benchmark_leaks(spark, corpus_dir), "doc_id", "item_id"
    ) == sorted(expected)
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    assert "Exchange" not in get_physical_plan(
        Decontamination().matches(docs_df, items(spark, "a b"))
    )
