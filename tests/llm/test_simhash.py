import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from clickmill.llm import queries, simhash
from clickmill.llm.simhash import SimHash
from tests.llm.support import EDGE_CASE_ROWS, sort_rows, ascii_lower, split_words
from tests.support.tables import count_shuffled_rows, values


def fingerprint(text):
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def signed(bits):
    return bits - (bits >> 63 << 64)


def components(rows):
    """Return each row's ID, fingerprint and the minimum ID in its connected component by comparing all pairs."""
    fingerprints = [fingerprint(text) for _, text in rows]
    labels = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= 3:
            labels = [labels[i] if label == labels[j] else label for label in labels]
    labeled_ids = [
        (label, doc_id)
        for label, (doc_id, _) in zip(labels, rows, strict=True)
        if doc_id is not None
    ]
    min_ids = dict(sorted(labeled_ids, reverse=True))
    return [
        (row[0], bits, min_ids.get(label))
        for row, bits, label in zip(rows, fingerprints, labels, strict=True)
    ]


@pytest.mark.parametrize(
    ("max_distance", "crowd"), [(0, 99), (3, 1024), (3, 25), (4, 1024)]
)
def test_links_all_pairs_within_max_distance_despite_bucket_skew(
    spark, work, max_distance, crowd
):
    rng, fingerprints = random.Random(max_distance), set()
    for centre, free_bits in (
        (0, range(64)),
        (2**64 - 1, range(56, 64)),
        (rng.getrandbits(64), range(1, 64, 2)),
    ):
        fingerprints |= {
            centre ^ sum(1 << bit for bit in rng.sample(free_bits, rng.randrange(5)))
            for _ in range(90)
        }
    expected_pairs = {
        pair
        for pair in combinations(fingerprints, 2)
        if (pair[0] ^ pair[1]).bit_count() <= max_distance
    }
    fingerprints_df = work.save(
        spark.createDataFrame(
            [(signed(bits),) for bits in fingerprints], "fingerprint long"
        )
    )
    edges = values(
        SimHash(max_distance=max_distance, crowd=crowd)
        .links(fingerprints_df, work)
        .distinct()
    )
    assert set(map(frozenset, edges)) == {
        frozenset(map(signed, pair)) for pair in expected_pairs
    }


@pytest.mark.parametrize("crowd", [1024, 20])
def test_shuffles_fingerprints_once_per_block_not_per_variant(
    spark, work, monkeypatch, crowd
):
    rng = random.Random(1)
    original_save = work.save
    shuffle_counts = []
    centre = rng.getrandbits(64)
    near_duplicates = {centre ^ 1 << bit for bit in range(64)}
    fingerprints = near_duplicates | {rng.getrandbits(64) for _ in range(5000)}
    fingerprints_df = original_save(
        spark.createDataFrame(
            [(signed(bits),) for bits in fingerprints], "fingerprint long"
        )
    )

    def save_with_shuffle_count(df):
        if df.columns == ["one", "other"]:
            shuffle_counts.append(count_shuffled_rows(df))
        return original_save(df)

    monkeypatch.setattr(work, "save", save_with_shuffle_count)
    edges_df = work.save(SimHash(crowd=crowd).links(fingerprints_df, work))
    assert set(map(frozenset, values(edges_df))) == set(
        map(frozenset, combinations(map(signed, near_duplicates), 2))
    )
    assert len(fingerprints) < sum(shuffle_counts) < 16 * len(fingerprints)


@pytest.mark.usefixtures("as_if_huge")
def test_skewed_buckets_do_not_require_broadcast(spark, work):
    fingerprints = [0, *(signed(1 << bit) for bit in range(64))]
    fingerprints_df = work.save(
        spark.createDataFrame(
            [(bits,) for bits in (*fingerprints, None)], "fingerprint long"
        )
    )
    edges = values(SimHash(crowd=20).links(fingerprints_df, work))
    assert set(map(frozenset, edges)) == set(
        map(frozenset, combinations(fingerprints, 2))
    )


@pytest.mark.usefixtures("as_if_huge")
def test_edge_case_components_match_reference(odd_docs):
    expected = sort_rows(
        (doc_id, signed(bits), min_id)
        for doc_id, bits, min_id in components(EDGE_CASE_ROWS)
    )
    assert values(SimHash().components(odd_docs)) == expected


def test_dedup_keeps_one_unchanged_row_per_component(odd_docs):
    deduped_df = SimHash().drop_near_copies(odd_docs)
    assert deduped_df.columns == odd_docs.columns
    assert values(deduped_df, "doc_id", "text") == sort_rows(
        {row for row in EDGE_CASE_ROWS if row[0] not in (None, 2, 3, 7)}
    )


def test_empty_input(no_docs):
    assert SimHash().components(no_docs).isEmpty()


def test_collapses_long_chain_into_star_graph():
    chain = np.random.default_rng(1).permutation(5000) - 2500
    edges = pa.record_batch({"one": [*chain[1:], 9001], "other": [*chain[:-1], 9000]})
    (star_edges,) = simhash._to_star_edges(iter([edges[:10], edges[10:]]))
    assert star_edges["other"].to_pylist() == [-2500] * 5000 + [9000] * 2


@pytest.mark.parametrize("links_per_task", [3, 1 << 20])
def test_sample_corpus_components_match_reference(
    spark, corpus_dir, corpus, monkeypatch, links_per_task
):
    monkeypatch.setattr(simhash, "_LINKS_PER_TASK", links_per_task)
    expected = [
        (doc_id, f"{bits:016x}", min_id) for doc_id, bits, min_id in components(corpus)
    ]
    assert values(queries.near_copy_groups(spark, corpus_dir)) == expected
