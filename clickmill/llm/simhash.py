"""Cluster near-duplicate documents by the Hamming distance between their 64-bit SimHash fingerprints.

If two fingerprints within distance k are split into k // 2 + 1 segments, some segment differs in at most one bit. Each
distinct fingerprint is therefore indexed under every single-bit wildcard variant of its segments, and an equi-join on
those variants finds all matching pairs. Exact duplicates share a fingerprint and are joined only once. Oversized
buckets are not joined: their members are re-indexed on the remaining bits, which loses no pairs.

The variants are not shuffled. Those whose wildcards lie in the same block of the fingerprint agree on the rest of their
segment, so a segment is shuffled once per block, keyed by those other bits, then expanded and joined in its partition.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from clickmill.llm.batches import chunk_slices, make_text_udf
from clickmill.llm.corpus import DOC_KEY_COLUMNS, build_doc_keys, text_bytes, pack_rows
from clickmill.operators.graph import connected_components
from clickmill.operators.lookup import lookup_join
from clickmill.session import settings, get_shuffle_partitions
from clickmill.workspace import Workspace, scratch

_SEED = 42
_BITS = 64
# Wider blocks shuffle fewer rows but force more segment values into one task: currently up to 2 ** 8 with two segments.
_BLOCK_BITS = 16
_BLOCK = f"shiftleft({(1 << _BLOCK_BITS) - 1}L, block_start)"
_SEGMENT_KEYS = ["segment", "bits", "shared"]
# `value` comes first because it resolves most comparisons in the sort-merge join.
_BUCKET_KEYS = ["value", "wildcard", "route"]
# By default Spark reshuffles both sides of a join if they are partitioned by only one of the join keys.
_COPARTITION_SETTINGS = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
# Maximum number of shingles whose per-bit vote counts fit in one byte.
_VOTE_CHUNK_SIZE = 255
_LINKS_PER_TASK = 1 << 20


@dataclass(frozen=True)
class SimHash:
    """Match documents whose fingerprints over `shingle_words`-word shingles differ in at most `max_distance` bits.

    A segment shared by more than `crowd` distinct fingerprints is split further. This does not affect the results.
    """

    shingle_words: int = 3
    max_distance: int = 3
    crowd: int = 1024

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or self.crowd < 1
            or not 0 <= self.max_distance < _BITS
        ):
            raise ValueError(
                "shingle_words and crowd must be positive, and max_distance between 0 and 63"
            )

    def fingerprint(self, text: Column | str) -> Column:
        """Return the bits that are set in over half of the XXH64 hashes of a text's shingles, including duplicates.

        Words are split on ASCII whitespace, and A to Z are lowercased. A text shorter than one shingle is treated as
        a single shingle. A null text, or one without words, has the fingerprint 0.
        """
        return make_text_udf(lambda: self._fingerprints, "long")(text_bytes(text))

    def components(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

        Rows with a null id are matched like any other; a component with only null ids has a null `component_id`.
        """
        fingerprints, clusters = self._grouped(docs)
        labels = clusters.select("fingerprint", F.col("doc_id").alias("component_id"))
        return lookup_join(
            fingerprints.select("doc_id", "fingerprint"), labels, ["fingerprint"]
        )

    def drop_near_copies(self, docs: DataFrame) -> DataFrame:
        """Drop near-duplicates, keeping exactly one unchanged row per cluster: the one with the smallest id."""
        _, clusters = self._grouped(docs)
        canonical_rows = pack_rows(docs).join(
            clusters.filter("is_first").select(*DOC_KEY_COLUMNS),
            DOC_KEY_COLUMNS,
            "left_semi",
        )
        return canonical_rows.dropDuplicates(DOC_KEY_COLUMNS).select("row.*")

    def links(self, fingerprints: DataFrame, workspace: Workspace) -> DataFrame:
        """Save all matching pairs as `one` and `other`, given a materialized column of distinct `fingerprint` values."""
        spark = fingerprints.sparkSession
        segment_count = self.max_distance // 2 + 1
        members = fingerprints.select(
            "fingerprint", F.lit(0).cast("long").alias("known")
        )
        free_bits = _BITS
        pair_dfs = []
        while True:
            # The rows are about to be exploded, so even a small input is worth repartitioning.
            members = members.repartition(
                get_shuffle_partitions(spark), "fingerprint", "known"
            )
            segments = _split_segments(members, segment_count)
            oversized, counts = workspace.save_counted(
                self._crowded_buckets(segments), segments="true"
            )
            # Single-bit segments have no bits left to distinguish members.
            if not counts["segments"] or free_bits < 2 * segment_count:
                with settings(spark, _COPARTITION_SETTINGS):
                    return workspace.save(
                        reduce(
                            DataFrame.union, pair_dfs, self._verified(_blocks(segments))
                        )
                    )
            flagged = lookup_join(
                segments, oversized, _SEGMENT_KEYS, dimension_rows=counts["segments"]
            )
            pair_dfs.append(
                self._verified(_blocks(flagged, "bits ^ coalesce(crowded_bits, 0)"))
            )
            members = _expand_wildcards(_blocks(flagged, "crowded_bits")).select(
                "fingerprint", "known"
            )
            members = workspace.save(members.distinct())
            free_bits -= (free_bits - 1) // segment_count

    def _grouped(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return each row's fingerprint, and the canonical document of each distinct fingerprint's cluster."""
        output_workspace = Workspace(docs.sparkSession, "simhash")
        doc_struct = F.struct(*DOC_KEY_COLUMNS, "doc_id")
        fingerprints = output_workspace.save(
            docs.select(
                "doc_id",
                *build_doc_keys(),
                self.fingerprint("text").alias("fingerprint"),
            )
        )
        with scratch(docs.sparkSession, "simhash_links") as workspace:
            distinct = workspace.save(
                fingerprints.groupBy("fingerprint").agg(F.min(doc_struct).alias("own"))
            )
            edges = self.links(distinct, workspace)
            partitioned_edges = edges.repartition(
                max(math.ceil(edges.count() / _LINKS_PER_TASK), 1)
            )
            star_edges = partitioned_edges.mapInArrow(
                _to_star_edges, "one long, other long"
            )
            nodes = connected_components(star_edges, workspace).toDF(
                "fingerprint", "component"
            )
            matched = workspace.save(distinct.join(nodes, "fingerprint"))
            canonical_docs = matched.groupBy("component").agg(
                F.min("own").alias("first")
            )
            labeled = lookup_join(matched.drop("own"), canonical_docs, ["component"])
            clusters = distinct.join(labeled, "fingerprint", "left").withColumn(
                "first", F.coalesce("first", "own")
            )
            return fingerprints, output_workspace.save(
                clusters.selectExpr("fingerprint", "first.*", "first = own AS is_first")
            )

    def _crowded_buckets(self, segments: DataFrame) -> DataFrame:
        """For each segment within one bit of an oversized one, return its oversized buckets' wildcards as `crowded_bits`."""
        oversized = (
            segments.groupBy(*_SEGMENT_KEYS).count().filter(F.col("count") > self.crowd)
        )
        buckets = _expand_wildcards(
            _blocks(oversized.withColumnRenamed("shared", "fingerprint"))
        )
        bucket_segments = buckets.withColumn(
            "shared", F.expr("explode(array(value, value | wildcard))")
        )
        return bucket_segments.groupBy(*_SEGMENT_KEYS).agg(
            F.bit_or("wildcard").alias("crowded_bits")
        )

    def _verified(self, blocks: DataFrame) -> DataFrame:
        """Self-join each bucket and return the candidate pairs within `max_distance`.

        Members are paired if they differ in the wildcard bit. Equal segments are paired only under their first variant.
        """
        variants = _expand_wildcards(_partition_by_route(blocks))
        left = variants.filter("NOT is_set OR is_first").selectExpr(
            *_BUCKET_KEYS, "fingerprint AS one"
        )
        right = variants.filter("is_set OR is_first").selectExpr(
            *_BUCKET_KEYS, "fingerprint AS other"
        )
        dedup_condition = (
            "IF((one ^ other) & wildcard = 0, one < other, other & wildcard <> 0)"
        )
        pairs = left.join(right.hint("merge"), _BUCKET_KEYS).filter(dedup_condition)
        return pairs.filter(
            f"bit_count(one ^ other) BETWEEN 1 AND {self.max_distance}"
        ).select("one", "other")

    def _fingerprints(self, texts: pa.Array) -> pa.Array:
        majority_bits = np.zeros((len(texts), _BITS), bool)
        for row, text in enumerate(texts.tolist()):
            words = text.lower().split()
            shifted_words = (
                islice(words, offset, None)
                for offset in range(min(self.shingle_words, len(words)))
            )
            shingles = map(b" ".join, zip(*shifted_words, strict=False))
            hashes = np.fromiter(
                map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
            )
            votes = np.zeros(_BITS, np.int64)
            for chunk in chunk_slices(len(hashes), _VOTE_CHUNK_SIZE):
                lanes = (
                    np.unpackbits(hashes[chunk].view(np.uint8))
                    .view(np.uint64)
                    .reshape(-1, 8)
                )
                votes += lanes.sum(axis=0).view(np.uint8)
            majority_bits[row] = 2 * votes > len(hashes)
        return pa.array(np.packbits(majority_bits).view(np.int64))


def _split_segments(members: DataFrame, count: int) -> DataFrame:
    """Distribute the bits outside the `known` mask round-robin over `count` masks, returned as `bits`.

    `segment` is the union of `bits` and `known`, and `shared` is the fingerprint masked by `segment`.
    """
    free_bits_expr = f"filter(transform(sequence(0, {_BITS - 1}), n -> shiftleft(1L, n)), bit -> bit & known = 0)"
    mask_expr = f"aggregate(filter(free, (bit, n) -> n % {count} = number), 0L, (bits, bit) -> bits | bit)"
    with_free_bits = members.selectExpr("*", f"{free_bits_expr} AS free")
    numbered = with_free_bits.selectExpr(
        "*", f"explode(sequence(0, {count - 1})) AS number"
    )
    segments = numbered.selectExpr("fingerprint", "known", f"{mask_expr} AS bits")
    masked = segments.selectExpr("fingerprint", "bits", "known | bits AS segment")
    return masked.selectExpr("*", "fingerprint & segment AS shared")


def _blocks(segments: DataFrame, wildcards_expr: str = "bits") -> DataFrame:
    """Explode each segment into one row per block overlapping the SQL mask `wildcards_expr`, with the overlapping bits."""
    exploded = segments.selectExpr(
        "*", f"explode(sequence(0, {_BITS - 1}, {_BLOCK_BITS})) AS block_start"
    )
    blocks = exploded.withColumn(
        "wildcards", F.expr(f"({wildcards_expr}) & {_BLOCK}")
    ).filter("wildcards <> 0")
    return blocks.select("fingerprint", "bits", "segment", "block_start", "wildcards")


def _partition_by_route(blocks: DataFrame) -> DataFrame:
    """Repartition blocks by `route`, a hash of the rest of the segment, which all members of a bucket share."""
    remaining_mask = f"segment ^ (bits & {_BLOCK})"
    route = F.expr(f"xxhash64({remaining_mask}, fingerprint & ({remaining_mask}))")
    # The rows are exploded after the shuffle, so Spark must not coalesce partitions that look small. A route holds many
    # buckets, which causes more skew than partitioning by bucket would; doubling the partition count compensates.
    return blocks.repartition(
        2 * get_shuffle_partitions(blocks.sparkSession), route
    ).withColumn("route", route)


def _expand_wildcards(blocks: DataFrame) -> DataFrame:
    """Emit one variant per bit in `wildcards`, masking it out. The remaining mask and its bits identify a bucket."""
    return (
        blocks.selectExpr("*", f"explode(sequence(0, {_BLOCK_BITS - 1})) AS place")
        .selectExpr("*", "shiftleft(1L, block_start + place) AS wildcard")
        .filter("wildcard & wildcards <> 0")
        .selectExpr(
            "*",
            "segment ^ wildcard AS known",
            "fingerprint & (segment ^ wildcard) AS value",
            "fingerprint & wildcard <> 0 AS is_set",
            "IF(wildcard < 0, bits = wildcard, bits & (wildcard - 1) = 0) AS is_first",
        )
    )


def _to_star_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a bounded partition of edges with star graphs of the same connectivity, to save global iterations."""
    endpoints = np.concatenate(
        [
            np.zeros((0, 2), np.int64),
            *(np.column_stack(batch.columns) for batch in batches),
        ]
    )
    nodes, edges = np.unique(endpoints, return_inverse=True)
    parents = np.arange(len(nodes))
    while len(edges := edges[edges[:, 0] != edges[:, 1]]):
        np.minimum.at(parents, edges.max(axis=1), edges.min(axis=1))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        edges = parents[edges]
    yield pa.record_batch({"one": nodes, "other": nodes[parents]})
