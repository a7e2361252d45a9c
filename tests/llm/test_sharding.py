import math
import zlib
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clickmill.llm import queries
from clickmill.llm.sharding import assign_shards, write_shards
from tests.llm.support import EDGE_CASE_ROWS, sort_rows
from tests.support.tables import collect_dicts, values


def group_by_shard(assignments_df):
    shards = defaultdict(list)
    for row in sorted(
        collect_dicts(assignments_df), key=lambda row: (row["shard"], row["slot"])
    ):
        assert row["slot"] == len(shards[row["shard"]])
        shards[row["shard"]].append(row)
    return shards


def test_splits_each_node_along_widest_dimension(spark):
    grid_df = spark.range(64).selectExpr(
        "id AS doc_id", "'a' AS text", "id % 8 AS x", "id div 8 * 1000 AS y", "7 AS z"
    )
    shards = group_by_shard(assign_shards(grid_df, ["z", "x", "y"], shards=4))
    quadrants = [
        {(row["doc_id"] % 8 // 4, row["doc_id"] // 32) for row in rows}
        for rows in shards.values()
    ]
    assert quadrants == [{(0, 0)}, {(0, 1)}, {(1, 0)}, {(1, 1)}]


@pytest.mark.usefixtures("as_if_huge")
def test_splits_hot_key_to_fit_target_bytes(spark):
    docs_df = spark.range(900).selectExpr(
        "id AS doc_id", "repeat('a', IF(id < 100, 39, 9)) AS text", "'hot' AS source"
    )
    shards = group_by_shard(assign_shards(docs_df, ["source"], target_bytes=4500))
    assert [
        (len(rows), sum(row["size"] for row in rows)) for rows in shards.values()
    ] == [
        (100, 4000),
        (400, 4000),
        (400, 4000),
    ]


def test_writes_all_edge_case_rows_in_slot_order(odd_docs, tmp_path):
    edge_case_col = F.expr(
        "CASE doc_id WHEN 1 THEN double('nan') WHEN 2 THEN double('-inf') WHEN 6 THEN 1 END"
    )
    assignments_df = assign_shards(odd_docs, [edge_case_col, "row", "doc_id"], shards=2)
    assert values(assignments_df, "doc_id", "size") == sort_rows(
        (n, len((text or "").encode()) + 1) for n, text in EDGE_CASE_ROWS
    )
    write_shards(odd_docs, assignments_df, str(tmp_path / "shards"))
    for shard, rows in group_by_shard(assignments_df).items():
        (file,) = (tmp_path / f"shards/shard_={shard}").glob("*.parquet")
        shard_table = pq.ParquetFile(file).read()
        assert shard_table.column_names == odd_docs.columns
        assert shard_table["doc_id"].to_pylist() == [row["doc_id"] for row in rows]


def test_empty_input_and_missing_shard_sizing(no_docs):
    assert assign_shards(no_docs, ["text"], shards=2).isEmpty()
    with pytest.raises(ValueError, match="either"):
        assign_shards(no_docs, ["text"])


def test_sample_corpus_shards_are_complete_and_balanced(spark, corpus_dir, corpus):
    shards = group_by_shard(queries.document_shards(spark, corpus_dir))
    actual = sorted(
        (row["doc_id"], row["size"], row["text_crc32"])
        for rows in shards.values()
        for row in rows
    )
    assert actual == [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in corpus
    ]
    sizes = [size for _, size, _ in actual]
    assert list(shards) == list(range(8))
    for rows in shards.values():
        assert math.isclose(
            sum(row["size"] for row in rows), sum(sizes) / 8, abs_tol=max(sizes)
        )
