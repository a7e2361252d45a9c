"""Convert raw documents to training token ids: filter, deduplicate documents and passages, decontaminate, tokenize.

Each stage takes (spark, docs, data_dir) and processes the full output of the previous stage. All but the last preserve
the input columns. The first stage drops null and empty texts; the others leave their handling to the operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.llm.corpus import read_table, repartition_if_needed
from clickmill.llm.decontamination import Decontamination
from clickmill.llm.pieces import resolve_tokenizer_path
from clickmill.llm.quality import drop_repetitive
from clickmill.llm.queries import PIECE_MODEL
from clickmill.llm.sentence_pieces import SentencePieces
from clickmill.llm.simhash import SimHash
from clickmill.llm.suffix_dedup import SuffixDedup
from clickmill.workspace import Workspace


def apply_quality_rules(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that are too short or too repetitive."""
    return drop_repetitive(repartition_if_needed(docs))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, linked by SimHash Hamming distance <= 3."""
    return SimHash(shingle_words=3, max_distance=3).drop_near_copies(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate passages of at least 100 bytes, keeping the first occurrence, and recompute `n_chars` if present."""
    deduplicated_df = SuffixDedup(min_bytes=100).drop_repeated_passages(docs)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table in `data_dir`."""
    return Decontamination().drop_contaminated(
        docs, read_table(spark, data_dir, "benchmark")
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return `doc_id`, the SentencePiece `ids` with EOS appended, `n_tokens`, and the SHA-256 of the decoded text."""
    tokenizer = SentencePieces(spark, resolve_tokenizer_path(PIECE_MODEL))
    return docs.select(
        "doc_id", tokenizer.round_trip("text", end=True).alias("pieces")
    ).selectExpr(
        "doc_id",
        "pieces.ids",
        "bigint(size(pieces.ids)) AS n_tokens",
        "sha2(pieces.decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `data_dir`, materializing each output to the shared directory."""
    docs = read_table(spark, data_dir, "documents")
    previous_workspace = None
    for name, stage in STAGES:
        workspace = Workspace(spark, name)
        docs = workspace.save(stage(spark, docs, data_dir))
        if previous_workspace:
            previous_workspace.discard()
        previous_workspace = workspace
    return docs
