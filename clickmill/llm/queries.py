"""Queries that run each operator once, with production settings, on a directory of `<table>.parquet` files.

Results contain counts and hashes instead of full texts, so that runs can be compared cheaply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.llm.chat import ChatTemplate, format_chats
from clickmill.llm.corpus import (
    DOC_KEY_COLUMNS,
    build_doc_keys,
    read_table,
    repartition_if_needed,
    text_bytes,
)
from clickmill.llm.decontamination import Decontamination
from clickmill.llm.pieces import resolve_tokenizer_path
from clickmill.llm.ppm import PpmScorer
from clickmill.llm.quality import assess_quality
from clickmill.llm.sentence_pieces import SentencePieces, encode_documents
from clickmill.llm.sharding import assign_shards
from clickmill.llm.simhash import SimHash
from clickmill.llm.suffix_dedup import SuffixDedup
from clickmill.llm.token_counts import count_tokens
from clickmill.llm.toxicity import fit_toxicity, score_toxicity

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
SHARDS = 8
TOKEN_LIMIT = 512
TOXIC_SCORE = 0.3

_TOXICITY_FOLDS = 4
_SCORING_FOLDS = 7
_HELD_OUT_FOLD = 2


def chat_digests(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format conversations, parse them back, and hash each conversation's turns and loss text."""
    text = F.col("text")
    parts = format_chats(turns, template).withColumn("turns", template.read_turns(text))
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    loss_text = template.read_loss_text(text, F.col("loss_spans"))
    part_struct = F.struct(
        F.isnull("part"),
        "part",
        F.array_join(lines, "").alias("lines"),
        loss_text.alias("loss"),
    )
    conversations = parts.groupBy("conv_id").agg(
        F.sum(F.size("turns")).alias("n_turns"),
        F.sort_array(F.collect_list(part_struct)).alias("parts"),
        F.sum(F.length(text)).alias("formatted_chars"),
    )
    return conversations.selectExpr(
        "conv_id",
        "n_turns",
        "sha2(array_join(parts.lines, ''), 256) AS turns_sha256",
        "bigint(length(array_join(parts.loss, ''))) AS loss_chars",
        "sha2(array_join(parts.loss, ''), 256) AS loss_sha256",
        "formatted_chars",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards of roughly equal byte size, by language, source and length."""
    docs = read_table(spark, data_dir, "documents")
    assignments = assign_shards(
        docs, ["lang", "source", F.log1p(F.length(text_bytes()))], shards=SHARDS
    )
    checksums = docs.select(
        *build_doc_keys(), F.crc32(text_bytes()).alias("text_crc32")
    ).distinct()
    return assignments.join(checksums, DOC_KEY_COLUMNS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate cluster."""
    return (
        SimHash()
        .components(_read_documents(spark, data_dir))
        .selectExpr(
            "doc_id",
            "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
            "component_id",
        )
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition stats and whether it passes the quality filter."""
    assessed = assess_quality(_read_documents(spark, data_dir))
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return assessed.select(*leading_cols, *assessed.drop(*leading_cols).columns)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's byte-level tokens, and flag documents that exceed the 512-token context length."""
    return count_tokens(
        _read_documents(spark, data_dir),
        resolve_tokenizer_path(BYTE_VOCABULARY),
        TOKEN_LIMIT,
    )


def piece_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document to SentencePiece ids ending in EOS, decode them, and hash the ids and the decoded text."""
    tokenizer = SentencePieces(spark, resolve_tokenizer_path(PIECE_MODEL))
    return encode_documents(_read_documents(spark, data_dir), tokenizer).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2(tokenizer.decode("ids"), 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. A quarter of the ids are held out, and their labels are never used."""
    is_held_out = _is_held_out(_TOXICITY_FOLDS)
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted")
    return score_toxicity(repartition_if_needed(docs), model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents contaminated with benchmark items, returning one row per match."""
    matches = Decontamination().matches(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return matches.drop(*DOC_KEY_COLUMNS)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 100 bytes or more, keeping the first, and hash each document's remaining text."""
    deduplicated = SuffixDedup().remove_repeats(_read_documents(spark, data_dir))
    removed_bytes_expr = (
        "aggregate(spans, 0L, (total, span) -> total + span.stop - span.start)"
    )
    return deduplicated.selectExpr(
        "doc_id",
        f"length(kept) + {removed_bytes_expr} AS n_bytes",
        f"{removed_bytes_expr} AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with byte-level PPM and word unigram models. A seventh of the ids are held out from both."""
    is_held_out = _is_held_out(_SCORING_FOLDS)
    scores = PpmScorer().score(_read_documents(spark, data_dir), ~is_held_out)
    return scores.select("doc_id", is_held_out.alias("held_out"), *scores.columns[1:])


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_needed(read_table(spark, data_dir, "documents"))


def _is_held_out(num_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(
        _HELD_OUT_FOLD
    )
