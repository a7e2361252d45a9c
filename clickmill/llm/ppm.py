"""Document scoring with byte-level prediction by partial matching (PPM) and a word unigram baseline.

The model is a trie of byte contexts, counted over all training documents and stored as one table per depth. Each byte
is predicted from its longest preceding context. If the byte was never seen in that context, the model applies an escape
probability (method C: proportional to the context's number of distinct successors) and backs off to the next shorter
context, excluding the bytes the longer one would have predicted. The shortest backs off to a uniform distribution.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmill.llm.batches import (
    TextSegments,
    chunk_slices,
    to_byte_buffer,
    offsets_to_segment_ids,
    split_words,
)
from clickmill.llm.corpus import (
    DOC_KEY_COLUMNS,
    build_doc_keys,
    shuffle_cleanup,
    to_valid_utf8,
)
from clickmill.llm.tallies import KeyExtractor
from clickmill.workspace import Workspace, scratch

# This byte never occurs in valid UTF-8. It marks the end of a text and pads the context before its start.
_END_TOKEN = b"\xff"
_ALPHABET_SIZE = 256
_MAX_ORDER = 6
_NGRAM_CHUNK_SIZE = 3 << 20


@dataclass(frozen=True)
class PpmScorer:
    """PPM scorer with contexts of up to `order` bytes. `head_bytes` caps broadcast size and does not affect results."""

    order: int = 4
    head_bytes: int = 12 << 20

    def __post_init__(self) -> None:
        if not 0 <= self.order <= _MAX_ORDER:
            raise ValueError(f"order must lie between 0 and {_MAX_ORDER}")

    def score(self, docs: DataFrame, train_filter: Column) -> DataFrame:
        """Train on the rows matching `train_filter`, then score every row.

        Texts are split on ASCII whitespace, ASCII-lowercased and terminated with an end token; a null text has only
        the end token. Duplicate rows all count towards training and get the same result. Output columns:

        - `doc_id`, `n_tokens`, `n_known` (tokens seen in training) and `train_tokens` (total training tokens);
        - `base_score`: the unigram log10 probability of the tokens, with add-one smoothing;
        - `score`: the PPM log10 probability of the space-joined words and the end token;
        - `bits_per_byte`: `score` as a code length per byte, counting the end token as one byte.
        """
        spark = docs.sparkSession
        is_training = F.coalesce(train_filter, F.lit(False)).alias("trains")
        texts = docs.select(
            "doc_id", *build_doc_keys(), to_valid_utf8().alias("text"), is_training
        )
        with scratch(spark, "ppm_model") as workspace, shuffle_cleanup(spark):
            word_scores = workspace.save(self._word_scores(texts, workspace))
            byte_scores = workspace.save(self._byte_scores(texts, workspace))
            scored = (
                texts.select("doc_id", *DOC_KEY_COLUMNS)
                .join(word_scores, DOC_KEY_COLUMNS)
                .join(byte_scores, DOC_KEY_COLUMNS)
            )
            return Workspace(spark, "ppm_scores").save(scored.drop(*DOC_KEY_COLUMNS))

    def _word_scores(self, texts: DataFrame, workspace: Workspace) -> DataFrame:
        extractor = KeyExtractor("binary", _extract_tokens)
        counts = workspace.save(extractor.count(texts))
        total_tokens, vocab_size = counts.selectExpr(
            "coalesce(sum(count), 0)", "count_if(count > 0)"
        ).first()
        lookup = counts.selectExpr(
            "key",
            "uses",
            "1 AS tokens",
            "int(count > 0) AS known",
            "log10(count + 1) AS weight",
        )
        return extractor.sum_by_document(
            texts, lookup, ["tokens", "known", "weight"], self.head_bytes, workspace
        ).selectExpr(
            *DOC_KEY_COLUMNS,
            "bigint(tokens) AS n_tokens",
            "bigint(known) AS n_known",
            f"{total_tokens}L AS train_tokens",
            f"weight - tokens * log10({total_tokens + vocab_size + 1}D) AS base_score",
        )

    def _byte_scores(self, texts: DataFrame, workspace: Workspace) -> DataFrame:
        extractor = KeyExtractor("long", self._grams)
        lookup = self.log_probabilities(
            workspace.save(extractor.count(texts)), workspace
        ).withColumn("bytes", F.lit(1))
        doc_totals = extractor.sum_by_document(
            texts, lookup, ["score", "bytes"], self.head_bytes, workspace
        )
        return doc_totals.selectExpr(
            *DOC_KEY_COLUMNS, "score", "-score / log10(2) / bytes AS bits_per_byte"
        )

    def log_probabilities(
        self, ngram_counts: DataFrame, workspace: Workspace
    ) -> DataFrame:
        """Compute the log10 probability (`score`) of the last byte of each `key`, a big-endian context plus next byte.

        A trie node has at most 256 successors and 256 longer contexts, so joins and windows have no hot keys.
        """
        levels = [ngram_counts]
        for depth in reversed(range(self.order)):
            lower_order = levels[-1].groupBy(_key_suffix(depth + 1).alias("key"))
            levels.append(
                workspace.save(
                    lower_order.agg(
                        F.sum("uses").alias("uses"), F.sum("count").alias("count")
                    )
                )
            )
        uniform = {
            "short_count": F.lit(1),
            "short_mass": F.lit(_ALPHABET_SIZE),
            "short_score": -F.log10(F.lit(_ALPHABET_SIZE)),
        }
        scored = _score_trie_level(levels.pop().withColumns(uniform))
        for depth, level in enumerate(reversed(levels), 1):
            lower_order = scored.select("key", "count", "mass", "score").toDF(
                "short_key", *uniform
            )
            scored = _score_trie_level(
                level.join(
                    lower_order.hint("merge"), _key_suffix(depth) == F.col("short_key")
                )
            )
        return workspace.save(scored.select("key", "uses", "score"))

    def _grams(self, texts: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray]]:
        words = _words(texts)
        normalized = pc.binary_join(
            pa.LargeListArray.from_arrays(words.offsets(len(texts)), words.values), b" "
        )
        data, offsets = to_byte_buffer(
            pc.binary_join_element_wise(
                _END_TOKEN * self.order, normalized, _END_TOKEN, b""
            )
        )
        is_within_text = np.ones(len(data), bool)
        is_within_text[offsets[1:, None] - 1 - np.arange(self.order)] = False
        for chunk in chunk_slices(len(data) - self.order, _NGRAM_CHUNK_SIZE):
            ngrams = np.zeros((chunk.stop - chunk.start, 8), np.uint8)
            for position in range(self.order + 1):
                ngrams[:, self.order - position] = data[position:][chunk]
            text_ids = offsets_to_segment_ids(np.clip(offsets, chunk.start, chunk.stop))
            yield pa.array(ngrams.view("<i8")[:, 0][is_within_text[chunk]]), text_ids[
                is_within_text[chunk]
            ]


def _words(texts: pa.Array) -> TextSegments:
    return split_words(pc.ascii_lower(texts))


def _extract_tokens(texts: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray]]:
    words = _words(texts)
    end_tokens = pa.array([_END_TOKEN] * len(texts), pa.binary())
    yield pa.concat_arrays([words.values, end_tokens]), np.append(
        words.owners, np.arange(len(texts))
    )


def _key_suffix(num_bytes: int) -> Column:
    return F.col("key") % _ALPHABET_SIZE**num_bytes


def _score_trie_level(edges: DataFrame) -> DataFrame:
    """Score one trie level, given each edge's count, context mass and score in the next shorter context."""
    context_window = Window.partitionBy(F.shiftright("key", 8))
    is_seen = F.col("count") > 0
    totals = {
        "followers": F.count_if(is_seen).over(context_window),
        "mass": F.sum(F.col("count") + is_seen.cast("long")).over(context_window),
        "excluded": F.sum(F.when(is_seen, F.col("short_count")).otherwise(0)).over(
            context_window
        ),
    }
    score_expr = """CASE
        WHEN count > 0 THEN log10(count / mass)
        WHEN followers = 0 THEN short_score
        ELSE log10(followers / mass) + short_score + log10(short_mass / (short_mass - excluded))
    END AS score"""
    return edges.withColumns(totals).selectExpr(
        "key", "uses", "count", "mass", score_expr
    )
