"""Quality filtering of repetitive documents by the fraction of characters in duplicate n-grams and lines.

Documents are measured independently, so no shuffle is needed. Words are delimited by ASCII whitespace, and character
counts include only the code points in words. A null text has no words. Duplicate rows get the same result.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmill.llm.batches import (
    TextSegments,
    build_byte_mask,
    to_byte_buffer,
    dictionary_encode,
    lengths_to_offsets,
    splitmix64,
    split_words,
    make_text_udf,
)
from clickmill.llm.corpus import to_valid_utf8

_SYMBOLS = build_byte_mask("#*$%&|<>")
_LINE_BYTES = ~build_byte_mask("\n")
_REPEAT_WINDOW = 3
_ROLLING_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)
_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "dup_line_chars",
)

# Maximum character fractions by n-gram length, from Rae et al., "Scaling Language Models", table A1.
_TOP_NGRAM_THRESHOLDS = {2: 0.20, 3: 0.18, 4: 0.16}
_DUP_NGRAM_THRESHOLDS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds for the repetition filter.

    The base rules require at least `min_words` words, with at most `repeat_word_share` of them in repeated trigrams.
    Duplicates of earlier lines may make up at most `dup_line_share` of the non-blank lines and `dup_line_char_share`
    of the characters. For each n-gram length, `top_gram_shares` limits the fraction of characters in all occurrences
    of any single repeated n-gram, and `dup_gram_shares` limits the fraction covered by duplicates of earlier n-grams.
    """

    min_words: int = 50
    repeat_word_share: float = 0.5
    dup_line_share: float = 0.3
    dup_line_char_share: float = 0.2
    top_gram_shares: Mapping[int, float] = field(
        default_factory=_TOP_NGRAM_THRESHOLDS.copy
    )
    dup_gram_shares: Mapping[int, float] = field(
        default_factory=_DUP_NGRAM_THRESHOLDS.copy
    )

    @property
    def gram_shares(self) -> dict[str, float]:
        """The n-gram thresholds, keyed by metric name."""
        top_thresholds = {
            f"top_{n}gram_chars": threshold
            for n, threshold in self.top_gram_shares.items()
        }
        return top_thresholds | {
            f"dup_{n}gram_chars": threshold
            for n, threshold in self.dup_gram_shares.items()
        }

    def base_failed(self, stats: Column) -> Column:
        num_words = stats["n_words"]
        return (num_words < self.min_words) | (
            stats["n_repeat_words"] > self.repeat_word_share * num_words
        )

    def kept(self, stats: Column) -> Column:
        thresholds = {"dup_line_chars": self.dup_line_char_share, **self.gram_shares}
        violations = [
            stats[name] > threshold * stats["word_chars"]
            for name, threshold in thresholds.items()
        ]
        violations.append(stats["n_dup_lines"] > self.dup_line_share * stats["n_lines"])
        return ~reduce(or_, violations, self.base_failed(stats))


def compute_repetition_stats(text: Column | str, rules: RepetitionRules) -> Column:
    """Return a struct column with all the counts needed to evaluate `rules`."""
    schema = ", ".join(f"{name} long" for name in (*_COUNT_COLUMNS, *rules.gram_shares))
    return make_text_udf(
        lambda: lambda texts: _measure_repetition(texts, rules), schema, 1 << 19
    )(to_valid_utf8(text))


def assess_quality(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Return each row's `doc_id`, repetition stats, and `base_failed` and `kept` flags."""
    stats = F.col("measures")
    return docs.select(
        "doc_id", compute_repetition_stats("text", rules).alias("measures")
    ).select(
        "doc_id",
        "measures.*",
        rules.base_failed(stats).alias("base_failed"),
        rules.kept(stats).alias("kept"),
    )


def drop_repetitive(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Return the rows that pass `rules`, unchanged."""
    return docs.filter(rules.kept(compute_repetition_stats("text", rules)))


def _measure_repetition(texts: pa.Array, rules: RepetitionRules) -> pa.StructArray:
    words = split_words(texts)
    word_offsets = words.offsets(len(texts))
    char_offsets = lengths_to_offsets(
        pc.utf8_length(words.values.view(pa.string())).to_numpy()
    )
    stats = {
        name: np.zeros(len(texts), np.int64)
        for name in (*_COUNT_COLUMNS, *rules.gram_shares)
    }
    data, byte_offsets = to_byte_buffer(texts)
    stats["n_words"] = np.diff(word_offsets)
    stats["word_chars"] = np.diff(char_offsets[word_offsets])
    stats["n_symbols"] = np.diff(
        np.searchsorted(np.flatnonzero(_SYMBOLS.take(data)), byte_offsets)
    )

    text_ids, char_counts, is_duplicate = _lines(texts, words, char_offsets)
    np.add.at(stats["n_lines"], text_ids, 1)
    np.add.at(stats["n_dup_lines"], text_ids[is_duplicate], 1)
    np.add.at(
        stats["dup_line_chars"], text_ids[is_duplicate], char_counts[is_duplicate]
    )

    max_n = max([_REPEAT_WINDOW, *rules.top_gram_shares, *rules.dup_gram_shares])
    for n, starts, ngram_ids in _find_repeated_ngrams(words, word_offsets, max_n):
        if n == _REPEAT_WINDOW:
            np.add.at(
                stats["n_repeat_words"],
                words.owners[starts],
                _non_overlapping_ends(starts, n) - starts,
            )
        if n in rules.top_gram_shares:
            char_counts = np.bincount(ngram_ids)[ngram_ids] * (
                char_offsets[starts + n] - char_offsets[starts]
            )
            np.maximum.at(
                stats[f"top_{n}gram_chars"], words.owners[starts], char_counts
            )
        if n in rules.dup_gram_shares:
            dup_starts = np.delete(starts, np.unique(ngram_ids, return_index=True)[1])
            char_counts = (
                char_offsets[_non_overlapping_ends(dup_starts, n)]
                - char_offsets[dup_starts]
            )
            np.add.at(
                stats[f"dup_{n}gram_chars"], words.owners[dup_starts], char_counts
            )
    return pa.StructArray.from_arrays(stats.values(), list(stats))


def _non_overlapping_ends(starts: np.ndarray, n: int) -> np.ndarray:
    """Clip each n-gram's end to the start of the next one, so that no word is counted twice."""
    return np.minimum(starts + n, np.append(starts[1:], starts[-1:] + n))


def _lines(
    texts: pa.Array, words: TextSegments, char_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each non-blank line's text index, character count, and whether it appeared earlier in the same text."""
    lines = split_words(texts, _LINE_BYTES)
    char_counts = np.diff(
        char_offsets[np.searchsorted(words.starts, lines.starts)],
        append=char_offsets[-1],
    )
    distinct, line_ids = dictionary_encode(lines.values)
    is_duplicate = np.ones(len(line_ids), bool)
    is_duplicate[
        np.unique(lines.owners * len(distinct) + line_ids, return_index=True)[1]
    ] = False
    return (
        lines.owners[char_counts > 0],
        char_counts[char_counts > 0],
        is_duplicate[char_counts > 0],
    )


def _find_repeated_ngrams(
    words: TextSegments, word_offsets: np.ndarray, max_n: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each length up to `max_n`, with the start word indices and ids of the n-grams repeated within a text.

    An n-gram can only repeat if its prefix does, so rolling hashes are extended only for repeated prefixes.
    """
    word_hashes = splitmix64(words.owners << 32 | dictionary_encode(words.values)[1])
    starts = np.arange(len(word_hashes))
    hashes = np.zeros(len(word_hashes), np.uint64)
    for n in range(1, max_n + 1):
        is_within_text = starts + n <= word_offsets[words.owners[starts] + 1]
        starts = starts[is_within_text]
        hashes = (
            hashes[is_within_text] * _ROLLING_HASH_MULTIPLIER
            + word_hashes[starts + n - 1]
        )
        _, ngram_ids = dictionary_encode(hashes)
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        hashes = hashes[is_repeated]
        yield n, starts, ngram_ids[is_repeated]
