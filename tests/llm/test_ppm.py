import math
import zlib
from collections import Counter, defaultdict
from functools import cache

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clickmill.llm import queries
from clickmill.llm.ppm import PpmScorer
from tests.llm.support import EDGE_CASE_ROWS, sort_rows, ascii_lower, split_words
from tests.support.tables import values

COLUMNS = ("doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score")


class ReferencePPMModel:
    """Textbook PPM implementation that scores one byte at a time using symbol exclusion."""

    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        for (context, byte), count in Counter(
            step for text in texts for step in self.steps(text)
        ).items():
            for start in range(order + 1):
                self.followers[context[start:]][byte] += count
        self.probability = cache(self.probability)

    def steps(self, text):
        data = (
            b"\xff" * self.order
            + " ".join(split_words(ascii_lower(text))).encode()
            + b"\xff"
        )
        return [
            (data[pos - self.order : pos], data[pos])
            for pos in range(self.order, len(data))
        ]

    def probability(self, context, byte):
        escape_prob, excluded = 1.0, set()
        for start in range(self.order + 1):
            if counts := self.followers.get(context[start:]):
                total = sum(
                    count for symbol, count in counts.items() if symbol not in excluded
                ) + len(counts)
                if byte in counts:
                    return escape_prob * counts[byte] / total
                escape_prob *= len(counts) / total
                excluded |= counts.keys()
        return escape_prob / (256 - len(excluded))


def assert_scores_match(result_df, rows, is_training_doc, order):
    training_texts = [text for doc_id, text in rows if is_training_doc(doc_id)]
    counts = Counter(
        word
        for text in training_texts
        for word in [*split_words(ascii_lower(text)), None]
    )
    model = ReferencePPMModel(training_texts, order)
    total = counts.total()

    def score_document(doc_id, text):
        tokens = [*split_words(ascii_lower(text)), None]
        base_score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        score = sum(math.log10(model.probability(*step)) for step in model.steps(text))
        return (
            doc_id,
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            base_score,
            score,
        )

    for actual, expected in zip(
        values(result_df, *COLUMNS),
        sort_rows(score_document(*row) for row in rows),
        strict=True,
    ):
        assert actual[:4] == expected[:4]
        assert actual[4:] == pytest.approx(expected[4:], rel=1e-9, abs=1e-9)


def test_reference_model_probabilities_sum_to_one():
    model = ReferencePPMModel(["abracadabra", "a bra"], 2)
    for context in (b"ab", b"ca", b"xa", b"xy"):
        assert sum(
            model.probability(context, byte) for byte in range(256)
        ) == pytest.approx(1)


@pytest.mark.parametrize(("order", "head_bytes"), [(0, 0), (3, 3000)])
def test_edge_case_scores_match_reference_regardless_of_broadcast_size(
    odd_docs, order, head_bytes
):
    result_df = PpmScorer(order, head_bytes).score(odd_docs, F.col("doc_id") > 5)
    assert_scores_match(
        result_df, EDGE_CASE_ROWS, lambda doc_id: (doc_id or 0) > 5, order
    )


def test_untrained_model_scores_eight_bits_per_byte(odd_docs):
    bits_per_byte = values(
        PpmScorer(order=1).score(odd_docs, F.lit(False)), "bits_per_byte"
    )
    assert bits_per_byte == pytest.approx([8] * len(EDGE_CASE_ROWS))


def test_empty_input(no_docs):
    assert PpmScorer(order=1).score(no_docs, F.lit(True)).isEmpty()


def test_sample_corpus_scores_match_reference(spark, data_root):
    def is_training_doc(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 7 != 2

    docs = pq.read_table(
        data_root / "sf0.001/documents.parquet", columns=["doc_id", "text"]
    ).to_pylist()
    result_df = queries.language_model_scores(spark, str(data_root / "sf0.001"))
    assert_scores_match(
        result_df,
        [tuple(row.values()) for row in docs],
        is_training_doc,
        PpmScorer.order,
    )
    assert all(
        held_out != is_training_doc(doc_id)
        for doc_id, held_out in values(result_df, "doc_id", "held_out")
    )
    assert result_df.filter("held_out").agg(F.median("bits_per_byte")).first()[0] < 3.5
