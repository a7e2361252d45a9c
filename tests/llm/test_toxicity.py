"""The insults in this module are synthetic test data and are not directed at anyone."""

import math
import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from clickmill.llm import queries
from clickmill.llm.sentence_svm import Sentences, SvmTraining
from clickmill.llm.string_kernel import SubsequenceKernel
from clickmill.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df, random_text
from tests.support.tables import values

INSULTS = ["blockhead", "nincompoop", "scoundrel"]
LABELS_SCHEMA = "doc_id long, toxic int"


def labelled_texts():
    rng = random.Random(1)
    insults = [rng.choice(INSULTS) if i % 4 == 0 else "" for i in range(240)]
    texts = (
        f"{random_text(n, 9)}. {random_text(-n, 4)} {insult} {random_text(n + 999, 5)}."
        for n, insult in enumerate(insults)
    )
    return list(zip(texts, map(bool, insults), strict=True))


@pytest.fixture(scope="module")
def model():
    long_clean_examples = [(random_text(2000 + i, 2000), False) for i in range(10)]
    texts, is_toxic = zip(*labelled_texts(), *long_clean_examples, strict=True)
    return SvmTraining(landmarks=32).fit(
        pa.array(texts), np.array(is_toxic), np.ones(len(texts))
    )


def subsequences(word):
    padded, weights = f" {word} ".encode(), Counter()
    for positions in combinations(range(len(padded)), 3):
        if all(next_pos - pos <= 3 for pos, next_pos in pairwise(positions)):
            weights[bytes(padded[pos] for pos in positions)] += 0.5 ** (
                positions[2] - positions[0] - 2
            )
    return {
        key: weight / math.hypot(*weights.values()) for key, weight in weights.items()
    }


def test_kernel_is_squared_cosine_similarity_of_gap_weighted_subsequences():
    words = ["a", "banana", "bandana", "éß", "aaaaaaaaaaaaaaaaaa", "xyz"]
    landmarks = ["banana", "a", "aaaa", "béß"]
    expected = [
        [
            sum(weight * right.get(key, 0) for key, weight in left.items()) ** 2
            for right in map(subsequences, landmarks)
        ]
        for left in map(subsequences, words)
    ]
    np.testing.assert_allclose(
        SubsequenceKernel(pa.array(landmarks), 0.5, 2).matrix(pa.array(words)),
        expected,
        1e-5,
    )


def test_sentence_splitting_normalizes_obfuscated_words():
    sentences = Sentences.of(
        pa.array(
            ["No, no! So s-l.y\nb a d É ok", "", "x", "... y", "abcdefghijklmnopqrst"]
        )
    )
    words = [word.decode() for word in sentences.words.to_pylist()]
    sentence_words = [
        words[start:stop] for start, stop in pairwise(sentences.first_words)
    ]
    assert [
        sentence_words[start:stop]
        for start, stop in pairwise(sentences.first_sentences)
    ] == [
        [["no"], ["so", "sly"], ["badé", "ok"]],
        [],
        [["x"]],
        [["y"]],
        [["abcdefghijklmnopqr", "jklmnopqrst"]],
    ]


def test_detects_obfuscated_insults_anywhere_in_text(model):
    variants = [
        "BLOCKHEAD",
        "b l o c k h e a d",
        "nin*com*poop",
        "scounxdrel",
        "blockhhead",
        "nincompooop",
    ]
    texts = [
        f"{random_text(500, 7)} {insult} {random_text(501, 3)}"
        for insult in ("", *variants)
    ]
    clean_score, *toxic_scores, long_text_score = model.scorer()(
        pa.array([*texts, f"{random_text(502, 3000)} scoundrel"])
    ).to_pylist()
    assert clean_score < 0.3 <= min(*toxic_scores, long_text_score)


def test_scores_edge_case_rows_and_empty_input(model, odd_docs, no_docs):
    scores = values(score_toxicity(odd_docs, model))
    assert Counter(doc_id for doc_id, _ in scores) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    )
    assert all(0 <= score < 0.3 for _, score in scores)
    assert score_toxicity(no_docs, model).isEmpty()


def test_training_sample_respects_max_bytes_and_ignores_invalid_labels(
    spark, monkeypatch
):
    monkeypatch.setattr(SvmTraining, "fit", lambda self, *sample: sample)
    rows = list(enumerate(labelled_texts(), 100))
    docs_df = make_documents_df(
        spark, [*EDGE_CASE_ROWS, *((doc_id, text) for doc_id, (text, _) in rows)]
    )
    labels = [
        (None, 1),
        (4, None),
        (5, 7),
        (-(2**63), 0),
        *((doc_id, int(toxic)) for doc_id, (_, toxic) in rows * 2),
    ]
    texts, is_toxic, weights = fit_toxicity(
        docs_df, spark.createDataFrame(labels, LABELS_SCHEMA), max_bytes=3000
    )
    for label, class_count in ((False, 181), (True, 60)):
        assert (
            2800
            < len("".join(texts.filter(is_toxic == label).to_pylist()).encode())
            <= 3000
        )
        assert weights[is_toxic == label].sum() == pytest.approx(class_count)


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0), ([(1, 0), (6, 0)], 0), ([(6, 1)], 1)]
)
def test_scores_are_constant_with_fewer_than_two_classes(
    spark, odd_docs, labels, score
):
    model = fit_toxicity(odd_docs, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert values(score_toxicity(odd_docs, model), "score") == pytest.approx(
        [score] * len(EDGE_CASE_ROWS), abs=1e-5
    )


def test_precision_and_recall_on_held_out_documents(spark, data_root):
    scores_df = queries.toxicity_scores(spark, str(data_root / "sf0.1"))
    labels_df = spark.read.parquet(str(data_root / "sf0.1/labels.parquet"))
    confusion_matrix = Counter(
        values(
            scores_df.filter("held_out").join(labels_df, "doc_id"), "toxic", "predicted"
        )
    )
    assert (
        confusion_matrix[1, 1]
        >= 9 * max(confusion_matrix[1, 0], confusion_matrix[0, 1])
        > 0
    )
