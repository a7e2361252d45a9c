"""Document toxicity scoring with a string-kernel support vector machine (SVM).

The model is trained on a bounded sample of the labelled documents, and then scores every sentence of every
document in one scan, without a shuffle.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmill.llm.batches import make_text_udf
from clickmill.llm.corpus import (
    DOC_KEY_COLUMNS,
    build_doc_keys,
    text_bytes,
    to_valid_utf8,
)
from clickmill.llm.sentence_svm import SentenceSvm, SvmTraining
from clickmill.workspace import scratch


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    trainer: SvmTraining = SvmTraining(),
    max_documents: int = 4000,
    max_bytes: int = 6 << 20,
) -> SentenceSvm:
    """Train a model on the `docs` listed in `labels` (`doc_id`, `toxic` 0 or 1). Texts may be single sentences.

    Samples at most `max_documents` distinct texts and `max_bytes` per class. Sampling is by text hash, so it doesn't
    depend on the input layout. Null labels and ids are ignored. Duplicate texts count once, as toxic if any copy is.
    """
    content = text_bytes()
    doc_metadata = docs.select(
        "doc_id",
        *build_doc_keys(),
        F.xxhash64(content).alias("draw"),
        F.length(content).alias("size"),
    )
    valid_labels = labels.filter(F.col("toxic").isin(0, 1)).select(
        "doc_id", (F.col("toxic") == 1).alias("is_toxic")
    )
    distinct_docs = (
        doc_metadata.join(
            valid_labels.groupBy("doc_id").agg(F.max("is_toxic").alias("is_toxic")),
            "doc_id",
        )
        .groupBy("draw", "size")
        .agg(
            F.max("is_toxic").alias("is_toxic"),
            F.min(F.struct(*DOC_KEY_COLUMNS)).alias("first"),
        )
    )
    sampled_rows = []
    with scratch(docs.sparkSession, "labelled") as workspace:
        distinct_docs, class_counts = workspace.save_counted(
            distinct_docs, toxic="is_toxic", clean="NOT is_toxic"
        )
        for is_toxic in (False, True):
            remaining_bytes = max_bytes
            for row in (
                distinct_docs.filter(F.col("is_toxic") == is_toxic)
                .orderBy("draw", "size")
                .take(max_documents)
            ):
                if row["size"] <= remaining_bytes:
                    sampled_rows.append((*row["first"], is_toxic))
                    remaining_bytes -= row["size"]
    sampled_keys = docs.sparkSession.createDataFrame(
        sampled_rows, "doc_key long, text_key long, is_toxic boolean"
    )
    sampled_docs = (
        docs.select(*build_doc_keys(), "text")
        .join(F.broadcast(sampled_keys), DOC_KEY_COLUMNS)
        .dropDuplicates(DOC_KEY_COLUMNS)
    )
    sample = (
        sampled_docs.select(to_valid_utf8().alias("text"), "is_toxic")
        .toArrow()
        .sort_by("text")
    )
    is_toxic = np.array(sample["is_toxic"].to_pylist(), bool)
    sample_counts = Counter(label for *_, label in sampled_rows)
    weights = np.where(
        is_toxic,
        class_counts["toxic"] / (sample_counts[True] or 1),
        class_counts["clean"] / (sample_counts[False] or 1),
    )
    return trainer.fit(sample["text"].combine_chunks(), is_toxic, weights)


def score_toxicity(docs: DataFrame, model: SentenceSvm) -> DataFrame:
    """Return each row's `doc_id` and `score`, the probability that its text is toxic.

    Null texts and texts without words are scored like a sentence with no evidence for either class.
    """
    model_broadcast = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select(
        "doc_id",
        make_text_udf(lambda: model_broadcast.value.scorer(), "double")(
            to_valid_utf8()
        ).alias("score"),
    )
