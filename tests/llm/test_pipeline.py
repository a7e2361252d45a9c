import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from clickmill.llm.pieces import resolve_tokenizer_path
from clickmill.llm.queries import PIECE_MODEL
from tests.llm.support import make_documents_df, random_text
from tests.support.tables import values

ITEM = random_text(30, 14)


@pytest.fixture
def folder(spark, work):
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(
        work.path("benchmark.parquet")
    )
    return work.root


def test_pipeline_applies_every_stage(spark, folder):
    original = random_text(31, 3000)
    shared_passage = f"[{random_text(32, 60)}]"
    texts = {
        1: "too short",
        2: original,
        3: f"{original} again",
        4: f"{random_text(33, 60)} {shared_passage}",
        5: f"{random_text(34, 60)}:{shared_passage}",
        6: f"{random_text(35, 60)} {ITEM}",
        # Document 7 is filtered out, so the passage in document 8 becomes the first occurrence.
        7: f"{random_text(36, 30)} " * 3,
        8: f"{random_text(36, 30)} {random_text(37, 40)}",
    }
    make_documents_df(spark, texts.items()).write.parquet(f"{folder}/documents.parquet")
    tokenizer = SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(PIECE_MODEL))
    )
    expected_texts = {
        2: texts[2],
        4: texts[4],
        5: f"{random_text(34, 60)}:",
        8: texts[8],
    }
    assert values(corpus_pipeline.run(spark, folder), "doc_id", "ids") == [
        (doc_id, tokenizer.encode(text, add_eos=True))
        for doc_id, text in expected_texts.items()
    ]


@pytest.mark.parametrize(
    ("place", "rows"), [(0, 7), (1, 10), (2, 14), (3, 16), (4, 16)]
)
def test_each_stage_handles_edge_cases_and_empty_input(
    spark, folder, odd_docs, work, place, rows
):
    _, stage = corpus_pipeline.STAGES[place]
    docs_df = work.save(odd_docs.withColumn("n_chars", F.length("text")))
    result_df = work.save(stage(spark, docs_df, folder))
    assert result_df.count() == rows
    if stage is not corpus_pipeline.encode_pieces:
        assert result_df.dtypes == docs_df.dtypes
        assert result_df.filter("NOT n_chars <=> length(text)").isEmpty()
    assert stage(spark, work.save(docs_df.limit(0)), folder).isEmpty()
