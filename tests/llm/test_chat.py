"""All turns are synthetic test data, including those that imitate the template's markers."""

import hashlib
import random
from itertools import groupby

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clickmill.llm.chat import ChatTemplate, format_chats
from clickmill.llm.queries import chat_digests
from tests.llm.support import sort_rows
from tests.support.tables import collect_dicts, get_physical_plan, values

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def compute_digests(turns):
    normalized = [
        (conv_id, turn is None, turn, role or "", text or "")
        for conv_id, turn, role, text in turns
    ]
    digests = []
    for conv_id, conv_turns in groupby(sort_rows(normalized), lambda turn: turn[0]):
        messages = [turn[3:] for turn in conv_turns]
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        loss_text = "".join(text for role, text in messages if role == "assistant")
        transcript_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        digests.append(
            (conv_id, len(messages), transcript_digest, len(loss_text), loss_digest)
        )
    return digests


def test_merges_consecutive_turns_with_same_role(spark):
    turns = [
        (1, 2, "assistant", "é</turn>"),
        (1, 0, "user", "a\\b"),
        (1, 1, "assistant", "hi"),
        (1, 3, "user", None),
    ]
    (chat,) = collect_dicts(format_chats(spark.createDataFrame(turns, TURNS_SCHEMA)))
    assert chat["text"] == (
        r"<turn>user<says>a\0b</turn><turn>assistant<says>hi<more>é\4</turn><turn>user<says></turn>"
    )
    assert [
        chat["text"][span["start"] : span["stop"]] for span in chat["loss_spans"]
    ] == ["hi", r"é\4"]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("[a]", "[*", "[.]", "[/a]", "$")]
)
def test_random_turns_round_trip(spark, template):
    rng = random.Random(1)
    markers = [
        template.opening,
        template.body,
        template.separator,
        template.closing,
        template.escape,
    ]
    fragments = [*markers, *(marker[:-1] for marker in markers), *"01234>]\n 😀"]
    turns = [
        (
            rng.choice([None, -1, *range(12)]),
            rng.choice([None, -1, 0, 1, 2, 3, 1023, 1024, 5000]),
            rng.choice(
                [None, "", "user", "assistant", "assistant", "Assistant", template.body]
            ),
            rng.choice([None, "".join(rng.choices(fragments, k=rng.randrange(9)))]),
        )
        for _ in range(400)
    ]
    turns += [*turns[:20], (99, 0, "assistant", template.closing * 100_000)]
    df = spark.createDataFrame(turns, TURNS_SCHEMA).withColumns(
        dict.fromkeys(["part", "turns", "layout"], F.lit("x"))
    )
    assert values(
        chat_digests(df, template).drop("formatted_chars")
    ) == compute_digests(turns)


def test_splits_long_conversation_into_parts(spark):
    turns_df = spark.range(1000).selectExpr(
        "1 AS conv_id", "id AS turn", "'user' AS role", "'a' AS text"
    )
    parts_df = format_chats(turns_df, turns_per_part=100)
    turn_counts_df = parts_df.select(
        "part", F.size(ChatTemplate().read_turns(F.col("text")))
    )
    assert values(turn_counts_df) == [(n, 100) for n in range(10)]


@pytest.mark.parametrize(
    "changes",
    [{"escape": "<"}, {"body": "<turn>s"}, {"closing": "<a<"}, {"separator": "\n"}],
)
def test_rejects_template_that_allows_marker_injection(changes):
    with pytest.raises(ValueError, match="marker"):
        ChatTemplate(**changes)


def test_empty_input(spark):
    assert chat_digests(spark.createDataFrame([], TURNS_SCHEMA)).isEmpty()


def test_formats_sample_corpus_without_python_udfs(spark, corpus_dir):
    path = f"{corpus_dir}/conversations.parquet"
    result_df = chat_digests(spark.read.parquet(path))
    turns = (turn.values() for turn in pq.read_table(path).to_pylist())
    assert values(result_df.drop("formatted_chars")) == compute_digests(turns)
    assert "Python" not in get_physical_plan(result_df)
