"""Tests for message formats. All payloads are synthetic, including the corrupted ones."""

import json
import random

import pytest
from google.protobuf import descriptor_pool, message_factory

from clickmill.formats import changelog, json_lines
from clickmill.formats.delimited import decode_delimited
from clickmill.formats.event_json import EventFormat
from clickmill.formats.json_records import decode_json, decode_json_map, encode_json
from clickmill.formats.protobuf import ProtobufFormat
from clickmill.formats.registry import SchemaRegistry
from clickmill.sinks.declared import pass_over
from clickmill.sinks.fan_out import undecodable
from clickmill.streaming.run import await_queries
from tests.support import models
from tests.support.awkward import (
    HIGHEST,
    LOWEST,
    NON_OBJECT_PAYLOADS,
    EDGE_CASE_JSON_VALUES,
)
from tests.support.tables import at, make_cdc_message, collect_dicts, message, values


@pytest.fixture
def feed(spark, tables):
    return lambda *payloads: tables.add("event_feed", map(message, payloads)).read(
        spark
    )


def test_parses_only_single_strict_json_objects(feed):
    invalid_payloads = (
        '{"a":1,}',
        '{"a":NaN}',
        '{"a":+1}',
        '{"a":1}//',
        r'{"a":"\x41"}',
        '\ufeff{"a":1}',
        '{"a":1.0.0}',
    )
    messages_df = feed(
        *NON_OBJECT_PAYLOADS, *invalid_payloads, "{}", ' {"a":1,"a":2}\r\n'
    )
    assert values(decode_json(messages_df, "").filter("parsed"), "payload") == [
        ' {"a":1,"a":2}\r\n',
        "{}",
    ]
    assert values(decode_json_map(messages_df).dropna(subset="members"), "payload") == [
        ' {"a":1,"a":2}\r\n',
        "{}",
    ]


def test_type_mismatch_nulls_only_affected_field(feed):
    messages_df = feed(
        *(
            '{"i":?,"s":?,"d":?,"b":?,"I":5,"ok":0,"ok":1}'.replace("?", value)
            for value in EDGE_CASE_JSON_VALUES
        )
    )
    decoded_df = decode_json(
        messages_df, "i BIGINT, s STRING, d DOUBLE, b BOOLEAN, ok BIGINT, absent STRING"
    )
    for row, value in zip(
        collect_dicts(decoded_df), map(json.loads, EDGE_CASE_JSON_VALUES), strict=True
    ):
        assert (row["i"], row["s"], row["ok"], row["absent"]) == (
            models.integer(value),
            models.text(value),
            1,
            None,
        )
        assert row["d"] == (float(value) if type(value) in (int, float) else None)
        assert row["b"] == (value if type(value) is bool else None)


def test_long_strings_are_not_truncated(feed):
    text = '1.0 "\\' * 200_000
    assert values(
        decode_json(
            feed({"s": text, "n": 1.0, "i": 1}), "s STRING, n BIGINT, i BIGINT"
        ),
        "s",
        "n",
        "i",
    ) == [(text, None, 1)]


def test_decoding_preserves_session_config(spark, feed):
    assert values(decode_json(feed('{"a":1,"a":2}'), "a BIGINT"), "a") == [2]
    assert values(spark.sql("""SELECT isnull(try_parse_json('{"a":1,"a":2}'))""")) == [
        True
    ]


def test_reports_messages_exceeding_parser_limits(spark, tables, run):
    deeply_nested = '{"table":"t","a":' + "[" * 1200 + "]" * 1200 + "}"
    long_number = '{"table":"t","a":' + "1" * 1100 + "}"
    source = tables.add(
        "binlog_feed", map(message, [deeply_nested, long_number, '{"table":"t"'])
    )
    reasons = values(
        undecodable(changelog.decode_statements(source.read(spark))), "reason"
    )
    assert reasons == ["beyond_parser_limits", "beyond_parser_limits", "undecodable"]
    query = run.each_batch(
        changelog.extract_table_changes(source.stream(spark), "t"),
        lambda batch, _: pass_over(batch),
    )
    await_queries(query)
    assert tuple(query.lastProgress.observedMetrics["undecodable_t"]) == (3, 2)


def test_decode_json_rejects_unsupported_type(feed):
    with pytest.raises(ValueError, match="cannot be declared as date"):
        decode_json(feed(), "day DATE")


def test_encode_json_resolves_columns_by_name(spark):
    df = spark.sql("SELECT 42 AS userId, 7 AS siteId, 0 AS other")
    assert values(df.select(encode_json("siteId BIGINT, userId BIGINT"))) == [
        '{"siteId":7,"userId":42}'
    ]


def test_json_lines_round_trip(spark):
    rows = [(LOWEST, '{"a":",\\"payload\\":"}'), (7, '{"家":"😀"}')]
    lines_df = spark.createDataFrame(rows, "msg_id BIGINT, payload STRING").select(
        json_lines.to_line().alias("line")
    )
    assert [json.loads(line)["msg_id"] for line in values(lines_df)] == [LOWEST, 7]
    assert values(lines_df.select(*json_lines.from_line("line"))) == rows


def test_decode_delimited_supports_custom_schema_and_delimiter(spark):
    lines_df = spark.createDataFrame(
        enumerate(['1."a', "x.", "1.a.", "1", None]), "id INT, line STRING"
    )
    assert values(
        decode_delimited(lines_df, "n INT, s STRING", "line", ".").drop("line")
    ) == [
        (0, True, 1, '"a'),
        (1, True, None, None),
        *((n, False, None, None) for n in (2, 3, 4)),
    ]


def test_collects_undeclared_fields_preserving_types(feed):
    events_df = feed(
        {"uid": "100", "key": "put", "id": "2", "num": 3},
        {"uid": 2**62, "key": 1.5},
        "{bad",
    )
    assert values(
        EventFormat().decode(events_df), "msg_id", "parsed", "key", "uid", "others"
    ) == [
        (1, True, "put", "100", '{"id":"2","num":3}'),
        (2, True, None, str(2**62), "{}"),
        (3, False, None, None, None),
    ]


def test_declared_columns_take_precedence_when_encoding_events(spark):
    events_df = spark.createDataFrame(
        [('{"kind":"old","n":null}', "new"), (None, None)], "rest STRING, kind STRING"
    )
    assert values(EventFormat(("kind",), "rest").encode(events_df)) == [
        '{"kind":"new","n":null}',
        '{"kind":null}',
    ]


@pytest.fixture
def statements(spark, tables):
    messages = [
        make_cdc_message("t", "INSERT", 1, {"id": 1, "n": None}),
        make_cdc_message(
            "t",
            "UPDATE",
            2,
            {"id": 1, "n": "b"},
            {"id": 2, "n": "c"},
            old=[{"n": None}],
        ),
        make_cdc_message("t", "DELETE", 3, {"id": 1, "n": "b"}),
        make_cdc_message("t", "ALTER", 4),
        make_cdc_message("other", "INSERT", 5, {"id": 9, "n": "t"}),
    ]
    return tables.add("binlog_feed", messages).read(spark)


def test_append_only_mode_converts_updates_to_inserts(statements):
    changes_df = changelog.extract_table_changes(statements, "t", append_only=True)
    assert values(changes_df, "es", "op", "binlog_type") == [
        (1, "INSERT", "INSERT"),
        *[(2, "INSERT", "UPDATE")] * 2,
    ]
    assert "old_values" not in changes_df.columns


def test_update_retracts_previous_row(statements):
    assert values(
        changelog.to_retract_stream(
            changelog.extract_table_changes(statements, "t"), "id BIGINT, n STRING"
        )
    ) == [
        (1, 0, "+I", 1, None),
        (2, 0, "+U", 1, "b"),
        (2, 0, "-U", 1, None),
        (2, 1, "+U", 2, "c"),
        (2, 1, "-U", 2, "c"),
        (3, 0, "-D", 1, "b"),
    ]


def test_protobuf_round_trip(spark):
    codec = ProtobufFormat("M", "n BIGINT, s STRING, d DOUBLE, b BOOLEAN")
    rows = [
        (None, None, None, None),
        (LOWEST, "", -0.5, False),
        (0, "家\0", 0.0, True),
        (HIGHEST, None, 1e300, None),
    ]
    encoded_df = (
        spark.createDataFrame(rows, codec.schema)
        .coalesce(1)
        .select(codec.encode().alias("m"))
    )
    assert (
        values(encoded_df.select(codec.decode("m").alias("row")).select("row.*"))
        == rows
    )


def test_protobuf_follows_wire_format_and_supports_added_fields(spark):
    encoded_df = spark.createDataFrame(
        [(1, b"\x08\x03"), (2, b"\x08"), (3, None)], "id INT, m BINARY"
    ).coalesce(1)
    decoded_df = encoded_df.select(
        "id", ProtobufFormat("M", "n BIGINT, added STRING").decode("m").alias("row")
    )
    assert values(decoded_df) == [(1, {"n": -2, "added": None}), (2, None), (3, None)]


def test_protobuf_matches_reference_library(spark):
    values_by_type = {
        "BIGINT": [0, -1, 127, 2**35, LOWEST, HIGHEST],
        "INT": [1, -(2**31), 2**31 - 1],
        "DOUBLE": [0.0, -1.5],
        "BOOLEAN": [False, True],
        "STRING": ["", "家" * 100],
        "BINARY": [b"\xff\x00"],
    }
    rng = random.Random(1)
    data_types = list(values_by_type) * 3
    codec = ProtobufFormat(
        "M",
        ", ".join(
            f"f{index} {data_type}" for index, data_type in enumerate(data_types)
        ),
    )
    random_rows = [
        [rng.choice([None, *values_by_type[data_type]]) for data_type in data_types]
        for _ in range(200)
    ]
    df = spark.createDataFrame(random_rows, codec.schema)
    file_descriptor = descriptor_pool.DescriptorPool().AddSerializedFile(
        codec.descriptor()
    )
    message_class = message_factory.GetMessageClass(
        file_descriptor.message_types_by_name["M"]
    )
    for row in collect_dicts(
        df.coalesce(1)
        .withColumn("m", codec.encode())
        .withColumn("back", codec.decode("m"))
    ):
        encoded, decoded = row.pop("m"), row.pop("back")
        assert (encoded, decoded) == (message_class(**row).SerializeToString(), row)


def test_registry_decodes_with_schema_valid_at_arrival_time(spark, tables, work):
    registry = SchemaRegistry(spark, work.root)
    assert [registry.register("t", "a BIGINT, b STRING") for _ in range(2)] == [1, 1]
    assert registry.register("t", "a BIGINT, c BOOLEAN", at(hours=1)) == 2
    source = tables.add(
        "event_feed",
        [message({"a": 1, "b": "x", "c": True}, minutes=n) for n in (59, 60)],
    )
    decoded_df = SchemaRegistry(spark, work.root).decode("t", source.read(spark))
    assert values(decoded_df, "schema_version", "a", "b", "c") == [
        (1, 1, "x", None),
        (2, 1, None, True),
    ]


def test_registry_rejects_incompatible_schema_changes(spark, feed, work):
    registry = SchemaRegistry(spark, work.root)
    registry.register("t", "a BIGINT", at())
    with pytest.raises(ValueError, match="cannot change from bigint to string"):
        registry.register("t", "a STRING", at(hours=1))
    with pytest.raises(ValueError, match="must start after"):
        registry.register("t", "b STRING", at(hours=-1))
    with pytest.raises(LookupError):
        registry.decode("unknown", feed())
