"""Test the event jobs on edge-case events, using Python's JSON parser as the reference."""

import json
from collections import defaultdict
from decimal import Decimal

import pytest

from clickmill.formats.registry import SchemaRegistry
from clickmill.jobs.delivery import exports
from clickmill.jobs.events import (
    binary,
    layouts,
    registered,
    relay,
    routing,
    versioned,
    wide,
)
from clickmill.sinks.fan_out import QUARANTINE
from clickmill.sinks.topic import Topic
from clickmill.storage import Location
from clickmill.streaming.run import await_queries
from tests.support import models
from tests.support.models import extra_fields, normalize_id, canonical_json
from tests.support.tables import at, collect_dicts, message, values

JSON_TYPES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    list: "array",
    dict: "object",
}


@pytest.fixture
def events(awkward_tables):
    return models.parse_events(awkward_tables.rows("event_feed"))


def pair_rows_with_events(result_df, events, key="event_key"):
    """Assert that each event appears once in `result_df` with its common fields, and return (row, event) pairs."""
    rows = sorted(collect_dicts(result_df), key=lambda row: row["msg_id"])
    assert [(row["msg_id"], row[key], row["uid"]) for row in rows] == [
        (msg_id, normalize_id(event.get("key")), normalize_id(event.get("uid")))
        for msg_id, event in events.items()
    ]
    return zip(rows, events.values(), strict=True)


def assert_text_matches_value(text, value):
    assert canonical_json(
        text if text is None or isinstance(value, str) else json.loads(text)
    ) == canonical_json(value)


def test_relay_preserves_all_fields(spark, awkward_tables, events):
    for row, event in pair_rows_with_events(
        relay.event_json_relay_job(spark, awkward_tables.folder), events
    ):
        assert canonical_json(json.loads(row["others"])) == canonical_json(
            extra_fields(event)
        )
        assert row["other_names"] == sorted(extra_fields(event))


def test_relay_accepts_custom_declared_fields(spark, tables, work, run):
    feed = tables.add("event_feed", [message({"a.b": 1, "key": 2, "rest": 3})])
    await_queries(
        relay.relay_events(
            spark,
            feed,
            work.path("out"),
            work.path("bad"),
            run,
            ("a.b", "absent"),
            "rest",
        )
    )
    assert values(Topic(work.path("out")).read(spark), "payload") == [
        '{"a.b":"1","absent":null,"key":2,"rest":3}'
    ]


def test_exported_json_lines_match_source_events(spark, awkward_tables, events):
    for row, event in pair_rows_with_events(
        exports.json_batch_export(spark, awkward_tables.folder), events
    ):
        assert (canonical_json(json.loads(row["document"])), row["member_count"]) == (
            canonical_json(event),
            len(event),
        )


def test_key_value_layout_stores_fields_in_typed_columns(spark, awkward_tables, events):
    rows = collect_dicts(layouts.event_key_value_layout(spark, awkward_tables.folder))
    expected_keys = sorted(
        (msg_id, name)
        for msg_id, event in events.items()
        for name in extra_fields(event)
    )
    assert sorted((row["msg_id"], row["member_name"]) for row in rows) == expected_keys
    for row in rows:
        event = events[row["msg_id"]]
        value = event[row["member_name"]]
        assert (row["event_key"], row["uid"]) == (
            normalize_id(event.get("key")),
            normalize_id(event.get("uid")),
        )
        assert row["kind"] == JSON_TYPES.get(type(value), "null")
        assert row["text_value"] == (
            canonical_json(value) if row["kind"] == "boolean" else normalize_id(value)
        )
        assert row["number_value"] == (
            float(value) if row["kind"] == "number" else None
        )
        assert_text_matches_value(
            row["json_value"], value if row["kind"] in ("array", "object") else None
        )


def test_map_layout_stores_extra_fields_as_strings(spark, awkward_tables, events):
    for row, event in pair_rows_with_events(
        layouts.event_map_layout(spark, awkward_tables.folder), events
    ):
        ext = dict(row["ext"])
        assert (ext.keys(), row["ext_size"]) == (extra_fields(event).keys(), len(ext))
        assert [row[name] for name in ("os", "sku", "qty")] == [
            ext.get(name) for name in ("os", "sku", "qty")
        ]
        for name, text in ext.items():
            assert_text_matches_value(text, event[name])


def test_wide_table_stores_and_describes_all_fields(
    spark, awkward_tables, events, work, run
):
    feed = awkward_tables.source("event_feed")
    table_path = work.path("wide")
    msg_ids_by_field = defaultdict(list)
    await_queries(wide.load_wide_events(spark, feed, table_path, work.path("bad"), run))
    column_mapping = wide.read_column_mapping(spark, table_path)
    for row, event in pair_rows_with_events(
        wide.read_wide_events(spark, table_path), events, key="key"
    ):
        field_values = {name: row[column] for name, column in column_mapping.items()}
        for name in field_values.keys() | extra_fields(event):
            assert_text_matches_value(field_values.get(name), event.get(name))
            if event.get(name) is not None:
                msg_ids_by_field[name].append(row["msg_id"])
    assert len({column.lower() for column in column_mapping.values()}) == len(
        msg_ids_by_field
    )
    assert values(wide.describe_wide_events(spark, table_path)) == [
        (name, column_mapping.get(name), len(ids), ids[0], ids[-1])
        for name, ids in sorted(msg_ids_by_field.items())
    ]


def test_assigns_unique_columns_to_thousands_of_fields(spark, tables, work):
    names = [f"{prefix}{index}" for prefix in "mM" for index in range(5001)]
    events_df = layouts.with_string_fields(
        tables.add("event_feed", [message(dict.fromkeys(names, 1))]).read(spark)
    )
    column_mapping = wide._assign_columns(events_df, work.root)
    assert len({column_mapping[name].lower() for name in names}) == len(names)
    assert wide.read_column_mapping(spark, work.root) == column_mapping


def test_arbitrary_precision_numbers_preserve_value_and_type(spark, tables):
    def parse_lossless(text):
        return json.loads(
            text, parse_float=lambda number: ("fraction", Decimal(number))
        )

    numbers = {
        "a": "1234567890" * 4 + "123",
        "b": "9007199254740993.0",
        "c": "1e400",
        "d": "-" + "7" * 1100,
    }
    numbers["e"] = "1E-999"
    fields_json = "".join(f'"{name}": {number} ,' for name, number in numbers.items())
    payload = f'{{"uid":{numbers["a"]},{fields_json}"f":[{numbers["b"]},{{"g":1e400}},2.0],"h":"1e400,"}}'
    tables.add("event_feed", map(message, [payload, "{1e400:1}", '{"a":01e400}']))
    event = parse_lossless(payload)

    ((uid, others),) = values(
        relay.event_json_relay_job(spark, tables.folder), "uid", "others"
    )
    assert (uid, parse_lossless(others)) == (numbers["a"], extra_fields(event))
    assert list(
        map(
            parse_lossless,
            values(exports.json_batch_export(spark, tables.folder), "document"),
        )
    ) == [event]
    (ext,) = map(dict, values(layouts.event_map_layout(spark, tables.folder), "ext"))
    assert (parse_lossless(ext.pop("f")), ext) == (
        event["f"],
        numbers | {"h": "1e400,"},
    )
    numeric_df = layouts.event_key_value_layout(spark, tables.folder).filter(
        "kind = 'number'"
    )
    assert values(numeric_df, "member_name", "text_value", "number_value") == [
        (name, number if name in "ad" else None, float(number))
        for name, number in numbers.items()
    ]


def test_new_schema_version_applies_without_restart(spark, tables, work, live_run):
    def register(version, **types):
        fields = [
            {"name": name, "type": field_type} for name, field_type in types.items()
        ]
        entry = {
            "schema_id": version,
            "topic": "event_feed",
            "version": version,
            "members": fields,
        }
        return tables.add(
            "schema_versions", [entry | {"valid_from": at(hours=version)}]
        )

    event = {"a": "7", "b": 1.5, "c": [1], "d": None}
    sources = tables.add(
        "event_feed", [message(event), message(event, hours=1)]
    ), register(1, a="integer", b="integer")
    query = versioned.decode_by_versions(
        spark, *sources, work.path("out"), work.path("bad"), live_run
    )
    query.processAllAvailable()
    register(2, a="text", b="number", c="json", d="boolean")
    tables.add("event_feed", [message(event, hours=2)])
    query.processAllAvailable()
    assert values(
        versioned.VERSIONED_RECORDS.at(work.path("out")).read(spark).drop("msg_id")
    ) == [
        (None, "{}", [], ["a", "b", "c"]),
        (1, '{"a":7}', ["b"], ["c"]),
        (2, '{"a":"7","b":1.5,"c":[1]}', [], []),
    ]


def test_protobuf_encoding_is_lossless_and_smaller_than_json(
    spark, awkward_tables, events
):
    rows = collect_dicts(
        binary.event_protobuf_transcode(spark, awkward_tables.folder).withColumnRenamed(
            "event_key", "key"
        )
    )
    assert sum(row.pop("message_bytes") for row in rows) < 0.8 * sum(
        row.pop("json_bytes") for row in rows
    )
    for row in rows:
        event = events.pop(row.pop("msg_id"))
        others = json.loads(row.pop("others"))
        assert canonical_json(
            others | {name: value for name, value in row.items() if value is not None}
        ) == canonical_json(event)
    assert not events


@pytest.mark.parametrize("topic", ["action_feed", "event_feed"])
def test_registered_schemas_determine_decoded_fields(
    spark, awkward_tables, work, topic
):
    registered.register_shop_schemas(spark, work.root)
    versions = SchemaRegistry(spark, work.root).versions(topic)
    converters = {"BIGINT": models.integer, "STRING": models.text}
    decoded_df = registered.registered_schema_decode(
        spark, awkward_tables.folder
    ).filter(f"topic = '{topic}'")
    for row, source_row in zip(
        collect_dicts(decoded_df.sort("msg_id")),
        awkward_tables.rows(topic),
        strict=True,
    ):
        version = max(
            version
            for version in versions
            if version.valid_from <= source_row["arrived_at"]
        )
        event = models.parse_json_object(source_row["payload"])
        fields = map(str.split, version.schema.split(","))
        expected = {
            name: converters[sql_type]((event or {}).get(name))
            for name, sql_type in fields
        }
        assert (row["schema_version"], row["parsed"]) == (
            version.number,
            event is not None,
        )
        assert json.loads(row["record"] or "{}") == {
            name: value for name, value in expected.items() if value is not None
        }


@pytest.mark.parametrize(
    "job",
    [
        relay.relay_events,
        exports.export_json,
        wide.load_wide_events,
        binary.transcode_events,
    ],
)
def test_undecodable_messages_are_quarantined_unchanged(
    spark, awkward_tables, events, work, run, job
):
    await_queries(
        job(
            spark,
            awkward_tables.source("event_feed"),
            work.path("out"),
            work.path("bad"),
            run,
        )
    )
    assert values(QUARANTINE.at(work.path("bad")).read(spark), "msg_id", "text") == [
        (row["msg_id"], row["payload"])
        for row in awkward_tables.rows("event_feed")
        if row["msg_id"] not in events
    ]


def test_new_routing_rules_apply_without_restart(spark, tables, work, live_run):
    def publish_rule(topic, hour):
        rule = {
            "rule_id": hour,
            "event_key": "k",
            "topic": topic,
            "enabled": True,
            "published_at": at(hours=hour),
        }
        return tables.add("route_rules", [rule])

    feed = tables.add(
        "event_feed", [message({"key": "k"}, hours=hour) for hour in (0, 1)]
    )
    rules = publish_rule("a", 1)
    query = routing.route_events_on_arrival(
        spark, feed, rules, work.path("out"), work.path("bad"), live_run
    )
    query.processAllAvailable()
    publish_rule("b", 2)
    tables.add("event_feed", [message({"key": "k"}, hours=2)])
    query.processAllAvailable()
    routed = values(
        routing.TOPIC_TABLES.at(work.path("out")).read(spark), "arrived_at", "topic"
    )
    assert routed == [
        (at(), "__unrouted"),
        (at(hours=1), "a"),
        (at(hours=2), "a"),
        (at(hours=2), "b"),
    ]
    partition_dirs = Location(spark, work.path("out")).names("topic")
    assert partition_dirs == [
        f"topic_table={name}" for name in ("__unrouted", "a", "b")
    ]
