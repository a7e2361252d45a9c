import datetime as dt
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickmill.functions import numbers, query_string, times
from clickmill.functions.sql_text import literal, quoted
from tests.support import models
from tests.support.awkward import HIGHEST, LOWEST, EDGE_CASE_STRINGS, QUERY_STRINGS
from tests.support.tables import collect_dicts, values

FRAGMENTS = st.sampled_from(
    [*r"a b &a= &b= & = + % \ \x 41 26 \xE5\xAE \xB6 家".split(), "\n"]
)


def evaluate(spark, sql, data_type, inputs):
    df = spark.createDataFrame(enumerate(inputs), f"id INT, x {data_type}")
    return [row["result"] for row in collect_dicts(df.selectExpr(f"{sql} AS result"))]


def assert_parsers_match_reference(spark, query_strings):
    df = spark.createDataFrame(enumerate(query_strings), "id INT, q STRING")
    expected = [models.parse_query_params(text) for text in query_strings]
    expected_rows = [
        (n, params.get("a"), params.get("b"), params.get(""))
        for n, params in enumerate(expected)
    ]
    query_string.register_param_map(spark)
    table_function_sql = (
        f"{query_string.register_param_columns(spark, 3)}(q, array('a', 'b', ''))"
    )

    assert [
        dict(params)
        for params in evaluate(spark, "query_params(x)", "STRING", query_strings)
    ] == expected
    for extra_columns in ({}, {f"p{n}": f"p{n}" for n in range(20)}):
        columns = {"a": "a", "b": "b", "c": ""} | extra_columns
        assert (
            values(query_string.with_params(df, "q", columns), "id", "a", "b", "c")
            == expected_rows
        )
    assert (
        values(
            spark.sql(
                f"SELECT id, p.* FROM {{rows}}, LATERAL {table_function_sql} p(a, b, c)",
                rows=df,
            )
        )
        == expected_rows
    )
    assert values(query_string.explode_params(df, "q").drop("q")) == [
        (n, name, params[name])
        for n, params in enumerate(expected)
        for name in sorted(params)
    ]


def test_query_params_skips_malformed_pairs_and_keeps_last_duplicate(spark):
    query_string.register_param_map(spark)
    query_strings = [
        r"a=1&b=\xE5\xAE\xB6&a=2&c=&d=1=2&=e&f=x=&g&h=a+b",
        r"i=\xzz",
        "",
        None,
    ]
    assert evaluate(spark, "query_params(x)", "STRING", query_strings) == [
        [("b", "家"), ("a", "2"), ("", "e"), ("f", "x"), ("h", "a b")],
        [("i", None)],
        [],
        None,
    ]


def test_edge_case_query_strings(spark):
    assert_parsers_match_reference(
        spark, [*QUERY_STRINGS, "a=" + "x" * 200_000 + "&b=end"]
    )


def test_parsing_many_query_params_avoids_quadratic_time(spark):
    query_string.register_param_map(spark)
    text = "&".join(f"p{n % 150_000}={n}" for n in range(200_000))
    start_time = time.monotonic()
    assert evaluate(spark, "query_params(x)['p7']", "STRING", [text]) == ["150007"]
    assert time.monotonic() - start_time < 60


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.lists(FRAGMENTS, min_size=4, max_size=14).map("".join),
        min_size=40,
        max_size=40,
    )
)
def test_random_query_strings(spark, texts):
    assert_parsers_match_reference(spark, texts)


def test_integer_parsing_accepts_only_optional_sign_and_ascii_digits(spark):
    cases = {"+7": 7, "-07": -7, str(LOWEST): LOWEST}
    cases |= dict.fromkeys([" 7", "7\n", "7.0", "７", "", "-", str(2**63), None])
    assert evaluate(spark, numbers.integer_sql("x"), "STRING", cases) == list(
        cases.values()
    )


def test_decimal_parsing_accepts_only_finite_values(spark):
    cases = {"-.5": -0.5, "5.": 5.0, "+1E2": 100.0} | dict.fromkeys(
        ["NaN", "inf", "1e999", "1d", " 1", ".", "0x1p3"]
    )
    assert evaluate(spark, numbers.decimal_sql("x"), "STRING", cases) == list(
        cases.values()
    )


def test_floor_division_handles_full_int64_range(spark):
    inputs = [LOWEST, -601, -600, -1, 0, 599, HIGHEST]
    assert evaluate(spark, numbers.floor_div_sql("x", 600), "BIGINT", inputs) == [
        value // 600 for value in inputs
    ]


@pytest.mark.usefixtures("foreign_time_zone")
def test_formats_timestamps_in_utc(spark):
    inputs = [1630059470350, 0, 253402300799999, 253402300800000, -1]
    assert evaluate(spark, times.format_utc_sql("x"), "BIGINT", inputs) == [
        "2021-08-27 10:17:50",
        "1970-01-01 00:00:00",
        "9999-12-31 23:59:59",
        None,
        None,
    ]
    assert values(spark.range(-1, 1).select(times.utc_day("id"))) == [
        dt.date(1969, 12, 31),
        dt.date(1970, 1, 1),
    ]


def test_escapes_sql_literals_and_identifiers(spark):
    strings = [*EDGE_CASE_STRINGS[1:], "it's", "${spark.master}", "{rows}"]
    assert (
        list(spark.sql(f"SELECT {', '.join(map(literal, strings))}").first()) == strings
    )
    assert spark.sql(f"SELECT 1 AS {quoted('a.`b` c')}").columns == ["a.`b` c"]
