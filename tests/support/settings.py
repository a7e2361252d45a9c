"""Spark session settings that must not affect results."""

from clickmill.plans.skew import MIN_ROWS_SETTING

# Force the large-table code paths on small inputs: disable auto broadcast joins and split hot keys.
LARGE_TABLE_SETTINGS = {
    MIN_ROWS_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

# This time zone has a half-hour UTC offset and a DST transition during the week of sample data.
NON_UTC_SETTINGS = {"spark.sql.session.timeZone": "America/St_Johns"}
