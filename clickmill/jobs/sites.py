"""The site dimension. A site can have multiple rows if it belongs to two zones or has duplicate entries."""

from __future__ import annotations

from pyspark.sql import DataFrame

from clickmill.formats.changelog import extract_keyed_changes
from clickmill.operators.dedup import keep_first
from clickmill.operators.lookup import lookup_join

SITE_COLUMNS = "site_id BIGINT, site_name STRING, zone_id BIGINT"

# The source database stores site ids as 32-bit integers, so ids outside that range are invalid.
VALID_SITE_ID = "try_cast(site_id AS INT) IS NOT NULL"


def get_primary_site_rows(site_zones: DataFrame, *columns: str) -> DataFrame:
    """Return `site_id` and `columns` from the row with the smallest `mapping_id` for each site."""
    sites = site_zones.filter("site_id IS NOT NULL").select(
        "site_id", "mapping_id", *columns
    )
    return keep_first(sites, ["site_id"], ["mapping_id"]).drop("mapping_id")


def join_site_zones(df: DataFrame, site_zones: DataFrame) -> DataFrame:
    """Left join each row to every distinct `zone_id` of its site. Unmatched rows get a null `zone_id`."""
    return lookup_join(
        df, site_zones.select("site_id", "zone_id").distinct(), ["site_id"]
    )


def extract_site_changes(binlog: DataFrame) -> DataFrame:
    """Extract the site dimension's change events from the binlog, keyed by `mapping_id`."""
    return (
        extract_keyed_changes(binlog, "site_zones", SITE_COLUMNS)
        .drop("row_values")
        .withColumnRenamed("id", "mapping_id")
    )
