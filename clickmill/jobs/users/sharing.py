"""Referral graph analysis: invitation chains and communities of users connected by shared links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.jobs.measures import SIGNED_IN
from clickmill.operators.graph import find_roots, connected_components
from clickmill.operators.lookup import lookup_join
from clickmill.sources.shop import create_parquet_source
from clickmill.sources.source import Source
from clickmill.workspace import Workspace

_IS_SHARE_EDGE = f"{SIGNED_IN} AND share_user_id > 0 AND user_id <> share_user_id"


def trace_invitations(spark: SparkSession, app_actions: Source) -> DataFrame:
    """Follow first inviters to find the chain root of every user who shared or opened a link.

    A user without an inviter is their own root. A chain that leads into a cycle has no root.
    """
    edges = app_actions.read(spark).filter(_IS_SHARE_EDGE)
    endpoints = edges.selectExpr("*", "explode(array(user_id, share_user_id)) AS node")
    first_inviter_expr = "min_by(share_user_id, struct(ts IS NULL, ts, msg_id)) FILTER (WHERE node = user_id) AS parent"
    chains = find_roots(
        endpoints.groupBy("node").agg(F.expr(first_inviter_expr)),
        Workspace(spark, "trace_invitations"),
    )
    return chains.selectExpr(
        "node AS user_id",
        "parent AS inviter_id",
        "root AS root_id",
        "int(depth) AS depth",
    )


def share_chain_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invitation chains in the stored actions."""
    return trace_invitations(spark, create_parquet_source(data_dir, "app_actions"))


def find_communities(spark: SparkSession, app_actions: Source) -> DataFrame:
    """Find the connected components of the referral graph, each identified by its smallest user id."""
    edges = (
        app_actions.read(spark)
        .filter(_IS_SHARE_EDGE)
        .select("user_id", "share_user_id")
    )
    members = connected_components(edges, Workspace(spark, "find_communities")).toDF(
        "user_id", "community_id"
    )
    community_sizes = members.groupBy("community_id").agg(
        F.count("*").alias("community_size")
    )
    return lookup_join(members, community_sizes, ["community_id"], "inner")


def share_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the communities in the stored actions."""
    return find_communities(spark, create_parquet_source(data_dir, "app_actions"))
