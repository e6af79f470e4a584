"""Queries on the encounter graph, which has one undirected edge per pair of distinct vessels with an encounter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alongside.functions.times import whole_minutes
from alongside.graph import degrees
from alongside.graph.communities import find_communities
from alongside.graph.components import connected_components
from alongside.graph.cores import core_numbers, count_triangles
from alongside.graph.pagerank import pagerank
from alongside.graph.reach import trace_contacts
from alongside.operators.merging import drop_self_encounters
from alongside.operators.skew import allow_skew_split
from alongside.plans import inputs
from alongside.sources.scratch import materialize


def vessel_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each vessel to its connected component, identified by the component's lowest vessel id."""
    edges = materialize(_edges(spark, data_dir, F.count("*")))
    components = _with_group_size(connected_components(edges), "component").join(
        degrees(edges), "node"
    )
    return components.toDF("vessel_id", "network_id", "network_size", "partners")


def vessel_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vessel's PageRank, weighting edges by total encounter duration. High scores indicate transfer hubs."""
    return pagerank(_edges(spark, data_dir, F.sum(whole_minutes()))).toDF(
        "vessel_id", "score", "total_minutes"
    )


def vessel_core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vessel's k-core number and triangle count, to distinguish dense groups from incidental contacts."""
    edges = materialize(_edges(spark, data_dir, F.count("*")))
    metrics = (
        core_numbers(edges)
        .join(degrees(edges), "node")
        .join(count_triangles(edges), "node", "left")
    )
    return metrics.fillna(0, ["triangles"]).toDF(
        "vessel_id", "core_number", "partners", "triangles"
    )


def vessel_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of vessels that mostly encounter each other, weighting edges by encounter count."""
    edges = materialize(_edges(spark, data_dir, F.count("*")))
    communities = _with_group_size(find_communities(edges), "community").join(
        degrees(edges, "weight"), "node"
    )
    return communities.toDF("vessel_id", "community_id", "community_size", "encounters")


def watchlist_contact_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vessels that cargo from a watchlisted vessel could have reached, with the earliest time and fewest hops."""
    watchlisted = (
        inputs.load(spark, data_dir, "vessel_registry")
        .filter("watchlisted")
        .select("vessel_id")
    )
    return trace_contacts(
        _load_contact_edges(spark, data_dir), watchlisted
    ).withColumnRenamed("node", "vessel_id")


def _load_contact_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    encounters = drop_self_encounters(inputs.load_encounters(spark, data_dir))
    return encounters.selectExpr(
        "vessel_1_id AS source", "vessel_2_id AS target", "start_time", "end_time"
    )


def _edges(spark: SparkSession, data_dir: str, weight: Column) -> DataFrame:
    return (
        _load_contact_edges(spark, data_dir)
        .groupBy("source", "target")
        .agg(weight.alias("weight"))
    )


def _with_group_size(labels: DataFrame, group_col: str) -> DataFrame:
    return labels.join(
        allow_skew_split(labels.groupBy(group_col).count()), group_col
    ).select("node", group_col, "count")
