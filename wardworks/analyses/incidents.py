"""Grouping of related requests into duplicate chains and incidents."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from wardworks.analyses.repeats import COMPLAINT_KEYS, REPEAT_DAYS, creation_day
from wardworks.functions.logic import present
from wardworks.operators.graph import find_chain_roots, connected_components
from wardworks.operators.joins import broadcast_if_small, restrict_to_keys
from wardworks.operators.sequences import with_session_start
from wardworks.schemas import REQUEST_KEY
from wardworks.storage.scratch import checkpoint


def find_duplicate_roots(requests: DataFrame) -> DataFrame:
    """Map each request that has a parent to the root of its parent chain; see `find_chain_roots`."""
    parent_links = requests.select(
        col(REQUEST_KEY).alias("node"), col("parent_sr_number").alias("parent")
    )
    return find_chain_roots(parent_links).withColumnsRenamed(
        {"node": REQUEST_KEY, "root": "root_sr_number"}
    )


def assign_incidents(requests: DataFrame, max_gap_days: int = REPEAT_DAYS) -> DataFrame:
    """Assign each request to an incident: its connected component over parent links and repeats.

    A chain of repeats can contain millions of requests but forms a single episode. Episodes are found by
    aggregation and collapsed into single nodes, so the iterative search only has to follow parent links.
    """
    request_nodes = checkpoint(_with_episode_node(requests, max_gap_days))
    children = request_nodes.filter(present("parent_sr_number")).select(
        col("node").alias("src"), "parent_sr_number"
    )
    candidate_parents = request_nodes.select(
        col(REQUEST_KEY).alias("parent_sr_number"), col("node").alias("dst")
    )
    parents = broadcast_if_small(
        restrict_to_keys(candidate_parents, children, ["parent_sr_number"])
    )
    components = broadcast_if_small(
        connected_components(children.join(parents, "parent_sr_number"))
    )
    assignments = request_nodes.join(components, "node", "left").withColumn(
        "incident_id", coalesce("component", "node")
    )
    multi_request_incidents = (
        assignments.groupBy("incident_id")
        .agg(count("*").alias("requests"), F.min("created_date").alias("started"))
        .filter(col("requests") > 1)
    )
    return assignments.join(
        broadcast_if_small(multi_request_incidents), "incident_id", "left"
    ).select(
        REQUEST_KEY,
        "incident_id",
        coalesce("requests", lit(1)).alias("incident_requests"),
        coalesce("started", "created_date").alias("incident_started"),
    )


def _with_episode_node(requests: DataFrame, max_gap_days: int) -> DataFrame:
    """Add `node`: the minimum request number in the request's episode, or its own number if it has no episode."""
    output_columns = [REQUEST_KEY, "parent_sr_number", "created_date"]
    df = checkpoint(requests.select(*output_columns, *COMPLAINT_KEYS, creation_day()))
    join_keys = [*COMPLAINT_KEYS, "day"]
    has_join_keys = present(*join_keys)
    daily_nodes = (
        df.filter(has_join_keys)
        .groupBy(*join_keys)
        .agg(F.min(REQUEST_KEY).alias("node"))
    )
    episodes = with_session_start(
        daily_nodes, COMPLAINT_KEYS, "day", max_gap_days, "episode"
    ).withColumn(
        "node", F.min("node").over(Window.partitionBy(*COMPLAINT_KEYS, "episode"))
    )
    singleton_nodes = df.filter(~has_join_keys).select(
        *output_columns, col(REQUEST_KEY).alias("node")
    )
    return (
        df.join(episodes, join_keys)
        .select(*output_columns, "node")
        .unionByName(singleton_nodes)
    )
