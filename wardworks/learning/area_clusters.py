"""K-means clustering of community areas by service type distribution.

Spark ML's k-means uses a single initialization and only converges approximately. Small datasets are sensitive to
initialization, so many restarts run concurrently, each over all areas and types. The best few are then refined
using joins until the cluster assignments stop changing.
"""

from dataclasses import dataclass
from functools import partial
from operator import attrgetter

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    collect_list,
    count,
    count_if,
    from_json,
    get,
    greatest,
    lit,
    posexplode,
    sort_array,
    sqrt,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from wardworks.functions.logic import present
from wardworks.functions.numbers import sum_where
from wardworks.operators.frames import literal_rows, run_concurrently
from wardworks.operators.joins import hint_by_size
from wardworks.operators.numbering import with_row_number
from wardworks.storage.scratch import checkpoint

AREA = "community_area_id"

_NUM_BEST_STARTS = 4
_TOLERANCE = 1e-13
_MIN_SIGNIFICANT_SHARE = 0.002


@dataclass(frozen=True)
class AreaClusters:
    """The result of clustering areas. Each cluster's ID is the smallest area ID in it.

    Attributes:
        areas: One row per area, with its `requests`, `cluster_id` and `distance` to the centroid.
        profiles: The centroids, as the `mean_share` per `cluster_id` and `sr_type`.
        cost: The within-cluster sum of squared distances.
    """

    areas: DataFrame
    profiles: DataFrame
    cost: float = 0.0


def cluster_areas(
    requests_df: DataFrame, clusters: int = 5, min_requests: int = 10, starts: int = 20
) -> AreaClusters:
    """Cluster areas with at least `min_requests` requests, capping `clusters` at the number of distinct profiles."""
    spark = requests_df.sparkSession
    shares = checkpoint(_compute_type_shares(requests_df, min_requests))
    if shares.isEmpty():
        return AreaClusters(
            literal_rows(
                spark, [], f"{AREA} int, requests long, cluster_id int, distance double"
            ),
            literal_rows(
                spark, [], "cluster_id int, sr_type string, mean_share double"
            ),
        )
    features_df = checkpoint(_build_feature_vectors(shares))
    clusters = min(clusters, features_df.select("features").distinct().count())
    if clusters == 1:
        return _refine_clusters(
            shares, features_df.select(AREA, lit(0).alias("cluster")), clusters
        )
    # The block solver fails whenever initialization finds fewer than k centroids.
    estimators = (
        KMeans(k=clusters, seed=seed, maxIter=100, tol=_TOLERANCE, solver="row")
        for seed in range(starts)
    )
    models = run_concurrently(
        spark, *(partial(estimator.fit, features_df) for estimator in estimators)
    )
    models_by_cost = {round(model.summary.trainingCost, 12): model for model in models}
    candidates = (
        models_by_cost[cost].setPredictionCol("cluster").transform(features_df)
        for cost in sorted(models_by_cost)[:_NUM_BEST_STARTS]
    )
    tasks = (
        partial(
            _refine_clusters, shares, candidate_df.select(AREA, "cluster"), clusters
        )
        for candidate_df in candidates
    )
    return min(run_concurrently(spark, *tasks), key=attrgetter("cost"))


def _refine_clusters(
    shares: DataFrame, split: DataFrame, clusters: int
) -> AreaClusters:
    """Run Lloyd's algorithm from the assignments in `split` until every area is in its nearest cluster.

    On convergence, reassign one area using Hartigan's rule, which accounts for the shift in both centroids, and
    resume. Any cost reduction qualifies while a cluster is empty; otherwise it must be a significant share of the cost.
    """
    cluster = col("cluster")
    best_cluster = col("best")
    squared_distance = get("squared", "cluster")
    while True:
        cluster_stats = sorted(
            split.groupBy(cluster)
            .agg(count("*").alias("size"), F.min(AREA).alias("least"))
            .collect()
        )
        labels, sizes, cluster_ids = (
            list(column) for column in zip(*cluster_stats, strict=True)
        )
        split = split.withColumn(
            "cluster", array_position(lit(labels), cluster).cast("int") - 1
        )
        centroids_df = checkpoint(_compute_centroids(shares, split, sizes))
        assigned_df = checkpoint(
            _with_best_cluster(
                _squared_distances(shares, centroids_df, len(sizes)).join(split, AREA)
            )
        )
        has_empty_cluster = len(sizes) < clusters
        agg_exprs = (
            count_if(best_cluster != cluster),
            F.sum(squared_distance),
            F.max(_best_single_move(sizes + [0] * has_empty_cluster)),
        )
        num_reassigned, cost, (cost_reduction, area_id, target_cluster) = (
            assigned_df.agg(*agg_exprs).first()
        )
        if not num_reassigned and cost_reduction <= max(
            _TOLERANCE, 0 if has_empty_cluster else _MIN_SIGNIFICANT_SHARE * cost
        ):
            break
        new_cluster = (
            best_cluster
            if num_reassigned
            else when(col(AREA) == area_id, target_cluster).otherwise(cluster)
        )
        split = assigned_df.select(AREA, new_cluster.alias("cluster"))

    cluster_id = get(lit(cluster_ids), cluster).alias("cluster_id")
    distance = sqrt(greatest(squared_distance, lit(0.0))).alias("distance")
    profiles_df = centroids_df.select(
        "sr_type", posexplode("means").alias("cluster", "mean_share")
    )
    areas_df = assigned_df.select(AREA, "requests", cluster_id, distance)
    return AreaClusters(
        areas_df, profiles_df.select(cluster_id, "sr_type", "mean_share"), cost
    )


def _compute_type_shares(requests_df: DataFrame, min_requests: int) -> DataFrame:
    return (
        requests_df.filter(present("sr_type") & (col(AREA) > 0))
        .groupBy(AREA, "sr_type")
        .count()
        .withColumn("requests", F.sum("count").over(Window.partitionBy(AREA)))
        .filter(col("requests") >= min_requests)
        .select(
            AREA, "requests", "sr_type", (col("count") / col("requests")).alias("share")
        )
    )


def _compute_centroids(
    shares: DataFrame, split: DataFrame, sizes: list[int]
) -> DataFrame:
    means = (
        sum_where(col("cluster") == cluster, "share") / size
        for cluster, size in enumerate(sizes)
    )
    return shares.join(split, AREA).groupBy("sr_type").agg(array(*means).alias("means"))


def _squared_distances(
    shares: DataFrame, centroids_df: DataFrame, clusters: int
) -> DataFrame:
    """Compute |profile - centroid|^2 per area and cluster, expanded so that absent types need no rows."""
    share, means = col("share"), col("means")
    squared_norms = centroids_df.agg(
        *(F.sum(means[cluster] ** 2) for cluster in range(clusters))
    ).first()
    squared_distances = (
        F.sum(share * (share - 2 * means[cluster])) + squared_norm
        for cluster, squared_norm in enumerate(squared_norms)
    )
    return (
        shares.join(hint_by_size(centroids_df), "sr_type")
        .groupBy(AREA, "requests")
        .agg(array(*squared_distances).alias("squared"))
    )


def _with_best_cluster(areas_df: DataFrame) -> DataFrame:
    min_squared_distance = array_min("squared")
    nearest_cluster = array_position("squared", min_squared_distance).cast("int") - 1
    is_in_nearest = get("squared", "cluster") <= min_squared_distance + _TOLERANCE
    return areas_df.withColumn(
        "best", when(is_in_nearest, col("cluster")).otherwise(nearest_cluster)
    )


def _best_single_move(sizes: list[int]) -> Column:
    """Return an area's best single reassignment as a struct of cost reduction, area ID and target cluster."""
    cluster = col("cluster")
    removal_gain = get("squared", cluster) * get(
        lit([size / max(size - 1, 1) for size in sizes]), cluster
    )
    insertion_costs = (
        get("squared", target) * size / (size + 1) if size else 0
        for target, size in enumerate(sizes)
    )
    moves = (
        when(
            cluster != target,
            struct(
                (removal_gain - cost).alias("saving"),
                AREA,
                lit(target).alias("destination"),
            ),
        )
        for target, cost in enumerate(insertion_costs)
    )
    no_move = struct(lit(0.0).alias("saving"), AREA, cluster.alias("destination"))
    return greatest(no_move, *moves)


def _build_feature_vectors(shares: DataFrame) -> DataFrame:
    """Build a sparse `features` vector from each area's shares. Parsing JSON is the only way to avoid a Python UDF."""
    type_index_df = with_row_number(
        shares.select("sr_type").distinct(), ["sr_type"], "index", after=-1
    )
    entries = sort_array(collect_list(struct("index", "share")))
    fields = {
        "type": lit(0),
        "size": lit(type_index_df.count()),
        "indices": entries["index"],
        "values": entries["share"],
    }
    vector_json = to_json(
        struct(
            struct(*(value.alias(name) for name, value in fields.items())).alias(
                "features"
            )
        )
    )
    features = from_json(vector_json, StructType().add("features", VectorUDT()))[
        "features"
    ]
    return (
        shares.join(hint_by_size(type_index_df), "sr_type")
        .groupBy(AREA)
        .agg(features.alias("features"))
    )
