"""Queries that fit a model, save it, then reload and apply it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farfield.operators.calibration import tune_parameters
from farfield.plans.models import (
    AnomalyModel,
    ClusterLimits,
    KCenterModel,
    PrototypeClassifier,
)
from farfield.queries import sql_parts as sql
from farfield.queries.settings import D, K, L
from farfield.sources import tables
from farfield.sources.scratch import new_folder
from farfield.sources.stored import publish
from farfield.sources.tables import VECTOR_DIM


def cluster_and_label_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a k-center model, then publish each point's cluster label from the reloaded model."""
    points = tables.points(spark, data_dir)
    output_dir = new_folder(spark, "clustering")
    KCenterModel.fit(points, K, L).save(f"{output_dir}/model")
    labeled = KCenterModel.load(spark, f"{output_dir}/model").label(points)
    labeled = labeled.select("point_id", "center_rank", "center_point_id", "distance")
    return publish(labeled, f"{output_dir}/labels")


CLUSTER_LABELS_SQL = sql.build_query(
    sql.POINTS,
    sql.clustering(K, L),
    """SELECT p.point_id, center_rank, c.point_id AS center_point_id, distance
    FROM members p JOIN centers c USING (center_rank)""",
)


def learned_cluster_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings whose distance to their center exceeds the 99th percentile of its stored points."""
    points = tables.points(spark, data_dir)
    centers = tables.read_layout(spark, data_dir, "current")
    model_path = new_folder(spark, "cluster-limits")
    ClusterLimits.fit(points, centers, percent=99).save(model_path)
    flagged = ClusterLimits.load(spark, model_path).exceeding(
        tables.readings(spark, data_dir)
    )
    return flagged.select("reading_id", "center_id", "distance", "learned_limit")


READINGS_BEYOND_LIMITS_SQL = sql.build_query(
    sql.POINTS,
    sql.READINGS,
    sql.layout(),
    sql.nearest(),
    sql.nearest("placed_readings", "readings"),
    """limits AS (
        SELECT center_id, list_sort(list(distance))[(99 * count(*) + 99) // 100] AS reach
        FROM assigned GROUP BY center_id)""",
    """SELECT point_id AS reading_id, center_id, distance, coalesce(reach, 0) AS learned_limit
    FROM placed_readings LEFT JOIN limits USING (center_id) WHERE distance > learned_limit""",
)


def tune_outlier_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search the distance and threshold by F1 on the training labels, and evaluate on the test fold."""
    labels = tables.read_table(spark, data_dir, "point_reviews")
    return tune_parameters(
        tables.points(spark, data_dir), labels, [1, 2.5, 5, 10], [1, 3, 10, 30]
    )


def _f1(fold: str) -> str:
    twice_tp = f"2 * count(*) FILTER (fold = '{fold}' AND n7 <= m AND is_anomaly)"
    fp_plus_fn = f"count(*) FILTER (fold = '{fold}' AND (n7 <= m) != is_anomaly)"
    return (
        f"coalesce({twice_tp} / nullif({twice_tp} + {fp_plus_fn}, 0), 0) AS {fold}_f1"
    )


PARAMETER_SCORES_SQL = sql.build_query(
    sql.POINTS,
    "distances AS (SELECT unnest([1, 2.5, 5, 10])::DOUBLE AS d)",
    sql.grid("pts, distances", d="d", group="d"),
    """judged AS (
        SELECT d, n7, fold, is_anomaly
        FROM placed JOIN point_reviews USING (point_id) JOIN blocks USING (cell_i, cell_j)
        WHERE g = d)""",
    f"""SELECT *, row_number() OVER (ORDER BY train_f1 DESC, d, m) = 1 AS is_best FROM (
        SELECT d, m, {_f1("train")}, {_f1("test")}
        FROM (SELECT d, unnest([1, 3, 10, 30]) AS m FROM distances) LEFT JOIN judged USING (d)
        GROUP BY d, m)""",
)


def anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each point with an anomaly model fitted on the training labels and local density."""
    points = tables.points(spark, data_dir)
    model_path = new_folder(spark, "anomaly-model")
    train_labels = tables.read_table(spark, data_dir, "point_reviews").filter(
        "fold = 'train'"
    )
    AnomalyModel.fit(points, train_labels, D).save(model_path)
    return (
        AnomalyModel.load(spark, model_path).score(points).select("point_id", "score")
    )


def prototype_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each feature vector by the nearest of 500 prototypes from the training fold."""
    vectors = tables.read_vectors(spark, data_dir, "class_name", "fold")
    train_vectors = vectors.filter("fold = 'train' AND class_name IS NOT NULL")
    model_path = new_folder(spark, "prototypes")
    PrototypeClassifier.fit(train_vectors, 500, VECTOR_DIM).save(model_path)
    predictions = PrototypeClassifier.load(spark, model_path).classify(
        vectors, VECTOR_DIM
    )
    return predictions.selectExpr(
        "point_id AS vector_id", "prototype_id", "predicted_class"
    )
