"""Models that are fitted once, saved as small tables, and applied by later runs."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farfield.functions.cells import CELL_COLUMNS_2D
from farfield.functions.frames import add_columns, aggregate, create_local_df
from farfield.functions.geometry import double
from farfield.kernels.batches import coords_from_columns, column_to_numpy
from farfield.kernels.logistic import fit_logistic
from farfield.operators.assignment import assign_nearest_center
from farfield.operators.grid import cell_counts, neighborhood_counts, with_cell
from farfield.operators.kcenter import k_center, materialize_centers
from farfield.operators.quantiles import exact_percentile
from farfield.operators.refinement import move_to_means
from farfield.operators.shuffles import join_lookup
from farfield.sources.stored import publish, read_published


@dataclass(frozen=True)
class _Model:
    table: DataFrame

    def save(self, path: str) -> None:
        """Publish this model as the current version at ``path``."""
        publish(self.table, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls(read_published(spark, path))

    def _attach(self, df: DataFrame, join_key: str, value_expr: str) -> DataFrame:
        """Join one column of the model table to ``df`` on ``join_key``."""
        lookup = self.table.selectExpr(join_key, value_expr)
        return join_lookup(df, lookup, [join_key], lookup_rows=lookup.count())


class KCenterModel(_Model):
    """Ranked centers, stored with the fit parameters ``k`` and ``l`` and the resulting ``radius``."""

    @classmethod
    def fit(cls, points: DataFrame, k: int, l: int, dim: int = 2) -> Self:
        return cls(add_columns(k_center(points, k, l, dim=dim), k=k, l=l))

    def label(self, points: DataFrame, dim: int = 2) -> DataFrame:
        """Add each point's ``center_rank``, ``center_point_id`` and ``distance``."""
        assigned = assign_nearest_center(points, self.table, "center_rank", dim=dim)
        return self._attach(assigned, "center_rank", "point_id AS center_point_id")


class ClusterLimits(_Model):
    """Fixed centers, each with a ``learned_limit`` set to a percentile of its points' distances."""

    @classmethod
    def fit(
        cls, points: DataFrame, centers: DataFrame, percent: int, dim: int = 2
    ) -> Self:
        assigned = assign_nearest_center(points, centers, dim=dim)
        limits = exact_percentile(assigned, ["center_id"], "distance", percent)
        centers_with_limits = centers.join(limits, "center_id", "left")
        return cls(
            centers_with_limits.selectExpr(
                "center_id", "coords", "coalesce(percentile, 0) learned_limit"
            )
        )

    def exceeding(self, points: DataFrame, dim: int = 2) -> DataFrame:
        """Return the points beyond their center's limit, with ``center_id, distance, learned_limit``."""
        assigned = assign_nearest_center(points, self.table, dim=dim)
        return self._attach(assigned, "center_id", "learned_limit").filter(
            "distance > learned_limit"
        )


class PrototypeClassifier(_Model):
    """A nearest-prototype classifier that labels each prototype by majority vote of its training points."""

    @classmethod
    def fit(cls, training_df: DataFrame, max_prototypes: int, dim: int) -> Self:
        """Select at most ``max_prototypes`` prototypes from ``point_id, coords, class_name`` rows.

        Farthest-first traversal would waste prototypes on outliers. Instead, take a uniform sample,
        which follows the data density, run one k-means update and snap the centroids to training points.
        """
        initial_centers = training_df.orderBy(F.xxhash64("point_id")).limit(
            max_prototypes
        )
        initial_centers = materialize_centers(
            initial_centers.selectExpr("point_id AS center_id", "coords"),
            max_prototypes * (dim + 1),
        )
        centroids = materialize_centers(
            move_to_means(training_df, initial_centers, dim), max_prototypes * (dim + 2)
        )
        nearest_points = aggregate(
            assign_nearest_center(training_df, centroids, dim=dim),
            ["center_id"],
            best="min(struct(distance, point_id AS prototype_id, coords))",
        )
        prototypes = materialize_centers(
            nearest_points.select("best.prototype_id", "best.coords"),
            max_prototypes * (dim + 1),
        )
        assigned = assign_nearest_center(
            training_df, prototypes, "prototype_id", dim=dim
        )
        votes = aggregate(assigned, ["prototype_id", "class_name"], n="count(*)")
        majority_class_expr = "min_by(class_name, struct(-n, class_name))"
        classes = aggregate(
            votes, ["prototype_id"], predicted_class=majority_class_expr
        )
        return cls(prototypes.join(classes, "prototype_id"))

    def classify(self, points: DataFrame, dim: int) -> DataFrame:
        """Add each point's ``prototype_id`` and ``predicted_class``, or nulls if the model is empty."""
        if self.table.isEmpty():
            return add_columns(
                points, prototype_id="BIGINT(NULL)", predicted_class="STRING(NULL)"
            )
        assigned = assign_nearest_center(points, self.table, "prototype_id", dim=dim)
        return self._attach(assigned, "prototype_id", "predicted_class")


class AnomalyModel(_Model):
    """Logistic regression that predicts anomaly labels from local density at distance ``d``."""

    # Log-scaled neighborhood counts, quantized in steps of 1/8. Each feature has at most 512 levels,
    # so Spark can losslessly aggregate any number of labels into a small table of counts.
    FEATURES = {name: f"floor(8 * log2({name})) / 8D" for name in ("n7", "n3")}

    @classmethod
    def fit(cls, points: DataFrame, labels: DataFrame, d: float) -> Self:
        """Fit on ``point_id, is_anomaly`` labels. Density includes both labeled and unlabeled points."""
        labeled = points.join(labels.filter("is_anomaly IS NOT NULL"), "point_id")
        count_exprs = {"anomalies": "count_if(is_anomaly)", "n_judged": "count(*)"}
        cells = aggregate(with_cell(labeled, d), CELL_COLUMNS_2D, **count_exprs)
        features = add_columns(
            neighborhood_counts(cells, among=cell_counts(points, d)), **cls.FEATURES
        )
        counts = aggregate(
            features,
            list(cls.FEATURES),
            **{name: f"sum({name})" for name in count_exprs},
        ).toArrow()

        n_anomalies, n_labeled = (column_to_numpy(counts, name) for name in count_exprs)
        weights = fit_logistic(
            coords_from_columns(counts, list(cls.FEATURES)), n_anomalies, n_labeled
        )
        schema = "d DOUBLE, intercept DOUBLE, weights ARRAY<DOUBLE>"
        return cls(
            create_local_df(
                points.sparkSession, [(d, weights[0], weights[1:].tolist())], schema
            )
        )

    def score(self, points: DataFrame) -> DataFrame:
        """Add ``score``, the estimated probability that the point is an anomaly."""
        model = self.table.collect()[0]
        terms = (
            f"{double(weight)} * {feature_expr}"
            for weight, feature_expr in zip(model.weights, self.FEATURES.values())
        )
        score_expr = (
            f"1 / (1 + exp(-({double(model.intercept)} + {' + '.join(terms)})))"
        )
        cell_scores = neighborhood_counts(cell_counts(points, model.d)).selectExpr(
            *CELL_COLUMNS_2D, f"{score_expr} score"
        )
        return join_lookup(
            with_cell(points, model.d), cell_scores, CELL_COLUMNS_2D
        ).drop(*CELL_COLUMNS_2D)
