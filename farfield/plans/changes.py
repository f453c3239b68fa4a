"""Apply a change log of upserts and deletes to stored points and update derived results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farfield.functions.cells import CELL_COLUMNS_2D, outlier_class
from farfield.functions.frames import add_columns, aggregate
from farfield.functions.geometry import require_distance
from farfield.operators.grid import prefilter_near_cells, neighborhood_counts, with_cell
from farfield.operators.shuffles import join_lookup
from farfield.sources.scratch import materialize, materialize_with_metrics
from farfield.sources.stored import KeyedTable
from farfield.sources.tables import filter_valid_points

POINT_SCHEMA = (
    "point_id BIGINT, set_id BIGINT, coords ARRAY<DOUBLE>, previous_coords ARRAY<DOUBLE>, "
    "changed_at TIMESTAMP, change_id BIGINT, deleted BOOLEAN, original BOOLEAN"
)
CELL_SCHEMA = "cell_i BIGINT, cell_j BIGINT, n BIGINT, previous_n BIGINT"


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest upsert or delete per point, by ``changed_at`` and then ``change_id``."""
    valid_df = changes.filter("change_kind IN ('upsert', 'delete')")
    latest_expr = "max(struct(changed_at, change_id, change_kind = 'delete' AS deleted, set_id, coords))"
    latest_df = aggregate(valid_df, ["point_id"], latest=latest_expr).selectExpr(
        "point_id", "latest.*"
    )
    return add_columns(latest_df, coords="IF(deleted, NULL, coords)")


class PointTable:
    """A table of points with idempotent merges that tolerate out-of-order changes.

    Each row records the version of its last change, and deleted points are kept as tombstones.
    This prevents a late-arriving older change from overwriting a newer one.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.rows = KeyedTable(spark, path, POINT_SCHEMA, ["point_id"])

    def create(self, points: DataFrame) -> None:
        """Write the initial ``point_id, set_id, coords`` rows, unless the table already exists."""
        initial_df = add_columns(
            points,
            previous_coords="CAST(NULL AS ARRAY<DOUBLE>)",
            changed_at="CAST(NULL AS TIMESTAMP)",
            change_id="CAST(NULL AS BIGINT)",
            deleted="false",
            original="true",
        )
        self.rows.upsert(initial_df, revision=0)

    def merge(self, changes: DataFrame) -> None:
        """Merge a batch of changes as a single revision containing only the affected rows."""
        latest_df, metrics = materialize_with_metrics(get_latest_changes(changes))
        existing_df = join_lookup(
            self.rows.read(),
            latest_df.select("point_id"),
            ["point_id"],
            "left_semi",
            lookup_rows=metrics.n_rows,
            rows_per_key=1,
        ).selectExpr(
            "point_id",
            "struct(changed_at, change_id) AS version",
            "coords AS was",
            "original",
        )
        newer_df = latest_df.join(existing_df.hint("merge"), "point_id", "left").filter(
            "version.change_id IS NULL OR struct(changed_at, change_id) > version"
        )
        updates_df = add_columns(
            newer_df, previous_coords="was", original="coalesce(original, false)"
        )
        updates_df, metrics = materialize_with_metrics(updates_df)
        if metrics.n_rows:
            self.rows.upsert(updates_df, self.rows.next_revision())

    def read(self) -> DataFrame:
        """Return active ``point_id, set_id, coords`` rows with ``origin``: 'kept', 'updated' or 'inserted'."""
        origin_expr = (
            "IF(change_id IS NULL, 'kept', IF(original, 'updated', 'inserted'))"
        )
        active_df = self.rows.read().filter("NOT deleted")
        return active_df.selectExpr(
            "point_id", "set_id", "coords", f"{origin_expr} AS origin"
        )


class CellHistogram:
    """Persisted grid cell counts of a :class:`PointTable` for a given distance."""

    def __init__(self, spark: SparkSession, path: str, d: float):
        self.d = require_distance(d)
        self.cells = KeyedTable(
            spark, f"{path}/d{self.d!r}", CELL_SCHEMA, CELL_COLUMNS_2D, live="n > 0"
        )

    def catch_up(self, points: PointTable) -> None:
        """Incrementally update the counts from the changed rows of each unprocessed revision.

        The histogram reuses the point table's revision numbers, so each is applied exactly once.
        """
        for revision in range(self.cells.next_revision(), points.rows.next_revision()):
            point_deltas_df = points.rows.changes(revision).selectExpr(
                "stack(2, coords, 1, previous_coords, -1) AS (coords, step)"
            )
            cell_deltas_df = aggregate(
                with_cell(filter_valid_points(point_deltas_df), self.d),
                CELL_COLUMNS_2D,
                step="sum(step)",
            )
            joined_df = cell_deltas_df.filter("step != 0").join(
                self.read(), list(CELL_COLUMNS_2D), "left"
            )
            counts_df = add_columns(
                joined_df, previous_n="coalesce(n, 0)", n="coalesce(n, 0) + step"
            )
            self.cells.upsert(counts_df, revision)

    def read(self) -> DataFrame:
        """Return ``cell_i, cell_j, n`` for each non-empty cell."""
        return self.cells.read().drop("previous_n")

    def differences(self, revision: int) -> DataFrame:
        """Return ``n_before`` and ``n_after`` for each cell changed by ``revision``."""
        return self.cells.changes(revision).selectExpr(
            *CELL_COLUMNS_2D, "previous_n AS n_before", "n AS n_after"
        )


def class_changes(points: DataFrame, changes: DataFrame, d: float, m: int) -> DataFrame:
    """Return ``class_before`` and ``class_after`` for each point whose outlier class changes.

    Only the neighborhoods of changed points are evaluated. The before and after states share one
    grid, where each row counts toward one state, or toward both if it is unchanged.
    """
    latest_df, metrics = materialize_with_metrics(
        get_latest_changes(changes).select("point_id", "coords")
    )
    flagged_df = join_lookup(
        with_cell(filter_valid_points(points), d),
        latest_df.selectExpr("point_id", "true AS touched"),
        ["point_id"],
        "left",
        lookup_rows=metrics.n_rows,
        rows_per_key=1,
    )
    old_df = flagged_df.selectExpr(
        "point_id", *CELL_COLUMNS_2D, "true AS was", "touched IS NULL AS stays"
    )
    new_df = with_cell(filter_valid_points(latest_df), d).selectExpr(
        "point_id", *CELL_COLUMNS_2D, "false", "true"
    )
    changed_df, metrics = materialize_with_metrics(
        old_df.filter("NOT stays").union(new_df)
    )
    nearby_df = materialize(
        prefilter_near_cells(
            old_df.filter("stays"), changed_df, metrics.n_rows, blocks=2
        ).union(changed_df)
    )

    cell_counts_df = aggregate(
        nearby_df, CELL_COLUMNS_2D, before="count_if(was)", after="count_if(stays)"
    )
    classes_df = neighborhood_counts(
        cell_counts_df, counts=["before", "after"]
    ).selectExpr(
        *CELL_COLUMNS_2D,
        f"{outlier_class(m, 'before3', 'before7')} AS old_class",
        f"{outlier_class(m, 'after3', 'after7')} AS new_class",
    )
    affected_df = join_lookup(nearby_df, classes_df, CELL_COLUMNS_2D).filter(
        "NOT (was AND stays AND old_class = new_class)"
    )
    return aggregate(
        affected_df,
        ["point_id"],
        class_before="coalesce(max(old_class) FILTER (WHERE was), 'absent')",
        class_after="coalesce(max(new_class) FILTER (WHERE stays), 'absent')",
    ).filter("class_before != class_after")
