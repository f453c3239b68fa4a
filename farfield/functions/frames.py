"""Helpers for DataFrame transformations written as SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

GROUP_KEY = "_group"


def add_columns(rows: DataFrame, /, **columns: object) -> DataFrame:
    """Append columns given as ``name=expression``, replacing existing columns of the same name."""
    passthrough_cols = (f"`{name}`" for name in rows.columns if name not in columns)
    return rows.selectExpr(
        *passthrough_cols, *(f"{expr} AS {name}" for name, expr in columns.items())
    )


def aggregate(rows: DataFrame, by: Sequence[str], /, **columns: str) -> DataFrame:
    """Group by the ``by`` columns and compute the aggregates given as ``name=expression``."""
    return rows.groupBy(*by).agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in columns.items())
    )


def collect_aggregates(rows: DataFrame, /, **columns: str) -> Row:
    """Compute global aggregates and collect the single result row."""
    return rows.selectExpr(
        *(f"{expr} AS {name}" for name, expr in columns.items())
    ).collect()[0]


def top_rows(
    rows: DataFrame, order_by: Sequence[str], n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows in ascending ``order_by`` order, numbered from 1 in ``rank_col``."""
    keyed_df = rows.selectExpr(
        f"struct({', '.join(order_by)}) AS sort_key", "struct(*) AS kept"
    )
    top_df = keyed_df.orderBy("sort_key").limit(n)
    array_df = aggregate(
        top_df, [], best="sort_array(collect_list(struct(sort_key, kept)))"
    )
    return array_df.selectExpr("posexplode(best.kept)").selectExpr(
        f"pos + 1 AS {rank_col}", "col.*"
    )


def with_group_key(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Pack the ``by`` columns into a single null-safe join key."""
    return add_columns(rows, **{GROUP_KEY: f"struct({', '.join(by) or 0})"})


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which can be read without Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
