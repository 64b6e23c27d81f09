"""Generic DataFrame helpers with no register-specific logic."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame | None]) -> DataFrame:
    """Union DataFrames by column name, skipping ``None`` and filling missing columns with null."""
    present_dfs = (df for df in dfs if df is not None)
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), present_dfs)


def from_tuples(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from local tuples, with size statistics available to the optimizer."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def build_calendar(
    spark: SparkSession, start_date: date, end_date: date, column: str
) -> DataFrame:
    """Return one row per day from ``start_date`` through ``end_date``, in ``column``."""
    offsets = spark.range((end_date - start_date).days + 1, numPartitions=1)
    return offsets.selectExpr(f"DATE '{start_date}' + int(id) AS {column}")


def filter_without_pushdown(df: DataFrame, condition: str, *columns: str) -> DataFrame:
    """Filter on expensive columns, such as hashes or parsed text, and select ``columns``.

    Spark pushes a plain ``where`` below the projection and recomputes a column for every reference
    to it. The generator blocks predicate pushdown, so each column is evaluated only once.
    """
    select_list = ", ".join(columns or df.columns)
    return df.selectExpr(f"inline(if({condition}, array(struct({select_list})), NULL))")
