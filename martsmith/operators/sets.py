"""Unions with lineage tags and fallback members."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def union_tagged(tables: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """``UNION ALL`` of the tables by column name, each tagged with its key in ``tag_col``.

    Columns missing from a table become typed NULLs.
    """
    out = None
    for tag, table in tables.items():
        tagged = table.withColumn(tag_col, F.lit(tag))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    if out is None:
        raise ValueError("union_tagged needs at least one table")
    return out


def literal_row(spark: SparkSession, schema: StructType, values: Mapping[str, object]) -> DataFrame:
    """A one-row DataFrame with ``values`` cast to ``schema`` (missing fields NULL)."""
    return spark.range(1).select(
        *[F.lit(values.get(f.name)).cast(f.dataType).alias(f.name) for f in schema.fields]
    )


def with_fallback_member(dim: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Add one literal member to a dimension, even when the dimension is empty."""
    return dim.unionByName(literal_row(dim.sparkSession, dim.schema, values))
