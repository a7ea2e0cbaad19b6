"""Data-quality checks and profiles; each returns a small DataFrame of findings.

Every check over a table is one aggregation pass (or one grouped count for
uniqueness), so all checks run distributed and only their counts reach the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from martsmith.functions.text import NA_TOKENS

#: At most so many numbers stand for broken keys when they are sent to all tasks.
KEY_SLOTS = 1 << 22

CHECK_SCHEMA = "table_name string, test string, column_name string, violations bigint, passed boolean"
KEY_SCHEMA = "table_name string, constraint_kind string, key_columns string, violations bigint"
FK_SCHEMA = "table_name string, key_column string, referenced_table string, orphans bigint"


class DataQualityError(RuntimeError):
    """Raised in strict mode when a check finds violations."""


def _sum(cols: Sequence[Column]) -> Column:
    return reduce(lambda a, b: a + b, cols) if cols else F.lit(0)


def missing_cell_count(df: DataFrame, na_tokens: Sequence[str] = NA_TOKENS) -> Column:
    """Aggregate: cells that are NULL, or in text columns exactly one of ``na_tokens``."""
    counts = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        missing = c.isNull() | c.isin(list(na_tokens)) if isinstance(f.dataType, StringType) else c.isNull()
        counts.append(F.count_if(missing))
    return _sum(counts).cast("long")


def null_cell_count(df: DataFrame) -> Column:
    """Aggregate: NULL cells over all columns."""
    return _sum([F.count_if(F.col(f"`{c}`").isNull()) for c in df.columns]).cast("long")


def profile_missing_cells(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table: rows and missing cells (NULL or an NA token in a text column)."""
    parts = [
        t.agg(F.count(F.lit(1)).cast("long").alias("rows"), missing_cell_count(t).alias("missing_cells"))
        .select(F.lit(name).alias("table_name"), "rows", "missing_cells")
        for name, t in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def profile_duplicate_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table: distinct rows (NULLs equal, text exact) and rows beyond each first copy."""
    parts = []
    for name, t in tables.items():
        # Group by every column (NULLs equal); each group is one distinct row.
        groups = t.groupBy(*[F.col(f"`{c}`") for c in t.columns]).count()
        parts.append(
            groups.agg(
                F.count(F.lit(1)).cast("long").alias("distinct_rows"),
                F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("long").alias("duplicate_rows"),
            ).select(F.lit(name).alias("table_name"), "distinct_rows", "duplicate_rows")
        )
    return reduce(DataFrame.unionByName, parts)


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``table_name, row_count`` for each table, sorted by name."""
    parts = [
        t.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
        for n, t in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts).orderBy("table_name")


# ---------------------------------------------------------------- declared tests

def _not_null(df: DataFrame, column: str) -> Column:
    return F.count_if(F.col(column).isNull()).cast("long")


def check_table(
    df: DataFrame,
    table_name: str,
    not_null: Sequence[str] = (),
    unique: Sequence[str] = (),
    accepted: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Declared tests on one table: one row per (test, column) with its violations.

    not_null counts NULL rows; unique counts distinct non-null values that occur more
    than once; accepted_values counts distinct non-null values outside the list.
    Not-null and accepted-values tests share one aggregation pass; each unique test
    is a grouped count that combines map-side.
    """
    spark = df.sparkSession
    accepted = accepted or {}
    single = [(f"not_null|{c}", _not_null(df, c)) for c in not_null]
    single += [
        (f"accepted_values|{c}",
         F.count_distinct(F.when(~F.col(c).isin(list(vals)), F.col(c))).cast("long"))
        for c, vals in accepted.items()
    ]
    parts = []
    if single:
        row = df.agg(*[expr.alias(f"c{i}") for i, (_, expr) in enumerate(single)])
        stack = ", ".join(f"'{name}', c{i}" for i, (name, _) in enumerate(single))
        parts.append(row.selectExpr(f"stack({len(single)}, {stack}) as (spec, violations)"))
    for c in unique:
        dup = (
            df.where(F.col(c).isNotNull()).groupBy(c).count().where(F.col("count") > 1)
            .agg(F.count(F.lit(1)).cast("long").alias("violations"))
            .select(F.lit(f"unique|{c}").alias("spec"), "violations")
        )
        parts.append(dup)
    if not parts:
        return spark.createDataFrame([], CHECK_SCHEMA)
    found = reduce(DataFrame.unionByName, parts)
    return found.select(
        F.lit(table_name).alias("table_name"),
        F.split("spec", r"\|").getItem(0).alias("test"),
        F.split("spec", r"\|").getItem(1).alias("column_name"),
        F.col("violations").cast("long").alias("violations"),
        (F.col("violations") == 0).alias("passed"),
    )


def run_checks(checks: Sequence[DataFrame], strict: bool = False) -> DataFrame:
    """Union check results; in strict mode raise when any check has violations."""
    result = reduce(DataFrame.unionByName, checks)
    if strict:
        failed = result.where(~F.col("passed")).collect()
        if failed:
            raise DataQualityError(f"{len(failed)} data tests failed: {[r.asDict() for r in failed]}")
    return result


def check_key(
    df: DataFrame, table_name: str, columns: Sequence[str], kind: str, nulls_equal: bool = False
) -> DataFrame:
    """Violations of a primary or unique key.

    primary: rows with a NULL key column plus distinct key values occurring more than
    once. unique: tuples containing a NULL are exempt unless ``nulls_equal``; counts
    distinct tuples occurring more than once.
    """
    cols = [F.col(c) for c in columns]
    any_null = reduce(lambda a, b: a | b, [c.isNull() for c in cols])
    repeated_rows = df if (kind == "unique" and nulls_equal) else df.where(~any_null)
    parts = [
        repeated_rows.groupBy(*columns).count().where(F.col("count") > 1)
        .agg(F.count(F.lit(1)).cast("long").alias("n"))
    ]
    if kind == "primary":
        parts.append(df.agg(F.count_if(any_null).cast("long").alias("n")))
    total = reduce(DataFrame.unionByName, parts).agg(F.sum("n").cast("long").alias("violations"))
    return total.select(
        F.lit(table_name).alias("table_name"),
        F.lit(kind).alias("constraint_kind"),
        F.lit(",".join(columns)).alias("key_columns"),
        "violations",
    )


def _rows_with_keys(df: DataFrame, keys: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows of ``df`` that have one of a few ``keys`` (NULLs equal), without shuffling the other rows.

    The keys' hashes, cut to a bounded range, are broadcast. Only rows that share one take part in the exact join.
    """
    slot = F.pmod(F.xxhash64(*columns), F.lit(KEY_SLOTS))
    near = df.withColumn("_slot", slot).join(F.broadcast(keys.select(slot.alias("_slot")).distinct()), "_slot", "left_semi").drop("_slot")
    wanted = keys.select(*[F.col(c).alias(f"_{c}") for c in columns])
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns])
    return near.join(wanted, same, "left_semi")


def rows_breaking_key(df: DataFrame, columns: Sequence[str], kind: str, nulls_equal: bool = False) -> DataFrame:
    """The rows that ``check_key`` counts a violation for: all rows of a repeated key, and NULLs in a primary key."""
    missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])
    checked = df if (kind == "unique" and nulls_equal) else df.where(~missing)
    repeated = checked.groupBy(*columns).count().where(F.col("count") > 1)
    found = _rows_with_keys(df, repeated, columns)
    return found.unionByName(df.where(missing)) if kind == "primary" else found


def _orphan_keys(fact: DataFrame, column: str, dim: DataFrame, dim_column: str | None) -> DataFrame:
    """Keys of the fact without a member, and their rows. A key held by many rows is one row in the join."""
    members = dim.select(F.col(dim_column or column).alias(column)).distinct()
    keys = fact.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    return keys.join(members, [column], "left_anti")


def rows_without_member(fact: DataFrame, column: str, dim: DataFrame, dim_column: str | None = None) -> DataFrame:
    """Fact rows whose non-null key matches no dimension member."""
    return _rows_with_keys(fact, _orphan_keys(fact, column, dim, dim_column), [column])


def check_foreign_key(
    fact: DataFrame, table_name: str, column: str, dim: DataFrame, dim_name: str, dim_column: str | None = None
) -> DataFrame:
    """Number of fact rows whose non-null key matches no dimension member."""
    orphans = _orphan_keys(fact, column, dim, dim_column)
    return orphans.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("orphans")).select(
        F.lit(table_name).alias("table_name"),
        F.lit(column).alias("key_column"),
        F.lit(dim_name).alias("referenced_table"),
        "orphans",
    )


def empty_result(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)
