"""CSV scans and sinks, and column-name normalisation."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martsmith.functions.text import na_to_null

# CSV options shared by every read and write: RFC 4180 quoting, and no trimming of
# values on write, so text round-trips exactly.
CSV_READ_OPTIONS = {"header": "true", "escape": '"', "mode": "FAILFAST"}
CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "dateFormat": "yyyy-MM-dd",
    "emptyValue": '""',
}


_UNDERSCORES = str.maketrans(" -", "__")


def standardize_name(name: str) -> str:
    """A trimmed lower-case name with underscores for spaces and hyphens."""
    return name.strip().lower().translate(_UNDERSCORES)


def standardize_columns(df: DataFrame, renames: Mapping[str, str] | None = None) -> DataFrame:
    """Standardise every column name, then apply ``renames`` to the standardised names."""
    renames = renames or {}
    names = [standardize_name(c) for c in df.columns]
    return df.toDF(*[renames.get(n, n) for n in names])


def normalize_name(name: str, position: int | None = None, digit_prefix: str = "col_") -> str:
    """The letters a-z and digits of a lower-cased name, its other parts shrunk to single underscores.

    A name without any becomes ``column_<position>``; one that starts with a digit gets ``digit_prefix``.
    """
    words = re.findall("[a-z0-9]+", name.lower())
    if words:
        return "_".join([digit_prefix * words[0][0].isdigit() + words[0], *words[1:]])
    if position is None:
        raise ValueError(f"name {name!r} has no letter or digit")
    return f"column_{position}"


def normalize_columns(df: DataFrame) -> DataFrame:
    """Normalise all column names; two names that collide are an error."""
    names = [normalize_name(c, i + 1) for i, c in enumerate(df.columns)]
    if len(set(names)) != len(names):
        raise ValueError(f"column names collide after normalising: {names}")
    return df.toDF(*names)


def _one_row_a_line(spark: SparkSession, path: str, encoding: str) -> bool:
    """Whether every line of a CSV is surely a row of its own, so that several tasks can share a file.

    A value that goes on after a line break leaves an odd number of quotes on its first line. Lone carriage
    returns and lines of spaces are also read differently line by line.
    """
    if encoding.upper().startswith(("UTF-16", "UTF-32")):
        return False
    line = F.col("value")
    quotes = F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"'), F.lit("")))
    unsure = (quotes % 2 == 1) | line.rlike(r"(?s)\r.|^[\x00-\x20]+$")
    return spark.read.option("lineSep", "\n").text(path).where(unsure).isEmpty()


def csv_scan_text(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Read a headered CSV with every column as text (a UTF-8 BOM is dropped by Spark).

    Large files are split among tasks if no value holds a line break, which a scan of the lines finds out first.
    """
    whole = not _one_row_a_line(spark, path, encoding)
    return spark.read.options(**CSV_READ_OPTIONS, multiLine=whole, inferSchema=False, encoding=encoding).csv(path)


def csv_scan_typed(
    spark: SparkSession, path: str, encoding: str = "UTF-8", schema: str | None = None
) -> DataFrame:
    """Read a headered CSV, turning the NA tokens into NULL.

    With ``schema`` the text is read as given and cast with ``try_cast`` (unparseable
    values become NULL); without it every column stays text.
    """
    df = csv_scan_text(spark, path, encoding)
    df = df.select(*[na_to_null(F.col(f"`{c}`")).alias(c) for c in df.columns])
    if schema is None:
        return df
    fields = spark.createDataFrame([], schema).schema.fields
    return df.select(*[F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name) for f in fields])


def csv_sink(df: DataFrame, path: str, columns: Sequence[str] | None = None) -> str:
    """Overwrite a headered CSV folder at ``path`` with the columns in a fixed order."""
    out = df.select(*columns) if columns else df
    out.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)
    return path


def list_csv_files(spark: SparkSession, folder: str) -> list[str]:
    """Paths of the ``*.csv`` entries directly inside ``folder`` (files or Spark output folders).

    Listing goes through Hadoop's file system, so it works for any shared store.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        raise FileNotFoundError(folder)
    entries = [s.getPath().toString() for s in fs.listStatus(hpath)]
    return sorted(p for p in entries if p.lower().endswith(".csv"))
