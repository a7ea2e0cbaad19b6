"""Session-level helpers: reliable checkpoints and the job output root."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_ROOT_CONF = "spark.martsmith.output.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder.

    Uses the folder the cluster names (``spark.checkpoint.dir`` or one already set on
    the context). Only when none is configured, as in a local test session, a fresh
    private folder is set.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    named = spark.conf.get("spark.checkpoint.dir", None)
    if not named:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for cluster runs")
        named = tempfile.mkdtemp(prefix="martsmith-ckpt-")
    sc.setCheckpointDir(named)
    return sc.getCheckpointDir() or named


def new_checkpoint_path(spark: SparkSession) -> str:
    """A folder in the shared checkpoint folder that nothing else uses."""
    return f"{checkpoint_dir(spark).rstrip('/')}/martsmith-{uuid.uuid4().hex}"


def reliable_checkpoint(df: DataFrame, options: dict[str, str] | None = None, path: str | None = None) -> DataFrame:
    """Materialise ``df`` as Parquet in the shared checkpoint folder and read it back.

    This cuts the lineage like ``checkpoint()`` but stores columns, so later steps
    read only the columns they use. Used where later steps must see exactly the
    same rows (ordered numbering) and where a staged table is reread several times.
    Each call writes a new folder, which survives the loss of any executor and goes when the
    session's process ends. ``options`` are those of the Parquet writer. A caller that removes the rows
    sooner names a ``new_checkpoint_path``.
    """
    spark = df.sparkSession
    path = path or new_checkpoint_path(spark)
    df.write.mode("errorifexists").options(**options or {}).parquet(path)
    delete_on_exit(spark, path)
    return spark.read.parquet(path)


def _file_system(spark: SparkSession, path: str):
    """Hadoop's path object and the file system it lies in."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    found, files = _file_system(spark, path)
    return files.exists(found)


def list_paths(spark: SparkSession, pattern: str) -> list[str]:
    """All paths that match a pattern with wildcards."""
    found, files = _file_system(spark, pattern)
    return [status.getPath().toString() for status in files.globStatus(found) or []]


def delete_now(spark: SparkSession, path: str) -> None:
    """Removes a folder that the caller has just written itself."""
    found, files = _file_system(spark, path)
    files.delete(found, True)


def delete_on_exit(spark: SparkSession, path: str) -> None:
    """Removes a folder that this session has just written when Spark's driver process ends."""
    found, files = _file_system(spark, path)
    files.deleteOnExit(found)


def output_root(spark: SparkSession, source_dir: str | None = None) -> str:
    """Folder under which jobs write files, tables and models for one input folder.

    Taken from ``spark.martsmith.output.dir`` when set, else from the session's
    warehouse folder. Each input folder gets its own sub-folder so runs over
    different inputs never mix.
    """
    base = spark.conf.get(OUTPUT_ROOT_CONF, None)
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
        base = base.rstrip("/") + "/martsmith"
    if source_dir is None:
        return base
    src = os.path.abspath(source_dir) if "://" not in source_dir else source_dir
    tag = os.path.basename(src.rstrip("/")) or "root"
    digest = hashlib.sha1(src.encode("utf-8")).hexdigest()[:10]
    return f"{base.rstrip('/')}/{tag}-{digest}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can use the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


# Settings the jobs are designed for on a cluster. Adaptive execution is on by default in
# Spark; the state store setting keeps streaming de-duplication state on local disk.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}
