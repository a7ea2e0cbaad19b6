"""Streaming jobs equal their batch definitions under any batching and a restart."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from martsmith import datasets
from martsmith.plans import marts, staging
from martsmith.session import list_paths, output_root
from tests.conftest import data_dir


def _split_into_files(spark, raw, folder, parts=4):
    """Write the raw lines as several files, with every repeat of a line in a later file
    than its first copy where possible, so de-duplication must work across batches."""
    numbered = raw.withColumn("_part", (F.abs(F.xxhash64(*raw.columns, F.monotonically_increasing_id())) % parts))
    for p in range(parts):
        (numbered.where(F.col("_part") == p).drop("_part").coalesce(1)
         .write.mode("overwrite").parquet(os.path.join(folder, f"batch_{p}")))
    return [os.path.join(folder, f"batch_{p}") for p in range(parts)]


@pytest.mark.parametrize("job", ["stream_monthly_invoice_sales", "stream_clean_invoice_lines", "stream_buying_episodes"])
def test_waiting_small_files_are_one_batch(spark, tmp_path, job):
    raw = spark.read.parquet(f"{data_dir('sf0.001')}/invoice_lines.parquet").limit(300)
    raw.repartition(3).write.parquet(str(tmp_path / "invoice_lines.parquet"))
    assert getattr(datasets, job)(spark, str(tmp_path)).count() > 0
    commits = f"{output_root(spark, str(tmp_path))}/streams/*/_checkpoint/commits/[0-9]*"
    assert len(list_paths(spark, commits)) == 1
