"""How much room the layers take on disk."""

from __future__ import annotations

import os

from martsmith.plans.model import RetailWarehouse
from martsmith.session import local_path
from martsmith.sources.catalog import table_replace


def _size(df) -> int:
    return sum(os.path.getsize(local_path(f)) for f in df.inputFiles())


def test_stored_record_ids_take_little_more_than_their_information(spark, tmp_path):
    ids = spark.range(20_000).selectExpr("md5(cast(id AS string)) AS id").coalesce(1)
    table_replace(ids, "room", "ids", str(tmp_path / "ids"))
    kept = RetailWarehouse(spark, str(tmp_path))._keep(ids)
    for stored in (spark.table("room.ids"), kept):
        assert stored.count() == 20_000
        assert _size(stored) < 20_000 * 24  # 32 digits hold 16 bytes
