"""Where jobs read streams from and write working tables."""

from __future__ import annotations

from tillsight.sources.locations import dataset_glob, work_location


def test_dataset_glob_matches_file_or_folder():
    assert dataset_glob("/data/pos/", "order_lines") == "/data/pos/order_lines.parque[t]"


def test_work_location_is_fresh_and_under_the_checkpoint_dir(spark):
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    first, second = work_location(spark, "export"), work_location(spark, "export")
    assert first.startswith(base.rstrip("/") + "/tillsight/export-") and first != second
