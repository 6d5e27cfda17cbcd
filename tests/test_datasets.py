"""Datasets on storage: index panels, files that disagree, and what a refresh leaves."""

import datetime as dt

from equity_panel.jobs import common
from equity_panel.session import run_folder
from equity_panel.sources.readers import read_dataset


def test_files_of_differing_types_are_read_together(spark):
    folder = run_folder(spark, "test")
    spark.sql("SELECT 1 AS id, 2.5D AS volume").write.parquet(f"{folder}/year=2020/a")
    spark.sql("SELECT 2 AS id, 3L AS volume, 'x' AS extra").write.parquet(f"{folder}/year=2021/b")
    rows = read_dataset(spark, folder, "*.parquet").orderBy("id").select("id", "volume", "extra").collect()
    assert [tuple(r) for r in rows] == [(1, 2.5, None), (2, 3.0, "x")]
