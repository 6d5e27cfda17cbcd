"""Factor files read as text."""

import datetime as dt

from equity_panel.session import run_folder
from equity_panel.sources.factors import FILE_COLUMNS, load_factor_files


def test_good_lines_are_loaded_and_broken_ones_set_apart(spark):
    lines = ["Created 20240101, by hand", "", ",Mkt-RF,SMB,HML,RMW,CMA,RF", "19991231, 1.5 ,-2,.5,1e1,,0.01\r", "20000103,1,1,1,1,1,1",
             "20000103,2,2,2,2,2,2", "20000103,x,2,2,2,2,2", "20000230,1,2,3,4,5,6", "20000104,1,2,3,4,5", "20000105,1,2,3,4,5,6,7",
             "200002,1,2,3,4,5,NaN", "200003,1,2,3,4,5,6", "1999,1,2,3,4,5,6", "199,1,2,3,4,5,6"]
    out = run_folder(spark, "test")
    for file_id, text in ((1, lines), (2, lines[:5])):
        spark.createDataFrame([("\n".join(text),)], "value string").coalesce(1).write.text(f"{out}/files/file_id={file_id}")
    rows = {(r.file_id, r.frequency, r.period_start): [r[c] for c in FILE_COLUMNS]
            for r in load_factor_files(spark, f"{out}/files", f"{out}/quarantine").collect()}
    first = [0.015, -0.02, 0.005, 0.1, None, 0.0001]
    assert rows == {
        (1, "daily", dt.date(1999, 12, 31)): first, (2, "daily", dt.date(1999, 12, 31)): first,
        (1, "daily", dt.date(2000, 1, 3)): [0.02] * 6, (2, "daily", dt.date(2000, 1, 3)): [0.01] * 6,
        (1, "monthly", dt.date(2000, 3, 1)): [i / 100 for i in range(1, 7)], (1, "annual", dt.date(1999, 1, 1)): [i / 100 for i in range(1, 7)]}
    broken = [r.line for r in spark.read.parquet(f"{out}/quarantine").orderBy("line_no").collect()]
    assert broken == lines[6:11]
