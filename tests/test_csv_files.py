"""Reading export files from disk, whole and cut into slices at every few bytes."""

from __future__ import annotations

import datetime as dt

import pytest

from tillroll.sources import csv_files
from tillroll.sources.exports import EXPORT_HEADER

# Made-up export lines, some of them broken on purpose.
GOOD = '536365,85123A,"CAFÉ ""MUG"", £5",6,12/1/2010 8:26,2.55,17850,United Kingdom'
LINES = [EXPORT_HEADER, GOOD, "", GOOD + "\r", "536365,1,x,twelve,12/1/2010 8:26,1,1,France", EXPORT_HEADER, "too,few", GOOD.replace("6,12/", "7,12/")]


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "a b+c.csv").write_bytes(("\n".join(LINES) + "\n").encode("iso-8859-1"))
    (tmp_path / "long.csv").write_bytes(("\n".join([GOOD] * 60)).encode("iso-8859-1"))
    (tmp_path / "empty.csv").write_bytes(b"")
    return str(tmp_path)


@pytest.mark.parametrize("slice_bytes", [None, 701])
def test_lines_keep_their_numbers_however_files_are_cut(spark, folder, slice_bytes):
    settings = {} if slice_bytes is None else {"spark.sql.files.maxPartitionBytes": slice_bytes, "spark.sql.files.openCostInBytes": 1}
    for name, value in settings.items():
        spark.conf.set(name, str(value))
    try:
        parsed = csv_files.parse_export_files(spark, folder).cache()
        lines = csv_files.file_lines(parsed).collect()
        bad = csv_files.bad_file_lines(parsed).collect()
        parsed.unpersist()
    finally:
        for name in settings:
            spark.conf.unset(name)
    assert sorted((r.file_name, r.line_no) for r in lines) == [("a b+c.csv", n) for n in (2, 4, 8)] + [("long.csv", n + 1) for n in range(60)]
    assert {(r.description, r.country, r.invoice_ts) for r in lines} == {('CAFÉ "MUG", £5', "United Kingdom", dt.datetime(2010, 12, 1, 8, 26))}
    assert next(r.quantity for r in lines if (r.file_name, r.line_no) == ("a b+c.csv", 8)) == 7
    assert sorted(tuple(r) for r in bad) == [("a b+c.csv", 5, "quantity"), ("a b+c.csv", 7, "field_count")]
