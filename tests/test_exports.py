"""Export records of odd shapes, made up for the test."""

from __future__ import annotations

from tillroll.sources.exports import parse_records, quarantine, typed_lines


def test_long_fields_and_large_quantities(spark):
    long_text = "x" * 50_000 + '""' + "y," * 25_000
    records = [
        (1, "a.csv", 2, f'500001,A,"{long_text}",9223372036854775807,3/1/2011 9:00,1.5,17000,France'),
        (2, "a.csv", 3, "500001,A,b,9223372036854775808,3/1/2011 9:00,1.5,17000,France"),
        (3, "a.csv", 4, '500001,A,"b,1,3/1/2011 9:00,1.5,17000,France'),
    ]
    parsed = parse_records(spark.createDataFrame(records, "record_id long, file_name string, row_no long, record string"))
    (line,) = typed_lines(parsed).collect()
    assert (line.line_id, line.quantity, line.description) == (1, 2**63 - 1, long_text.replace('""', '"'))
    assert {(r.record_id, r.reason) for r in quarantine(parsed).collect()} == {(2, "quantity"), (3, "field_count")}
