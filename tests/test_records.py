"""Typed ingest of delimited lines: one good and one bad line of each record type, made up for the test."""

from __future__ import annotations

import pytest

from eventide.operators.records import RECORDS, ingest_record_lines, parse_record_lines

LINES = {
    "exam_scores": ("1001,maths,ann,+90,more,", "1001,maths,ann", ("1001", "maths", "ann", 90)),
    "companies": ("Acme,,c1, 55 ,,2020-01-02", "Acme,bo,c1,55,ref,", ("Acme", "", "c1", " 55 ", "", "2020-01-02")),
    "city_codes": ("0001,Old Town", "0001,", ("0001", "Old Town")),
    "user_actions": (",view", "u1", ("", "view")),
    "action_patterns": ("cart,pay", "", ("cart", "pay")),
    "http_requests": ("10.0.0.1\thttp://a.invalid/?x=1,2\t2024-01-01", "10.0.0.1,http://a.invalid,2024", ("10.0.0.1", "http://a.invalid/?x=1,2", "2024-01-01")),
    "request_types": ("10,internal\r", None, ("10", "internal\r")),
}


@pytest.mark.parametrize("record", RECORDS, ids=lambda r: r.name)
def test_good_and_bad_line(spark, tmp_path, record):
    good, bad, values = LINES[record.name]
    ingest_record_lines(spark.createDataFrame([(1, good), (2, bad)], "seq long, line string"), record, str(tmp_path))
    assert [tuple(r) for r in spark.read.parquet(str(tmp_path / record.name)).collect()] == [(1, *values)]
    assert [tuple(r) for r in spark.read.parquet(str(tmp_path / "rejects")).collect()] == [(record.name, 2, bad, "short")]


def test_scores_must_be_whole_32_bit_numbers(spark):
    texts = ["7", "-7", "7.0", " 7", "2147483648", "7\r", "x"]
    lines = spark.createDataFrame([(i, f"c,m,n,{t}") for i, t in enumerate(texts)], "seq long, line string")
    found = [(r.score, r.reason) for r in parse_record_lines(lines, RECORDS[0]).sort("seq").collect()]
    assert found == [(7, None), (-7, None)] + [(None, "bad_score")] * 5
