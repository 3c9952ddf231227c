"""Endpoint probe jobs against reference SQL, verdict rules, and delimited-text round trips."""

from __future__ import annotations

import csv
import os
import tempfile

import pytest

from firmlake.functions.responses import probe_verdict
from firmlake.sources.delimited import detect_separator, scan_delimited, write_csv, write_lines


def test_verdict_rules(spark):
    # Probe bodies made up for the test.
    rows = [("json", 0, None, "boom"), ("json", 503, "x", None), ("json", 200, "{bad", None),
            ("json", 200, "[]", None), ("json", 200, '{"error":"x"}', None), ("json", 200, '{"error":""}', None),
            ("json", 200, '{"error":0}', None), ("json", 200, '{"error":true}', None),
            ("html", 200, "a" * 79, None), ("html", 200, " " + "a" * 80 + "\n", None), ("html", 200, None, None)]
    df = spark.createDataFrame(rows, "kind string, http_status int, body string, error string")
    got = [(r[0]["ok"], r[0]["reason"]) for r in
           df.select(probe_verdict("kind", "http_status", "body", "error")).collect()]
    assert got == [(False, "request_error: boom"), (False, "http_503"), (False, "invalid_json"),
                   (False, "empty_json"), (False, "json_error:x"), (True, "ok"), (True, "ok"),
                   (False, "json_error:true"), (False, "html_too_short"), (True, "ok"),
                   (False, "html_too_short")]


def test_detect_separator():
    assert detect_separator("a;b,c") == ";"
    assert detect_separator("a") == ";"
    assert detect_separator("a,b,c;d") == ","
    assert detect_separator("a\tb|c|d") == "|"


@pytest.mark.parametrize("sep", [";", ",", "\t", "|"])
def test_delimited_round_trip_keeps_null_and_empty(spark, sep):
    # Field values made up for the test: separators, quotes and line breaks inside fields.
    rows = [("a", None, 'he said "hi"'), ("", "x;y,z|w\tv", "line1\nline2"), (None, "", "z")]
    df = spark.createDataFrame(rows, "c1 string, c2 string, c3 string")
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "t")
    write_csv(df.coalesce(1), path, sep=sep)
    back = scan_delimited(spark, path)
    assert back.columns == ["c1", "c2", "c3"]
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def test_ragged_rows_are_cut_or_padded(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "ragged.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("a;b;c\n1;2;3;4\n5;6\n")
    back = scan_delimited(spark, path, with_order=True)
    assert [tuple(r)[:3] for r in back.orderBy("_pos").collect()] == [("1", "2", "3"), ("5", "6", None)]


def test_write_lines(spark):
    df = spark.createDataFrame([("n", "u", "json")], "name string, url string, kind string")
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "lines")
    write_lines(df, ["name", "url", "kind"], "|", path)
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read() for f in os.listdir(path) if f.startswith("part-"))
    assert text == "n|u|json\n"
