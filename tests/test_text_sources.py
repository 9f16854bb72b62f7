"""Readers of text: station CSV files of mixed dialects, point text, line numbering of files on
storage and file round trips. The files and lines here are made up for the tests."""

import os
import tempfile

from pyspark.sql import functions as F
from obskit.plans import strict_etl as se
from obskit.sources import points, station_csv
from obskit.sources.lines import read_text_lines
from obskit.sources.tables import read_mixed_csv

HEAD = "Date,Longitude,Latitude,Elevation,Max Temperature,Min Temperature,Precipitation,Wind,Relative Humidity"
# Made-up station files covering the awkward cases: comma, semicolon with a byte-order mark,
# reordered columns, a missing feature, a trailing delimiter, a header with no rows, a word in a
# numeric column, CRLF endings and a statistics folder that is not station data.
FILES = {
    "a/comma.csv": [HEAD, "1/2/2000,10,20,100,30,20,0,2,50", "1/3/2000,11,21,101,31,21,-999,3,60", ""],
    "b/semi.csv": ["﻿" + HEAD.replace(",", ";"), "1/2/2000;12;22;102;32;22;1;4;0.5"],
    "c/reordered.csv": ["Wind,Date,Latitude,Longitude,Elevation,Min Temperature,Max Temperature,Precipitation,Relative Humidity",
                        "5,2/1/2001,23,13,103,23,33,2,0.6"],
    "d/missing.csv": ["Date,Longitude,Latitude,Elevation,Max Temperature,Min Temperature,Precipitation,Wind",
                      "1/2/2000,10,20,100,30,20,0,2"],
    "e/trailing.csv": [HEAD + ",", "1/2/2000,14,24,104,34,24,0,6,0.7,"],
    "f/header_only.csv": [HEAD],
    "g/word.csv": [HEAD, "1/2/2000,10,20,100,30,20,ERR,2,50"],
    "h/crlf.csv": [HEAD + "\r", '"1/2/2000",15, 25 ,105,35,25,NA,7,0.8\r'],
    "a/_stats/mean.csv": [",mean", "longitude,1.0"],
}


def lines_frame(spark):
    rows = [(p, i + 1, line) for p, ls in FILES.items() for i, line in enumerate(ls)]
    return spark.createDataFrame(rows, "file_path string, line_no bigint, line string")


def test_dialects(spark):
    got = {r["file_path"]: r for r in station_csv.file_dialects(lines_frame(spark).withColumn(
        "received_at", F.current_timestamp())).collect()}
    assert "a/_stats/mean.csv" not in got
    assert got["b/semi.csv"]["delimiter"] == ";" and got["b/semi.csv"]["has_bom"]
    assert got["e/trailing.csv"]["trailing_delimiter"]
    assert got["a/comma.csv"]["data_lines"] == 2 and got["f/header_only.csv"]["data_lines"] == 0


def test_station_rows_by_name(spark):
    rows = {(r["source_file"], r["line_no"]): r for r in station_csv.station_rows(lines_frame(spark)).collect()}
    r = rows[("c/reordered.csv", 2)]
    assert (r["longitude"], r["latitude"], r["wind"], r["max_temperature"]) == (13.0, 23.0, 5.0, 33.0)
    assert str(r["obs_date"]) == "2001-02-01"
    assert rows[("b/semi.csv", 2)]["longitude"] == 12.0
    assert rows[("a/comma.csv", 3)]["precipitation"] == -999.0
    assert rows[("d/missing.csv", 2)]["relative_humidity"] is None
    assert rows[("g/word.csv", 2)]["precipitation"] is None
    h = rows[("h/crlf.csv", 2)]
    assert (h["latitude"], h["relative_humidity"], str(h["obs_date"])) == (25.0, 0.8, "2000-01-02")


def test_strict_reads_comma_only(spark):
    kept = {r["source_file"] for r in se.strict_kept(lines_frame(spark)).collect()}
    assert "b/semi.csv" not in kept and "a/comma.csv" in kept and "d/missing.csv" not in kept


def test_point_lines_rules(spark):
    # Made-up point lines: a header, a blank, a good point and each kind of bad line.
    raw = ["a,b", "", "1,2", "1,x", "1,2,3", "1", "1,NaN", " 3 , 4 "]
    df = spark.createDataFrame([("p.csv", i + 1, s) for i, s in enumerate(raw)], "file_path string, line_no bigint, line string")
    got = points.read_points(df, ["u", "v"]).collect()
    assert [(r["u"], r["v"]) for r in got] == [(1.0, 2.0), (3.0, 4.0)]
    reasons = {r["reason"]: r["lines"] for r in points.point_rejects(df, ["u", "v"]).collect()}
    assert reasons == {"header": 1, "blank": 1, "ok": 2, "unparsable": 1, "field_count": 2, "not_finite": 1}


def _write_tree(root):
    for p, ls in FILES.items():
        dest = os.path.join(root, p)
        os.makedirs(os.path.dirname(dest), exist_ok=True)
        with open(dest, "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(ls) + "\n")


def test_read_text_lines_numbers_each_file(spark):
    root = tempfile.mkdtemp(prefix="obskit-lines-")
    _write_tree(root)
    got = read_text_lines(spark, root, glob="*.csv").collect()
    by_file = {}
    for r in got:
        by_file.setdefault(r["file_path"], []).append((r["line_no"], r["line"]))
    for p, ls in FILES.items():
        # The line reader drops a UTF-8 byte-order mark at the start of a file and the CR of CRLF.
        want = [(i + 1, (s.lstrip("\ufeff") if i == 0 else s).rstrip("\r")) for i, s in enumerate(ls)]
        if p.startswith("a/_stats"):
            assert p not in by_file
            continue
        assert sorted(by_file[p]) == want[: len(by_file[p])]


def test_mixed_csv_reads_by_name(spark):
    root = tempfile.mkdtemp(prefix="obskit-mixed-")
    _write_tree(root)
    df = read_mixed_csv(spark, root)
    r = df.filter(F.col("source_file") == "c/reordered.csv").collect()[0]
    assert (float(r["longitude"]), float(r["wind"])) == (13.0, 5.0)
