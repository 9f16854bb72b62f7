"""Station lines that a plain split gets wrong, and figures that decide without sorting."""

import itertools
import math
import os
import tempfile

from pyspark.sql import functions as F

from obskit.operators.clean import writes_percent
from obskit.plans.strict_etl import _outlier
from obskit.sources.station_csv import column_types, station_rows
from obskit.sources.tables import read_mixed_csv


def _lines(spark, *lines):
    rows = [("a.csv", i, line) for i, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, "file_path string, line_no long, line string")


def test_short_and_quoted_lines(spark):
    # Made-up lines: one lacks its last fields, one has the delimiter inside quotes, one a stray quote.
    lines = _lines(spark, "Date,Note,Longitude,Latitude", "1/2/2001,x,3.5", '1/2/2001,"a,b",4.5,5.5', '1/2/2001,5",6.5,7.5')
    got = sorted((r["line_no"], r["longitude"], r["latitude"]) for r in station_rows(lines).collect())
    assert got == [(2, 3.5, None), (3, 4.5, 5.5), (4, 6.5, 7.5)]


def test_header_names_stay_as_written(spark):
    types = column_types(_lines(spark, "Date, Max Temperature ,Wind", "1/2/2001,1,2.5"))
    assert {r["column_name"]: r["inferred_type"] for r in types.collect()} == {"Date": "string", " Max Temperature ": "int", "Wind": "double"}


def test_folder_with_a_blank_in_its_name(spark):
    root = tempfile.mkdtemp(prefix="obskit-blank-")
    os.mkdir(f"{root}/a b")
    with open(f"{root}/a b/x.csv", "w") as f:
        f.write("Longitude,Wind\n1.5,2.5\n")
    assert [r["source_file"] for r in read_mixed_csv(spark, root).collect()] == ["a b/x.csv"]


def test_percent_decision_equals_the_interpolated_quantile(spark):
    rows = []
    for n, high, value in itertools.product((1, 2, 3, 5, 101, 150, 200), (0, 1, 2, 3), (1.6, 2.0, 80.0)):
        rows += [(f"{n}/{high}/{value}", value if i < high else 0.5 + 1.0 * (i % 2)) for i in range(n)]
    df = spark.createDataFrame([*rows, ("none", None)], "f string, h double")
    got = {r["f"]: r["p"] for r in df.groupBy("f").agg(writes_percent("h").alias("p")).collect()}
    for f in got:
        values = sorted(h for g, h in rows if g == f)
        at = (len(values) - 1) * 0.99
        low = math.floor(at)
        want = bool(values) and (low + 1 - at) * values[low] + (at - low) * values[min(low + 1, len(values) - 1)] > 1.5
        assert got[f] == want, f


def test_nothing_is_an_outlier_without_statistics(spark):
    assert spark.range(3).where(_outlier({})).count() == 0 and spark.range(1).select(F.coalesce(_outlier({}), F.lit(True))).first()[0] is False
