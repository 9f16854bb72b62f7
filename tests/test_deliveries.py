"""Reports on faulty deliveries. All lines are made up for the tests."""
from obskit.sources.station_csv import faulty_lines


def test_only_faulty_lines_are_set_aside(spark):
    files = {
        "a.csv": ["Date,Wind,Note,Longitude", "1/2/2001,1,x,2", "1/2/2001,1,x,2,3", "1/2/2001,ERR", "1/2/2001, calm ,x,1.2.3", "",
                  '1/2/2001,NA,"x,y",-99', '1/2/2001,"ERR",word,n/a', "word,null,,\r", "1/2/2001,1,x,2,"],
        "b.csv": ["﻿Longitude;Wind;\r", "1;2;\r", "1;2\r", "1e3;.5;x", "1;2,5;"],
        "_stats/c.csv": ["Longitude,Wind", "word"],
        "d.txt": ["Longitude,Wind", "word"],
    }
    rows = [(f, i, line) for f, lines in files.items() for i, line in enumerate(lines, 1)]
    got = faulty_lines(spark.createDataFrame(rows, "file_path string, line_no long, line string")).orderBy("file_path", "line_no").collect()
    assert [(r["file_path"], r["line_no"], r["reason"], r["bad_columns"]) for r in got] == [
        ("a.csv", 3, "extra_fields", None), ("a.csv", 4, "missing_fields", None), ("a.csv", 5, "unparsable_value", "wind,longitude"),
        ("a.csv", 8, "unparsable_value", "wind"), ("a.csv", 10, "extra_fields", None),
        ("b.csv", 3, "missing_fields", None), ("b.csv", 5, "unparsable_value", "wind")]
    assert got[2]["line"] == "1/2/2001, calm ,x,1.2.3"
