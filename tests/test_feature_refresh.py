"""Refreshes of a feature table from a made-up tree of station files that changes."""

import os
from obskit.plans.feature_refresh import feature_table, file_record, refresh_from_files
from tests.test_file_jobs import NAMES, station_tree, write


def test_only_new_and_changed_files_are_cleaned(spark, tmp_path):
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    runs = lambda: {r["source_file"]: (r["count"], r["run"]) for r in feature_table(spark, out).groupBy("source_file", "run").count().collect()}
    assert feature_table(spark, out).count() == 0
    station_tree(source)
    assert refresh_from_files(spark, source, out)
    assert runs() == {"north/a.csv": (30, 1), "south/b.csv": (30, 1)}
    assert {r["file_path"]: r["outcome"] for r in file_record(spark, out).collect()}["bad.csv"] == "unparsable_value"
    assert not refresh_from_files(spark, source, out)

    row = ("1/2/2001", 10, 20, 100, 30, 10, 1, 1, 0.3)
    write(source, "bad.csv", ["Date", *NAMES], [row, row])  # mended
    write(source, "new.csv", ["Date", *NAMES], [row])
    os.utime(os.path.join(source, "new.csv"), (1_000_000_000, 1_000_000_000))  # new here, though it is old
    os.remove(os.path.join(source, "south/b.csv"))
    assert refresh_from_files(spark, source, out)
    assert runs() == {"north/a.csv": (30, 1), "bad.csv": (2, 2), "new.csv": (1, 2)}

    os.remove(os.path.join(source, "new.csv"))  # only a withdrawal
    assert refresh_from_files(spark, source, out)
    assert runs() == {"north/a.csv": (30, 1), "bad.csv": (2, 2)}
    assert not refresh_from_files(spark, source, out)
