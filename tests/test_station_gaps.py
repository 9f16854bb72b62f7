"""Nearest readings among many made-up stations, compared with all distances."""

from datetime import date
from random import Random

import numpy as np
import pytest

from obskit.plans import station_gaps
from obskit.plans.station_gaps import EARTH_KM, fill_from_nearest
from obskit.session import stored


def test_nearest_of_many_stations(spark):
    random = Random(3)
    days = [date(2001, 1, d) for d in range(1, 4)]
    rows, at = [], {}
    for i in range(400):
        lon, lat = (random.uniform(-180, 180), random.uniform(-90, 90)) if i % 2 else (random.gauss(10, 2), random.gauss(50, 2))
        at[f"s{i:03}"] = lon, lat
        for n, day in enumerate(days):
            # On the last day, only two stations far apart have a reading.
            value = float(i) if random.random() < 0.8 and n < 2 or i in (7, 8) else random.choice([None, float("nan"), -9999.0, -99.0])
            rows.append((f"s{i:03}", n, day, lon + 360 if i % 3 == 0 and lon < 0 else lon, lat, value))
    rows += [("nowhere", 1, days[0], -9999.0, 5.0, None), ("s001", 9, None, 0.0, 0.0, None), rows[0]]
    df = spark.createDataFrame(rows, "source_file string, line_no long, obs_date date, longitude double, latitude double, t double")
    got = {(r["source_file"], r["line_no"]): r for r in fill_from_nearest(df, ["t"]).collect()}

    names = sorted(at)
    lon, lat = np.radians(np.array([at[n] for n in names])).T
    xyz = np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1)
    has = lambda v: v is not None and v == v and v > -99
    missing = {(f, n) for f, n, day, *_, v in rows if day and f in at and not has(v)}
    assert set(got) == missing
    for f, n in missing:
        donors = np.array([names.index(r[0]) for r in rows if r[1] == n and has(r[5]) and r[0] != f])
        km = 2 * EARTH_KM * np.arcsin(np.linalg.norm(xyz[donors] - xyz[names.index(f)], axis=1) / 2)
        r = got[f, n]
        assert r["donor_file"] == names[donors[km.argmin()]] and r["distance_km"] == pytest.approx(km.min(), abs=1e-3)
        assert r["value"] == float(r["donor_file"][1:])


def test_without_gaps_or_donors(spark):
    df = spark.createDataFrame([("a", 1, date(2001, 1, 1), 1.0, 1.0, 5.0, None)], "source_file string, line_no long, obs_date date, longitude double, latitude double, t double, u double")
    assert fill_from_nearest(df, ["t"]).count() == 0
    assert fill_from_nearest(df, ["u"]).count() == 0


def test_many_gaps_are_not_sent_to_every_task(spark, monkeypatch):
    plans = []

    def kept(df, purpose):
        if purpose == "nearest":
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stored(df, purpose)

    monkeypatch.setattr(station_gaps, "stored", kept)
    monkeypatch.setattr(station_gaps, "_FEW", 10, raising=False)
    rows = [(f"s{i:03}", n, date(2001, 1, 1 + n), i / 2.0, i / 4.0, None if (i + n) % 3 else 1.0) for i in range(200) for n in range(3)]
    df = spark.createDataFrame(rows, "source_file string, line_no long, obs_date date, longitude double, latitude double, t double")
    assert fill_from_nearest(df, ["t"]).count() == sum(r[-1] is None for r in rows)
    assert plans and "Broadcast" not in plans[0]
