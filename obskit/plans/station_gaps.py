"""Fill missing temperatures from the nearest station that has one for the day. The query takes ``(spark, root)``,
where ``root`` is the folder holding ``observations.parquet``."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from obskit.features import SENTINELS_FEATURE
from obskit.functions.columns import to_null
from obskit.session import stored
from obskit.sources.tables import read_table

EARTH_KM = 6371.0
#: Stations expected within reach of each other in the first search, and how much further each later one reaches.
_NEARBY, _FURTHER = 4, 4
#: Gaps that are few enough to be sent to every task instead of dealing out all readings again.
_FEW = 20_000
_KEY = ["obs_date", "feature"]


def station_places(rows: DataFrame) -> DataFrame:
    """Each ``source_file`` with its most frequent possible pair of coordinates; ties go to the smaller ones."""
    pairs = rows.where("longitude BETWEEN -180 AND 360 AND latitude BETWEEN -90 AND 90").groupBy("source_file", "longitude", "latitude").count()
    first = F.min(F.struct((-F.col("count")).alias("n"), "longitude", "latitude"))
    return pairs.groupBy("source_file").agg(first.alias("p")).select("source_file", "p.longitude", "p.latitude")


def _on_sphere(places: DataFrame) -> DataFrame:
    """Places with longitudes brought to [0, 360) and points (``x``, ``y``, ``z``) on a sphere of radius 1."""
    east = F.round(F.pmod(F.col("longitude") + 360, F.lit(360.0)), 9)
    lon, lat = F.radians("longitude"), F.radians("latitude")
    return places.withColumn("longitude", east).withColumns({"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)})


def _distance_km(a: str, b: str) -> Column:
    lat = [F.radians(F.col(f"{s}.latitude")) for s in (a, b)]
    half = lambda angle: F.pow(F.sin(angle / 2), 2)
    h = half(lat[0] - lat[1]) + F.cos(lat[0]) * F.cos(lat[1]) * half(F.radians(F.col(f"{a}.longitude") - F.col(f"{b}.longitude")))
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def nearest_readings(asked: DataFrame, readings: DataFrame, places: DataFrame) -> DataFrame:
    """For each ``(source_file, obs_date, feature)`` asked for, the ``value`` of the nearest other station with a reading,
    with ``donor_file`` and ``distance_km``. Ties (to the millimetre) go to the first donor by name.

    ``readings`` holds ``(source_file, obs_date, feature, value)`` and ``places`` one row per station. The sphere is cut into
    cubes, and only stations in the eight cubes around a gap's station are compared. What is still open, or could have a
    nearer donor outside, is searched again in larger cubes, up to the whole sphere. The first cubes are the smaller the
    more stations there are, so the work per reading doesn't grow with their number."""
    places = stored(_on_sphere(places), "station-places")
    donors = stored(readings.join(places, "source_file"), "donors")
    open_ = stored(asked.join(places, "source_file"), "open-gaps")
    reach = math.sqrt(4 * math.pi * _NEARBY / max(1, places.count()))
    found: list[DataFrame] = []
    while gaps := open_.count():
        whole = reach >= 1
        # Each gap becomes several rows, which the planner's estimate from the file's size leaves out.
        best = stored(_nearest_in_reach(open_, donors, None if whole else reach, "broadcast" if gaps <= _FEW else "shuffle_hash"), "nearest")
        if whole:
            found.append(best)
            break
        # All stations within reach lie in the cubes searched, so nothing nearer was missed.
        sure = best.where(F.col("distance_km") <= 2 * EARTH_KM * math.asin(reach / 2) * (1 - 1e-9))
        found.append(sure)
        open_ = stored(open_.join(sure.select("source_file", *_KEY), ["source_file", *_KEY], "left_anti"), "open-gaps")
        reach *= _FURTHER
    if not found:
        return asked.select("source_file", *_KEY, F.lit(0.0).alias("value"), "source_file", F.lit(0.0)).toDF(*_FOUND).limit(0)
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


_FOUND = ["source_file", *_KEY, "value", "donor_file", "distance_km"]


def _nearest_in_reach(asked: DataFrame, donors: DataFrame, reach: float | None, how: str) -> DataFrame:
    """The nearest donor in the cubes that hold everything within ``reach`` (on a sphere of radius 1), or anywhere
    without one. ``how`` is the join hint for the gaps."""
    cubes: Sequence[str] = ()
    if reach:
        cubes = ("cx", "cy", "cz")
        # Cubes are twice as wide as the reach, so it touches two along each axis.
        cube = lambda at: F.floor(at / (2 * reach)).cast("int")
        donors = donors.withColumns({c: cube(F.col(c[1])) for c in cubes})
        for c in cubes:
            first = cube(F.col(c[1]) - reach)
            asked = asked.withColumn(c, F.explode(F.array(first, first + 1)))
    a, d = asked.hint(how).alias("a"), donors.alias("d")
    same = F.col("a.source_file") != F.col("d.source_file")
    for c in (*_KEY, *cubes):
        same &= F.col(f"a.{c}") == F.col(f"d.{c}")
    km = _distance_km("a", "d")
    best = F.min(F.struct(F.round(km, 6).alias("near"), F.col("d.source_file").alias("donor_file"), km.alias("distance_km"), F.col("d.value").alias("value")))
    key = ["source_file", *_KEY]
    return a.join(d, same).groupBy(*(F.col(f"a.{c}").alias(c) for c in key)).agg(best.alias("b")).select(*key, "b.value", "b.donor_file", "b.distance_km")


def fill_from_nearest(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """One row per value of ``features`` that is missing in ``rows`` and that another station has for the same day: ``source_file``,
    ``line_no``, ``feature``, ``value``, ``donor_file`` and ``distance_km``.

    Of several readings for a day, the donor's last line counts. Copies of a line count once. Stations without a
    possible position take no part, nor do rows without a date. Filled values are never passed on."""
    each = F.explode(F.array(*(F.struct(F.lit(c).alias("feature"), to_null(c, SENTINELS_FEATURE).alias("value")) for c in features)))
    values = rows.where("obs_date IS NOT NULL").select("source_file", "line_no", "obs_date", each.alias("e")).select("source_file", "line_no", "obs_date", "e.*")
    readings = values.where("value IS NOT NULL").groupBy("source_file", *_KEY).agg(F.max_by("value", "line_no").alias("value"))
    missing = values.where("value IS NULL").drop("value").distinct()
    places = station_places(rows.dropDuplicates(["source_file", "line_no"]))
    found = nearest_readings(missing.select("source_file", *_KEY).distinct(), readings, places)
    return missing.join(found, ["source_file", *_KEY]).select("source_file", "line_no", "feature", "value", "donor_file", "distance_km")


def fill_from_nearest_station(spark: SparkSession, root: str) -> DataFrame:
    """Missing temperatures with the same day's reading of the nearest other station, and how far away that is."""
    rows = read_table(spark, root, "observations").select("source_file", "line_no", "obs_date", "longitude", "latitude", "max_temperature", "min_temperature")
    return fill_from_nearest(rows, ["max_temperature", "min_temperature"])
