"""Weather regimes and climate zones: what kinds of weather the observations hold, where they lie
on the map, and how much of each a station sees. Each query takes ``(spark, root)``, where
``root`` is the folder holding ``observations.parquet``."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from obskit.features import BOUNDS_FEATURE, FEATURES, LOG_COLUMNS
from obskit.operators import clean, kmeans, stats
from obskit.plans.cleaning import clean_feature
from obskit.session import shared_folder, stored
from obskit.sinks import files
from obskit.sources.tables import read_table

ID = ("source_file", "line_no")


@dataclass
class Regimes:
    """Standardised rows (``points``), the mean and std they were standardised with, and the centres."""

    points: DataFrame
    stats: dict[str, tuple[float, float]]
    centers: list[list[float]]

    def labelled(self) -> DataFrame:
        return kmeans.assign(self.points, FEATURES, self.centers)

    def summary(self) -> DataFrame:
        """``(cluster, <features>, count)`` after one more update."""
        return kmeans.summarize(self.points, FEATURES, self.centers)


def first_distinct(df: DataFrame, cols: Sequence[str], k: int, order_by: Sequence[str]) -> list[list[float]]:
    """The first ``k`` distinct points in ``order_by`` order, each placed by its first row."""
    first = df.groupBy(*cols).agg(F.min(F.struct(*order_by)).alias("_first")).orderBy("_first").limit(k)
    out = [[float(r[c]) for c in cols] for r in first.collect()]
    if len(out) < k:
        raise kmeans.NotEnoughSeedsError(f"need {k} distinct seed points, found {len(out)}")
    return out


def fit(rows: DataFrame, k: int, order_by: Sequence[str], tol: float = 1e-3, max_iter: int = 20) -> Regimes:
    """Standardise ``rows`` by their population figures and cluster them with Lloyd's algorithm from
    the first ``k`` distinct points in ``order_by`` order.

    The rows are read once per iteration, so pass them stored."""
    wide = rows.withColumns({c: F.col(c).cast("double") for c in FEATURES})
    st = stats.stats_dict(stats.feature_stats(wide, FEATURES, ddof=0, zero_std="one"))
    points = stats.standardize(wide, st)
    seeds = first_distinct(points, FEATURES, k, order_by)
    run = kmeans.lloyd(points.select(*FEATURES), FEATURES, seeds, max_iter=max_iter, tol=tol)
    return Regimes(points, st, run.centers)


def observed_regimes(spark: SparkSession, root: str, keep: tuple[str, ...] = ID) -> Regimes:
    """Four regimes of the cleaned observations; ``keep`` names the columns their rows keep."""
    cleaned = clean_feature(read_table(spark, root, "observations"), keep=keep)
    return fit(stored(cleaned, "regimes"), 4, ID)


def weather_regimes(spark: SparkSession, root: str) -> DataFrame:
    """The typical weather regimes in standardised units, with their sizes."""
    return observed_regimes(spark, root).summary()


def in_natural_units(centers: DataFrame, st: dict[str, tuple[float, float]]) -> DataFrame:
    """Standardised centres in degrees, metres, °C, mm and m/s.

    Rounding may carry a centre just past a bound that all of its rows respect, such as longitude
    180, so the cleaning bounds apply again."""
    back = {c: F.col(c) * F.lit(s) + F.lit(m) for c, (m, s) in st.items()}
    return clean.clip(centers.withColumns({c: F.expm1(v) if c in LOG_COLUMNS else v for c, v in back.items()}), BOUNDS_FEATURE)


def regime_map_centers(spark: SparkSession, root: str) -> DataFrame:
    """The weather regimes in natural units, also written as JSON lines for the map."""
    found = observed_regimes(spark, root)
    folder = f"{shared_folder(spark, 'map')}/centers"
    centers = in_natural_units(found.summary(), found.stats)
    files.write_centers_json_lines(centers, folder)
    return spark.read.schema(centers.schema).json(folder)


def regime_shares(labelled: DataFrame) -> DataFrame:
    """Rows per station file, year of ``obs_date`` and ``cluster``, as ``count``, as a share of the
    file's year and, for all years together, as a share of the file. Rows without a date have a null year."""
    counts = labelled.groupBy("source_file", F.year("obs_date").alias("year"), "cluster").agg(F.count(F.lit(1)).alias("count"))
    total = lambda *by: F.sum("count").over(Window.partitionBy("source_file", *by))
    return counts.select("source_file", "year", "cluster", "count", (F.col("count") / total("year")).alias("year_share"),
                         (total("cluster") / total()).alias("file_share"))


def cluster_profile_by_station(spark: SparkSession, root: str) -> DataFrame:
    """Which regimes each station sees in each year, to find stations that change over time."""
    return regime_shares(observed_regimes(spark, root, (*ID, "obs_date")).labelled())


def station_means(rows: DataFrame) -> DataFrame:
    """Mean of each feature and ``count`` of rows per station file; re-delivered lines count once.

    Lines are dealt out one by one to find their copies, so no task holds all lines of a long station file."""
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    once = rows.repartition(parts, *ID).dropDuplicates(list(ID))
    return once.groupBy("source_file").agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in FEATURES], F.count(F.lit(1)).alias("count"))


def station_climate_zones(spark: SparkSession, root: str) -> DataFrame:
    """Six climate zones of stations with similar average weather, with each station's place."""
    means = stored(station_means(clean_feature(read_table(spark, root, "observations"))), "stations")
    place = means.withColumns({"at_longitude": F.col("longitude"), "at_latitude": F.col("latitude")})
    zones = fit(place, 6, ["source_file"]).labelled()
    return zones.select("source_file", F.col("at_longitude").alias("longitude"), F.col("at_latitude").alias("latitude"), "count",
                        F.col("cluster").alias("zone"))
