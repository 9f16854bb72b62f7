"""What happens at a station from day to day: heat waves, changes of the weather regime and the trend of
temperature. Each query takes ``(spark, root)``, where ``root`` is the folder holding ``observations.parquet``.

Rows are first reduced to one per station file and day, so that whatever a file holds, the windows over
its days are no longer than the calendar."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from obskit.features import BOUNDS_FEATURE, SENTINELS_FEATURE
from obskit.functions.columns import clamp, to_null
from obskit.plans.regimes import ID, observed_regimes
from obskit.sources.tables import read_table


def by_day() -> WindowSpec:
    return Window.partitionBy("source_file").orderBy("obs_date")


def last_of_day(rows: DataFrame, values: Mapping[str, Column]) -> DataFrame:
    """``(source_file, obs_date, <values>)`` with the values of each day's highest ``line_no``, which corrects earlier ones."""
    return rows.groupBy("source_file", "obs_date").agg(*(F.max_by(v, "line_no").alias(name) for name, v in values.items()))


def hot_spells(days: DataFrame, least_days: int = 3) -> DataFrame:
    """Runs of at least ``least_days`` consecutive days whose ``value`` is above the file's threshold: the smallest of
    its values with at least 90 % of its days at or below it.

    ``days`` holds ``(source_file, obs_date, value)``, one row per file and day, without nulls. A day that is missing ends a run."""
    file = Window.partitionBy("source_file")
    ranked = days.withColumns({"place": F.row_number().over(file.orderBy("value")), "n": F.count(F.lit(1)).over(file)})
    marked = ranked.withColumn("threshold", F.min(F.when(10 * F.col("place") >= 9 * F.col("n"), F.col("value"))).over(file))
    hot = marked.where("value > threshold")
    # Consecutive days share the day that lies as far before each as the day's place among the hot ones.
    runs = hot.withColumn("run", F.date_sub("obs_date", F.row_number().over(by_day()))).groupBy("source_file", "run").agg(
        F.min("obs_date").alias("first_day"), F.max("obs_date").alias("last_day"), F.count(F.lit(1)).cast("int").alias("days"),
        F.max("value").alias("peak"), F.first("threshold").alias("threshold"))
    return runs.where(F.col("days") >= least_days).drop("run")


def heat_waves(spark: SparkSession, root: str) -> DataFrame:
    """Heat waves of every station: three or more unusually hot days in a row."""
    value = clamp(to_null("max_temperature", SENTINELS_FEATURE), *BOUNDS_FEATURE["max_temperature"])
    rows = read_table(spark, root, "observations").select(*ID, "obs_date", value.alias("value"))
    return hot_spells(last_of_day(rows.dropna(subset=["obs_date", "value"]), {"value": F.col("value")}))


def next_day_changes(days: DataFrame) -> DataFrame:
    """How often each ``cluster`` is followed by each on the next calendar day, and the share of that among all its next days.

    ``days`` holds ``(source_file, obs_date, cluster)``, one row per file and day."""
    following = days.select(F.col("cluster").alias("from_cluster"), F.lead("cluster").over(by_day()).alias("to_cluster"),
                            F.date_diff(F.lead("obs_date").over(by_day()), "obs_date").alias("gap"))
    counts = following.where("gap = 1").groupBy("from_cluster", "to_cluster").agg(F.count(F.lit(1)).alias("count"))
    return counts.withColumn("share", F.col("count") / F.sum("count").over(Window.partitionBy("from_cluster")))


def regime_transitions(spark: SparkSession, root: str) -> DataFrame:
    """How likely each weather regime is to last until the next day, or to give way to another."""
    rows = observed_regimes(spark, root, (*ID, "obs_date")).labelled().where("obs_date IS NOT NULL")
    return next_day_changes(last_of_day(rows, {"cluster": F.col("cluster")}))


def temperature_trends(days: DataFrame) -> DataFrame:
    """Per file, the number of ``months`` with an anomaly and the least-squares ``trend`` through them per ten years.

    A month's anomaly is its mean less the mean of all the file's months of that name, which takes out the
    seasons; months of a name that occurs once have none. ``days`` holds ``(source_file, obs_date, value)``; a
    file whose rows all lack the value has 0 months and no trend."""
    month = days.groupBy("source_file", F.year("obs_date").alias("year"), F.month("obs_date").alias("month")).agg(F.avg("value").alias("mean"))
    same_name = Window.partitionBy("source_file", "month")
    anomaly = F.when(F.count("mean").over(same_name) > 1, F.col("mean") - F.avg("mean").over(same_name))
    decades = (F.col("year") * 12 + F.col("month")) / 120
    found = month.select("source_file", anomaly.alias("anomaly"), decades.alias("decades"))
    return found.groupBy("source_file").agg(F.count("anomaly").alias("months"), F.regr_slope("anomaly", "decades").alias("trend"))


def station_temperature_trend(spark: SparkSession, root: str) -> DataFrame:
    """Whether each station is getting warmer, in °C per decade."""
    high, low = (to_null(c, SENTINELS_FEATURE) for c in ("max_temperature", "min_temperature"))
    bounds = BOUNDS_FEATURE["max_temperature"]
    value = F.when(F.col("obs_date").isNotNull() & (high >= low), (clamp(high, *bounds) + clamp(low, *bounds)) / 2)
    rows = read_table(spark, root, "observations").select(*ID, "obs_date", value.alias("value"))
    # Unusable rows lose their day, so that they keep their file in the result but never stand for a day.
    rows = rows.withColumn("obs_date", F.when(F.col("value").isNotNull(), F.col("obs_date")))
    return temperature_trends(last_of_day(rows, {"value": F.col("value")}))
