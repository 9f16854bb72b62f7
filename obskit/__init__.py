"""obskit: cleaning, standardising and clustering large tables of weather observations on Spark.

Every operator is a function from DataFrames to DataFrames built on Spark's DataFrame API, so
Catalyst prunes columns, pushes filters into the scan and plans the shuffles. Only small,
bounded results (statistics, centroids, per-file headers) ever reach the Spark driver.
"""

from obskit.features import FEATURES

__all__ = ["FEATURES"]
