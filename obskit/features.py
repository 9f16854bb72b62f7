"""The eight weather features and the cleaning presets built on them.

The values in this module define results: the feature order, the sentinel codes of the raw
station files and the physical clamp bounds. They define the project's data.
"""

from __future__ import annotations

# Feature order used everywhere (positional point files rely on it).
FEATURES: list[str] = [
    "longitude",
    "latitude",
    "elevation",
    "max_temperature",
    "min_temperature",
    "precipitation",
    "wind",
    "relative_humidity",
]

# The extra numeric column some station files carry; never a clustering feature.
SOLAR = "solar"

# Columns trimmed and scaled by the audit cleaning, in trim order.
AUDIT_COLUMNS: list[str] = [
    "max_temperature",
    "min_temperature",
    "precipitation",
    "wind",
    "relative_humidity",
]

# Sentinel (error) codes written by the station loggers.
SENTINELS_FEATURE: tuple[float, ...] = (-9999.0, -999.0, -99.0)  # feature cleaning
SENTINELS_STRICT: tuple[float, ...] = (-9999.0,)  # strict and audit cleaning

# Physical clamp bounds (lower, upper); None means unbounded on that side.
BOUNDS_FEATURE: dict[str, tuple[float | None, float | None]] = {
    "longitude": (-180.0, 180.0),
    "latitude": (-90.0, 90.0),
    "max_temperature": (-50.0, 60.0),
    "min_temperature": (-50.0, 60.0),
    "precipitation": (0.0, None),
    "wind": (0.0, None),
}
BOUNDS_STRICT: dict[str, tuple[float | None, float | None]] = {
    **BOUNDS_FEATURE,
    "relative_humidity": (0.0, 100.0),
}

# Columns compressed with ln(1 + x).
LOG_COLUMNS: list[str] = ["precipitation", "wind"]

# A humidity column is a percentage when its 0.99 quantile exceeds this.
HUMIDITY_PERCENT_QUANTILE = 0.99
HUMIDITY_PERCENT_THRESHOLD = 1.5

# Words a station file uses for "no value".
MISSING_TOKENS: tuple[str, ...] = ("", "na", "n/a", "nan", "null")

# Candidate numbers of clusters for the silhouette sweep.
K_CANDIDATES: list[int] = [3, 4, 5, 6, 7, 8, 9, 10, 12, 15]

DEFAULT_SEED = 42
