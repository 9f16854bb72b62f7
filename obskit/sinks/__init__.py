"""Writers: CSV, size-capped Parquet, per-source outputs, statistics, centres and centroid text."""
