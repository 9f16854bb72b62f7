"""DataFrame-to-DataFrame operators: schema, cleaning, statistics, sampling and clustering."""
