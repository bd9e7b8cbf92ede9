"""Generic DataFrame operators: lookups, deduplication, checks, history,
graphs, sampling and quantiles."""
