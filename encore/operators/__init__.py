"""Row-level and aggregate operators: enrichment joins, KPI aggregates, ranking, quality checks."""
