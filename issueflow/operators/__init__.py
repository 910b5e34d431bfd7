"""Reusable DataFrame operators: current-record selection, keyed merges, calendars,
data-quality checks, exact and approximate quantiles, and per-group top-k."""
