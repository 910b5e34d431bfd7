"""Column expressions shared by the pipeline: JSON typing, date keys, durations and rounding."""

from issueflow.functions.columns import (
    date_key,
    decimal_order,
    duration,
    half_away_ratio,
    half_away_round,
    mean_of_two_rounded,
    ntz_literal,
    repo_of_url,
    whole_seconds_between,
    word_list,
)
from issueflow.functions.json import (
    LINE_MALFORMED,
    LINE_SKIPPED,
    LINE_VALID,
    id_text,
    json_field,
    line_class,
    parse_document,
)

__all__ = [
    "LINE_MALFORMED",
    "LINE_SKIPPED",
    "LINE_VALID",
    "date_key",
    "decimal_order",
    "half_away_ratio",
    "duration",
    "half_away_round",
    "id_text",
    "json_field",
    "line_class",
    "mean_of_two_rounded",
    "ntz_literal",
    "parse_document",
    "repo_of_url",
    "whole_seconds_between",
    "word_list",
]
