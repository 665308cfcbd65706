"""Column-level helpers (stripping, missing values, names, dates, ratios)."""

from grantlake.functions.text import (
    NULL_TOKENS,
    WHITESPACE,
    clean_text,
    full_name,
    is_missing,
    iso_date,
    round_ratio,
    strip,
    thousands,
)

__all__ = [
    "NULL_TOKENS",
    "WHITESPACE",
    "clean_text",
    "full_name",
    "is_missing",
    "iso_date",
    "round_ratio",
    "strip",
    "thousands",
]
