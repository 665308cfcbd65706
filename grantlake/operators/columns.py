"""Conform delivery headers to logical column names."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def header_mapping(
    headers: Sequence[str],
    aliases: Mapping[str, Sequence[str]],
    exact: bool = False,
) -> list[tuple[str, str]]:
    """Map each header to its logical name through per-column alias lists.

    For each logical column in list order, the earliest alias that matches a
    header renames it; a header is renamed at most once and other headers
    keep their name. Matching ignores case and outer white space unless
    ``exact``. Among headers that differ only in case or padding, the last
    one is the match. Returns ``(header, logical_name)`` in header order.
    """

    def norm(h: str) -> str:
        return h if exact else h.strip().lower()

    by_norm: dict[str, str] = {}
    for h in headers:
        by_norm[norm(h)] = h
    renamed: dict[str, str] = {}
    for target, candidates in aliases.items():
        for cand in candidates:
            src = by_norm.get(norm(cand))
            if src is not None and src not in renamed:
                renamed[src] = target
                break
    return [(h, renamed.get(h, h)) for h in headers]


def standardize_columns(
    df: DataFrame,
    aliases: Mapping[str, Sequence[str]],
    exact: bool = False,
    passthrough: Iterable[str] = (),
) -> DataFrame:
    """Rename ``df``'s columns to logical names (see :func:`header_mapping`).

    Columns in ``passthrough`` (landing columns) are never renamed. The
    rename is positional, so headers with dots or spaces need no quoting.
    """
    keep = set(passthrough)
    feed_headers = [c for c in df.columns if c not in keep]
    mapping = dict(header_mapping(feed_headers, aliases, exact))
    return df.toDF(*[mapping.get(c, c) if c not in keep else c for c in df.columns])


def ensure_columns(
    df: DataFrame,
    columns: Sequence[str],
    types: Mapping[str, T.DataType] | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Project ``df`` to ``columns`` in order, adding absent ones as nulls.

    ``keep`` columns (such as the source order) are carried after them.
    """
    types = types or {}
    present = set(df.columns)
    cols = []
    for name in columns:
        if name in present:
            cols.append(F.col(f"`{name}`"))
        else:
            cols.append(F.lit(None).cast(types.get(name, T.StringType())).alias(name))
    cols.extend(F.col(f"`{k}`") for k in keep if k not in columns)
    return df.select(*cols)


def column_presence(
    df: DataFrame, columns: Sequence[str]
) -> list[tuple[int, str, bool]]:
    """``(position, column, present)`` for each required column of ``df``."""
    present = set(df.columns)
    return [(i + 1, c, c in present) for i, c in enumerate(columns)]
