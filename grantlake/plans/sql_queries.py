"""Parameterised Spark SQL over the published tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def run_sql(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    text: str,
    args: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run ``text`` over ``tables`` with named parameter markers bound.

    Tables are referenced as ``{patents}``, ``{inventors}``, ``{companies}``
    and ``{relationships}``; Spark binds each placeholder to its DataFrame
    for this query only. Values for ``:name`` markers come from ``args``.
    Catalyst plans the query like any DataFrame.
    """
    return spark.sql(text, args=dict(args or {}), **dict(tables))
