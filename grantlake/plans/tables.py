"""Raw feeds of one folder and the clean tables built from them.

:class:`PatentTables` reads the five raw tables lazily and exposes each
clean table as a DataFrame; nothing runs until an action. A missing
optional feed acts as an empty table.
"""

from __future__ import annotations

import warnings
from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from grantlake.plans import cleaning
from grantlake.schemas import RAW_TABLES, REQUIRED_FEEDS, SOURCE_ORDER

# Columns of an absent raw feed, so cleaners see the usual headers.
_EMPTY_FEEDS = {
    "patents": "patent_id string, patent_date string, patent_title string, "
    "src_file string, src_line bigint, loaded_at timestamp",
    "abstracts": "patent_id string, patent_abstract string, "
    "src_file string, src_line bigint, loaded_at timestamp",
    "inventors": "patent_id string, inventor_id string, "
    "disambig_inventor_name_first string, disambig_inventor_name_last string, "
    "location_id string, src_file string, src_line bigint, loaded_at timestamp",
    "companies": "patent_id string, assignee_id string, "
    "disambig_assignee_individual_name_first string, "
    "disambig_assignee_individual_name_last string, "
    "disambig_assignee_organization string, "
    "src_file string, src_line bigint, loaded_at timestamp",
    "locations": "location_id string, disambig_country string, "
    "src_file string, src_line bigint, loaded_at timestamp",
}


def raw_table_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_raw_feed(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """One raw feed of ``folder``; see :func:`read_raw_feeds`."""
    path = raw_table_path(folder, RAW_TABLES[feed])
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if feed in REQUIRED_FEEDS:
            raise FileNotFoundError(f"required feed {feed!r} not found; tried {path}") from exc
        warnings.warn(f"feed {feed!r} not found at {path}; treating it as empty")
        return spark.createDataFrame([], _EMPTY_FEEDS[feed])


def read_raw_feeds(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The five raw feeds of ``folder`` keyed by logical feed name.

    The patents feed is required; any other absent feed warns and is
    replaced by an empty table with the usual headers.
    """
    return {feed: read_raw_feed(spark, folder, feed) for feed in RAW_TABLES}


class LazyFeeds(Mapping):
    """Raw feeds of a folder, each read the first time it is used."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self._read: dict[str, DataFrame] = {}

    def __getitem__(self, feed: str) -> DataFrame:
        if feed not in RAW_TABLES:
            raise KeyError(feed)
        if feed not in self._read:
            self._read[feed] = read_raw_feed(self._spark, self._folder, feed)
        return self._read[feed]

    def __iter__(self):
        return iter(RAW_TABLES)

    def __len__(self) -> int:
        return len(RAW_TABLES)


class PatentTables:
    """Clean tables over a set of raw feeds (all lazy DataFrames)."""

    def __init__(self, raw: Mapping[str, DataFrame], order_by=SOURCE_ORDER):
        self.raw = raw
        self.order_by = tuple(order_by)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "PatentTables":
        """Tables over the raw feeds of ``folder``, each read when first used."""
        return cls(LazyFeeds(spark, folder))

    @cached_property
    def locations(self) -> DataFrame:
        return cleaning.clean_locations(self.raw["locations"], self.order_by)

    @cached_property
    def abstracts(self) -> DataFrame:
        return cleaning.clean_abstracts(self.raw["abstracts"], self.order_by)

    @cached_property
    def abstract_lengths_lookup(self) -> DataFrame:
        return cleaning.abstract_length_lookup(self.raw["abstracts"], self.order_by)

    @cached_property
    def patent_records(self) -> DataFrame:
        return cleaning.patent_records(self.raw["patents"], self.order_by)

    @cached_property
    def patent_ids(self) -> DataFrame:
        """Distinct clean patent ids (one hash aggregate, no row picking)."""
        return cleaning.patent_ids(self.raw["patents"])

    @cached_property
    def patents(self) -> DataFrame:
        return cleaning.attach_abstracts(self.patent_records, self.abstracts).select(
            "patent_id", "title", "abstract", "filing_date", "year"
        )

    @cached_property
    def inventor_records(self) -> DataFrame:
        return cleaning.inventor_records(self.raw["inventors"], self.order_by)

    @cached_property
    def inventors(self) -> DataFrame:
        return cleaning.resolve_country(self.inventor_records, self.locations).select(
            "inventor_id", "name", "country"
        )

    @cached_property
    def company_records(self) -> DataFrame:
        return cleaning.company_records(self.raw["companies"], self.order_by)

    @cached_property
    def companies(self) -> DataFrame:
        return self.company_records.select("company_id", "name")

    @cached_property
    def inventor_pairs(self) -> DataFrame:
        return cleaning.inventor_pairs(self.raw["inventors"])

    @cached_property
    def company_pairs(self) -> DataFrame:
        return cleaning.company_pairs(self.raw["companies"])

    @cached_property
    def relationships(self) -> DataFrame:
        return cleaning.build_relationships(self.inventor_pairs, self.company_pairs)

    def clean(self) -> dict[str, DataFrame]:
        """The five clean tables by name."""
        return {
            "locations": self.locations,
            "patents": self.patents,
            "inventors": self.inventors,
            "companies": self.companies,
            "relationships": self.relationships,
        }
