"""Table layouts, header aliases and feed names.

Clean tables have fixed declared types. Raw feeds keep the delivery's own
headers; the alias lists below map them to logical column names.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Columns added when a delivery file is landed; they give the source order.
LANDING_COLUMNS = ("src_file", "src_line", "loaded_at")
SOURCE_ORDER = ("src_file", "src_line")

# Declared types of the published tables.
CLEAN_SCHEMAS: dict[str, T.StructType] = {
    "patents": T.StructType(
        [
            T.StructField("patent_id", T.StringType()),
            T.StructField("title", T.StringType()),
            T.StructField("abstract", T.StringType()),
            T.StructField("filing_date", T.DateType()),
            T.StructField("year", T.IntegerType()),
        ]
    ),
    "inventors": T.StructType(
        [
            T.StructField("inventor_id", T.StringType()),
            T.StructField("name", T.StringType()),
            T.StructField("country", T.StringType()),
        ]
    ),
    "companies": T.StructType(
        [
            T.StructField("company_id", T.StringType()),
            T.StructField("name", T.StringType()),
        ]
    ),
    "relationships": T.StructType(
        [
            T.StructField("patent_id", T.StringType()),
            T.StructField("inventor_id", T.StringType()),
            T.StructField("company_id", T.StringType()),
        ]
    ),
    "locations": T.StructType(
        [
            T.StructField("location_id", T.StringType()),
            T.StructField("country", T.StringType()),
        ]
    ),
}

# Required logical columns per feed, in output order.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "patents": ("patent_id", "title", "abstract", "filing_date", "year"),
    "inventors": ("inventor_id", "name", "country"),
    "companies": ("company_id", "name"),
    "relationships": ("patent_id", "inventor_id", "company_id"),
    "locations": ("location_id", "country"),
}

# Header aliases: logical column -> accepted source headers, earliest first.
# Matching ignores case and outer white space.
COLUMN_ALIASES: dict[str, dict[str, tuple[str, ...]]] = {
    "patents": {
        "patent_id": ("patent_id", "id", "patent_number", "patent"),
        "title": ("title", "patent_title"),
        "abstract": ("abstract", "patent_abstract"),
        "filing_date": ("filing_date", "date", "application_date", "patent_date"),
    },
    "inventors": {
        "inventor_id": ("inventor_id", "id", "inventor"),
        "name_first": (
            "name_first",
            "inventor_name_first",
            "first_name",
            "disambig_inventor_name_first",
        ),
        "name_last": (
            "name_last",
            "inventor_name_last",
            "last_name",
            "disambig_inventor_name_last",
        ),
        "name": ("name", "inventor_name", "full_name"),
        "country": ("country", "country_code", "inventor_country"),
        "location_id": ("location_id",),
    },
    "companies": {
        "company_id": ("company_id", "id", "assignee_id"),
        "name": (
            "name",
            "company",
            "assignee_name",
            "organization",
            "disambig_assignee_organization",
        ),
    },
    "locations": {
        "location_id": ("location_id", "id"),
        "country": ("country", "country_code", "disambig_country"),
    },
}

# The abstract feed is matched on exact header names, not through aliases.
ABSTRACT_ID_HEADER = "patent_id"
ABSTRACT_TEXT_HEADERS = ("patent_abstract", "abstract")

# Assignee individual-name headers (exact names).
INDIVIDUAL_FIRST = "disambig_assignee_individual_name_first"
INDIVIDUAL_LAST = "disambig_assignee_individual_name_last"

# Raw table per logical feed, and the key column of each raw table.
RAW_TABLES: dict[str, str] = {
    "patents": "raw_patents",
    "abstracts": "raw_abstracts",
    "inventors": "raw_inventors",
    "companies": "raw_assignees",
    "locations": "raw_locations",
}
RAW_KEYS: dict[str, str] = {
    "raw_patents": "patent_id",
    "raw_abstracts": "patent_id",
    "raw_inventors": "inventor_id",
    "raw_assignees": "assignee_id",
    "raw_locations": "location_id",
}

# Delivery file stems per feed, tried in order (each as .csv, then .tsv).
FEED_STEMS: dict[str, tuple[str, ...]] = {
    "patents": ("patents", "g_patent"),
    "abstracts": ("abstracts", "g_patent_abstract"),
    "inventors": ("inventors", "g_inventor_disambiguated"),
    "companies": ("companies", "g_assignee_disambiguated"),
    "locations": ("locations", "g_location_disambiguated"),
}
FEED_SUFFIXES = (".csv", ".tsv")
REQUIRED_FEEDS = ("patents",)

# Defaults that replace missing values.
UNKNOWN_TITLE = "Unknown Title"
UNKNOWN_INVENTOR = "Unknown Inventor"
UNKNOWN_COMPANY = "Unknown Company"
UNKNOWN_COUNTRY = "UNK"
# In country columns the code NA (Namibia) is a value, not a missing marker.
COUNTRY_KEEP = ("NA",)
