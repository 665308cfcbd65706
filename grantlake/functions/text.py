"""Scalar Column expressions shared by every cleaner.

All helpers build JVM-side expressions, so they stay inside whole-stage
code generation; none evaluates Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property: tab, line feed, vertical
# tab, form feed, carriage return, space, next line, no-break space, ogham
# space mark, en quad through hair space (U+2000-U+200A), line separator,
# paragraph separator, narrow no-break space, medium mathematical space and
# ideographic space.
WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# Values that mean "missing" once stripped; the comparison is case-sensitive.
# These are the default missing-value markers of common CSV readers.
NULL_TOKENS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Literal columns reused across expressions, one set per Spark context.
_LITERALS: dict[tuple, Column] = {}


def _literal(key: tuple, build) -> Column:
    from pyspark import SparkContext

    ctx = id(SparkContext._active_spark_context)
    k = (ctx, *key)
    if k not in _LITERALS:
        _LITERALS[k] = build()
    return _LITERALS[k]


def _whitespace() -> Column:
    return _literal(("ws",), lambda: F.lit(WHITESPACE))


def _tokens(keep: tuple[str, ...]) -> Column:
    tokens = [t for t in NULL_TOKENS if t not in keep]
    return _literal(("tokens", keep), lambda: F.array(*[F.lit(t) for t in tokens]))


def strip(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.btrim(_col(c).cast("string"), _whitespace())


def _missing_stripped(s: Column, keep: tuple[str, ...]) -> Column:
    return s.isNull() | (s == F.lit("")) | F.array_contains(_tokens(keep), s)


def is_missing(c: Column | str, keep: tuple[str, ...] = ()) -> Column:
    """True when the value is null, blank, or a missing-value token.

    ``keep`` lists tokens that are real values for this column, such as
    ``NA`` (Namibia) in a country column.
    """
    return _missing_stripped(strip(c), tuple(keep))


def clean_text(c: Column | str, keep: tuple[str, ...] = ()) -> Column:
    """Stripped value, or null when the value is missing."""
    s = strip(c)
    return F.when(~_missing_stripped(s, tuple(keep)), s)


def full_name(first: Column | str, last: Column | str) -> Column:
    """Join two name parts with one space and strip the result.

    A missing part counts as the empty string; parts are not stripped one by
    one, so inner spacing and case are kept. The result may be empty.
    """

    def part(p: Column | str) -> Column:
        return F.when(is_missing(p), F.lit("")).otherwise(_col(p))

    return strip(F.concat(part(first), F.lit(" "), part(last)))


def iso_date(c: Column | str, formats: tuple[str, ...] = ()) -> Column:
    """Parse a stripped ``yyyy-mm-dd`` value naming a real date; else null.

    ``formats`` adds further Spark datetime patterns (e.g. ``MM/dd/yyyy``)
    tried in order when the value is not an ISO date.
    """
    s = strip(c)
    parsed = F.when(
        s.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(s, "yyyy-MM-dd")
    )
    if formats:
        parsed = F.coalesce(parsed, *[F.try_to_date(s, fmt) for fmt in formats])
    return parsed


def round_ratio(num: Column | str, den: Column | str, places: int = 4) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals.

    Both inputs are non-negative counts. The rounding is done on exact
    integers, ``floor((2 * num * 10^places + den) / (2 * den))``, so a tie is
    never lost to the binary rounding of a double quotient. A zero
    denominator gives null.
    """
    scale = 10**places
    n = _col(num).cast("long")
    d = _col(den).cast("long")
    numer = n * F.lit(2 * scale) + d
    denom = d * F.lit(2)
    whole = ((numer - F.pmod(numer, denom)) / denom).cast("long")
    return F.when(d > 0, whole.cast("double") / F.lit(float(scale)))


def thousands(n: Column | str) -> Column:
    """Decimal text with a comma every three digits, e.g. ``12,058``."""
    return F.format_number(_col(n).cast("long"), 0)
