"""Column expressions that turn delimited-file text into typed values.

Session extracts arrive as text.  Every parser here is a plain Spark
expression (no Python UDF), so it stays inside whole-stage codegen and runs
with the scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values that count as missing, in addition to a real null.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>")

# Plain decimal or exponent notation: "12", "-3.5", ".5", "1e3", "2.5E-2".
# `\z` is the very end of the text; `$` would let a final line break pass.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DAY_PATTERN = r"^[0-9]{8}\z"

# Leading and trailing white space in the Unicode sense, tabs included.
OUTER_SPACE_PATTERN = r"(?U)^\s+|\s+$"


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: Column | str) -> Column:
    """True when the value is null or one of the missing-value tokens."""
    c = _as_column(c)
    return c.isNull() | c.isin(*MISSING_TOKENS)


def missing_to_null(c: Column | str) -> Column:
    """Null for missing tokens, the text itself otherwise."""
    c = _as_column(c)
    return F.when(~c.isin(*MISSING_TOKENS), c)


# No missing-value token matches the number and day patterns below, so the
# parsers test the pattern alone: one regular expression and one cast per
# value, which keeps the generated code small and fast.


def parse_decimal(c: Column | str) -> Column:
    """Double from decimal or exponent text; null for junk, tokens and infinities."""
    c = _as_column(c)
    value = c.try_cast("double")
    return F.when(c.rlike(DECIMAL_PATTERN) & (F.abs(value) != F.lit(float("inf"))), value)


def parse_count(c: Column | str) -> Column:
    """Whole count from decimal text, truncated toward zero; null when invalid."""
    return parse_decimal(c).try_cast("bigint")


def parse_integer(c: Column | str) -> Column:
    """Long from plain integer text only ("12", "-3"); null otherwise."""
    c = _as_column(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("bigint"))


def parse_day(c: Column | str) -> Column:
    """Date from exactly eight digits forming a valid yyyyMMdd day, else null."""
    c = _as_column(c)
    return F.when(c.rlike(DAY_PATTERN), F.try_to_date(c, "yyyyMMdd"))


def strip_outer_space(c: Column | str) -> Column:
    return F.regexp_replace(_as_column(c), OUTER_SPACE_PATTERN, "")


def normalize_category(c: Column | str, upper: bool = False) -> Column:
    """Fill missing with 'unknown', fold case, then trim outer white space.

    Filling happens before case folding, so a missing value becomes
    'UNKNOWN' when the column is upper-cased.
    """
    filled = F.coalesce(missing_to_null(c), F.lit("unknown"))
    folded = F.upper(filled) if upper else F.lower(filled)
    return strip_outer_space(folded)


def nan_to_null(c: Column | str) -> Column:
    c = _as_column(c)
    return F.when(~F.isnan(c), c)
