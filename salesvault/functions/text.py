"""Column expressions for cleaning extract text: null markers, numbers and dates.

Every function here returns a Spark ``Column`` built only from built-in SQL
functions, so all of it runs inside whole-stage code generation on the
executors.  Nothing is evaluated on the Python side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts that stand for "no value" in the sales extracts, compared after
# trimming surrounding spaces and ignoring case.  The empty text is one too.
NULL_MARKERS = ("", "NA", "N/A", "NULL", "NAN", "-")

# A number as the landing accepts it: optional sign, digits, optional point
# and digits, spaces around allowed; no thousands separators, no exponent.
NUMBER_PATTERN = r"^ *[+-]?[0-9]+(\.[0-9]+)? *\z"

# A phone as the landing accepts it: optional sign and at most 18 digits,
# so that the value always fits a bigint.
PHONE_PATTERN = r"^ *[+-]?[0-9]{1,18} *\z"

# Dates come month first (1/13/2025) and now and then in ISO form.
US_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Strings in the landing schema hold at most this many characters.
MAX_TEXT_LENGTH = 100


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: str | Column) -> Column:
    """Remove surrounding space characters only; tabs and other blanks stay."""
    return F.trim(col_of(c))


def is_marker(c: str | Column) -> Column:
    """True when a non-null text is a null marker.

    One call instead of a comparison per marker keeps the code that Spark generates for all fields small.
    """
    return F.find_in_set(F.upper(strip_spaces(c)), F.lit(",".join(NULL_MARKERS))) > 0


def unmark(c: str | Column) -> Column:
    """Null for markers and nulls, otherwise the text unchanged, byte for byte."""
    c = col_of(c)
    return F.when(~is_marker(c), c)


def normalise(c: str | Column) -> Column:
    """n(x): lower case with surrounding spaces removed; tabs are kept."""
    return F.trim(F.lower(col_of(c)))


def is_number(c: str | Column) -> Column:
    return col_of(c).rlike(NUMBER_PATTERN)


def is_phone(c: str | Column) -> Column:
    return col_of(c).rlike(PHONE_PATTERN)


def too_long(c: str | Column) -> Column:
    return F.char_length(col_of(c)) > MAX_TEXT_LENGTH


def parse_sale_date(c: str | Column) -> Column:
    """Sale date of a ``M/d/yyyy`` or ``yyyy-MM-dd`` text, spaces around ignored.

    Null for anything else, including texts of the right shape that name no
    real calendar day such as ``2/30/2024`` or ``13/45/2025``.
    """
    t = strip_spaces(c)
    return (
        F.when(t.rlike(US_DATE_PATTERN), F.try_to_date(t, "M/d/yyyy"))
        .when(t.rlike(ISO_DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))
    )


def whole_units(c: str | Column) -> Column:
    """Quantity as an int when it is digits optionally followed by ``.0``."""
    t = strip_spaces(c)
    return F.when(
        t.rlike(r"^[0-9]+(\.0)?\z"),
        F.regexp_extract(t, r"^([0-9]+)", 1).try_cast("int"),
    )


def to_amount(c: str | Column, scale_type: str = "decimal(18,2)", strict: bool = False) -> Column:
    """Decimal text to an exact decimal, rounding half up to cents.

    A number too large for the type becomes null; with ``strict`` it ends the
    query with an error instead.
    """
    t = strip_spaces(c)
    return F.when(t.rlike(NUMBER_PATTERN), t.cast(scale_type) if strict else t.try_cast(scale_type))


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")
