"""Landing: apply the fixed 17-column landing schema to extract lines.

Null markers become nulls, phone lands as ``bigint`` and price as ``double``;
every other field stays text, byte for byte.  A line is invalid when a field
is longer than 100 characters, the phone is not a whole number of at most 18
digits, or a price or amount is not a plain decimal number.  One invalid line
rejects its whole file, so that a half-landed file can never reach the vault.

The validation runs as projections over the lines, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesvault.functions.text import is_marker, is_number, is_phone, too_long, unmark
from salesvault.sources.extracts import FIELDS

PHONE_FIELD = "phone"
PRICE_FIELD = "price"
AMOUNT_FIELDS = ("total_amount", "cost", "profit")


def failure_reason(field: str, value: Column) -> Column:
    """The field's name and, after a space, why its marker-cleaned value breaks the landing schema; or null."""
    rule = F.when(too_long(value), F.lit(f"{field} too_long"))
    if field == PHONE_FIELD:
        rule = rule.when(~is_phone(value), F.lit(f"{field} bad_phone"))
    elif field == PRICE_FIELD:
        rule = rule.when(~is_number(value), F.lit(f"{field} bad_price"))
    elif field in AMOUNT_FIELDS:
        rule = rule.when(~is_number(value), F.lit(f"{field} bad_amount"))
    return rule


def first_failure(reasons: dict[str, Column]) -> Column:
    """Struct(field, reason) of the first failing field in file order, or null."""
    first = F.coalesce(*[reasons[f] for f in FIELDS])
    part = lambda n: F.split_part(first, F.lit(" "), F.lit(n))
    return F.when(first.isNotNull(), F.struct(part(1).alias("field"), part(2).alias("reason")))


def typed_fields(cleaned: dict[str, Column]) -> list[Column]:
    """The 17 landing columns from marker-cleaned text, phone and price typed."""
    out = []
    for f in FIELDS:
        c = cleaned[f]
        if f == PHONE_FIELD:
            c = F.when(is_phone(c), F.trim(c).try_cast("bigint"))
        elif f == PRICE_FIELD:
            c = F.when(is_number(c), F.trim(c).try_cast("double"))
        out.append(c.alias(f))
    return out


def check_lines(lines: DataFrame, key_cols: tuple[str, ...] = ("batch_id", "line_no"),
                layout: Column | None = None) -> DataFrame:
    """Typed landing columns plus ``failure`` (null when the line is valid).

    ``layout`` is an optional column holding 15 or 17; 15-column files get
    null cost and profit whatever their lines carry.  The work is split into
    three projections (clean markers, find each field's failure, type and
    pick the first failure) so that no expression is evaluated twice and the
    generated code stays small enough to be compiled.
    """
    cleaned = {f: unmark(f) for f in FIELDS}
    if layout is not None:
        for f in ("cost", "profit"):
            cleaned[f] = F.when(layout != 15, cleaned[f])
    step1 = lines.select(*key_cols, *[cleaned[f].alias(f) for f in FIELDS])
    step2 = step1.select("*", *[failure_reason(f, F.col(f)).alias(f"why_{f}") for f in FIELDS])
    return step2.select(
        *key_cols,
        *typed_fields({f: F.col(f) for f in FIELDS}),
        first_failure({f: F.col(f"why_{f}") for f in FIELDS}).alias("failure"),
    )


def landing_rejects(lines: DataFrame) -> DataFrame:
    """Every invalid line with the first field and rule it breaks."""
    checked = check_lines(lines)
    return checked.where(F.col("failure").isNotNull()).select(
        "batch_id", "line_no", F.col("failure.field").alias("field"), F.col("failure.reason").alias("reason")
    )


def null_marker_profile(lines: DataFrame) -> DataFrame:
    """Per field: lines, true nulls, marker texts and distinct marker texts.

    One pass with partial aggregation: every field is unpivoted into
    ``(column, value)`` pairs, then counted per column.
    """
    pairs = lines.select(
        F.inline(
            F.array(*[F.struct(F.lit(f).alias("column"), F.col(f).alias("value")) for f in FIELDS])
        )
    )
    return pairs.groupBy("column").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("value").isNull()).alias("true_nulls"),
        F.count_if(F.col("value").isNotNull() & is_marker("value")).alias("markers"),
        F.count_distinct(F.when(is_marker("value"), F.col("value"))).alias("distinct_markers"),
    )
