"""Business keys, hash keys and change fingerprints of the sales vault.

The key formulas follow one rule: ``H(a, b, ...)`` is the lower-case hex MD5
of the arguments concatenated with no separator, a null argument counting as
the empty text.  ``concat_ws`` is the Spark function with exactly that null
behaviour; plain ``concat`` would turn the whole key null.

Keys are built from normalised text, ``n(x) = trim(lower(x))``, so case and
surrounding spaces of ids and names do not create new keys, while a rename
does (the name is part of an entity's hash key).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesvault.functions.text import col_of, normalise, strip_spaces

# How the names of all columns with hashes begin.
HASH_PREFIXES = ("bk_", "hk_", "hd_", "hash_diff")


def md5_of(*parts: str | Column, sep: str = "") -> Column:
    """H(parts...): MD5 of the parts joined by ``sep``, nulls skipped."""
    return F.md5(F.concat_ws(sep, *[col_of(p) for p in parts]))


def packed(df: DataFrame) -> DataFrame:
    """``df`` with its keys and change hashes as 16 bytes instead of 32 hex digits, in the same order.

    Hashes don't compress, and they are most of what a load shuffles.
    """
    return df.withColumns({c: F.unhex(c) for c in df.columns if c.startswith(HASH_PREFIXES)})


def unpacked(df: DataFrame) -> DataFrame:
    """Undoes :func:`packed`."""
    return df.withColumns({c: F.lower(F.hex(c)) for c in df.columns if c.startswith(HASH_PREFIXES)})


def business_key(raw_id: str | Column) -> Column:
    """bk = H(n(id)); null when the id is null."""
    n = normalise(raw_id)
    return F.when(n.isNotNull(), F.md5(n))


def entity_hash_key(raw_id: str | Column, raw_name: str | Column, sep: str = "") -> Column:
    """hk = H(n(id), n(name)); never null."""
    return md5_of(normalise(raw_id), normalise(raw_name), sep=sep)


TRANSACTION_KEY_FIELDS = ("transaction_id", "quantity", "transaction_date", "total_amount", "cost", "profit")


def transaction_hash_key(sep: str = "") -> Column:
    """hk_transaction = H over n() of the id and the delivered measures."""
    return md5_of(*[normalise(c) for c in TRANSACTION_KEY_FIELDS], sep=sep)


def price_text(price: str | Column) -> Column:
    """P(price): the shortest plain decimal text that reads back as the same double.

    ``40.0`` gives ``40``, ``25.990`` gives ``25.99``, ``1e20`` a one and twenty
    zeros.  Spark writes very large and very small doubles with an exponent,
    which here moves the decimal point instead.  The digits are Java's own:
    before Java 19 some doubles below 1e-3 or from 1e7 up get one more than they need.
    """
    p = col_of(price)
    short = F.when(p == 0, F.lit("0")).otherwise(F.regexp_replace(p.cast("string"), r"\.0(?=E|\z)", ""))
    exponent = F.regexp_extract(short, r"E(-?\d+)", 1).try_cast("int")
    digits = F.regexp_replace(short, r"E.*|[-.]", "")
    whole = exponent + 1
    plain = (
        F.when(whole <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -whole), digits))
        .when(F.length(digits) <= whole, F.rpad(digits, whole, F.lit("0")))
        .otherwise(F.concat(F.substring(digits, F.lit(1), whole), F.lit("."), F.substring(digits, whole + 1, F.length(digits))))
    )
    return F.when(F.contains(short, F.lit("E")), F.concat(F.when(p < 0, "-").otherwise(""), plain)).otherwise(short)


def amount_text(c: str | Column) -> Column:
    """A(x): amount text without surrounding spaces."""
    return strip_spaces(c)


def customer_hash_diff(hk: str = "hk_customer") -> Column:
    return md5_of(hk, normalise("customer_name"), normalise("email"), F.col("phone").cast("string"))


def product_hash_diff(hk: str = "hk_product") -> Column:
    return md5_of(hk, normalise("product_name"), normalise("category"), price_text("price"))


def store_hash_diff(hk: str = "hk_store") -> Column:
    return md5_of(hk, normalise("store_name"), normalise("location"))


def transaction_hash_diff(hk: str = "hk_transaction") -> Column:
    """Change hash of a sale's measures, over raw text: no n() here."""
    return md5_of(
        hk,
        "transaction_id",
        "quantity",
        price_text("price"),
        "transaction_date",
        amount_text("total_amount"),
        amount_text("cost"),
        amount_text("profit"),
    )
