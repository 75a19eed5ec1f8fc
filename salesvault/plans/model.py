"""The sales Data Vault described as data: three hubs, one link, four satellites.

The eight vault loads are two algorithms (insert-if-absent for hubs and the
link, type-2 history for satellites) driven by these specs.  Every column a
vault table stores is an expression over the hashed stage, so changing the
model (for example id-only hub keys) is a change of spec, not of code.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesvault.functions.text import to_amount


@dataclass(frozen=True)
class KeyTableSpec:
    """An insert-only table with one row per hash key (a hub or a link)."""

    name: str
    key: str
    values: tuple[str, ...]  # columns taken from the first row that brought the key

    def columns(self) -> list[str]:
        return [*self.values[:1], self.key, *self.values[1:], "load_date"]

    def schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField(c, T.TimestampNTZType() if c == "load_date" else T.StringType()) for c in self.columns()]
        )


@dataclass(frozen=True)
class SatelliteSpec:
    """A type-2 history table.

    ``close_key`` is the column whose rows a changed version closes; ``key``
    with ``hash_diff`` is what a new version is matched on.  For the entity
    satellites both keys are the hash key; the transaction satellite closes
    on the raw transaction id.
    """

    name: str
    key: str
    close_key: str
    attributes: tuple[tuple[str, T.DataType], ...]  # stored columns after the key
    hash_diff: str  # stage column holding the change hash

    def value_exprs(self) -> list[Column]:
        """Stored columns as expressions over the hashed stage."""
        out = [F.col(self.key)]
        for name, dtype in self.attributes:
            out.append(stage_value(name, dtype).alias(name))
        return out

    def data_columns(self) -> list[str]:
        return [self.key, *[a for a, _ in self.attributes]]

    def columns(self) -> list[str]:
        return [*self.data_columns(), "is_actived", "load_date", "end_date", "hash_diff"]

    def schema(self) -> T.StructType:
        fields = [T.StructField(self.key, T.StringType())]
        fields += [T.StructField(a, t) for a, t in self.attributes]
        fields += [
            T.StructField("is_actived", T.BooleanType()),
            T.StructField("load_date", T.TimestampNTZType()),
            T.StructField("end_date", T.TimestampNTZType()),
            T.StructField("hash_diff", T.StringType()),
        ]
        return T.StructType(fields)


def stage_value(name: str, dtype: T.DataType) -> Column:
    """How a stored satellite column is derived from the landed stage column.

    A number that doesn't fit its column stops the load before anything is committed.
    """
    c = F.col(name)
    if isinstance(dtype, T.DecimalType):
        if name == "price":
            # price lands as double; stored rounded half up to cents
            return c.cast(dtype.simpleString())
        return to_amount(c, dtype.simpleString(), strict=True)
    if isinstance(dtype, T.StringType) and name == "phone":
        return c.cast("string")
    return c


S = T.StringType()

HUB_CUSTOMER = KeyTableSpec("hub_customer", "hk_customer", ("bk_customer", "customer_id"))
HUB_PRODUCT = KeyTableSpec("hub_product", "hk_product", ("bk_product", "product_id"))
HUB_STORE = KeyTableSpec("hub_store", "hk_store", ("bk_store", "store_id"))
LINK_TRANSACTION = KeyTableSpec(
    "link_transaction", "hk_transaction", ("bk_transaction", "hk_customer", "hk_product", "hk_store")
)

SAT_CUSTOMER = SatelliteSpec(
    "sat_customer", "hk_customer", "hk_customer",
    (("customer_name", S), ("email", S), ("phone", S)), "hd_customer",
)
SAT_PRODUCT = SatelliteSpec(
    "sat_product", "hk_product", "hk_product",
    (("product_name", S), ("category", S), ("price", T.DecimalType(10, 2))), "hd_product",
)
SAT_STORE = SatelliteSpec(
    "sat_store", "hk_store", "hk_store",
    (("store_name", S), ("location", S)), "hd_store",
)
SAT_TRANSACTION = SatelliteSpec(
    "sat_transaction", "hk_transaction", "transaction_id",
    (
        ("transaction_id", S),
        ("quantity", S),
        ("price", T.DecimalType(18, 2)),
        ("transaction_date", S),
        ("total_amount", T.DecimalType(18, 2)),
        ("cost", T.DecimalType(18, 2)),
        ("profit", T.DecimalType(18, 2)),
    ),
    "hd_transaction",
)

KEY_TABLES = (HUB_CUSTOMER, HUB_PRODUCT, HUB_STORE, LINK_TRANSACTION)
SATELLITES = (SAT_CUSTOMER, SAT_PRODUCT, SAT_STORE, SAT_TRANSACTION)
VAULT_TABLES = tuple(t.name for t in (*KEY_TABLES, *SATELLITES))
SPECS = {t.name: t for t in (*KEY_TABLES, *SATELLITES)}
