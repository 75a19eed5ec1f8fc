"""Jobs over the historised vault: loads, tables, marts, analyses and checks.

``load_vault`` applies every delivered extract file, in delivery order, to a
stored vault.  The other jobs read that vault, after adding the files that were
delivered since it was last used.

The vault is kept in the folder that the session's setting
``spark.salesvault.vault`` names, where later applications continue it.
Without that setting each application has a vault of its own per input folder,
under the shared checkpoint folder.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesvault.operators import estimates as E
from salesvault.operators import marts as M
from salesvault.operators import sales_analysis as A
from salesvault.operators import vault_reports as V
from salesvault.operators.history import apply_history
from salesvault.operators.identity import identity_clusters
from salesvault.operators.keytables import new_key_rows
from salesvault.plans.loader import VaultLoader, accepted_lines, checked_lines, extract_files, file_status
from salesvault.plans.model import KEY_TABLES, SATELLITES, VAULT_TABLES
from salesvault.plans.stage import load_stage, ready_to_load
from salesvault.plans.storage import VAULT_SETTING, VaultStore, shared_root, stored
from salesvault.sources import csv_text
from salesvault.sources.csv_files import read_csv_lines
from salesvault.sources.extracts import read_manifest, read_raw_csv_lines, read_sale_lines

MART_NAMES = (
    "dim_customer_view",
    "dim_store_view",
    "dim_product_view",
    "fact_transaction_view",
    "fact_customer_view",
    "fact_customer_text_dates",
    "fact_customer_store_view",
    "fact_product_cost_profit",
    "track_store_customer",
    "fact_customer_behavior",
)

# Folders of the vaults that belong to one application, by application and input folder.
_OWN_VAULTS: dict[tuple[str, str], str] = {}


class Vault:
    """Read access to one committed state of a stored vault."""

    def __init__(self, store: VaultStore):
        self.store = store
        self.commits = store.commits()

    def table(self, name: str) -> DataFrame:
        return self.store.table(name, self.commits)

    def active(self, name: str) -> DataFrame:
        return self.store.active(name, self.commits)

    def table_with_batches(self, name: str) -> DataFrame:
        """Rows with the files that inserted and closed them."""
        return self.store.table(name, self.commits, with_batches=True)

    def hubs(self) -> dict[str, DataFrame]:
        return {e: self.table(f"hub_{e}") for e in ("customer", "product", "store")}

    def fact(self) -> DataFrame:
        return M.fact_transaction_view(self.table("link_transaction"), self.active("sat_transaction"))

    def dim_customer(self) -> DataFrame:
        return M.dim_customer_view(self.table("hub_customer"), self.active("sat_customer"))

    def dim_store(self) -> DataFrame:
        return M.dim_store_view(self.table("hub_store"), self.active("sat_store"))

    def dim_product(self) -> DataFrame:
        return M.dim_product_view(self.table("hub_product"), self.active("sat_product"))

    def fact_customer(self, date_order: str = "calendar") -> DataFrame:
        return M.fact_customer_view(self.fact(), self.table("hub_customer"), self.active("sat_customer"), date_order)

    def mart(self, name: str) -> DataFrame:
        """A mart by name, built from the vault tables."""
        builders = {
            "dim_customer_view": self.dim_customer,
            "dim_store_view": self.dim_store,
            "dim_product_view": self.dim_product,
            "fact_transaction_view": self.fact,
            "fact_customer_view": self.fact_customer,
            "fact_customer_text_dates": lambda: self.fact_customer("text"),
            "fact_customer_store_view": lambda: M.fact_customer_store_view(self.fact(), self.active("sat_store")),
            "fact_product_cost_profit": lambda: M.fact_product_cost_profit(
                self.table("link_transaction"), self.active("sat_transaction"), self.active("sat_product"),
                self.active("sat_store")),
            "track_store_customer": lambda: M.track_store_customer(self.fact(), self.table("sat_store")),
            "fact_customer_behavior": lambda: M.fact_customer_behavior(
                self.fact(), self.dim_customer(), self.dim_store(), self.dim_product()),
        }
        return builders[name]()


def publish_marts(spark: SparkSession, vault: Vault, prefix: str = "", folder: str | None = None) -> list[str]:
    """Register the ten marts as temporary views, each after the views it reads.

    Marts that read other marts are defined over the registered views, so
    the published names form the same dependency graph as the definitions.
    With a ``folder``, each mart is written there under its name, and its view
    reads what was written.
    """
    def t(name: str) -> DataFrame:
        return spark.table(prefix + name)

    def reg(name: str, df: DataFrame) -> None:
        if folder:
            df.write.parquet(f"{folder}/{name}")
            df = spark.read.schema(df.schema).parquet(f"{folder}/{name}")
        df.createOrReplaceTempView(prefix + name)

    reg("dim_customer_view", vault.dim_customer())
    reg("dim_store_view", vault.dim_store())
    reg("dim_product_view", vault.dim_product())
    reg("fact_transaction_view", vault.fact())
    reg("fact_customer_view", M.fact_customer_view(t("fact_transaction_view"), vault.table("hub_customer"),
                                                   vault.active("sat_customer")))
    reg("fact_customer_text_dates", M.fact_customer_view(t("fact_transaction_view"), vault.table("hub_customer"),
                                                         vault.active("sat_customer"), "text"))
    reg("fact_customer_store_view", M.fact_customer_store_view(t("fact_transaction_view"), vault.active("sat_store")))
    reg("fact_product_cost_profit", vault.mart("fact_product_cost_profit"))
    reg("track_store_customer", M.track_store_customer(t("fact_transaction_view"), vault.table("sat_store")))
    reg("fact_customer_behavior", M.fact_customer_behavior(
        t("fact_transaction_view"), t("dim_customer_view"), t("dim_store_view"), t("dim_product_view")))
    return [prefix + n for n in MART_NAMES]


# ---- loading --------------------------------------------------------------

def load_vault(spark: SparkSession, base: str, root: str | None = None, one_file_per_commit: bool = False,
               stop_before_commit_of: int | None = None) -> VaultStore:
    """Apply every delivered file not yet loaded to the vault stored at ``root``."""
    store = VaultStore(spark, root or shared_root(spark, "vault"))
    files = extract_files(read_manifest(spark, base))
    VaultLoader(store).load_files(read_sale_lines(spark, base), files, one_file_per_commit=one_file_per_commit,
                                  stop_before_commit_of=stop_before_commit_of)
    return store


def loaded_vault(spark: SparkSession, base: str) -> Vault:
    """The stored vault after adding every delivered file that it lacks."""
    root = spark.conf.get(VAULT_SETTING, None)
    if not root:
        key = (spark.sparkContext.applicationId, base)
        if key not in _OWN_VAULTS:
            _OWN_VAULTS[key] = shared_root(spark, "vault")
        root = _OWN_VAULTS[key]
    return Vault(load_vault(spark, base, root))


def incremental_load(spark: SparkSession, base: str) -> DataFrame:
    """Load every delivered file, publish the marts, and report what each file changed."""
    vault = loaded_vault(spark, base)
    publish_marts(spark, vault)
    return vault.store.log().where(F.col("batch_id").isNotNull()).select(
        "batch_id", "table_name", "status", "rows_inserted", "rows_closed"
    )


def vault_table(name: str):
    def job(spark: SparkSession, base: str) -> DataFrame:
        return loaded_vault(spark, base).table(name)

    job.__name__ = name
    job.__doc__ = f"The stored {name} after loading every delivered file."
    return job


hub_customer = vault_table("hub_customer")
hub_product = vault_table("hub_product")
hub_store = vault_table("hub_store")
link_transaction = vault_table("link_transaction")
sat_customer = vault_table("sat_customer")
sat_product = vault_table("sat_product")
sat_store = vault_table("sat_store")
sat_transaction = vault_table("sat_transaction")


def table_counts(vault: Vault) -> DataFrame:
    parts = []
    for name in VAULT_TABLES:
        df = vault.table(name)
        is_active = F.col("is_actived") if "is_actived" in df.columns else F.lit(True)
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count"), F.count_if(is_active).alias("active_count"))
                     .select(F.lit(name).alias("table_name"), "row_count", "active_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def resume_after_stop(spark: SparkSession, base: str) -> DataFrame:
    """Vault sizes after a load that stopped inside a file and was restarted."""
    files = extract_files(read_manifest(spark, base)).orderBy("load_ts", "file_seq").select("batch_id").collect()
    stop_at = files[len(files) // 2].batch_id if files else None
    root = shared_root(spark, "vault-resume")
    load_vault(spark, base, root, one_file_per_commit=True, stop_before_commit_of=stop_at)
    store = load_vault(spark, base, root, one_file_per_commit=True)
    return table_counts(Vault(store))


def replay_batch(spark: SparkSession, base: str) -> DataFrame:
    """What applying the last loaded file a second time would change."""
    vault = loaded_vault(spark, base)
    manifest = read_manifest(spark, base)
    log = vault.store.log().where(F.col("status") == "loaded").select("batch_id", "load_ts", "file_seq").distinct()
    last = log.orderBy(F.desc("load_ts"), F.desc("file_seq")).limit(1).collect()
    replay_ts = manifest.agg(F.max("delivered_at")).first()[0]
    rows = []
    if last:
        replay_ts = replay_ts + timedelta(seconds=1)
        b = last[0].batch_id
        files = extract_files(manifest).where(F.col("batch_id") == b).withColumn(
            "load_ts", F.lit(replay_ts).cast("timestamp_ntz"))
        lines = read_sale_lines(spark, base).where(F.col("batch_id") == b)
        checked = stored(checked_lines(lines, files), "replayed_lines")
        status = stored(file_status(checked, files), "replayed_files")
        staged = stored(load_stage(accepted_lines(checked, status), status.where(F.col("status") == "loaded")), "replayed_stage")
        staged = ready_to_load(staged)
        for spec in KEY_TABLES:
            added = new_key_rows(spec, staged, vault.table(spec.name))
            rows.append(added.agg(F.count(F.lit(1)).alias("rows_inserted")).select(
                F.lit(spec.name).alias("table_name"), "rows_inserted", F.lit(0).cast("bigint").alias("rows_closed")))
        for spec in SATELLITES:
            changed, _ = apply_history(spec, staged, vault.store.active(spec.name, vault.commits, with_batches=True))
            rows.append(changed.agg(
                F.count_if(F.col("load_date") == F.lit(replay_ts).cast("timestamp_ntz")).alias("rows_inserted"),
                F.count_if(F.col("end_date") == F.lit(replay_ts).cast("timestamp_ntz")).alias("rows_closed"),
            ).select(F.lit(spec.name).alias("table_name"), "rows_inserted", "rows_closed"))
    if not rows:
        return spark.createDataFrame([(t, 0, 0) for t in VAULT_TABLES],
                                     "table_name string, rows_inserted bigint, rows_closed bigint")
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


CSV_LOAD_START = "2026-03-01 00:00:00"


def load_csv_files(store: VaultStore, raw_lines: DataFrame, start: str = CSV_LOAD_START,
                   step_seconds: int = 1) -> DataFrame:
    """Apply the raw CSV files that land to the stored vault, in file name order.

    The k-th accepted file (from 1) loads at ``start`` plus k times
    ``step_seconds``; a record takes the place of a line.  Returns one row
    per (file, vault table) with the file's status and what it changed;
    rejected files change nothing.
    """
    checked = csv_text.checked_records(raw_lines)
    files = stored(csv_text.csv_files(raw_lines, checked), "csv_files")
    ranked = files.where("accepted").withColumn(
        "k", F.row_number().over(Window.orderBy("source_file")).cast("bigint"))
    load_files = ranked.select(
        csv_text.file_number().alias("batch_id"),
        "source_file",
        (F.lit(start).cast("timestamp_ntz") + F.make_dt_interval(secs=F.col("k") * step_seconds)).alias("load_ts"),
        F.col("k").alias("file_seq"),
        F.lit(17).alias("layout"),
    )
    load_files = stored(load_files.coalesce(1), "csv_load_files")

    def records(pending: DataFrame) -> DataFrame:
        return csv_text.as_lines(checked).join(pending.select("batch_id"), "batch_id", "left_semi")

    VaultLoader(store).load_checked(records, load_files)
    log = store.log().join(load_files.select("batch_id"), "batch_id", "left_semi").select(
        "source_file", "table_name", "status", "rows_inserted", "rows_closed")
    rejected = files.where(~F.col("accepted")).select(
        "source_file", F.explode(F.array(*[F.lit(t) for t in VAULT_TABLES])).alias("table_name"),
        F.lit("rejected").alias("status"), F.lit(0).cast("bigint").alias("rows_inserted"),
        F.lit(0).cast("bigint").alias("rows_closed"))
    return log.unionByName(rejected)


def load_batch(spark: SparkSession, source: str | list[str], root: str, load_ts: str) -> DataFrame:
    """The whole flow for one delivery: land CSV files from storage and load them.

    ``source`` names CSV extract files (any Hadoop file system URI, globs
    allowed); they land by position, files that break the landing schema are
    rejected whole, the rest apply to the vault stored at ``root`` at
    ``load_ts`` (in file name order), and the marts are republished.
    Returns what each file changed per vault table.
    """
    store = VaultStore(spark, root)
    report = load_csv_files(store, read_csv_lines(spark, source), start=load_ts, step_seconds=0)
    publish_marts(spark, Vault(store))
    return report


def load_history(spark: SparkSession, source: str | list[str], root: str, load_ts: str) -> DataFrame:
    """Load a whole sales history, delivered as CSV files of any size, into a new warehouse at ``root``.

    Works as :func:`load_batch`, and returns rows and active rows of every
    stored table, landing and hashed stage included.  A file that breaks the
    landing schema leaves all tables as they were.
    """
    load_batch(spark, source, root, load_ts)
    vault = Vault(VaultStore(spark, root))
    out = table_counts(vault)
    for name, rows in (("landing", vault.store.landing(vault.commits)), ("hashed_stage", vault.store.stage(vault.commits))):
        rows = spark.range(0) if rows is None else rows
        counted = rows.agg(F.count(F.lit(1)).alias("row_count"))
        out = out.unionByName(counted.select(F.lit(name).alias("table_name"), "row_count", F.col("row_count").alias("active_count")))
    return out


def csv_extract_load(spark: SparkSession, base: str) -> DataFrame:
    """Land raw CSV files and apply them to the vault loaded from every delivered file."""
    store = VaultStore(spark, shared_root(spark, "vault-csv"), parent=loaded_vault(spark, base).store)
    report = load_csv_files(store, read_raw_csv_lines(spark, base))
    publish_marts(spark, Vault(store))
    return report


def publish_marts_job(spark: SparkSession, base: str) -> DataFrame:
    """Publish the ten marts as views and report each one's row count."""
    names = publish_marts(spark, loaded_vault(spark, base))
    parts = [spark.table(n).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("mart_name"),
                                                                              "row_count") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def vault_integrity_check(spark: SparkSession, base: str) -> DataFrame:
    """Violations per structural rule of the stored vault."""
    v = loaded_vault(spark, base)
    hubs = v.hubs()
    link = v.table("link_transaction")
    sats = {
        "sat_customer": ("hk_customer", v.table("sat_customer")),
        "sat_product": ("hk_product", v.table("sat_product")),
        "sat_store": ("hk_store", v.table("sat_store")),
        "sat_transaction": ("hk_transaction", v.table("sat_transaction")),
    }
    parents = {"sat_customer": hubs["customer"], "sat_product": hubs["product"], "sat_store": hubs["store"],
               "sat_transaction": link}
    return V.vault_integrity_check(hubs, link, sats, parents)


def sales_after_files(v: Vault) -> DataFrame:
    """``batch_id, sales_after``: rows of the sales fact right after each file in the log."""
    order = Window.orderBy("load_ts", "file_seq").rowsBetween(Window.unboundedPreceding, 0)
    sat = v.table_with_batches("sat_transaction")
    moves = F.inline(F.array(
        F.struct(F.col("load_batch").alias("batch_id"), F.lit(1).alias("delta")),
        F.struct(F.col("close_batch").alias("batch_id"), F.lit(-1).alias("delta")),
    ))
    deltas = sat.select(moves).groupBy("batch_id").agg(F.sum("delta").alias("delta"))
    # one row per file
    files = v.store.log().where(F.col("batch_id").isNotNull()).select("batch_id", "load_ts", "file_seq").distinct()
    return files.join(deltas, "batch_id", "left").select(
        "batch_id", F.sum(F.coalesce("delta", F.lit(0))).over(order).alias("sales_after"))


def load_audit_trail(spark: SparkSession, base: str) -> DataFrame:
    """Per loaded file: lines landed, new keys brought, and sales served after it."""
    v = loaded_vault(spark, base)
    log = v.store.log().where(F.col("status").isin("loaded", "empty"))
    per_file = log.groupBy("batch_id", "load_ts").pivot(
        "table_name", ["hub_customer", "hub_product", "hub_store", "link_transaction"]
    ).agg(F.sum("rows_inserted"))
    lines = v.store.file_status(v.commits).select("batch_id", "lines")
    return per_file.join(sales_after_files(v), "batch_id").join(lines, "batch_id", "left").select(
        "batch_id", "load_ts", F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("hub_customer", F.lit(0)).cast("bigint").alias("new_customers"),
        F.coalesce("hub_product", F.lit(0)).cast("bigint").alias("new_products"),
        F.coalesce("hub_store", F.lit(0)).cast("bigint").alias("new_stores"),
        F.coalesce("link_transaction", F.lit(0)).cast("bigint").alias("new_transactions"),
        F.col("sales_after").alias("facts_after"),
    )


# ---- marts ----------------------------------------------------------------

def mart_job(name: str):
    def job(spark: SparkSession, base: str) -> DataFrame:
        return loaded_vault(spark, base).mart(name)

    job.__name__ = name
    job.__doc__ = f"The {name} mart over the vault after loading every delivered file."
    return job


dim_customer_view = mart_job("dim_customer_view")
dim_store_view = mart_job("dim_store_view")
dim_product_view = mart_job("dim_product_view")
fact_transaction_view = mart_job("fact_transaction_view")
fact_customer_view = mart_job("fact_customer_view")
fact_customer_text_dates = mart_job("fact_customer_text_dates")
fact_customer_store_view = mart_job("fact_customer_store_view")
fact_product_cost_profit = mart_job("fact_product_cost_profit")
track_store_customer = mart_job("track_store_customer")
fact_customer_behavior = mart_job("fact_customer_behavior")


# ---- analyses over the fact ----------------------------------------------

def customer_monthly_spend(spark: SparkSession, base: str) -> DataFrame:
    return A.customer_monthly_spend(loaded_vault(spark, base).fact())


def store_daily_revenue(spark: SparkSession, base: str) -> DataFrame:
    return A.store_daily_revenue(loaded_vault(spark, base).fact())


def category_month_profit(spark: SparkSession, base: str) -> DataFrame:
    v = loaded_vault(spark, base)
    return A.category_month_profit(v.fact(), v.dim_product())


def top_customers_by_spend(spark: SparkSession, base: str) -> DataFrame:
    return A.top_customers_by_spend(loaded_vault(spark, base).fact_customer())


def top_products_by_profit(spark: SparkSession, base: str) -> DataFrame:
    v = loaded_vault(spark, base)
    return A.top_products_by_profit(v.fact(), v.dim_product())


def store_month_revenue_rank(spark: SparkSession, base: str) -> DataFrame:
    return A.store_month_revenue_rank(loaded_vault(spark, base).fact())


def store_daily_running_total(spark: SparkSession, base: str) -> DataFrame:
    return A.store_daily_running_total(loaded_vault(spark, base).fact())


def new_vs_returning_customers(spark: SparkSession, base: str) -> DataFrame:
    return A.new_vs_returning_customers(loaded_vault(spark, base).fact())


def customer_cohort_retention(spark: SparkSession, base: str) -> DataFrame:
    return A.customer_cohort_retention(loaded_vault(spark, base).fact())


def repeat_purchase_gap(spark: SparkSession, base: str) -> DataFrame:
    return A.repeat_purchase_gap(loaded_vault(spark, base).fact())


def loss_making_sales(spark: SparkSession, base: str) -> DataFrame:
    return A.loss_making_sales(loaded_vault(spark, base).fact())


def customer_store_switching(spark: SparkSession, base: str) -> DataFrame:
    return A.customer_store_switching(loaded_vault(spark, base).fact())


def basket_size_distribution(spark: SparkSession, base: str) -> DataFrame:
    v = loaded_vault(spark, base)
    return A.basket_size_distribution(v.table("link_transaction"), v.active("sat_transaction"))


def approx_store_monthly_customers(spark: SparkSession, base: str) -> DataFrame:
    return E.approx_store_monthly_customers(loaded_vault(spark, base).fact())


def approx_amount_quantiles(spark: SparkSession, base: str) -> DataFrame:
    v = loaded_vault(spark, base)
    return E.approx_amount_quantiles(v.fact(), v.dim_product())


def approx_top_products(spark: SparkSession, base: str) -> DataFrame:
    return E.top_products_by_share(loaded_vault(spark, base).fact())


# ---- history and checks ---------------------------------------------------

def product_price_history(spark: SparkSession, base: str) -> DataFrame:
    v = loaded_vault(spark, base)
    return V.product_price_history(v.table("hub_product"), v.table("sat_product"))


def customer_change_history(spark: SparkSession, base: str) -> DataFrame:
    v = loaded_vault(spark, base)
    return V.customer_change_history(v.table("hub_customer"), v.table("sat_customer"))


def store_relocation_history(spark: SparkSession, base: str) -> DataFrame:
    v = loaded_vault(spark, base)
    return V.store_relocation_history(v.table("hub_store"), v.table("sat_store"))


def customer_snapshot_as_of(spark: SparkSession, base: str, at: str = "2025-01-01 00:00:00") -> DataFrame:
    v = loaded_vault(spark, base)
    return V.customer_snapshot_as_of(v.table("hub_customer"), v.table("sat_customer"), at)


def fact_transaction_as_of(spark: SparkSession, base: str, at: str = "2025-07-01 00:00:00") -> DataFrame:
    v = loaded_vault(spark, base)
    return V.fact_transaction_as_of(v.table("link_transaction"), v.table("sat_transaction"), at)


def duplicate_entity_keys(spark: SparkSession, base: str) -> DataFrame:
    return V.duplicate_entity_keys(loaded_vault(spark, base).hubs())


def amended_transactions(spark: SparkSession, base: str) -> DataFrame:
    return V.amended_transactions(loaded_vault(spark, base).table("sat_transaction"))


def multi_active_versions(spark: SparkSession, base: str) -> DataFrame:
    v = loaded_vault(spark, base)
    return V.multi_active_versions({
        "sat_customer": ("hk_customer", v.active("sat_customer")),
        "sat_product": ("hk_product", v.active("sat_product")),
        "sat_store": ("hk_store", v.active("sat_store")),
        "sat_transaction": ("hk_transaction", v.active("sat_transaction")),
    })


def store_name_collisions(spark: SparkSession, base: str) -> DataFrame:
    v = loaded_vault(spark, base)
    return V.store_name_collisions(v.table("hub_store"), v.active("sat_store"))


def customer_lifetime_value(spark: SparkSession, base: str) -> DataFrame:
    """Spend and purchase dates of each customer, all names and hash keys together."""
    v = loaded_vault(spark, base)
    return A.customer_lifetime_value(v.fact(), v.table("hub_customer"))


def sales_as_recorded(spark: SparkSession, base: str) -> DataFrame:
    """Each sale with the names, price and location on record when it was loaded."""
    v = loaded_vault(spark, base)
    return V.sales_as_recorded(
        v.fact(), v.table("link_transaction"), v.table("sat_customer"), v.table("sat_product"), v.table("sat_store"))


def product_price_changes(spark: SparkSession, base: str) -> DataFrame:
    """Each change of a product's price, with the sales made at the old and the new price."""
    v = loaded_vault(spark, base)
    return V.product_price_changes(
        v.table("hub_product"), v.table("sat_product"), v.table("link_transaction"), v.active("sat_transaction"))


def products_bought_together(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of products that customers buy on the same day, and how much more often than chance."""
    v = loaded_vault(spark, base)
    return A.products_bought_together(v.fact(), v.table("hub_customer"), v.table("hub_product"))


def store_revenue_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Expected revenue of each store in the three months after the last one that the files cover whole."""
    covered = read_manifest(spark, base).agg(F.max("period_end")).first()[0] or date.today()
    last_month = (covered + timedelta(days=1)).replace(day=1) - timedelta(days=1)
    return A.store_revenue_forecast(loaded_vault(spark, base).fact(), last_month.replace(day=1))


def customer_identity_clusters(spark: SparkSession, base: str) -> DataFrame:
    v = loaded_vault(spark, base)
    return identity_clusters(v.table("hub_customer"), v.table("sat_customer"))
