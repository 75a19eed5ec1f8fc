"""Type-2 history (SCD2) for the vault satellites, for any number of files at once.

The rule for one file: every active row whose close key appears in the file
with a different change hash is closed at the file's load time; then every
distinct version in the file is inserted unless a row that is still active
has the same key and change hash.

Applying files one after another is equivalent to the following, which needs
no loop over files.  For a close key, let ``S(i)`` be the set of change hashes
among the rows of the i-th file (in load order) that carry the key; the
stored active rows count as file 0.  After file i the active hashes are
exactly ``S(i)``.  File i *keeps* the key when ``S(i)`` is one hash that is
already in ``S(i-1)``: nothing is inserted, rows with other hashes close.
Any other file *replaces*: all active rows close and all its distinct
versions are inserted.  Hence a row inserted by file j ends at file j+1,
unless file j+1 keeps it, in which case it lives until the next replacing
file.

That takes one summary row per close key and file, with the smallest and the
largest change hash: window functions over these rows find the file after each
file and the end of a run of files that agree on one hash.  The summary is
joined back to the versions by key and file, so a key with very many versions
is never gathered in one task.

Where the close key isn't the hash key, two close keys can share a hash key and
a change hash, as hashes are made without separators.  Whether one of them is
inserted then depends on the other still being active.  These rare groups, each
no larger than the ways to divide one text, are followed file by file on their
own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesvault.operators.repeats import bits_of, with_entered
from salesvault.plans.model import SatelliteSpec
from salesvault.plans.storage import stored

# What names a file and its place in the load order; null for rows stored before.
FILE = ("load_ts", "file_seq", "file")


def staged_versions(spec: SatelliteSpec, staged: DataFrame) -> DataFrame:
    """Distinct versions per file: stored columns, hash, and the file's order."""
    return _versions(spec, staged).distinct()


def _versions(spec: SatelliteSpec, staged: DataFrame) -> DataFrame:
    return staged.select(
        *spec.value_exprs(),
        F.col(spec.hash_diff).alias("hash_diff"),
        "load_ts",
        "file_seq",
        F.col("batch_id").alias("load_batch"),
    )


def single_versions(spec: SatelliteSpec, staged: DataFrame) -> DataFrame:
    """What staged rows add to a satellite when no other row has their hash key or close key: nothing closes them."""
    rows = _versions(spec, staged).withColumn("load_date", F.col("load_ts"))
    return _with_end(rows, [*spec.data_columns(), "hash_diff", "load_date", "load_batch"], None)


def apply_history(spec: SatelliteSpec, staged: DataFrame, active: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """Apply staged files to the active rows of a satellite.

    Returns ``(rows, untouched)``.  ``rows`` holds every active row whose
    close key the files carry, with its new ``end_date``, plus every inserted
    row; columns are the satellite's plus ``load_batch`` (file that inserted
    it, as stored for rows loaded before) and ``close_batch`` (file that
    closed it).  ``untouched`` is the rest of ``active``, unchanged, in the
    same columns.
    """
    ck = spec.close_key
    stored_columns = [*spec.data_columns(), "hash_diff", "load_date", "load_batch"]
    if active is None and ck == spec.key:
        return _with_end(_first_lifetimes(_with_file(spec, _versions(spec, staged)), ck), stored_columns, F.col("end")), None
    # Written, so that its size tells Spark whether it can be broadcast to the active rows.
    versions = stored(staged_versions(spec, staged), "versions")
    rows = _with_file(spec, versions)
    untouched = None
    if active is not None:
        batch = F.col("load_batch") if "load_batch" in active.columns else F.lit(None).cast("bigint")
        active = active.select(*stored_columns[:-1], batch.alias("load_batch"))
        carried = versions.select(ck).where(F.col(ck).isNotNull()).distinct()
        untouched = _with_end(active.join(carried, ck, "left_anti").select(*stored_columns), stored_columns, None)
        rows = rows.unionByName(active.join(carried, ck, "left_semi"), allowMissingColumns=True)

    if ck == spec.key:
        return _with_end(_lifetimes(rows, ck), stored_columns, F.col("end")), untouched
    shared = _shared_hashes(spec, versions, active)
    keyed = rows.where(F.col(ck).isNotNull())
    if shared is None:
        found = _mostly_single_lifetimes(keyed, ck).unionByName(_never_closed(spec, versions, active), allowMissingColumns=True)
    else:
        by = [spec.key, "hash_diff"]
        alone = _mostly_single_lifetimes(keyed, ck).join(shared, by, "left_anti")
        never = _never_closed(spec, versions, active).join(shared, by, "left_anti")
        found = alone.unionByName(never, allowMissingColumns=True).unionByName(_shared_lifetimes(spec, rows, active, shared), allowMissingColumns=True)
    return _with_end(found, stored_columns, F.col("end")), untouched


def _with_file(spec: SatelliteSpec, versions: DataFrame) -> DataFrame:
    return versions.select(
        *spec.data_columns(), "hash_diff", F.col("load_ts").alias("load_date"), "load_batch", "load_ts", "file_seq",
        F.col("load_batch").alias("file"),
    )


def _with_end(rows: DataFrame, columns: list[str], end: Column | None) -> DataFrame:
    """The satellite's columns; ``end`` is a struct of the closing file's load time and id, or null."""
    ts = F.lit(None).cast("timestamp_ntz") if end is None else end["load_ts"]
    batch = F.lit(None).cast("bigint") if end is None else end["file"]
    *data, hash_diff, load_date, load_batch = columns
    return rows.select(
        *data, ts.isNull().alias("is_actived"), load_date, ts.alias("end_date"), hash_diff, load_batch, batch.alias("close_batch")
    )


def _mostly_single_lifetimes(rows: DataFrame, ck: str) -> DataFrame:
    """As :func:`_lifetimes`, for close keys of which most come in one file only: nothing closes their rows."""
    files = rows.groupBy(ck).agg(
        F.min("file").alias("first"), F.max("file").alias("last"), F.count("file").alias("delivered"), F.count(F.lit(1)).alias("n"))
    again = stored(files.where("first <> last or delivered < n").select(ck), "keys_delivered_again")
    once = rows.join(again, ck, "left_anti").select(*rows.columns)
    return _lifetimes(rows.join(again, ck, "left_semi").select(*rows.columns), ck).unionByName(once, allowMissingColumns=True)


def _first_lifetimes(rows: DataFrame, ck: str) -> DataFrame:
    """As :func:`_lifetimes`, for rows that may repeat, with nothing stored before.

    Most files repeat what the file before said about a key; their rows are left out before the others are compared.
    """
    files = stored(_changing_files(rows, ck), "changing_files")
    bits = bits_of(files, F.hash("_key", "_file"))
    changing = with_entered(rows, bits, F.hash(ck, "file"), "changing").where("changing")
    return _dated(changing.select(*rows.columns).distinct(), files, ck)


def _lifetimes(rows: DataFrame, ck: str) -> DataFrame:
    """Rows that were active before or get inserted, with the file that closes them as ``end``."""
    return _dated(rows, _changing_files(rows, ck), ck)


def _changing_files(rows: DataFrame, ck: str) -> DataFrame:
    """Per close key, the files that don't just repeat the one hash of the file before, and what follows them."""
    files = rows.groupBy(ck, *FILE).agg(F.min("hash_diff").alias("low"), F.max("hash_diff").alias("high"))
    # Nulls sort first: rows stored before come before every file.
    order = Window.partitionBy(ck).orderBy("load_ts", "file_seq")
    backwards = Window.partitionBy(ck).orderBy(F.desc("load_ts"), F.desc("file_seq"))
    only = F.when(F.col("low") == F.col("high"), F.col("low"))
    file = F.struct("load_ts", "file")
    files = files.withColumns({"only": only, "k": F.row_number().over(order)})
    files = files.withColumn("changes", F.when(F.coalesce(F.col("only") != F.lag("only").over(order), F.lit(True)), file))
    files = files.withColumns({
        "repeats": F.coalesce(F.col("only") == F.lag("only").over(order), F.lit(False)) & F.col("file").isNotNull(),
        "next": F.lead(file).over(order),
        "next_only": F.lead("only").over(order),
        # The first file after the next one that brings anything but the next one's single hash.
        "run_end": F.last("changes", ignorenulls=True).over(backwards.rowsBetween(Window.unboundedPreceding, -2)),
    })
    return files.where("not repeats").select(F.col(ck).alias("_key"), *(F.col(c).alias(f"_{c}") for c in FILE), "only", "k", "next", "next_only", "run_end")


def _dated(rows: DataFrame, files: DataFrame, ck: str) -> DataFrame:
    """The rows that their file inserts, or that were active before, with their ``end``."""
    same = F.col(ck) == F.col("_key")
    for c in FILE:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    # A file that brings one hash which the file before had too changes nothing for it.  Where that was the only hash
    # of the file before, the summary has left it out already, so only the other rows are compared.
    seen = Window.partitionBy(ck, "hash_diff").orderBy("k").rangeBetween(-1, -1)
    dated = rows.join(files, same).withColumn("seen", F.count(F.lit(1)).over(seen) > 0)
    kept_on = F.col("file").isNotNull() & F.col("only").isNotNull() & F.col("seen")
    end = F.when(F.col("next_only") == F.col("hash_diff"), F.col("run_end")).otherwise(F.col("next"))
    return dated.where(~kept_on).withColumn("end", end).select(*rows.columns, "end")


def _never_closed(spec: SatelliteSpec, versions: DataFrame, active: DataFrame | None) -> DataFrame:
    """Versions with a null close key: nothing can close them.

    Each is inserted by the first file carrying its key and change hash,
    unless an active row already has them.
    """
    first = Window.partitionBy(spec.key, "hash_diff")
    rows = versions.where(F.col(spec.close_key).isNull())
    rows = rows.withColumn("first_file", F.min(F.struct("load_ts", "file_seq")).over(first)).where(
        F.col("first_file") == F.struct("load_ts", "file_seq")
    )
    if active is not None:
        rows = rows.join(active.select(spec.key, "hash_diff"), [spec.key, "hash_diff"], "left_anti")
    return rows.withColumn("load_date", F.col("load_ts")).drop("first_file")


def _shared_hashes(spec: SatelliteSpec, versions: DataFrame, active: DataFrame | None) -> DataFrame | None:
    """Pairs of hash key and change hash that occur under several close keys, or None if there are none."""
    by = [spec.key, "hash_diff"]
    found = versions.select(*by, spec.close_key)
    if active is not None:
        found = found.unionByName(active.select(*by, spec.close_key).join(versions.select(*by).distinct(), by, "left_semi"))
    keys = F.struct(spec.close_key)
    shared = stored(found.groupBy(*by).agg(F.min(keys).alias("a"), F.max(keys).alias("b")).where("a <> b").select(*by), "shared_hashes")
    return None if shared.isEmpty() else shared


def _shared_lifetimes(spec: SatelliteSpec, rows: DataFrame, active: DataFrame | None, shared: DataFrame) -> DataFrame:
    """As :func:`_lifetimes`, for close keys that share a hash key and a change hash.

    Per pair of hashes, files are followed in load order: each first closes the
    active rows whose close key it brings with another hash, and adds its own
    rows if none is left active.
    """
    by, ck = [spec.key, "hash_diff"], spec.close_key
    members = rows.join(shared, by, "left_semi").select(*by, ck, *FILE).distinct()
    if active is not None:
        others = active.join(shared, by, "left_semi").select(*by, ck).distinct()
        members = members.unionByName(others, allowMissingColumns=True).distinct()
    # Every file that brings one of these close keys, and whether it does so with another hash.
    files = rows.where(F.col("file").isNotNull()).groupBy(F.col(ck).alias("_key"), *FILE).agg(F.min("hash_diff").alias("low"), F.max("hash_diff").alias("high"))
    keys = members.select(*by, ck).distinct()
    ends = keys.join(files, F.col(ck) == F.col("_key")).where((F.col("low") != F.col("hash_diff")) | (F.col("high") != F.col("hash_diff")))
    moves = members.select(*by, ck, *FILE, F.lit(True).alias("adds")).unionByName(ends.select(*by, ck, *FILE, F.lit(False).alias("adds")))
    of = lambda adds: F.collect_set(F.when(F.col("adds") == adds, F.struct(F.col(ck).alias("id"))))
    steps = moves.groupBy(*by, *FILE).agg(of(True).alias("adds"), of(False).alias("ends"))
    steps = steps.groupBy(*by).agg(F.array_sort(F.collect_list(F.struct(
        F.col("file").isNotNull().alias("later"), *FILE, "adds", "ends"))).alias("steps"))

    file_type = "struct<load_ts: timestamp_ntz, file: bigint>"
    id_type = steps.schema["steps"].dataType.elementType["adds"].dataType.elementType["id"].dataType.simpleString()
    lives = f"array<struct<id: {id_type}, start: bigint, end: {file_type}>>"
    none = F.array().cast(lives)

    def step(state: Column, now: Column) -> Column:
        closes = lambda row: F.coalesce(F.array_contains(now["ends"], F.struct(row["id"].alias("id"))), F.lit(False))
        left = F.filter(state["active"], lambda row: ~closes(row))
        closed = F.transform(F.filter(state["active"], closes), lambda row: F.struct(
            row["id"].alias("id"), row["start"].alias("start"), F.struct(now["load_ts"].alias("load_ts"), now["file"].alias("file")).alias("end")))
        added = F.transform(now["adds"], lambda new: F.struct(new["id"].alias("id"), now["file"].alias("start"), F.lit(None).cast(file_type).alias("end")))
        return F.struct(
            F.when(F.size(left) > 0, left).otherwise(added).cast(lives).alias("active"), F.concat(state["done"], closed).cast(lives).alias("done"))

    lived = F.aggregate("steps", F.struct(none.alias("active"), none.alias("done")), step, lambda state: F.concat(state["done"], state["active"]))
    found = steps.select(F.col(spec.key).alias("_hk"), F.col("hash_diff").alias("_hash"), F.inline(lived))
    same = (F.col(spec.key) == F.col("_hk")) & (F.col("hash_diff") == F.col("_hash")) & F.col(ck).eqNullSafe(F.col("id")) & F.col("file").eqNullSafe(F.col("start"))
    return rows.join(found, same).select(*rows.columns, "end")
