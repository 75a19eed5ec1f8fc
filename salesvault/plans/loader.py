"""Incremental loads of extract files into the stored vault.

``load_files`` lands the given files (the typed lines of every file, invalid
lines with the field and rule they break, are written as the landing table;
the lines of rejected files are its quarantine), rejects whole files that
break the landing schema before any vault write, writes the hashed stage, appends new
hub and link rows, writes each satellite's next state, and finally records
every file with its per-table counts in the load log, which is what makes
the load visible.  Files already in the log are skipped, so a rerun or a
restart after a stop continues where the last complete load ended.

All files handed to one call load in one distributed pass (the history
algorithm handles any number of files at once); ``one_file_per_commit``
instead commits file by file, as a continuous feed does.  Both give the same
vault.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesvault.functions.hashing import packed, unpacked
from salesvault.operators.history import apply_history, single_versions
from salesvault.operators.keytables import new_key_rows, single_key_rows
from salesvault.operators.repeats import with_repeats
from salesvault.plans.model import KEY_TABLES, LINK_TRANSACTION, SAT_TRANSACTION, SATELLITES, VAULT_TABLES, KeyTableSpec, SatelliteSpec
from salesvault.plans.stage import load_stage, ready_to_load
from salesvault.plans.storage import VaultStore, stored
from salesvault.sources.extracts import FIELDS
from salesvault.sources.landing import check_lines

FILE_COLUMNS = ("batch_id", "source_file", "load_ts", "file_seq", "layout")


def extract_files(manifest: DataFrame) -> DataFrame:
    """Delivered files in load order: by arrival time, then id."""
    return manifest.select(
        "batch_id", "source_file", F.col("delivered_at").alias("load_ts"),
        F.col("batch_id").alias("file_seq"), "layout",
    )


def checked_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Every line of the files, typed, with ``failed_field`` and ``failed_reason``.

    ``files`` should be a written table, so that Spark sees its size.
    """
    with_layout = lines.join(files.select("batch_id", "layout"), "batch_id", "inner")
    checked = check_lines(with_layout, layout=F.col("layout"))
    return checked.select(
        "batch_id", "line_no", *FIELDS,
        F.col("failure.field").alias("failed_field"), F.col("failure.reason").alias("failed_reason"),
    )


def file_status(checked: DataFrame, files: DataFrame, by_line: bool = False) -> DataFrame:
    """Each file's status and line count, from the output of :func:`checked_lines`.

    Status is ``rejected`` (an invalid line), ``empty`` (accepted, no lines) or
    ``loaded``.  With ``by_line`` no file is rejected, and only valid lines count.
    """
    if by_line:
        checked = checked.where(F.col("failed_reason").isNull())
    per_file = checked.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.max(F.col("failed_reason").isNotNull()).alias("has_invalid"),
    )
    return files.join(per_file, "batch_id", "left").select(
        *FILE_COLUMNS,
        F.coalesce("lines", F.lit(0)).alias("lines"),
        F.when(F.col("has_invalid"), "rejected").when(F.col("lines").isNull(), "empty").otherwise("loaded").alias(
            "status"
        ),
    )


def accepted_lines(checked: DataFrame, status: DataFrame) -> DataFrame:
    """Valid lines of the files that aren't rejected.

    ``status`` should be a written table: it has one row per file, and Spark
    broadcasts it when its size shows that it is small, so lines don't move.
    """
    rejected = status.where(F.col("status") == "rejected").select("batch_id")
    landed = checked.where(F.col("failed_reason").isNull()).join(rejected, "batch_id", "left_anti")
    return landed.select("batch_id", "line_no", *FIELDS)


class VaultLoader:
    """Loads files into ``store``; with ``by_line``, an invalid line stays out alone instead of with its file."""

    def __init__(self, store: VaultStore, by_line: bool = False):
        self.store = store
        self.by_line = by_line
        self.spark = store.spark

    def load_files(self, lines: DataFrame, files: DataFrame, one_file_per_commit: bool = False,
                   stop_before_commit_of: int | None = None) -> DataFrame:
        """Load files not yet in the log; returns their per-table report.

        ``files`` holds ``batch_id, source_file, load_ts, file_seq, layout``;
        ``lines`` the delivered lines of (at least) those files.  With
        ``stop_before_commit_of`` set to a batch id, loading stops after that
        file's table writes and before its log entry, as an interrupted job
        would (only with ``one_file_per_commit``).
        """
        return self.load_checked(lambda pending: checked_lines(lines, pending), files, one_file_per_commit, stop_before_commit_of)

    def load_checked(self, checked: Callable[[DataFrame], DataFrame], files: DataFrame, one_file_per_commit: bool = False,
                     stop_before_commit_of: int | None = None) -> DataFrame:
        """As :meth:`load_files`; ``checked`` gives the checked lines of the files that it is handed."""
        pending = files.join(self.store.loaded_files(), "batch_id", "left_anti").select(*FILE_COLUMNS)
        pending = stored(pending.coalesce(1), "pending_files")
        order = [r.batch_id for r in pending.orderBy("load_ts", "file_seq").select("batch_id").collect()]
        if not order:
            return self._empty_report()
        if not one_file_per_commit:
            return self._commit(checked(pending), pending)
        reports = []
        for b in order:
            stop = b == stop_before_commit_of
            file = pending.where(F.col("batch_id") == b)
            reports.append(self._commit(checked(file), file, stop_before_log=stop))
            if stop:
                break
        if not reports:
            return self._empty_report()
        out = reports[0]
        for r in reports[1:]:
            out = out.unionByName(r)
        return out

    def _empty_report(self) -> DataFrame:
        return self.store.log().select("batch_id", "table_name", "status", "rows_inserted", "rows_closed").limit(0)

    def _commit(self, checked: DataFrame, files: DataFrame, stop_before_log: bool = False) -> DataFrame:
        store = self.store
        before = store.commits()
        seq, commit_id = store.new_commit(before)
        checked = self.spark.read.parquet(store.write_part(checked, "landing", commit_id))
        status_path = store.write_part(file_status(checked, files, self.by_line).coalesce(1), "file_status", commit_id)
        status = self.spark.read.parquet(status_path)
        landed = accepted_lines(checked, status)

        loaded = status.where(F.col("status") == "loaded").select("batch_id", "load_ts", "file_seq")
        stage_path = store.write_part(load_stage(landed, loaded), "stage", commit_id)
        staged = packed(ready_to_load(self.spark.read.parquet(stage_path)))
        # In a new vault, a sale that comes in one line is stored as it is, without looking for its other versions.
        sales = None if before else with_repeats(staged, SAT_TRANSACTION.close_key, SAT_TRANSACTION.key)

        # No table's next state depends on another's, and small loads leave a cluster idle between jobs: load them side by side.
        with ThreadPoolExecutor(len(VAULT_TABLES)) as pool:
            def load(spec: KeyTableSpec | SatelliteSpec) -> tuple[DataFrame, str | None]:
                rows, single = staged, None
                if sales is not None and spec in (LINK_TRANSACTION, SAT_TRANSACTION):
                    rows, single = sales.where("repeated"), sales.where("not repeated")
                return (self._load_keys if spec in KEY_TABLES else self._load_satellite)(spec, rows, single, before, commit_id)

            counts, snapshots = zip(*pool.map(load, (*SATELLITES, *KEY_TABLES)))
        snapshots = [name for name in snapshots if name]

        all_counts = counts[0]
        for c in counts[1:]:
            all_counts = all_counts.unionByName(c)
        report = (
            status.withColumn("table_name", F.explode(F.array(*[F.lit(t) for t in VAULT_TABLES])))
            .join(all_counts, ["batch_id", "table_name"], "left")
            .select(
                F.lit(seq).cast("bigint").alias("commit_seq"),
                F.lit(commit_id).alias("commit_id"),
                "batch_id", "source_file", "load_ts", "file_seq", "status", "table_name",
                F.when(F.col("status") == "loaded", F.coalesce("rows_inserted", F.lit(0))).otherwise(0)
                .cast("bigint").alias("rows_inserted"),
                F.when(F.col("status") == "loaded", F.coalesce("rows_closed", F.lit(0))).otherwise(0)
                .cast("bigint").alias("rows_closed"),
                F.col("table_name").isin(*snapshots).alias("snapshot"),
            )
        )
        if stop_before_log:
            return report.select("batch_id", "table_name", "status", "rows_inserted", "rows_closed").limit(0)
        store.append_log(report)
        return store.log().where(F.col("commit_id") == commit_id).select(
            "batch_id", "table_name", "status", "rows_inserted", "rows_closed"
        )

    def _load_keys(
        self, spec: KeyTableSpec, staged: DataFrame, single: DataFrame | None, before: list[tuple[int, str]], commit_id: str
    ) -> tuple[DataFrame, str]:
        """Write a hub's or the link's new rows; their number per file, and the table's name.

        ``single`` holds further staged rows, each with a key of its own.
        """
        existing = packed(self.store.table(spec.name, before)) if before else None
        rows = new_key_rows(spec, staged, existing)
        rows = unpacked(rows if single is None else rows.unionByName(single_key_rows(spec, single)))
        written = self.spark.read.parquet(self.store.write_part(rows, spec.name, commit_id))
        counts = written.groupBy(F.col("load_batch").alias("batch_id")).agg(
            F.lit(spec.name).alias("table_name"), F.count(F.lit(1)).alias("rows_inserted"), F.lit(0).cast("long").alias("rows_closed"))
        return counts, spec.name

    def _load_satellite(
        self, spec: SatelliteSpec, staged: DataFrame, single: DataFrame | None, before: list[tuple[int, str]], commit_id: str
    ) -> tuple[DataFrame, str | None]:
        """Write a satellite's next state; rows inserted and closed per file, and the table's name if it got a snapshot.

        ``single`` holds further staged rows of a new vault, each with keys of its own; they are only in the snapshot.
        """
        store = self.store
        rows, untouched = apply_history(spec, staged, packed(store.active(spec.name, before, with_batches=True)) if before else None)
        written = self.spark.read.parquet(store.write_part(unpacked(rows), spec.name, commit_id, "changed"))
        grown = store.needs_snapshot(spec.name, before, written)
        if grown:
            active = written.where("is_actived")
            for more in (untouched, None if single is None else single_versions(spec, single)):
                active = active if more is None else active.unionByName(unpacked(more))
            store.write_part(active, spec.name, commit_id, "active")
        moves = F.inline(F.array(
            F.struct(F.col("load_batch").alias("batch_id"), F.lit(1).alias("inserted"), F.lit(0).alias("closed")),
            F.struct(F.col("close_batch").alias("batch_id"), F.lit(0).alias("inserted"), F.lit(1).alias("closed")),
        ))
        counts = store.changed(spec.name, commit_id).select(moves).groupBy("batch_id").agg(
            F.lit(spec.name).alias("table_name"), F.sum("inserted").alias("rows_inserted"), F.sum("closed").alias("rows_closed"))
        return counts, spec.name if grown else None
