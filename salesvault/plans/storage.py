"""Where the vault lives, and how a load becomes visible all at once.

Parquet has no in-place update, so every load writes its output under a new
``commit=<id>`` directory of each table and then appends one small file to
the load log.  Readers only read commit directories named in the log, so a
load that stops half way leaves no visible trace, and the log doubles as the
record of loaded files that lets a restart skip them.

Hubs and the link are the union of their committed parts.  Each commit writes
a part per satellite, ``changed``: the rows it inserted or closed and all other
active rows of their close keys; the first commit's active rows may be in its
snapshot only.  A commit also writes ``active``, a snapshot of
all active rows, but only once the parts since the last snapshot have grown to
a share of it; so a small load writes little, and unchanged rows carry over.
The active rows are the last snapshot with the newer parts laid over it.  Marts
read only these and never scan history, which is the closed rows of all parts.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesvault.plans.model import SPECS, KeyTableSpec, SatelliteSpec
from salesvault.plans.stage import with_business_keys

# The session's setting that names the folder of its vault.
VAULT_SETTING = "spark.salesvault.vault"

# Halves the hex digits of keys and hashes, which the default codec leaves as they are.
CODEC = "zstd"

# Keys and attributes of customers and products recur in many rows: dictionaries of up to 8 MB hold each value once per block.
PACKING = {"compression": CODEC, "parquet.dictionary.page.size": 8 << 20}

# Status of the log rows of a compaction commit.
COMPACTED = "compacted"

# A satellite gets a new snapshot when the parts since the last one hold this share of its rows, or are this many.
SNAPSHOT_SHARE = 0.25
SNAPSHOT_PARTS = 20

LOG_SCHEMA = T.StructType(
    [
        T.StructField("commit_seq", T.LongType()),
        T.StructField("commit_id", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("load_ts", T.TimestampNTZType()),
        T.StructField("file_seq", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("rows_inserted", T.LongType()),
        T.StructField("rows_closed", T.LongType()),
        # False for a satellite without a snapshot in this commit.
        T.StructField("snapshot", T.BooleanType()),
    ]
)


def shared_root(spark: SparkSession, name: str) -> str:
    """A fresh folder for ``name`` under the cluster's shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir``.  When a local session has
    none, a temporary folder is set as the session's checkpoint folder first;
    a cluster session without one is refused, since executors on different
    machines cannot share a local folder.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured and not sc.getCheckpointDir():
        sc.setCheckpointDir(configured)
    base = sc.getCheckpointDir() or configured
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        base = tempfile.mkdtemp(prefix="salesvault-")
        sc.setCheckpointDir(base)
        base = sc.getCheckpointDir() or base
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the shared checkpoint folder and read back.

    Cuts lineage like a checkpoint, but computes ``df`` only once; the files
    outlive any executor.
    """
    path = shared_root(df.sparkSession, name)
    df.write.options(**PACKING).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def entries(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """What was appended to the list at ``path`` so far; nothing if it doesn't exist yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


class VaultStore:
    """Versioned Parquet storage of the eight vault tables under one root.

    With a ``parent``, the store starts from the parent's committed state
    and adds its own commits on top, writing only under its own root; the
    parent is read, never changed.  That gives what-if and side loads
    without copying the vault.
    """

    def __init__(self, spark: SparkSession, root: str, parent: VaultStore | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.parent = parent
        self._inherited = {c: parent.root_of(c) for _, c in parent.commits()} if parent else {}
        self._compacted: set[str] | None = None
        # Satellites that a commit wrote no snapshot of; filled as commits are read.
        self._without_snapshot: dict[str, set[str]] = {}

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def root_of(self, commit_id: str) -> str:
        return self._inherited.get(commit_id, self.root)

    def part_path(self, table: str, commit_id: str, kind: str | None = None) -> str:
        return "/".join([self.root_of(commit_id), table, *([kind] if kind else []), f"commit={commit_id}"])

    # ---- the load log -------------------------------------------------
    def own_log(self) -> DataFrame:
        return entries(self.spark, self.path("_log"), LOG_SCHEMA)

    def log(self) -> DataFrame:
        own = self.own_log()
        return self.parent.log().unionByName(own) if self.parent else own

    def commits(self) -> list[tuple[int, str]]:
        """Committed ``(commit_seq, commit_id)`` pairs in commit order (a short list)."""
        lacks = F.collect_set(F.when(~F.col("snapshot"), F.col("table_name"))).alias("lacks")
        rows = self.log().groupBy("commit_seq", "commit_id").agg(lacks).orderBy("commit_seq").collect()
        self._without_snapshot |= {r.commit_id: set(r.lacks) for r in rows}
        return [(r.commit_seq, r.commit_id) for r in rows]

    def compactions(self) -> set[str]:
        """Ids of the commits that compacted the store (read once; the store has one writer)."""
        if self._compacted is None:
            rows = self.log().where(F.col("status") == COMPACTED).select("commit_id").distinct().collect()
            self._compacted = {r.commit_id for r in rows}
        return self._compacted

    def _since_compaction(self, commits: list[tuple[int, str]]) -> list[tuple[int, str]]:
        """The commits a reader needs: the last compaction and everything after it."""
        compacted = self.compactions()
        start = max((i for i, (_, c) in enumerate(commits) if c in compacted), default=0)
        return commits[start:]

    def compact(self) -> str:
        """Rewrite every table's committed parts into one part per table, as a new commit.

        Hubs, link, satellite history and file statuses otherwise gain one
        part folder per commit.  The compaction commit holds their union and
        a copy of the active snapshots; readers start from the latest
        compaction, so older parts are no longer read (they are left in
        place).  Contents are unchanged.
        """
        commits = self.commits()
        seq, commit_id = self.new_commit(commits)
        for name, spec in SPECS.items():
            if isinstance(spec, KeyTableSpec):
                self.write_part(self.table(name, commits, with_batches=True), name, commit_id)
            else:
                history = self.table(name, commits, with_batches=True).where(~F.col("is_actived"))
                self.write_part(history, name, commit_id, "changed")
                self.write_part(self.active(name, commits, with_batches=True), name, commit_id, "active")
        self.write_part(self.file_status(commits), "file_status", commit_id)
        rows = [(seq, commit_id, None, None, None, None, COMPACTED, t, 0, 0, True) for t in SPECS]
        self.append_log(self.spark.createDataFrame(rows, LOG_SCHEMA))
        self._compacted = None
        return commit_id

    def loaded_files(self) -> DataFrame:
        """``batch_id`` of every file recorded in the log."""
        return self.log().select("batch_id").distinct()

    def loads(self) -> list[str]:
        """Ids of the commits that loaded files, in order."""
        return [c for _, c in self.commits() if c not in self.compactions()]

    def new_commit(self, done: list[tuple[int, str]] | None = None) -> tuple[int, str]:
        done = self.commits() if done is None else done
        seq = (done[-1][0] if done else 0) + 1
        return seq, f"{seq:08d}-{uuid.uuid4().hex[:8]}"

    def append_log(self, rows: DataFrame) -> None:
        """The commit point: one small file appended to the log."""
        rows.select(*LOG_SCHEMA.fieldNames()).coalesce(1).write.mode("append").parquet(self.path("_log"))

    # ---- table parts ---------------------------------------------------
    def write_part(self, df: DataFrame, table: str, commit_id: str, kind: str | None = None) -> str:
        target = self.path(*([table] + ([kind] if kind else []) + [f"commit={commit_id}"]))
        df.write.mode("errorifexists").options(**PACKING).parquet(target)
        return target

    def _read_parts(self, schema: T.StructType, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def stored_schema(self, name: str) -> T.StructType:
        spec = SPECS[name]
        extra = [T.StructField("load_batch", T.LongType())]
        if isinstance(spec, SatelliteSpec):
            extra.append(T.StructField("close_batch", T.LongType()))
        return T.StructType(list(spec.schema().fields) + extra)

    def table(self, name: str, commits: list[tuple[int, str]] | None = None, with_batches: bool = False) -> DataFrame:
        """All rows of a vault table as of the given (default: all) commits."""
        commits = self._since_compaction(self.commits() if commits is None else commits)
        spec = SPECS[name]
        schema = self.stored_schema(name)
        if isinstance(spec, KeyTableSpec):
            df = self._read_parts(schema, [self.part_path(name, c) for _, c in commits])
        else:
            changed = self._read_parts(schema, [self.part_path(name, c, "changed") for _, c in commits])
            df = self.active(name, commits, with_batches=True).unionByName(changed.where(~F.col("is_actived")))
        return df if with_batches else df.select(*spec.columns())

    def active(self, name: str, commits: list[tuple[int, str]] | None = None, with_batches: bool = False) -> DataFrame:
        """Active rows of a satellite: its last snapshot, with close keys that changed since taken from their newest part."""
        snapshot, later = self._snapshot(name, self.commits() if commits is None else commits)
        schema = self.stored_schema(name)
        df = self._read_parts(schema, [self.part_path(name, c, "active") for c in snapshot])
        if later:
            key = SPECS[name].close_key
            commit = F.regexp_extract("_metadata.file_path", "commit=([^/]+)", 1).alias("commit")
            parts = self._read_parts(schema, [self.part_path(name, c, "changed") for c in later]).select("*", commit)
            newest = parts.where(F.col(key).isNotNull()).groupBy(key).agg(F.max("commit").alias("commit"))
            # Nothing closes rows without a close key, so each of them is in one part only.
            changed = parts.join(newest, [key, "commit"], "left_semi").unionByName(parts.where(F.col(key).isNull()))
            df = df.join(newest, key, "left_anti").unionByName(changed.where("is_actived").drop("commit"))
            df = df.select(*schema.fieldNames())
        return df if with_batches else df.select(*SPECS[name].columns())

    def _snapshot(self, name: str, commits: list[tuple[int, str]]) -> tuple[list[str], list[str]]:
        """The commit with a satellite's last snapshot, if any, and those after it."""
        ids = [c for _, c in commits]
        at = max((i for i, c in enumerate(ids) if name not in self._without_snapshot.get(c, ())), default=-1)
        return ids[max(at, 0) : at + 1], ids[at + 1 :]

    def needs_snapshot(self, name: str, commits: list[tuple[int, str]], changed: DataFrame) -> bool:
        """Whether a satellite should get a new snapshot, now that ``changed`` joins the parts since the last one."""
        snapshot, later = self._snapshot(name, commits)
        if not snapshot or len(later) >= SNAPSHOT_PARTS:
            return True
        schema = self.stored_schema(name)
        since = self._read_parts(schema, [self.part_path(name, c, "changed") for c in later]).count() + changed.count()
        return since > SNAPSHOT_SHARE * self._read_parts(schema, [self.part_path(name, c, "active") for c in snapshot]).count()

    def changed(self, name: str, commit_id: str) -> DataFrame:
        """Rows of a satellite that one commit inserted or closed."""
        read = lambda kind: self._read_parts(self.stored_schema(name), [self.part_path(name, commit_id, kind)])
        if int(commit_id.split("-")[0]) > 1:
            return read("changed")
        # All active rows of the first commit are its own, and some are only in its snapshot.
        return read("active").unionByName(read("changed").where("not is_actived"))

    def file_status(self, commits: list[tuple[int, str]] | None = None) -> DataFrame:
        """Status and line count of every file handled by the given commits."""
        commits = self._since_compaction(self.commits() if commits is None else commits)
        schema = T.StructType(
            [T.StructField("batch_id", T.LongType()), T.StructField("source_file", T.StringType()),
             T.StructField("load_ts", T.TimestampNTZType()), T.StructField("file_seq", T.LongType()),
             T.StructField("layout", T.IntegerType()), T.StructField("lines", T.LongType()),
             T.StructField("status", T.StringType())]
        )
        return self._read_parts(schema, [self.part_path("file_status", c) for _, c in commits])

    def landing(self, commits: list[tuple[int, str]] | None = None) -> DataFrame | None:
        """All lines that the latest load landed, if any, typed and with the field and rule that invalid ones break."""
        return self._of_latest_load("landing", commits)

    def stage(self, commits: list[tuple[int, str]] | None = None) -> DataFrame | None:
        """Hashed stage of the latest load, if any: landed columns, hash keys and business keys."""
        written = self._of_latest_load("stage", commits)
        return None if written is None else with_business_keys(written)

    def _of_latest_load(self, table: str, commits: list[tuple[int, str]] | None) -> DataFrame | None:
        compacted = self.compactions()
        loads = [c for _, c in (self.commits() if commits is None else commits) if c not in compacted]
        return self.spark.read.parquet(self.part_path(table, loads[-1])) if loads else None
