"""Versioned table store: replace a table as a whole, atomically for readers.

A plain ``mode("overwrite")`` write deletes the old files before the new
ones exist, so a failure midway leaves nothing readable. Instead every
write goes to a fresh version folder ``<root>/<name>/v=<version>``; only
after Spark has committed it is a row appended to the manifest
``<root>/_manifest/table_name=<name>`` (partitioned by table, so a lookup
lists only that table's entries). Readers resolve a name to the newest version listed
in the manifest, so they see either the previous complete version or the
new complete one, never a partial table. Old versions stay readable and
findable through the manifest.

The root must be a folder every executor can reach (the cluster's shared
checkpoint location), never a machine-local temporary folder.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

MANIFEST_SCHEMA = StructType(
    [
        StructField("table_name", StringType()),
        StructField("version", StringType()),
        StructField("path", StringType()),
        StructField("rows_written", LongType()),
        StructField("committed_at", TimestampType()),
    ]
)


# Version of the on-disk layout (manifest partitioned by table, a cell's
# deliveries in one row); a new
# layout starts in a fresh folder instead of mixing with an older one.
STORE_LAYOUT = "layout4"


def shared_root(spark: SparkSession, sub: str = "panelkit") -> str:
    """Folder for staged tables and stream checkpoints, under the cluster's
    shared ``spark.checkpoint.dir``."""
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not conf:
        conf = spark.sparkContext.getCheckpointDir()
    if not conf:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: configure a shared folder for staged tables"
        )
    return f"{conf.rstrip('/')}/{sub}"


def dataset_root(spark: SparkSession, folder: str) -> str:
    """Store folder for the tables derived from one landed-data folder, so
    refreshes of different datasets never read each other's versions."""
    import hashlib

    tag = hashlib.sha1(folder.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{shared_root(spark)}/{STORE_LAYOUT}/{tag}"


@contextmanager
def short_methods(spark: SparkSession) -> Iterator[None]:
    """Java never compiles a method of more than 8,000 bytes to machine code.
    A step on wide rows can need more, and is then several times slower.
    Inside the block Spark runs such steps in several short methods."""
    key = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "8000")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def materialize(df: DataFrame, label: str = "frame") -> DataFrame:
    """Write ``df`` once as Parquet under the shared folder and return a
    frame reading it back: cuts the lineage for plans that read the same
    intermediate result more than once, computing it a single time and
    storing it columnar. Files live next to Spark's own checkpoint files,
    in one folder per Spark application, so a finished application's
    scratch can be removed as a whole."""
    spark = df.sparkSession
    app = spark.sparkContext.applicationId
    path = f"{shared_root(spark, 'panelkit-scratch')}/{app}/{label}-{uuid.uuid4().hex}"
    with short_methods(spark):
        df.write.parquet(path)
    for made in _RECORDS:
        made.append(path)
    return spark.read.parquet(path)


_RECORDS: list[list[str]] = []


@contextmanager
def recorded_scratch() -> Iterator[list[str]]:
    """Collects the folders that :func:`materialize` writes inside the block."""
    made: list[str] = []
    _RECORDS.append(made)
    try:
        yield made
    finally:
        _RECORDS[:] = [other for other in _RECORDS if other is not made]


def delete_scratch(spark: SparkSession, made: list[str], keep: DataFrame) -> None:
    """Delete recorded folders that ``keep`` doesn't read, and take them off
    the record. Frames that read them must not be used any more."""
    used = keep.inputFiles()
    for path in list(made):
        if not any(path.rsplit("/", 1)[-1] in file for file in used):
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
            made.remove(path)


@dataclass
class WriteResult:
    table_name: str
    version: str
    path: str
    rows_written: int


class TableStore:
    """Whole-table versions with a commit manifest (see module docstring)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def manifest_path(self) -> str:
        return f"{self.root}/_manifest"

    def _new_version(self) -> str:
        stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        return f"{stamp}-{uuid.uuid4().hex[:8]}"

    def write(
        self,
        df: DataFrame,
        name: str,
        *,
        skip_if_empty: bool = False,
        metrics: list | None = None,
        validate=None,
        drop: list[str] | None = None,
        partition_by: list[str] | None = None,
        commit: bool = True,
    ) -> WriteResult | None:
        """Write ``df`` as a new complete version of ``name`` and commit it.

        Raises if the write fails; the previous version stays current. The
        row count (and any extra ``metrics`` aggregate columns) come from an
        observation on the write itself, so the data is produced only once.
        ``validate(metrics_dict)`` may raise to refuse the commit. With
        ``skip_if_empty`` an empty result is not committed and ``None`` is
        returned, keeping the previous version. Columns in ``drop`` are
        visible to ``metrics`` but not stored. ``partition_by`` lays the
        version out in one folder per value of those columns. With
        ``commit=False`` the finished version is returned but not yet
        current; :meth:`commit` makes several versions current at once.
        """
        version = self._new_version()
        path = f"{self.root}/{name}/v={version}"
        obs = Observation(f"rows_{name}_{version[-8:]}")
        observed = df.observe(obs, F.count(F.lit(1)).alias("rows"), *(metrics or []))
        if drop:
            observed = observed.drop(*drop)
        writer = observed.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        with short_methods(df.sparkSession):
            writer.parquet(path)
        values = obs.get
        rows = int(values["rows"])
        if validate is not None:
            validate(values)
        if skip_if_empty and rows == 0:
            return None
        result = WriteResult(name, version, path, rows)
        if commit:
            self.commit([result])
        return result

    def commit(self, results: list[WriteResult]) -> None:
        """Make finished versions current, all in one manifest append."""
        if not results:
            return
        now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        rows = [(r.table_name, r.version, r.path, r.rows_written, now) for r in results]
        entry = self.spark.createDataFrame(rows, MANIFEST_SCHEMA)
        entry.coalesce(1).write.mode("append").partitionBy("table_name").parquet(self.manifest_path)

    def _commit(self, name: str, version: str, path: str, rows: int) -> None:
        self.commit([WriteResult(name, version, path, rows)])

    def versions(self, name: str | None = None) -> DataFrame:
        """Committed versions, newest first."""
        try:
            m = self.spark.read.parquet(self.manifest_path)
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            m = self.spark.createDataFrame([], MANIFEST_SCHEMA)
        if name is not None:
            m = m.filter(F.col("table_name") == name)
        return m.select(*[f.name for f in MANIFEST_SCHEMA.fields]).orderBy(F.col("version").desc())

    def current(self, name: str) -> WriteResult | None:
        """The newest committed version of ``name`` (one manifest row)."""
        rows = self.versions(name).limit(1).collect()
        if not rows:
            return None
        r = rows[0]
        return WriteResult(r["table_name"], r["version"], r["path"], r["rows_written"])

    def read(self, name: str) -> DataFrame:
        cur = self.current(name)
        if cur is None:
            raise FileNotFoundError(f"table {name!r} has no committed version in {self.root}")
        return self.spark.read.parquet(cur.path)

    def exists(self, name: str) -> bool:
        return self.current(name) is not None

    def publish_view(self, name: str, view_name: str | None = None, hidden: list[str] | None = None) -> DataFrame:
        """Point the catalogue's view ``view_name`` (default ``name``) at the
        current version, without its ``hidden`` columns, and return it. Every session that shares the
        catalogue reads the new version from then on; a view of this session
        alone under the same name would hide it and goes."""
        current = self.current(name)
        if current is None:
            raise FileNotFoundError(f"table {name!r} has no committed version in {self.root}")
        view = view_name or name
        published = self.spark.read.parquet(current.path).drop(*hidden or [])
        columns = ", ".join(f"`{c}`" for c in published.columns)
        self.spark.sql(f"CREATE OR REPLACE VIEW `{view}` AS SELECT {columns} FROM parquet.`{current.path}`")
        self.spark.catalog.dropTempView(view)
        return published


def overwrite_table(store: TableStore, df: DataFrame, name: str) -> WriteResult:
    """Replace every row of ``name``; the new version may carry a new schema."""
    return store.write(df, name)


def recreate_table(store: TableStore, df: DataFrame, name: str) -> WriteResult:
    """Replace ``name`` with the frame's own schema (same path as overwrite)."""
    return store.write(df, name)


def overwrite_if_nonempty(store: TableStore, df: DataFrame, name: str) -> WriteResult | None:
    """Replace ``name`` unless ``df`` is empty; an empty input keeps the old table."""
    return store.write(df, name, skip_if_empty=True)
