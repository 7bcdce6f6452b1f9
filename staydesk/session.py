"""Session settings, lineage cuts and versioned table snapshots."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are written for: UTC wall clock for zone-less timestamps,
# adaptive execution for runtime broadcast, partition coalescing and skew splits.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
}


def builder(master: str | None = None, app_name: str = "staydesk") -> SparkSession.Builder:
    """A session builder with the recommended settings (the Spark UI stays off)."""
    b = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        b = b.master(master)
    for k, v in RECOMMENDED_CONF.items():
        b = b.config(k, v)
    return b


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    Lineage cuts and streaming checkpoints live there so that any executor can
    read them after another is lost. The setting is read from the session and
    never invented here.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise df into the shared checkpoint folder and return it with a short plan.

    The rows are persisted while the checkpoint is written, so the plan runs
    once rather than once for the action and again for the checkpoint files.
    The result reads from the checkpoint files, which survive lost executors.
    """
    checkpoint_dir(df.sparkSession)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = kept.checkpoint(eager=True)
    kept.unpersist()
    return out


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Is there a file or folder of this name, in whatever store the path names?"""
    fs, p = _fs(spark, path)
    return fs.exists(p)


def _commits(spark: SparkSession, root: str) -> dict[int, str]:
    """The folder name of each committed version. An attempt that died has no finished marker."""
    fs, p = _fs(spark, f"{root}/_commits")
    if not fs.exists(p):
        return {}
    names = [st.getPath().getName() for st in fs.listStatus(p) if fs.exists(st.getPath().suffix("/_SUCCESS"))]
    return {int(n[1:9]): n for n in names if n.startswith("v")}


def publish_snapshots(root: str, tables: dict[str, DataFrame], meta: dict[str, int] | None = None) -> int:
    """Write several tables as one new version and publish them together.

    Each attempt writes to folders of its own, ``<root>/<name>/v<version>-<attempt>``; only
    after all are written does a commit marker of that name appear, so readers never see one table of a
    version without the others, and what a stopped attempt left behind is in nobody's way. ``meta`` (for instance the last request applied) is
    stored with the marker. Assumes a single writer per root.
    """
    spark = next(iter(tables.values())).sparkSession
    version = max(_commits(spark, root), default=0) + 1
    tag = f"v{version:08d}-{uuid.uuid4().hex[:12]}"
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{root}/{name}/{tag}")
    marker = spark.createDataFrame(
        [(version, ",".join(sorted(tables)), dict(meta or {}))], "version INT, tables STRING, meta MAP<STRING, BIGINT>"
    )
    marker.coalesce(1).write.mode("errorifexists").json(f"{root}/_commits/{tag}")
    return version


def read_snapshot(spark: SparkSession, root: str, name: str, version: int | None = None) -> DataFrame:
    """Read a table from the latest (or a given) committed version."""
    done = _commits(spark, root)
    if not done:
        raise FileNotFoundError(f"no committed version under {root}")
    v = version if version is not None else max(done)
    if v not in done:
        raise FileNotFoundError(f"version {v} is not committed under {root}")
    return spark.read.parquet(f"{root}/{name}/{done[v]}")


def latest_version(spark: SparkSession, root: str) -> int | None:
    """Highest committed version under root, or None."""
    return max(_commits(spark, root), default=None)


def snapshot_meta(spark: SparkSession, root: str, version: int | None = None) -> dict[str, int]:
    """The metadata stored with a committed version (the latest by default)."""
    v = version if version is not None else latest_version(spark, root)
    if v is None:
        return {}
    row = spark.read.json(f"{root}/_commits/{_commits(spark, root)[v]}").first()
    meta = row["meta"] if "meta" in row.asDict() else None
    return {k: int(x) for k, x in (meta.asDict() if meta is not None else {}).items() if x is not None}
