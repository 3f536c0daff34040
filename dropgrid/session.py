"""Spark session settings and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import weakref

from pyspark.sql import SparkSession

#: Whether a query's shuffle files are removed when it ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "dropgrid") -> SparkSession:
    """A session with adaptive execution on and the web UI off.

    On a cluster, pass the cluster's master and size shuffle_partitions so a
    shuffle partition holds roughly 128-256 MB; adaptive execution then
    coalesces small partitions and splits skewed join partitions at run time.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        # Checkpoints this application writes are removed once no plan uses them.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )


_CHOSEN: weakref.WeakKeyDictionary = weakref.WeakKeyDictionary()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder: the cluster's spark.checkpoint.dir.

    On a cluster this must be a shared file system every executor can reach.
    When the setting is absent but the application set a checkpoint
    directory, that directory's parent is used; only when neither exists in
    a local-mode session is a fresh temporary folder created. A session with
    any other master and neither setting is refused: a folder on one
    machine's disk is lost with that machine and unseen by the executors.
    The returned folder is stable across restarts, so stream state under it
    is found again; Spark's own checkpoints go to a per-application subfolder.
    """
    sc = spark.sparkContext
    if sc in _CHOSEN:
        return _CHOSEN[sc]
    path = sc.getConf().get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if not path and current:
        path = current.rstrip("/").rsplit("/", 1)[0]
    if not path:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"master {sc.master} has no spark.checkpoint.dir: set it to a shared folder every executor can reach"
            )
        path = tempfile.mkdtemp(prefix="dropgrid-ckpt-")
    if not current:
        sc.setCheckpointDir(path)
    _CHOSEN[sc] = path
    return path


def materialize(df):
    """Writes `df` to the shared checkpoint folder and returns a DataFrame reading it.

    Used where one intermediate result feeds several branches of a plan: the
    branches then read the stored rows instead of recomputing them, and a
    lost executor costs a re-read rather than a recomputation. The shuffle
    files that led to the stored rows are removed at once; otherwise those of
    every step of an iterative job would pile up on the executors' disks until
    the driver happens to collect its garbage.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        # A DataFrame goes by the setting that held when it was made, hence the new one.
        return df.select("*").checkpoint(eager=True)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
