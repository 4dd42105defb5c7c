"""Session settings and the shared work folder."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.sources.partitionOverwriteMode": "static",
}
# How the files of tables are compressed: they take a fifth less than in Spark's default codec.
CODEC = "zstd"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """Create or fetch a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.master(master).appName("strata")
    for key, value in {**DEFAULT_CONF, "spark.sql.shuffle.partitions": str(shuffle_partitions), **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder that jobs write their tables and stream checkpoints under.

    It is the cluster's checkpoint folder (``spark.checkpoint.dir``). Only a local
    session without one gets a fresh temporary folder, set as its checkpoint folder.
    """
    try:
        sc = spark.sparkContext
    except Exception:  # sessions without a local SparkContext (Spark Connect)
        sc = None
    root = (sc.getCheckpointDir() if sc is not None else None) or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not spark.conf.get("spark.master", "").startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    if sc is None:
        return _LOCAL_ROOTS.setdefault(id(spark), tempfile.mkdtemp(prefix="strata-"))
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="strata-"))
    return sc.getCheckpointDir().rstrip("/")


# Temporary work folders of local sessions that cannot hold a checkpoint folder.
_LOCAL_ROOTS: dict[int, str] = {}


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared work folder."""
    return f"{work_root(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a result that is used more than once to a fresh run folder and read it back."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path, compression=CODEC)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _byte_count(size: str) -> int:
    """A size setting such as ``32m`` or ``1gb`` in bytes."""
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) << 10 * " kmgtp".index(unit or " ")


@contextmanager
def small_tasks(spark: SparkSession, scanned: str = "16m", shuffled: str = "32m") -> Iterator[None]:
    """Let each task take at most so much of a table's files and of a shuffle meanwhile, or less if the session says so.

    A task that writes partition folders sorts its rows first, which takes up to twenty times their size in files.
    """
    sizes = {"spark.sql.files.maxPartitionBytes": scanned, "spark.sql.adaptive.advisoryPartitionSizeInBytes": shuffled}
    before = {key: spark.conf.get(key, None) for key in sizes}
    for key, size in sizes.items():
        if before[key] is None or _byte_count(before[key]) > _byte_count(size):
            spark.conf.set(key, size)
    try:
        yield
    finally:
        for key, size in before.items():
            spark.conf.unset(key) if size is None else spark.conf.set(key, size)
