"""Spark session and working-folder helpers.

Jobs never choose storage locations on their own on a cluster: lineage cuts and
published boards go under the folder named by ``spark.checkpoint.dir``.  Only when
that setting is absent and Spark runs in local mode (tests, a laptop) do we make a
fresh private folder for the run.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_LOCAL_WORK: dict[str, str] = {}


def local_session(
    cores: int | str = "*", app: str = "oddsboard", driver_memory: str = "12g", **conf: str
) -> SparkSession:
    """A local session configured the way the jobs expect (UTC, AQE, no UI).

    In local mode the driver JVM runs every task, so it gets the memory an
    executor would (``driver_memory``); the nested payload scans need it.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared working folder: ``spark.checkpoint.dir``, or a private one locally."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    app_id = spark.sparkContext.applicationId
    if app_id not in _LOCAL_WORK:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a shared folder for checkpoints "
                "and published boards before running on a cluster"
            )
        _LOCAL_WORK[app_id] = tempfile.mkdtemp(prefix="oddsboard-work-")
    return _LOCAL_WORK[app_id]


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A new, unique path under the working folder (never reused between calls)."""
    return os.path.join(work_dir(spark), *parts, uuid.uuid4().hex)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``DataFrame.checkpoint`` at the working folder and return that folder."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    target = os.path.join(work_dir(spark), "checkpoints")
    sc.setCheckpointDir(target)
    return target


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Give a setting of the session another value for a while."""
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def materialize(df):
    """Cut ``df``'s lineage with a reliable checkpoint in the working folder.

    Used where a costly intermediate result is read twice (for example an
    aggregate that is joined back onto its own input), so the work behind it
    runs once and a lost executor does not force it to run again.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
