"""Session helpers: a tuned session for local runs and the shared work folder.

Jobs that write tables or cut lineage need a folder every executor can reach.
That folder is the cluster's ``spark.checkpoint.dir``. On a cluster it must be
set by whoever submits the job; only a local session may fall back to a fresh
temporary folder.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job in this library relies on: UTC wall-clock time (landed
# timestamps are UTC), adaptive execution for runtime re-planning of joins and
# skewed partitions, and ANSI mode left on so bad casts fail loudly unless an
# operator explicitly uses try_cast.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Of a repeated key in a JSON document, the last value counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "strata") -> SparkSession:
    """Build (or reuse) a local session configured like the cluster jobs expect."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def case_sensitive_session(spark: SparkSession) -> SparkSession:
    """A session with the settings of ``spark`` that tells column names apart by case.

    For results with columns such as ``QSDTC`` and ``qsdtc``, which other
    sessions refuse to write. ``spark`` itself stays as it is.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    session.conf.set("spark.sql.caseSensitive", "true")
    return session


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-wide work folder named by ``spark.checkpoint.dir``.

    A local session without the setting gets a fresh temporary folder, so tests
    and laptops work out of the box; a cluster session without it is an error,
    because a machine-local folder is invisible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs that write tables need a shared folder"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="strata-"))
    return sc.getCheckpointDir()


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared work folder for one run of one job."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark).rstrip('/')}/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def unique_name(prefix: str) -> str:
    """A catalog-safe table name unique to this run."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"
