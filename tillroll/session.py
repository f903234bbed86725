"""Session helpers: the settings the operators rely on."""

from __future__ import annotations

import tempfile
from types import ModuleType

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

# Session settings the analytics expect: UTC calendar, adaptive execution
# (runtime coalescing, skew-join splitting, broadcast of small join sides
# measured at runtime) and Arrow for the few Python steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "tillroll",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or get) a session with the settings the operators expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_utc(spark: SparkSession) -> SparkSession:
    """Payment times are UTC; calendar features are taken in the session zone."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the session (``spark.checkpoint.dir`` or a directory set on the
    context).  Only a local-mode session without one gets a fresh scratch
    folder, so tests and notebooks work out of the box; a cluster session
    without a shared checkpoint folder is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    named = spark.conf.get("spark.checkpoint.dir", None)
    if named:
        sc.setCheckpointDir(named)
        return sc.getCheckpointDir() or named
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-checkpoint-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a shared folder: jobs that cut lineage "
        "or keep streaming progress write there")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint folder."""
    import uuid

    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/tillroll/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the shared checkpoint folder and read from there.

    Everything after it then sees the same rows in the same files, also after
    an executor is lost.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ship_by_value(module: ModuleType) -> None:
    """Send ``module``'s functions to Python workers by value.

    A grouped pandas function defined in this library then runs on
    executors that do not have the library installed.
    """
    cloudpickle.register_pickle_by_value(module)
