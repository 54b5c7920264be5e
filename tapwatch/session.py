"""Session defaults and shared working folders.

Jobs that cut lineage or stage results write into the shared folder that the
cluster names in ``spark.checkpoint.dir``.  Only when that setting is absent
(a laptop or a test) does the library fall back to a folder under the SQL
warehouse directory, which is where managed tables would go anyway.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    # Let Spark delete the checkpoint files it wrote once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "tapwatch", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _conf_value(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    try:
        return spark.sparkContext.getConf().get(key, None)
    except Exception:
        return None


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged tables."""
    root = _conf_value(spark, "spark.checkpoint.dir")
    if root:
        return root.rstrip("/")
    try:
        current = spark.sparkContext.getCheckpointDir()
    except Exception:
        current = None
    if current:
        return current.rstrip("/")
    warehouse = _conf_value(spark, "spark.sql.warehouse.dir") or "spark-warehouse"
    return warehouse.rstrip("/") + "/_tapwatch"


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, never reused folder under the shared root for one run."""
    return f"{shared_root(spark)}/tapwatch/{purpose}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable without overriding a cluster setting."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_root(spark) + "/rdd-checkpoints")


def table_path(tables_dir: str, name: str) -> str:
    """Path of one Parquet table in a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"
