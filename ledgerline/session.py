"""Session helpers: a local session for development and the shared folders jobs write to.

Jobs never pick a machine-local folder on their own. Tables go under the folder named by
``ledgerline.lake.dir`` (else ``spark.sql.warehouse.dir``, else a folder of the checkpoint folder);
lineage cuts go under ``spark.checkpoint.dir``. Both are read from the session.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

LAKE_CONF = "ledgerline.lake.dir"
WAREHOUSE_CONF = "spark.sql.warehouse.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(app_name: str = "ledgerline", cores: int = 8, checkpoint_dir: str | None = None,
                  warehouse_dir: str | None = None) -> SparkSession:
    """A local session with the settings the jobs expect (UTC, AQE, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_CONF, checkpoint_dir)
    if warehouse_dir:
        builder = builder.config("spark.sql.warehouse.dir", warehouse_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(key, None)
    return value or None


def lake_dir(spark: SparkSession) -> str:
    """Root folder of the tables jobs write (shared storage on a cluster)."""
    root = _conf(spark, LAKE_CONF) or _named_warehouse(spark)
    if not root and (shared := _conf(spark, CHECKPOINT_CONF)):
        root = f"{shared.rstrip('/')}/lake"
    if not root:
        raise RuntimeError(f"set {LAKE_CONF}, spark.sql.warehouse.dir or {CHECKPOINT_CONF} to a shared folder")
    return root.rstrip("/")


def _named_warehouse(spark: SparkSession) -> str | None:
    """The warehouse folder, but on a cluster only one that the session names: Spark's own choice is a folder
    in the driver's working folder, which executors on other machines do not see."""
    root, master = _conf(spark, WAREHOUSE_CONF), spark.sparkContext.master
    if not root or master == "local" or master.startswith("local["):
        return root
    unnamed = spark._jvm.java.io.File("spark-warehouse").getAbsolutePath()
    return None if "/" + root.removeprefix("file:").strip("/") == unnamed else root


def checkpoint_dir(spark: SparkSession) -> str:
    """Shared checkpoint folder from ``spark.checkpoint.dir``; derived from the lake only when unset."""
    root = _conf(spark, CHECKPOINT_CONF) or lake_dir(spark) + "/_checkpoints"
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_id() -> str:
    return uuid.uuid4().hex[:12]
