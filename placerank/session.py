"""Session construction and the shared working folder.

Jobs that write intermediate or final tables (stores, exported files, stream
checkpoints) put them under the folder the cluster names in
``spark.checkpoint.dir``.  That folder is expected to be shared storage on a
cluster (HDFS, object store); a private one is created only for local
sessions that have none configured.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "placerank",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    UTC session time, adaptive execution with skew-join handling, no web UI.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder for written tables and checkpoints.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  Only a
    local-mode session without one gets a fresh private folder, which is then
    registered as its checkpoint folder.
    """
    configured = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    context_dir = spark.sparkContext.getCheckpointDir()
    if configured and not context_dir:
        # The folder was named in the session only; reliable checkpoints need it on the context too.
        spark.sparkContext.setCheckpointDir(configured)
    if not configured:
        configured = context_dir
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_DIR_CONF} is not set; a cluster needs a shared folder for "
            "written tables and stream checkpoints")
    folder = tempfile.mkdtemp(prefix="placerank-")
    spark.sparkContext.setCheckpointDir(folder)
    spark.conf.set(CHECKPOINT_DIR_CONF, folder)
    return folder.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique sub-folder of the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame, name: str = "step") -> DataFrame:
    """``df`` written to the shared folder and read back.

    Like a checkpoint this cuts the lineage and outlives lost executors. It also gives Spark the table's
    real size, where a checkpoint keeps the estimate, which joins multiply from round to round of a loop.
    """
    df.write.parquet(path := new_run_dir(df.sparkSession, name))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def saved_alone(df: DataFrame, name: str = "step") -> DataFrame:
    """``saved``, after which the shuffle files behind ``df`` are removed at once."""
    conf, key = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(key)
    conf.set(key, "true")
    try:
        return saved(df, name)
    finally:
        conf.set(key, before)
