"""Session helpers: building a session, scratch locations and lineage cuts."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC wall clock, AQE with skew-join splitting
# and partition coalescing, ANSI arithmetic (overflow raises), and stream state on
# the executors' disks instead of in their memory.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "encore", master: str | None = None,
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The folder shared by all executors in which jobs put checkpoints and outputs.

    That is the one named by ``spark.checkpoint.dir``.  A session on this
    machine alone may leave it unset and then uses its warehouse folder; on a
    cluster it is required, because executors do not see each other's disks.
    """
    context = spark.sparkContext
    root = context.getCheckpointDir() or context.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_encore"
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under :func:`shared_dir` for a job's own output tables."""
    return f"{shared_dir(spark).rstrip('/')}/encore/{name}-{uuid.uuid4().hex[:12]}"


def lasting_dir(spark: SparkSession, name: str, data_dir: str) -> str:
    """The folder of a table that a job keeps from run to run, one for each data folder.

    Sessions get checkpoint folders of their own, so it lies beside them.
    """
    root = shared_dir(spark)
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or root.rstrip("/").rpartition("/")[0]
    key = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{root.rstrip('/')}/encore/{name}-{key}"


def stable(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder and read it from there on.

    Used before a result is read by several actions that must agree (for
    example per-partition counts and the rows they number), and to keep a lost
    executor from repeating all the work behind it.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
