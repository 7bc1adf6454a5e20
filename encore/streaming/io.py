"""Stream sources, idempotent per-batch sinks and a run-to-completion helper."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.sources.tables import SCHEMAS


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None,
                 folder: bool = False) -> DataFrame:
    """Read table ``name`` as a file stream with its declared schema.

    ``folder=False`` reads ``<root>/<name>.parquet`` and any later delivery
    named ``<name>-<part>.parquet`` beside it; each may be one file or a folder
    of part files.  ``folder=True`` reads every Parquet file that lands in
    ``root``.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(root if folder else f"{root.rstrip('/')}/{name}{{,-*}}.parquet")


class BatchLog:
    """A Parquet table written one micro-batch at a time, replay-safe.

    ``write(df, batch_id)`` replaces the rows of that batch only (dynamic
    partition overwrite on ``batch_id``), so a batch that is run again after
    a failure leaves exactly one copy.
    """

    def __init__(self, path: str, schema: T.StructType):
        self.path = path
        self.schema = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])

    def write(self, df: DataFrame, batch_id: int) -> None:
        (df.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(self.path))

    def read(self, spark: SparkSession) -> DataFrame:
        try:
            df = spark.read.schema(self.schema).parquet(self.path)
            df.limit(1).collect()
            return df
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return spark.createDataFrame([], self.schema)
            raise


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                  output_mode: str = "append") -> None:
    """Process everything available now through ``handler`` and stop.

    Progress lives in ``checkpoint``: running again with the same folder
    resumes after the last completed batch.
    """
    query = (stream.writeStream.outputMode(output_mode).foreachBatch(handler)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
