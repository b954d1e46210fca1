"""Incremental tracking of Bayhaven orders with conflicting immigration flags.

Insert lines arrive as Parquet files in a folder. A stateful streaming
aggregate keeps, per canonical order, the set of distinct flags, the line
count and the first ``src_row``; every micro-batch emits the orders it
changed that now conflict. Each batch's output is written to its own
partition (``batch_id=N``) with overwrite, so a batch replayed after a
failure replaces itself instead of duplicating. The current answer is the
latest emitted row per order. An order that conflicts never stops
conflicting, because its flag set only grows.

State and progress live in a checkpoint folder: stopping and starting the
query again resumes from the last committed batch with its per-order state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pressledger.functions.text import canonical_order_key, normalize_flag
from pressledger.sources.tables import ORDER_COLUMN, apply_null_tokens

# Columns the tracker reads from each arriving insert-line file.
LINE_SCHEMA = T.StructType(
    [
        T.StructField("OrderURN", T.StringType()),
        T.StructField("ImmigrationAD", T.StringType()),
        T.StructField(ORDER_COLUMN, T.LongType()),
    ]
)


# What the tracker writes; given on reading, as there may be no conflict yet.
UPDATE_SCHEMA = "order_key string, flag_set array<string>, lines bigint, first_row bigint, batch_id bigint"


def conflict_updates(lines: DataFrame) -> DataFrame:
    """Streaming aggregate: per order, flags seen so far, lines and first row; conflicting orders only."""
    keyed = apply_null_tokens(lines).select(
        canonical_order_key("OrderURN").alias("order_key"),
        normalize_flag("ImmigrationAD").alias("flag"),
        F.col(ORDER_COLUMN),
    )
    return (
        keyed.where(F.col("order_key").isNotNull())
        .groupBy("order_key")
        .agg(
            F.collect_set("flag").alias("flag_set"),
            F.count(F.lit(1)).alias("lines"),
            F.min(ORDER_COLUMN).alias("first_row"),
        )
        .where(F.size("flag_set") >= 2)
    )


def track_conflicts(
    spark: SparkSession,
    source_dir: str,
    checkpoint_location: str,
    output_dir: str,
    *,
    files_per_batch: int = 1,
) -> None:
    """Process every insert-line file that has arrived, then stop (``availableNow``).

    Restart-safe: call it again after more files arrive, or after a failure,
    with the same checkpoint and output folders.
    """
    stream = (
        spark.readStream.schema(LINE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(output_dir)
        )

    query = (
        conflict_updates(stream)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_location)
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def current_conflicts(spark: SparkSession, output_dir: str) -> DataFrame:
    """The tracker's current answer: the latest emitted row per conflicting order."""
    updates = spark.read.schema(UPDATE_SCHEMA).parquet(output_dir)
    latest = updates.groupBy("order_key").agg(
        F.max_by(F.struct("flag_set", "lines", "first_row"), F.col("batch_id")).alias("r")
    )
    return latest.select(
        "order_key",
        F.array_sort(F.col("r.flag_set")).alias("flags"),
        F.col("r.lines").alias("lines"),
        F.col("r.first_row").alias("first_row"),
    )
