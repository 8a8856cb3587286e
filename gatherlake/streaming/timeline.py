"""Persisted stream history, partitioned by day so that a batch skips partitions before its lookback."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatherlake.functions.times import DAY
from gatherlake.sources.files import FileSystem


def extend_timeline(
    timeline_dir: str, batch_df: DataFrame, run_id: int, reach: int = 0
) -> DataFrame:
    """Append a batch and return all stored rows from ``reach`` seconds before its earliest ``second``.

    Each row is tagged with the ``run`` that wrote it, and is duplicated if that run was retried.
    A batch is written to the day partition of its latest row, so partitions before the lookback
    can be safely pruned. Batches may arrive out of order; an older one just reads more partitions.
    """
    spark = batch_df.sparkSession
    tagged_df = batch_df.withColumn("run", F.lit(run_id))
    earliest, latest = batch_df.selectExpr("min(second)", "max(second)").first()
    if earliest is None:
        return tagged_df
    tagged_df.distinct().write.mode("append").parquet(
        f"{timeline_dir}/day={latest // DAY}"
    )
    partitions = FileSystem(spark, timeline_dir).names(timeline_dir)
    partitions_to_read = [
        name
        for name in partitions
        if int(name.partition("=")[2]) >= (earliest - reach) // DAY
    ]
    timeline_df = spark.read.schema(tagged_df.schema).parquet(
        *(f"{timeline_dir}/{name}" for name in partitions_to_read)
    )
    return timeline_df.filter(F.col("second") >= earliest - reach)
