"""Replay static tables through a streaming job to backfill its output or test checkpoint recovery."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, rand

from wardlake.sources.inputs import read_file_stream
from wardlake.streaming.job import StreamJob
from wardlake.workspace import resolve_hadoop_path, temporary_dir


def replay(
    job: StreamJob, *tables: DataFrame, num_deliveries: int = 2, seed: int = 1
) -> DataFrame:
    """Stream every row of the tables through a job that hasn't run yet, and return its result.

    Rows are randomly split into ``num_deliveries`` deliveries, so many arrive late. The job stops after each
    delivery and restarts from its checkpoint for the next.
    """
    with temporary_dir(job.spark, "replay") as replay_dir:
        tables_by_dir = {f"{replay_dir}/{index}": df for index, df in enumerate(tables)}
        for table_dir, df in tables_by_dir.items():
            assigned_df = df.withColumn("delivery", floor(rand(seed) * num_deliveries))
            assigned_df.write.parquet(f"{table_dir}/waiting", partitionBy="delivery")
        for delivery_id in range(num_deliveries):
            streams = [
                _stage_delivery(df, table_dir, delivery_id)
                for table_dir, df in tables_by_dir.items()
            ]
            job.start(*streams).awaitTermination()
    return job.result()


def _stage_delivery(df: DataFrame, table_dir: str, delivery_id: int) -> DataFrame:
    """Move a delivery's files into the inbox directory and return a file stream over the inbox."""
    spark = df.sparkSession
    delivery_dir = f"{table_dir}/inbox/{delivery_id}"
    filesystem, source = resolve_hadoop_path(
        spark, f"{table_dir}/waiting/delivery={delivery_id}"
    )
    _, target = resolve_hadoop_path(spark, delivery_dir)
    if not filesystem.exists(source):
        df.limit(0).write.parquet(delivery_dir)
    elif not (
        filesystem.mkdirs(target.getParent()) and filesystem.rename(source, target)
    ):
        raise OSError(f"cannot move a delivery to {delivery_dir}")
    return read_file_stream(spark, f"{table_dir}/inbox/*", df.schema)
