"""Streaming sinks with exactly-once semantics across restarts."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from cohortlens.sources.keyed_table import upsert
from cohortlens.sources.outputs import Output


@dataclass(frozen=True)
class StreamJob:
    """A configured but unstarted streaming query, with a callable that reads its output."""

    writer: DataStreamWriter
    result: Callable[[], DataFrame]

    def drain(self) -> DataFrame:
        """Process all pending input with an ``availableNow`` trigger and return the result."""
        self.writer.trigger(availableNow=True).start().awaitTermination()
        return self.result()


def create_checkpointed_writer(
    stream_df: DataFrame, output: Output
) -> DataStreamWriter:
    """Create a stream writer that checkpoints its progress and state under ``output``."""
    return stream_df.writeStream.option(
        "checkpointLocation", f"{output.path}/checkpoint"
    )


def append_to_table(
    stream_df: DataFrame, output: Output, partition_by: Sequence[str] = ()
) -> StreamJob:
    """Append each row exactly once to the Parquet table ``table``."""
    path = f"{output.path}/table"
    writer = (
        create_checkpointed_writer(stream_df, output)
        .format("parquet")
        .partitionBy(*partition_by)
        .option("path", path)
    )
    return StreamJob(
        writer,
        lambda: output.spark.read.schema(stream_df.schema)
        .parquet(path)
        .select(*stream_df.columns),
    )


def upsert_into_table(
    aggregated_df: DataFrame, output: Output, key: Sequence[str]
) -> StreamJob:
    """Upsert the updated rows of a streaming aggregation into ``table`` on each micro-batch."""
    table = output / "table"
    writer = create_checkpointed_writer(aggregated_df, output).outputMode("update")
    return StreamJob(
        writer.foreachBatch(lambda batch_df, _: upsert(table, batch_df, key)),
        lambda: table.read(aggregated_df.schema),
    )
