"""Keep a state table up to date from records arriving as a stream.

Each micro-batch updates the table, which keeps the largest version per key.  So late and repeated deliveries change
nothing, and a batch that is replayed after a restart finds its rows already there: nothing is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cohortlens.sources.state_table import StateTable


def start_latest_stream(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    table: StateTable,
    checkpoint: str,
    files_per_trigger: int = 1000,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream that keeps ``table`` current.

    ``source`` is a Parquet table: a single file, or a folder that part files are added to.
    """
    # As a pattern that only the table's own name fits, the path may be a file or a folder; a plain path must be a folder.
    pattern = f"{source[:-1]}[{source[-1]}]"
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(pattern)
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(lambda batch, _: table.update(batch))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
