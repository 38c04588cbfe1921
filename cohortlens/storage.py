"""Where jobs keep intermediate and output tables.

Intermediate results are cut from their lineage with ``DataFrame.checkpoint``
in the shared folder the session names in ``spark.checkpoint.dir``, so a lost
executor never forces a long recomputation.  Output tables go under
``cohortlens.output.dir`` when set, else under the checkpoint folder, else under
the session's warehouse folder; each
job run writes to a fresh sub-folder and never removes anything.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

OUTPUT_CONF = "cohortlens.output.dir"
# ISO 8601 with microseconds and offset, so CSV output keeps every timestamp exactly.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's reliable checkpoint folder, from ``spark.checkpoint.dir`` or the context."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    d = spark.conf.get("spark.checkpoint.dir", None)
    if d:
        sc.setCheckpointDir(d)
        return sc.getCheckpointDir()
    return None


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage (reliable checkpoint when configured)."""
    if checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def small_side(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """``df`` marked for broadcast once its rows are counted to be few; otherwise as it is.

    For tables with a row per model, site or group that are joined to subject rows: without the mark, a join on
    such keys could send all subject rows to as many tasks as there are keys.
    """
    stored = materialize(df)
    return F.broadcast(stored) if stored.limit(max_rows + 1).count() <= max_rows else stored


def output_root(spark: SparkSession) -> str:
    """``cohortlens.output.dir``, else the checkpoint folder, else the session's warehouse folder."""
    root = spark.conf.get(OUTPUT_CONF, None) or checkpoint_dir(spark)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/cohortlens"
    return root.rstrip("/")


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``."""
    return f"{output_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists") -> None:
    """Write a table; CSV gets a header row and timestamps to the microsecond (the default drops them)."""
    writer = df.write.mode(mode).format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True).option("timestampFormat", CSV_TIMESTAMP_FORMAT)
    writer.save(path)


def read_table(spark: SparkSession, path: str, fmt: str = "parquet", schema=None) -> DataFrame:
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "csv":
        reader = reader.option("header", True)
    return reader.load(path)


def write_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and return the stored table (lineage ends at the files)."""
    write_table(df, path)
    return df.sparkSession.read.parquet(path)
