"""Tables that keep the latest version of each key while deliveries arrive in any order.

Keys are dealt into hash buckets.  An update merges a delivery with the buckets that it touches, writes those that
change to new files and then adds one row to the table's log, which makes the new files current.  So readers never see
half an update, a delivery that brings nothing newer writes nothing, and files are never changed or removed.  One
writer at a time may update a table.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.storage import materialize

LOG_SCHEMA = "sequence long, files string, buckets array<int>"


def latest_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the whole row of the largest version in ``order``."""
    row = F.struct(*[F.col(c) for c in df.columns])
    return df.groupBy(*keys).agg(F.max_by(row, F.struct(*[F.col(c) for c in order])).alias("_v")).select("_v.*")


@dataclass(frozen=True)
class StateTable:
    """A table in folder ``path`` with a row per ``keys``: the version that is largest in ``order``.

    ``buckets`` is fixed when the table is first written; a bucket is what the smallest update rewrites.
    """

    path: str
    schema: T.StructType
    keys: tuple[str, ...]
    order: tuple[str, ...]
    buckets: int = 64

    def read(self, spark: SparkSession) -> DataFrame:
        """The current rows; none before the first update."""
        return self._read(spark, self._current_files(spark))

    def update(self, delivery: DataFrame) -> int:
        """Merge a delivery and return how many buckets it changed."""
        spark = delivery.sparkSession
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int").alias("bucket")
        # A key may hold many delivered versions: they are merged before rows are gathered by bucket.
        new = materialize(latest_by_key(delivery.select(self.schema.names), self.keys, self.order).select("*", bucket))
        touched = {r.bucket for r in new.select("bucket").distinct().collect()}
        current = self._current_files(spark)
        old = self._read(spark, {b: files for b, files in current.items() if b in touched}).select("*", bucket)
        both = new.withColumn("is_old", F.lit(0)).unionByName(old.withColumn("is_old", F.lit(1)))  # of equal versions the old one stays
        merged = materialize(latest_by_key(both.repartition("bucket"), ("bucket", *self.keys), (*self.order, "is_old")))
        changed = sorted(r.bucket for r in merged.where("is_old = 0").select("bucket").distinct().collect())
        if changed:
            files = uuid.uuid4().hex
            merged.where(F.col("bucket").isin(changed)).drop("is_old").write.partitionBy("bucket").parquet(f"{self.path}/data/{files}")
            sequence = 1 + (self._log(spark).agg(F.max("sequence")).first()[0] or 0)
            spark.createDataFrame([(sequence, files, changed)], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.path}/log")
        return len(changed)

    def _log(self, spark: SparkSession) -> DataFrame:
        try:
            return spark.read.schema(LOG_SCHEMA).parquet(f"{self.path}/log")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return spark.createDataFrame([], LOG_SCHEMA)

    def _current_files(self, spark: SparkSession) -> dict[int, str]:
        """By bucket, the update that wrote it last."""
        written = self._log(spark).select("sequence", "files", F.explode("buckets").alias("bucket"))
        return {r.bucket: r.files for r in written.groupBy("bucket").agg(F.max_by("files", "sequence").alias("files")).collect()}

    def _read(self, spark: SparkSession, files: dict[int, str]) -> DataFrame:
        if not files:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(*(f"{self.path}/data/{f}/bucket={b}" for b, f in sorted(files.items())))
