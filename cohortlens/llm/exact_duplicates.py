"""Exact duplicates of whole texts by Grace hashing: deal texts into buckets until each fits into one table.

Every task first merges equal texts, so a text copied into a third of all rows is dealt once per task.  Spark's
shuffle files hold the buckets.  A task that cannot fit its bucket into one table writes what is left, merged so
far, to the shared folder, and that is dealt again by other hash values.  A table is a Python dict: open addressing,
with whole texts compared where hashes agree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.blocks import arrow_schema, stored
from cohortlens.plans.tables import table

#: Bytes of different texts that a table holds; one longer text has a table alone.
TABLE_BYTES = 32_000_000
#: Groups with over one in this many rows are joined by broadcast, so there are fewer of them than this.
HOT_SHARE = 1000
SPACES = bytes.maketrans(b"\t\n\v\f\r", b"     ")


def one_spaced(text: bytes | None) -> bytes:
    """The text with each run of white space replaced by one space."""
    text = (text or b"").translate(SPACES)
    while b"  " in text:
        text = text.replace(b"  ", b" ")
    return text


def merged(entries: Iterable[tuple], table_bytes: int) -> Iterator[tuple[dict, bool]]:
    """Tables of text -> [smallest id, rows] from (text, id, rows); the flag tells whether one table held all entries."""
    table, held, whole = {}, 0, True
    for text, key, n in entries:
        seen = table.get(text)
        if seen:
            seen[0] = min((k for k in (seen[0], key) if k is not None), default=None)
            seen[1] += n
            continue
        if table and held + len(text) > table_bytes:
            whole = False
            yield table, whole
            table, held = {}, 0
        table[text] = [key, n]
        held += len(text)
    yield table, whole


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", table_bytes: int = TABLE_BYTES) -> DataFrame:
    """One row per document: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they agree after each run of white space is made one space; null counts as empty.
    ``keep_id`` is the smallest id of the group (null where no row of it has one), ``group_size`` its rows.
    Rows that repeat both id and text are one document, returned once; an id with two texts is returned with each.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(docs[id_col].alias("id"), F.lit(1).cast("long").alias("n"), docs[text_col].cast("binary").alias("text"))
    member, entry = f"id {id_type}, digest binary, size long", f"id {id_type}, n long, text binary, digest binary, size long"
    of_member, of_entry = arrow_schema(member), arrow_schema(entry)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [one_spaced(t) for t in batch.column(2).to_pylist()]
            yield _batch(of_member, batch.column(0).to_pylist(), [hashlib.sha256(t).digest() for t in texts], [len(t) for t in texts])

    def merge(batches: Iterator[pa.RecordBatch], settles: bool) -> Iterator[pa.RecordBatch]:
        entries = ((one_spaced(text), key, n) for b in batches for key, n, text in zip(*(b.column(i).to_pylist() for i in range(3)), strict=True))
        for table, whole in merged(entries, table_bytes):
            found = [(key, n, None if whole and settles else text, hashlib.sha256(text).digest(), len(text)) for text, (key, n) in table.items()]
            if found:
                yield _batch(of_entry, *map(list, zip(*found, strict=True)))

    members = stored(rows.mapInArrow(measure, member).dropDuplicates(["id", "digest"]), "text-digests")
    size = members.agg(F.sum("size")).first()[0] or 0
    left, groups = rows.mapInArrow(lambda batches: merge(batches, settles=False), entry), []
    while size is not None:
        dealt = left.repartition(2 * size // table_bytes + 2, F.xxhash64("digest", F.lit(len(groups))))
        out = stored(dealt.mapInArrow(lambda batches: merge(batches, settles=True), entry), "text-buckets")
        groups.append(out.where("text is null").select("digest", F.col("id").alias("keep_id"), F.col("n").alias("group_size")))
        left = out.where("text is not null")
        size = left.agg(F.sum("size")).first()[0]
    report = with_groups(members, reduce(DataFrame.union, groups).where("group_size > 1"))
    return report.select(F.col("id").alias(id_col), "keep_id", "group_size", F.col("keep_id").eqNullSafe(F.col("id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def _batch(fields: pa.Schema, *columns: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, fields, strict=True)], schema=fields)


def with_groups(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Each member's ``keep_id`` and ``group_size``; large groups are joined by broadcast, so the shuffled join has no hot key."""
    large = F.col("group_size") * HOT_SHARE > members.count()
    members = members.select("id", "digest").join(F.broadcast(groups.where(large)), "digest", "left")
    others = members.where("group_size is null").select("id", "digest").join(groups.where(~large), "digest", "left")
    others = others.withColumn("keep_id", F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id"))).fillna(1, "group_size")
    return members.where("group_size is not null").unionByName(others)


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat another one exactly, white space aside, and which of them stays."""
    return exact_duplicates(table(spark, data_dir, "documents"))
