"""Pieces shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripspark.session import run_folder

#: ASCII white space as a regular-expression class, and the same characters for trimming.
SPACE = r"[\x20\x09-\x0D]"
SPACE_CHARS = " \t\n\x0b\x0c\r"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; none for a null text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE + "+"), lambda w: w != "")


def fold(doc_id: Column, folds: int) -> Column:
    """Fold number of a document, from the CRC-32 of its id written as text."""
    return F.pmod(F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")), F.lit(folds))


def text_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """Joins per-text results back to rows: equal only for rows alike in id and text.

    Rows that repeat both share their results, so a join on this key neither
    multiplies repeated rows nor loses rows without an id.
    """
    return F.md5(
        F.concat(
            F.coalesce(F.col(doc_id).cast("string"), F.lit("-")), F.lit("\n"), F.coalesce(F.col(text), F.lit(""))
        ).cast("binary")
    )


def stored(df: DataFrame, kind: str) -> DataFrame:
    """``df`` written as a new table in the shared work folder, and read back."""
    spark = df.sparkSession
    path = run_folder(spark, kind)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


#: Buckets of 32,768 bits in the filter of ``likely_among``: 8 MB at most.
FILTER_BUCKETS = 2048


def _filter_bit(key: Column) -> tuple[Column, Column]:
    place = F.pmod(F.xxhash64(key), F.lit(FILTER_BUCKETS * 32768))
    return F.coalesce(F.floor(place / 32768).cast("int"), F.lit(0)), (place % 32768).cast("int")


def likely_among(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` may be in ``wanted``: all that are, and few others.

    The filter has a fixed number of bits, so it can be broadcast whatever the
    number of keys. An exact join must follow; it then moves few other texts.
    """
    bucket, bit = _filter_bit(F.col(key))
    bits = wanted.groupBy(bucket.alias("_bucket")).agg(F.bitmap_construct_agg(bit.cast("long")).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", F.floor(F.col("_bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (
        rows.withColumns({"_bucket": bucket, "_bit": bit})
        .join(F.broadcast(bits), "_bucket")
        .where(byte.bitwiseAND(F.expr("shiftleft(1, _bit % 8)")) != 0)
        .drop("_bucket", "_bit", "_bits")
    )


def map_arrow(df: DataFrame, rows: Callable[[pa.RecordBatch], dict | None], schema: str) -> DataFrame:
    """``df`` through a function from a record batch to the output columns by name."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                out = rows(part)
                if out is not None:
                    yield pa.RecordBatch.from_pydict(out)

    return df.mapInArrow(run, schema)


def slices(batch: pa.RecordBatch, most_bytes: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Consecutive pieces of ``batch`` of about ``most_bytes``, which bounds a task's working memory."""
    n = batch.num_rows
    if n:
        step = max(1, int(n * most_bytes / max(batch.nbytes, 1)))
        for at in range(0, n, step):
            yield batch.slice(at, step)


def integer_lists(column: pa.ListArray) -> Iterator[list[int] | None]:
    """The lists of an Arrow column as Python integers, converted in one go; None for a null list."""
    flat = column.flatten().to_numpy(zero_copy_only=False).tolist()
    at = 0
    for size in pc.list_value_length(column).to_pylist():
        if size is None:
            yield None
        else:
            yield flat[at : at + size]
            at += size


def list_column(parts: list[np.ndarray]) -> pa.ListArray:
    """One list of 32-bit integers per array."""
    ends = np.cumsum([0, *map(len, parts)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int32), *parts])))


def least_count(counts: DataFrame, n: str, most: int) -> int:
    """The least number that at most ``most`` rows of ``counts`` reach in column ``n``, to within an eighth.

    It comes from the numbers of rows by the four leading bits of ``n``, a few hundred at most, so callers
    may collect or broadcast the rows that reach it, however many rows there are in all.
    """
    unit = F.pow(F.lit(2), F.greatest(F.length(F.bin(n)) - 4, F.lit(0))).cast("long")
    steps = counts.groupBy((F.col(n) - F.col(n) % unit).alias("step")).agg(F.count(F.lit(1)).alias("rows")).collect()
    reached, least = 0, (1 << 63) - 1
    for step, rows in sorted(map(tuple, steps), reverse=True):
        reached += rows
        if reached > most:
            break
        least = step
    return least


#: Tasks that share the rows of one frequent key in ``join_spread``.
SPREAD = 64


def join_spread(rows: DataFrame, table: DataFrame, key: str, n: str) -> DataFrame:
    """``rows`` with the columns of their one row in ``table``, whose ``n`` says how many rows have its key.

    A key that more than a thousandth of all rows have is dealt over ``SPREAD``
    tasks. There are fewer than a thousand of these, so they can be broadcast.
    """
    total = table.agg(F.sum(n)).first()[0] or 0
    frequent = F.broadcast(table.where(F.col(n) * 1000 > total).select(key, F.lit(True).alias("_frequent")))
    place = F.when(F.col("_frequent"), F.pmod(F.monotonically_increasing_id(), F.lit(SPREAD))).otherwise(F.lit(0))
    places = F.when(F.col("_frequent"), F.sequence(F.lit(0), F.lit(SPREAD - 1))).otherwise(F.array(F.lit(0)))
    left = rows.join(frequent, key, "left").withColumn("_place", place.cast("int")).drop("_frequent")
    right = table.join(frequent, key, "left").withColumn("_place", F.explode(places)).drop("_frequent")
    return left.join(right, [key, "_place"]).drop("_place")


class WordHashes(dict):
    """64-bit hashes of words, remembered up to a fixed number of words."""

    LIMIT = 500_000

    def __missing__(self, word: str) -> int:
        if len(self) >= self.LIMIT:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value
