"""Removing lines that many documents share, with levelled sorted runs of line keys.

Documents arrive in batches, newest ids first. A batch's line keys are
anti-joined with the runs written so far; keys never seen become a new sorted
run together with their newest document, and counts of the others go to a log of
repeats. When a level holds enough runs they are merged into one run of the next
level. Runs are bucketed by key, so neither the join nor the merge shuffles them.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripspark.llm.common import SPACE_CHARS, map_arrow, read_documents, stored
from tripspark.session import run_folder

#: A line counts when its key has this many characters and this many documents hold it.
LEAST_CHARS, LEAST_DOCS = 20, 3

#: Stands for a missing document id; sorts below every other.
NO_ID = -(1 << 63)


def line_key(line: str, least_chars: int) -> bytes | None:
    """128-bit hash of the stripped line with A-Z lowered; None for a short line."""
    line = line.strip(SPACE_CHARS)
    return xxhash.xxh3_128_digest(line.encode().lower()) if len(line) >= least_chars else None


class LineRuns:
    """Line keys seen so far, each in exactly one run with its first batch's counts."""

    def __init__(self, spark: SparkSession, fanout: int = 3):
        self.spark, self.fanout = spark, fanout
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.folder = run_folder(spark, "line-runs")
        self.levels: list[list[str]] = [[]]
        self.tables: list[str] = []
        self.repeats: list[str] = []

    def _write(self, rows: DataFrame) -> str:
        name = f"line_run_{uuid.uuid4().hex}"
        (
            rows.repartition(self.buckets, "key")
            .write.bucketBy(self.buckets, "key")
            .sortBy("key")
            .option("path", f"{self.folder}/{name}")
            .saveAsTable(name)
        )
        self.tables.append(name)
        return name

    def add(self, lines: DataFrame) -> None:
        """Take in a batch of distinct (doc_id, key) rows, all older than those before."""
        batch = lines.groupBy("key").agg(F.count("*").alias("docs"), F.max("doc_id").alias("last"))
        fresh = batch
        for run in (run for level in self.levels for run in level):
            fresh = fresh.join(self.spark.table(run).select("key"), "key", "left_anti")
        name = self._write(fresh)
        if any(self.levels):
            path = f"{self.folder}/repeats-{len(self.repeats)}"
            batch.join(self.spark.table(name).select("key"), "key", "left_anti").select("key", "docs").write.parquet(path)
            self.repeats.append(path)
        self.levels[0].append(name)
        self._compact()

    def _compact(self) -> None:
        for depth, level in enumerate(self.levels):
            if len(level) >= self.fanout:
                if depth + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[depth + 1].append(self._write(self._union(level)))
                self.levels[depth] = []

    def _union(self, runs: list[str]) -> DataFrame:
        out = self.spark.table(runs[0])
        for run in runs[1:]:
            out = out.unionByName(self.spark.table(run))
        return out

    def frequent(self, least_docs: int) -> DataFrame:
        """(key, last) of the keys that at least ``least_docs`` documents hold."""
        first = self._union([run for level in self.levels for run in level])
        if self.repeats:
            more = self.spark.read.parquet(*self.repeats).groupBy("key").agg(F.sum("docs").alias("more"))
            first = first.join(more, "key", "left").withColumn("docs", F.col("docs") + F.coalesce("more", F.lit(0)))
        return first.where(F.col("docs") >= least_docs).select("key", "last")

    def close(self) -> None:
        """Forget the run tables; their files stay in the work folder."""
        for name in self.tables:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")


def frequent_lines(
    docs: DataFrame, batches: int = 4, least_chars: int = LEAST_CHARS, least_docs: int = LEAST_DOCS
) -> tuple[DataFrame, DataFrame]:
    """The distinct (doc_id, key) lines of ``docs``, and (key, last) of the frequent ones."""
    spark = docs.sparkSession

    def keys(batch: pa.RecordBatch) -> dict:
        found = [list({k for line in (t or "").split("\n") if (k := line_key(line, least_chars))}) for t in batch.column("text").to_pylist()]
        return {"doc_id": batch.column("doc_id"), "keys": pa.array(found, pa.list_(pa.binary()))}

    source = docs.select(F.coalesce(F.col("doc_id"), F.lit(NO_ID)).alias("doc_id"), "text")
    lines = stored(
        map_arrow(source, keys, "doc_id long, keys array<binary>").select("doc_id", F.explode("keys").alias("key")).distinct(),
        "line-keys",
    )
    low, high = lines.where(F.col("doc_id") > NO_ID).agg(F.min("doc_id"), F.max("doc_id")).first()
    edges = [NO_ID, *((low + (high - low) * i // batches) for i in range(1, batches))] if low is not None else [NO_ID]
    runs = LineRuns(spark)
    try:
        for i in reversed(range(len(edges))):
            inside = F.col("doc_id") >= edges[i]
            runs.add(lines.where(inside & (F.col("doc_id") < edges[i + 1]) if i + 1 < len(edges) else inside))
        return lines, stored(runs.frequent(least_docs), "frequent-lines")
    finally:
        runs.close()


def drop_frequent_lines(docs: DataFrame, least_chars: int = LEAST_CHARS, least_docs: int = LEAST_DOCS) -> DataFrame:
    """``docs`` without lines that many documents share, plus ``n_lines`` and ``n_dropped``.

    A frequent line stays in the newest document (largest ``doc_id``) that holds
    it, with all its repeats there. A null or empty text is one empty line. Rows
    with one ``doc_id`` count as one document, and so do all rows without an id,
    which are older than any other.
    """
    lines, frequent = frequent_lines(docs, least_chars=least_chars, least_docs=least_docs)
    drops = (
        lines.join(frequent, "key")
        .where(F.col("doc_id") != F.col("last"))
        .groupBy(F.col("doc_id").alias("_doc"))
        .agg(F.collect_list("key").alias("_drop"))
    )
    names = [c for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]

    def rows(batch: pa.RecordBatch) -> dict:
        texts, n_lines, n_dropped = [], [], []
        for text, drop in zip(batch.column("text").to_pylist(), batch.column("_drop").to_pylist(), strict=True):
            whole = (text or "").split("\n")
            drop = set(drop or ())
            kept = [line for line in whole if line_key(line, least_chars) not in drop] if drop else whole
            texts.append("\n".join(kept))
            n_lines.append(len(whole))
            n_dropped.append(len(whole) - len(kept))
        return {
            **{c: batch.column(c) for c in names},
            "text": pa.array(texts, pa.string()),
            "n_lines": pa.array(n_lines, pa.int64()),
            "n_dropped": pa.array(n_dropped, pa.int64()),
        }

    joined = docs.join(drops, F.coalesce(docs["doc_id"], F.lit(NO_ID)) == drops["_doc"], "left").select(*names, "text", "_drop")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*names).schema)
    return map_arrow(joined, rows, f"{fields}, text string, n_lines long, n_dropped long")


def dedupe_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its lines, how many were dropped, and the digest of what stays."""
    kept = drop_frequent_lines(read_documents(spark, data_dir).select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
