"""Exact deduplication as a stateful stream over the files of a table.

The stream keeps one entry per text digest, for ever, in the disk-backed state
store: how many rows had it, and the identifier and file position of the row
that stays. Equal digests are then confirmed on the full bytes; texts that
share a digest without being equal are grouped by the text itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripspark.llm.common import SPACE, likely_among, stored
from tripspark.session import run_folder

STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
}


def squeezed(text: Column) -> Column:
    """``text`` without ASCII white space; a null text counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACE + "+", "")


def fingerprints(docs: DataFrame, digest_chars: int) -> DataFrame:
    """Each row's text digest, digest key and rank for staying; more characters, then a smaller id, rank higher."""
    return docs.select(
        "doc_id", squeezed(F.col("text")).alias("plain"), F.coalesce(F.length("text"), F.lit(0)).alias("chars"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")
    ).select(
        "doc_id",
        "plain",
        # Never null, which spares joins on it a null check that would hash every text again.
        F.coalesce(F.sha2(F.col("plain").cast("binary"), 256), F.lit("")).alias("text_sha256"),
        F.struct("chars", (-F.col("doc_id")).alias("rank"), "doc_id", "file", "row").alias("keeper"),
    ).withColumn("digest", F.coalesce(F.substring("text_sha256", 1, digest_chars), F.lit("")))


def keep_states(spark: SparkSession, path: str, batch_bytes: int, digest_chars: int) -> DataFrame:
    """(digest, keeper, n) after the stream has read every file below ``path``."""
    folder = run_folder(spark, "copies")
    session = spark.newSession()
    for key, value in STATE_STORE.items():
        session.conf.set(key, value)
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    schema = spark.read.parquet(path).schema
    # As a pattern, the path may be a folder of files or a single file.
    pattern = f"{path[:-1]}[{path[-1]}]"
    docs = session.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes).parquet(pattern)
    states = fingerprints(docs, digest_chars).groupBy("digest").agg(F.max("keeper").alias("keeper"), F.count("*").alias("n"))

    def save(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{folder}/states/batch={batch}")

    query = (
        states.writeStream.outputMode("update")
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .foreachBatch(save)
        .start()
    )
    query.awaitTermination()
    changes = spark.read.parquet(f"{folder}/states")
    return changes.groupBy("digest").agg(F.max_by(F.struct("keeper", "n"), "batch").alias("s")).select("digest", "s.*")


def find_copies(spark: SparkSession, path: str, batch_bytes: int = 64 << 30, digest_chars: int = 64) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every row of a Parquet table.

    Texts are equal when they are so without white space; null counts as empty.
    The row with the most characters stays, then the smallest ``doc_id``; rows
    without an id stay only when alone. A row repeated in the table is two rows,
    of which one stays. ``digest_chars`` shortens the digest that keys the state.
    """
    path = path.rstrip("/")
    docs = spark.read.parquet(path)
    states = stored(keep_states(spark, path, batch_bytes, digest_chars), "copy-groups")
    rows = fingerprints(docs, digest_chars)
    repeated = states.where("n > 1")
    hits = stored(likely_among(rows, repeated, "digest").select("digest", "plain", "keeper"), "copy-texts")
    known = repeated.select("digest", F.col("keeper").alias("kept"))
    kept_texts = hits.join(known, "digest").where(_same_place(F.col("keeper"), F.col("kept"))).select("digest", F.col("plain").alias("kept_plain"))
    unequal = stored(hits.join(kept_texts, "digest").where("plain != kept_plain").select("digest"), "copy-collisions").distinct()

    result = ("doc_id", "keep_id", "group_size", "kept", "text_sha256")
    place = _same_place(F.col("own"), F.col("keeper"))
    columns = [F.col("own.doc_id"), F.col("keeper.doc_id").alias("keep_id"), F.col("n").alias("group_size"), place.alias("kept"), "text_sha256"]
    own = rows.select("digest", "text_sha256", F.col("keeper").alias("own"))
    if unequal.isEmpty():
        return own.join(states, "digest").select(*columns).toDF(*result)
    split = hits.join(unequal, "digest", "left_semi").withColumn("text_sha256", F.sha2(F.col("plain").cast("binary"), 256))
    groups = split.groupBy("plain").agg(F.max("keeper").alias("keeper"), F.count("*").alias("n"))
    apart = split.select("plain", "text_sha256", F.col("keeper").alias("own")).join(groups, "plain").select(*columns)
    return own.join(unequal, "digest", "left_anti").join(states, "digest").select(*columns).union(apart).toDF(*result)


def _same_place(a: Column, b: Column) -> Column:
    return (a["file"] == b["file"]) & (a["row"] == b["row"])


def dedupe_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy that stays for it and the size of its group."""
    return find_copies(spark, f"{data_dir}/documents.parquet")
