"""From raw documents to training tokens: filter, deduplicate, mix and encode.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; all but the
last keep the columns of ``docs``. ``run`` writes every stage's result to the
shared work folder before the next one reads it, so a lost executor costs at
most the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripspark.llm import lines, mixing, near, pieces, quality
from tripspark.llm.common import read_documents, stored


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass every quality rule."""
    whole = docs.select("text", F.struct("*").alias("row"))
    # The ledger is written first: a filter on it would otherwise be moved below the
    # measurements, and each text be measured once per rule.
    rows = stored(quality.ledger(whole).select("row", *quality.MEASURES, "failure_bits"), "quality-ledger")
    return rows.where(quality.passes("v1")).select("row.*")


def own_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that newer documents share with them."""
    rest = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    kept = lines.drop_frequent_lines(docs.select("doc_id", "text", F.struct(*rest).alias("rest")))
    return kept.select("doc_id", "text", F.length("text").cast("long").alias("n_chars"), "rest.*").select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near.one_per_class(docs)


def weighted_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents drawn so that sources have their target shares; some are drawn up to three times."""
    return mixing.mixed_rows(docs, shards=int(spark.conf.get("spark.sql.shuffle.partitions")))


def piece_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids of every drawn document."""
    return pieces.encode(docs)


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", own_lines),
    ("near duplicates", distinct_documents),
    ("source mix", weighted_mix),
    ("piece encoding", piece_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), f"pipeline/{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, data_dir)
