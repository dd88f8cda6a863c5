"""Mixing sources to target weights in whole documents.

Each source is cut into hashed blocks, and its target becomes an exact quota of
block draws: full passes over all of its blocks, then one more draw of some of
them. A splitting tree deals the quotas out: every node sends half of the draws
to the left half of the output shards, with the composition drawn from the
multivariate hypergeometric distribution. All shards thus look like random
samples of one mix, yet the totals stay exact and no draw is used twice.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripspark.llm.common import read_documents, words

#: Relative weights of the sources in sorted order, repeating.
WEIGHTS = (5, 2, 1)

#: No source is used more often than this.
MOST_PASSES = 3

#: Blocks of all sources together, and the most that one source has. The driver holds one number for each,
#: and the plan of draws, which is broadcast, has at most ``MOST_PASSES`` rows for each.
ALL_BLOCKS, SOURCE_BLOCKS = 1 << 18, 1024


def targets(sizes: np.ndarray, weights: np.ndarray, passes: float = MOST_PASSES) -> np.ndarray:
    """Shares of the total size by weight, none above ``passes`` times its source's size.

    What a capped source cannot take is shared again by weight among the others.
    """
    total, capped = float(sizes.sum()), np.zeros(len(sizes), bool)
    while True:
        left = total - passes * sizes[capped].sum()
        share = np.where(capped, passes * sizes, left * weights / max(weights[~capped].sum(), 1e-300))
        over = ~capped & (share > passes * sizes)
        if not over.any():
            return share
        capped |= over


def block_draws(words_in: np.ndarray, target: float) -> np.ndarray:
    """How often each block (in permuted order) is drawn so that the words drawn come near ``target``.

    All blocks get the full passes that fit; the rest is filled in permuted
    order with blocks that still fit. Sources of a few uneven blocks may miss
    the target that way, so filling from the largest block down, with or without
    the full passes, is tried too and the nearest result taken.
    """
    size = int(words_in.sum())
    if not size:
        return np.zeros(len(words_in), np.int64)
    full = int(target / size + 1e-9)
    down = np.argsort(-words_in, kind="stable")
    tries = [
        _fill(words_in, target, full, np.arange(len(words_in)), 1),
        _fill(words_in, target, full, down, 1),
        _fill(words_in, target, 0, down, MOST_PASSES),
    ]
    misses = [abs(float(words_in @ draws) - target) for draws in tries]
    return tries[0] if misses[0] <= 0.005 * target else tries[int(np.argmin(misses))]


def _fill(words_in: np.ndarray, target: float, full: int, order: np.ndarray, most: int) -> np.ndarray:
    draws = np.full(len(words_in), full, np.int64)
    left = target - full * int(words_in.sum())
    for i in order:
        if words_in[i] > 0:
            more = min(most, int(left // words_in[i]), MOST_PASSES - full)
            draws[i] += more
            left -= more * int(words_in[i])
    spare = np.flatnonzero((draws < MOST_PASSES) & (words_in > 0) & (words_in < 2 * left))
    if len(spare):
        draws[spare[np.argmin(np.abs(words_in[spare] - left))]] += 1
    return draws


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Quotas per shard (rows) and source, by recursive halving of the shards."""
    if shards == 1:
        return quotas[None, :]
    left = shards // 2
    taken = _draw(quotas, int(quotas.sum()) * left // shards, rng)
    return np.vstack([split_quotas(taken, left, rng), split_quotas(quotas - taken, shards - left, rng)])


def _draw(quotas: np.ndarray, n: int, rng: np.random.Generator) -> np.ndarray:
    return rng.multivariate_hypergeometric(quotas, n, method="marginals")


def mix(docs: DataFrame, size: Callable, shards: int = 64, seed: int = 17, source: str = "source") -> tuple[DataFrame, DataFrame]:
    """The mix's plan and the rows of ``docs`` with the columns the plan joins on.

    ``size`` maps the text column to a document's size. The plan has one row per
    (source, block, shard) with ``times``, the draws of that block in that
    shard, and the source's ``source_size`` and ``target``; blocks never drawn
    have one row with 0 times. A null source is a source of its own, sorted
    last; null texts have size 0. Blocks are chosen by id and text, so rows without
    an id are spread as well; repeated rows fall into one block.
    """
    spark = docs.sparkSession
    sized = docs.withColumn("_mix_size", size(F.col("text")).cast("long"))
    n_sources = sized.select(F.count_distinct(F.coalesce(F.concat(F.lit("s"), source), F.lit("")))).first()[0]
    per_source = max(1, min(SOURCE_BLOCKS, ALL_BLOCKS // max(n_sources, 1)))
    keyed = sized.withColumn("_mix_block", F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(per_source)).cast("int"))
    blocks = keyed.groupBy(F.col(source).alias("source"), F.col("_mix_block").alias("block")).agg(F.sum("_mix_size").alias("words"))
    plan = _plan(blocks.toPandas(), shards, seed)
    schema = "source string, block int, shard int, times int, source_size long, target double"
    return spark.createDataFrame(plan, schema), keyed


def _plan(blocks: pd.DataFrame, shards: int, seed: int) -> list[tuple]:
    rng = np.random.default_rng(seed)
    blocks = blocks.assign(source=[None if pd.isna(s) else s for s in blocks["source"]])
    names = sorted({s for s in blocks["source"]}, key=lambda s: (s is None, s or ""))
    groups = [blocks[blocks["source"].isna() if s is None else blocks["source"] == s].sort_values("block") for s in names]
    sizes = np.array([int(g["words"].sum()) for g in groups], np.int64)
    weights = np.array([WEIGHTS[i % len(WEIGHTS)] for i in range(len(names))], float)
    goal = targets(sizes, weights) if len(names) else np.empty(0)
    draws = [block_draws(g["words"].to_numpy(np.int64), t) for g, t in zip(groups, goal, strict=True)]
    quotas = split_quotas(np.array([int(d.sum()) for d in draws], np.int64), shards, rng)
    rows: list[tuple] = []
    for k, (name, group, drawn) in enumerate(zip(names, groups, draws, strict=True)):
        order = np.concatenate([rng.permutation(np.flatnonzero(drawn > p)) for p in range(int(drawn.max(initial=0)))] or [[]])
        shard = np.repeat(np.arange(shards), quotas[:, k])
        ids = group["block"].to_numpy()
        pairs, times = np.unique(np.stack([order.astype(np.int64), shard]), axis=1, return_counts=True)
        rows += [(name, int(ids[b]), int(s), int(n), int(sizes[k]), float(goal[k])) for (b, s), n in zip(pairs.T, times, strict=True)]
        rows += [(name, int(ids[b]), None, 0, int(sizes[k]), float(goal[k])) for b in np.flatnonzero(drawn == 0)]
    return rows


def mixed_rows(docs: DataFrame, shards: int = 64, seed: int = 17, source: str = "source") -> DataFrame:
    """The mix itself: rows of ``docs``, repeated as drawn, in shuffled shards.

    Rows are shuffled within their shard only, by a hash of id, text and draw.
    """
    plan, keyed = mix(docs, document_size, shards, seed, source)
    drawn = plan.where("times > 0").select(
        F.col("source").alias("_mix_source"), F.col("block").alias("_mix_drawn"), F.col("shard").alias("_mix_shard"), F.explode(F.sequence(F.lit(1), "times")).alias("_mix_draw")
    )
    return (
        keyed.join(F.broadcast(drawn), keyed[source].eqNullSafe(drawn["_mix_source"]) & (keyed["_mix_block"] == drawn["_mix_drawn"]))
        .repartition(shards, "_mix_shard")
        .sortWithinPartitions("_mix_shard", F.xxhash64("doc_id", "text", "_mix_draw", F.lit(seed)))
        .select(*docs.columns)
    )


def document_size(text):
    """Words in a text; a null text has none."""
    return F.size(words(text))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, target and words taken of every document in the weighted mix of all sources."""
    docs = read_documents(spark, data_dir).select("doc_id", "source", "text")
    plan, keyed = mix(docs, document_size)
    totals = plan.groupBy(F.col("source").alias("_mix_source"), "block").agg(
        F.sum("times").alias("times"), F.first("source_size").alias("source_size"), F.first("target").alias("target")
    )
    return keyed.join(
        F.broadcast(totals), keyed["source"].eqNullSafe(totals["_mix_source"]) & (keyed["_mix_block"] == totals["block"]), "left"
    ).select("doc_id", F.col("_mix_size").alias("size"), "source_size", "target", (F.col("_mix_size") * F.col("times")).alias("taken"))
