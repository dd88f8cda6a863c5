"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document. The ledger stores the measurements
and one long whose bit *i* is set when rule *i* fails. Policies are named,
versioned sets of rules; applying one, or asking what each of its rules alone
removes, only reads the ledger's bits and never the texts again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripspark.llm.common import SPACE, read_documents, words

#: Rule name and its failure condition over the measurements. A rule's place is its bit: append only.
RULES = (
    ("few_words", "n_words < 50"),
    ("repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    ("symbols", "100 * n_symbols > 10 * n_words"),
    ("shouting", "100 * n_shouted > 30 * n_words"),
    ("repeated_lines", "2 * n_dup_lines > n_lines"),
    ("word_length", "word_chars > 15 * n_words or word_chars < 2 * n_words"),
)
BITS = {name: 1 << i for i, (name, _) in enumerate(RULES)}

#: Rules that each policy version enforces.
POLICIES = {
    "base": ("few_words", "repeated_phrases"),
    "v1": ("few_words", "repeated_phrases", "symbols", "shouting", "repeated_lines", "word_length"),
}

MEASURES = (
    "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_shouted",
)


def mask(policy: str) -> int:
    return sum(BITS[name] for name in POLICIES[policy])


def _shifted(array: Column, by: int, keep: Column) -> Column:
    return F.slice(array, F.lit(1 + by), F.greatest(keep, F.lit(0)))


def _window_positions(hashes: Column) -> Column:
    """(hash, position) of every three-word window, equal windows side by side."""
    n = F.size(hashes) - 2
    pairs = F.zip_with(_shifted(hashes, 0, n), _shifted(hashes, 1, n), lambda a, b: F.xxhash64(a, b))
    windows = F.zip_with(pairs, _shifted(hashes, 2, n), lambda a, b: F.xxhash64(a, b))
    return F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))


def _repeated_starts(windows: Column) -> Column:
    """Sorted start positions of the windows that occur more than once."""
    hits = F.zip_with(
        windows,
        F.slice(windows, F.lit(2), F.greatest(F.size(windows) - 1, F.lit(0))),
        lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])),
    )
    return F.sort_array(F.array_distinct(F.flatten(F.filter(hits, lambda x: x.isNotNull()))))


def _covered(starts: Column) -> Column:
    """Words inside at least one of the three-word windows at ``starts``."""
    gaps = F.zip_with(
        starts,
        F.slice(starts, F.lit(2), F.greatest(F.size(starts) - 1, F.lit(0))),
        lambda a, b: F.least(F.lit(3), F.coalesce(b - a, F.lit(3))),
    )
    return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + gap)


def ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the measurements and ``failure_bits`` of every rule added.

    A null text measures as an empty one. Columns of ``docs`` that carry the
    name of a measurement are replaced. Each row is judged by itself, so
    repeated rows and null ids need no special treatment.
    """
    source = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(source, "\n", -1), lambda line: F.regexp_replace(line, SPACE + "+", "") != "")
    out = (
        docs.withColumn("_words", words(F.col(text)))
        .withColumn("_lines", lines)
        .withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w)))
        .withColumn("_windows", _window_positions(F.col("_hashes")))
        .withColumn("_starts", _repeated_starts(F.col("_windows")))
        .withColumns(
            {
                "n_words": F.size("_words").cast("long"),
                "word_chars": F.length(F.array_join("_words", "")).cast("long"),
                "n_symbols": F.regexp_count(source, F.lit("[#*$%&|<>]")).cast("long"),
                "n_lines": F.size("_lines").cast("long"),
                "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
                "n_repeat_words": _covered(F.col("_starts")),
                "n_shouted": F.regexp_count(source, F.lit(r"\p{Lu}{2,}")).cast("long"),
            }
        )
        .drop("_words", "_lines", "_hashes", "_windows", "_starts")
    )
    bits = [F.when(F.expr(rule), F.lit(BITS[name])).otherwise(F.lit(0)) for name, rule in RULES]
    return out.withColumn("failure_bits", reduce(lambda a, b: a.bitwiseOR(b), bits).cast("long"))


def passes(policy: str) -> Column:
    """Whether a ledger row passes every rule of ``policy``."""
    return F.col("failure_bits").bitwiseAND(F.lit(mask(policy))) == 0


def ablations(rows: DataFrame, policy: str) -> DataFrame:
    """Per rule of ``policy``: documents failing it, and those it alone removes.

    Counts the distinct bit patterns first (at most two to the number of
    rules), so the rest of the work does not depend on the corpus size.
    """
    patterns = rows.groupBy(F.col("failure_bits").bitwiseAND(F.lit(mask(policy))).alias("bits")).count()
    rules = F.explode(F.array(*[F.struct(F.lit(n).alias("rule"), F.lit(BITS[n]).alias("bit")) for n in POLICIES[policy]]))
    hit = F.col("bits").bitwiseAND(F.col("r.bit")) != 0
    return (
        patterns.select("bits", "count", rules.alias("r"))
        .groupBy(F.lit(policy).alias("policy"), F.col("r.rule").alias("rule"))
        .agg(
            F.coalesce(F.sum(F.when(hit, F.col("count"))), F.lit(0)).alias("failed"),
            F.coalesce(F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count"))), F.lit(0)).alias("removed_alone"),
        )
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, failure bits and verdict of every document under policy v1."""
    return ledger(read_documents(spark, data_dir)).select(
        "doc_id",
        *MEASURES,
        "failure_bits",
        (~passes("base")).alias("base_failed"),
        passes("v1").alias("kept"),
    )
