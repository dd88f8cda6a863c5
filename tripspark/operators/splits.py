"""Exact, reproducible train/test splits without a global sort.

Each row is hashed from its values and a seed. Rows fall into hash buckets;
a small table of per-bucket counts (bounded by strata x buckets) yields, per
stratum, the bucket where the test quota is reached, so a row's own bucket tells its side. Buckets below it are all
test, buckets above it all training, and only the rows of that one boundary
bucket are ranked by hash. The outcome depends on row values and the seed only,
never on row order or partitioning, and no step sorts a whole stratum.

Identical rows share a hash, so a large group of copies can sit in the
boundary bucket. Its rows are counted per (row, salt) instead of ranked: the
boundary's quota is handed out to distinct rows in hash order, then to each
row's salts, and only rows of one (row, salt) pair are numbered together, so a
group holding a third of the table is spread over many tasks.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripspark.session import ensure_checkpoint_dir

DEFAULT_BUCKETS = 1 << 16
# Salts spreading one group of identical rows in the boundary bucket.
EDGE_SALTS = 1024


def holdout_quotas(class_counts: dict, test_share: float) -> dict:
    """Test rows per class: floor(share·n_c) each, the remaining places of
    ceil(share·n) to the largest fractional parts, ties by label ascending."""
    share = Fraction(str(test_share))
    total = sum(class_counts.values())
    want = -(-total * share.numerator // share.denominator)
    base = {c: n * share.numerator // share.denominator for c, n in class_counts.items()}
    frac = {c: Fraction(n * share.numerator % share.denominator, share.denominator) for c, n in class_counts.items()}
    extra = want - sum(base.values())
    for c in sorted(class_counts, key=lambda c: (-frac[c], "" if c is None else str(c)))[:extra]:
        base[c] += 1
    return base


def exact_split(
    df: DataFrame,
    hash_cols: list[str],
    test_share: float = 0.2,
    seed: int = 42,
    strata: str | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """``df`` with ``is_test``: exactly the quota of test rows (per stratum when given).

    Without strata the test size is ceil(share·n). With strata, every class
    gets its largest-remainder quota; a class with a single row is an error.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in hash_cols])
    # Null labels form their own stratum under a sentinel, so equi-joins keep them.
    key = F.coalesce(F.col(strata).cast("string"), F.lit("\u0000")) if strata else F.lit("")
    tagged = df.withColumns({"_h": h, "_k": key}).withColumn("_b", F.pmod(F.col("_h"), F.lit(buckets)))
    ensure_checkpoint_dir(df.sparkSession)
    # The bucket-count table is small; checkpointing it keeps the quota plan
    # from rescanning the input for each of its uses.
    counts = tagged.groupBy("_k", "_b").agg(F.count(F.lit(1)).alias("_n")).checkpoint()
    per_class = {r["_k"]: r["n"] for r in counts.groupBy("_k").agg(F.sum("_n").alias("n")).collect()}
    if strata and any(n < 2 for n in per_class.values()):
        raise ValueError(f"class with one member in {strata}: cannot stratify")
    quotas = holdout_quotas(per_class, test_share)
    quota = F.lit(None).cast("long")
    for k, q in quotas.items():
        quota = F.when(F.col("_k").eqNullSafe(F.lit(k)), F.lit(q)).otherwise(quota)
    before = F.sum("_n").over(
        Window.partitionBy("_k").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    )
    # One bucket per stratum decides: those before it are all test, those after it all training.
    reached = (
        counts.withColumn("_need", quota - F.coalesce(before, F.lit(0)))
        .where(F.col("_n") > F.col("_need"))
        .groupBy("_k")
        .agg(F.min_by("_need", "_b").alias("need"), F.min("_b").alias("b"))
        .collect()
    )
    bound, need = F.lit(buckets), F.lit(0)
    for r in reached:
        own = F.col("_k") == F.lit(r["_k"])
        bound, need = F.when(own, F.lit(r["b"])).otherwise(bound), F.when(own, F.lit(r["need"])).otherwise(need)
    planned = tagged.withColumns({"_bound": bound.cast("long"), "_need": need.cast("long")})
    on_edge = (F.col("_b") == F.col("_bound")) & (F.col("_need") > 0)
    settled = planned.where(~on_edge).withColumn("is_test", F.col("_b") < F.col("_bound"))
    edge = _assign_edge(planned.where(on_edge))
    out = settled.unionByName(edge)
    return out.drop("_h", "_k", "_b", "_bound", "_need")


def _clamp(value, upper):
    return F.least(F.greatest(value, F.lit(0)), upper)


def _assign_edge(edge: DataFrame, salts: int = EDGE_SALTS) -> DataFrame:
    """Mark exactly ``_need`` rows of each stratum's boundary bucket as test.

    Salts come from row positions, so they are fixed by a checkpoint before
    anything is counted; every count below then refers to the same rows.
    Distinct rows take the quota in hash order, then each row's salts in salt
    order, and within one (row, salt) pair any copies are interchangeable.
    """
    salted = edge.withColumn("_salt", F.pmod(F.monotonically_increasing_id(), F.lit(salts))).checkpoint()
    per_salt = salted.groupBy("_k", "_h", "_salt").agg(F.count(F.lit(1)).alias("_cs"), F.first("_need").alias("_need"))
    per_row = per_salt.groupBy("_k", "_h").agg(F.sum("_cs").alias("_cr"), F.first("_need").alias("_need"))
    row_before = F.sum("_cr").over(Window.partitionBy("_k").orderBy("_h").rowsBetween(Window.unboundedPreceding, -1))
    per_row = per_row.withColumn("_tr", _clamp(F.col("_need") - F.coalesce(row_before, F.lit(0)), F.col("_cr")))
    salt_before = F.sum("_cs").over(
        Window.partitionBy("_k", "_h").orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    )
    quota = (
        per_salt.join(per_row.select("_k", "_h", "_tr"), ["_k", "_h"])
        .withColumn("_ts", _clamp(F.col("_tr") - F.coalesce(salt_before, F.lit(0)), F.col("_cs")))
        .select("_k", "_h", "_salt", "_ts")
    )
    copy = F.row_number().over(Window.partitionBy("_k", "_h", "_salt").orderBy("_h"))
    return salted.join(quota, ["_k", "_h", "_salt"]).withColumn("is_test", copy <= F.col("_ts")).drop("_salt", "_ts")
