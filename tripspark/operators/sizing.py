"""Size-checked broadcasting and shuffles sized by their input.

A side is broadcast only after its row count is known to be under a bound;
beyond the bound the plain (shuffled or nested-loop) join is used instead.
"""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripspark.session import settings

# Rows a broadcast side may hold; small dimension tables (catalogues of places,
# category lists, one-row statistics) sit far below it.
BROADCAST_MAX_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast when ``df`` has at most ``max_rows`` rows.

    The count is one cheap aggregate; callers pass already-aggregated tables,
    so the check does not rescan a fact table.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


# Input rows for each task after a shuffle that keeps most of them.
SHUFFLED_ROWS = 1_000_000


def sized_shuffles(spark: SparkSession, rows: int) -> AbstractContextManager[None]:
    """Shuffle partitions for ``rows`` input rows in a ``with`` block, at least as many as are set.

    Tasks then hold no more of a large table than of a small one. Small partitions are merged up to
    16 MB only: aggregates take some thirty times the size of the compressed rows that they read.
    """
    name = "spark.sql.shuffle.partitions"
    partitions = max(int(spark.conf.get(name)), -(-rows // SHUFFLED_ROWS))
    return settings(spark, {name: str(partitions), "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m"})
