"""Persisted artefacts: versioned folders with a log of numbered publications.

A job writes everything for a new version under ``<root>/versions/<version>``
and only then adds one file to ``<root>/published``, named by the next free
number. A number can be taken once, so publishers at work at the same time get
one clear order, whatever their clocks say. Readers take the file with the
highest number, so a stopped or failed job can leave an unfinished version
folder behind but never a published one. Nothing is overwritten in place, which
keeps earlier versions readable.
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid
from pathlib import Path

from py4j.protocol import Py4JJavaError
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripspark.operators import recommender as R

PUBLISHED = "published"
VERSIONS = "versions"


def new_version() -> str:
    """A sortable, unique version name."""
    return _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def version_path(root: str, version: str) -> str:
    return f"{root.rstrip('/')}/{VERSIONS}/{version}"


def publish_version(spark: SparkSession, root: str, version: str) -> int:
    """Make ``version`` the published one; return its number in the order of publications."""
    number = _last_number(spark, root) + 1
    while not _create_once(spark, f"{root.rstrip('/')}/{PUBLISHED}/{number:012d}", version):
        number += 1
    return number


def _create_once(spark: SparkSession, path: str, text: str) -> bool:
    """Write a new file; False, without touching it, where the file exists."""
    jvm = spark._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.getUri().getScheme() == "file":
        # Hadoop's local file system looks first and creates then; the operating system does both at once.
        local = Path(target.toUri().getPath())
        local.parent.mkdir(parents=True, exist_ok=True)
        try:
            with local.open("x", encoding="utf-8") as out:
                out.write(text)
        except FileExistsError:
            return False
        return True
    try:
        out = fs.create(target, False)
    except Py4JJavaError:
        if fs.exists(target):
            return False
        raise
    out.write(bytearray(text, "utf-8"))
    out.close()
    return True


def _publications(spark: SparkSession, root: str) -> list[str]:
    """Paths of the publication files, oldest first."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{PUBLISHED}")
    fs = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return []
    paths = [status.getPath() for status in fs.listStatus(folder)]
    return [path.toString() for path in sorted(paths, key=lambda p: p.getName()) if path.getName().isdigit()]


def _last_number(spark: SparkSession, root: str) -> int:
    taken = _publications(spark, root)
    return int(taken[-1].rsplit("/", 1)[1]) if taken else 0


def published_version(spark: SparkSession, root: str) -> str | None:
    """The most recently published version under ``root``, or None.

    A file still empty belongs to a publisher that has not finished, or never will; the one before it counts.
    """
    for path in reversed(_publications(spark, root)):
        text = spark.read.text(path, wholetext=True).first()
        if text is not None and text[0]:
            return text[0]
    return None


RECOMMENDER_TABLES = ["interactions", "similarity", "place_prices", "user_prices", "scaled_prices", "catalogue"]


def recommender_tables(hotels: DataFrame) -> dict[str, DataFrame]:
    inter = R.interactions(hotels)
    place_prices = R.place_avg_price(hotels)
    return {
        "interactions": inter,
        "similarity": R.place_similarity(inter),
        "place_prices": place_prices,
        "user_prices": R.user_avg_price(hotels),
        "scaled_prices": R.place_price_scaled(place_prices),
        "catalogue": R.place_catalogue(hotels),
    }


def write_recommender(spark: SparkSession, hotels: DataFrame, root: str) -> tuple[str, dict[str, int]]:
    """Write the six recommender tables as a new version; return it with row counts."""
    version = new_version()
    base = version_path(root, version)
    counts: dict[str, int] = {}
    for name, df in recommender_tables(hotels).items():
        df.write.mode("errorifexists").parquet(f"{base}/{name}")
        counts[name] = spark.read.parquet(f"{base}/{name}").count()
    return version, counts


def load_recommender(spark: SparkSession, root: str, version: str | None = None) -> dict[str, DataFrame]:
    """The published (or given) version of the recommender tables."""
    version = version or published_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no recommender published under {root}")
    base = version_path(root, version)
    return {name: spark.read.parquet(f"{base}/{name}") for name in RECOMMENDER_TABLES}


# ---- model bundles ---------------------------------------------------------


def save_model(spark: SparkSession, model: PipelineModel, meta: dict, path: str) -> None:
    """Save a fitted pipeline with its metadata (feature lists, name, classes, stored statistics)."""
    model.write().save(f"{path}/pipeline")
    spark.createDataFrame([(json.dumps(meta, sort_keys=True),)], "meta string").coalesce(1).write.text(
        f"{path}/meta"
    )


def load_model(spark: SparkSession, path: str) -> tuple[PipelineModel, dict]:
    """Inverse of ``save_model``."""
    meta = json.loads(spark.read.text(f"{path}/meta").first()[0])
    return PipelineModel.load(f"{path}/pipeline"), meta


def write_metrics(metrics: DataFrame, path: str) -> None:
    """Store a metrics report (one row per candidate plus the winner flag) as JSON."""
    metrics.coalesce(1).write.mode("errorifexists").json(path)


def read_metrics(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.json(path)


def model_info(spark: SparkSession, root: str) -> DataFrame:
    """The published version's metrics report: every candidate, the winner flag and name."""
    version = published_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no model published under {root}")
    return read_metrics(spark, f"{version_path(root, version)}/metrics").withColumn("version", F.lit(version))
