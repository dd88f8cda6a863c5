"""Fixed schemas and readers for the travel tables.

Readers always impose a schema, so a file with a drifted type fails loudly
instead of being inferred differently run to run. Parquet binds columns by
name; CSV files are read as text first and bound by header name, because a
supplied CSV schema binds by position.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

USERS_SCHEMA = T.StructType(
    [
        T.StructField("code", T.LongType()),
        T.StructField("company", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("age", T.IntegerType()),
    ]
)

FLIGHTS_SCHEMA = T.StructType(
    [
        T.StructField("travelCode", T.LongType()),
        T.StructField("userCode", T.LongType()),
        T.StructField("from", T.StringType()),
        T.StructField("to", T.StringType()),
        T.StructField("flightType", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("time", T.DoubleType()),
        T.StructField("distance", T.DoubleType()),
        T.StructField("agency", T.StringType()),
        T.StructField("date", T.StringType()),
    ]
)

HOTELS_SCHEMA = T.StructType(
    [
        T.StructField("travelCode", T.LongType()),
        T.StructField("userCode", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("place", T.StringType()),
        T.StructField("days", T.IntegerType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("total", T.DoubleType()),
        T.StructField("date", T.StringType()),
    ]
)

FLIGHT_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

TRACKED_RUNS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("train_round", T.LongType()),
        T.StructField("experiment", T.StringType()),
        T.StructField("run_name", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField(
            "params",
            T.StructType(
                [
                    T.StructField("model_type", T.StringType()),
                    T.StructField("n_estimators", T.IntegerType()),
                    T.StructField("max_depth", T.IntegerType()),
                    T.StructField("learning_rate", T.DoubleType()),
                ]
            ),
        ),
        T.StructField(
            "metrics",
            T.StructType(
                [
                    T.StructField("MAE", T.DoubleType()),
                    T.StructField("RMSE", T.DoubleType()),
                    T.StructField("R2", T.DoubleType()),
                ]
            ),
        ),
        T.StructField("artifact_uri", T.StringType()),
    ]
)

PRICE_HOLDOUT_SCHEMA = T.StructType(
    [
        T.StructField("eval_id", T.LongType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("row_id", T.LongType()),
        T.StructField("actual", T.DoubleType()),
        T.StructField("predicted", T.DoubleType()),
    ]
)

GENDER_HOLDOUT_SCHEMA = T.StructType(
    [
        T.StructField("eval_id", T.LongType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("row_id", T.LongType()),
        T.StructField("actual", T.StringType()),
        T.StructField("predicted", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "users": USERS_SCHEMA,
    "flights": FLIGHTS_SCHEMA,
    "hotels": HOTELS_SCHEMA,
    "flight_requests": FLIGHT_REQUESTS_SCHEMA,
    "tracked_runs": TRACKED_RUNS_SCHEMA,
    "price_holdout": PRICE_HOLDOUT_SCHEMA,
    "gender_holdout": GENDER_HOLDOUT_SCHEMA,
}

# Text a CSV export uses for a missing value; lower-case `none` is a gender
# class, not a missing value, so it is not in the list.
CSV_NULL_TOKENS = ["", "NA", "NaN", "null", "None"]


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def table_files(data_dir: str, table: str) -> str:
    """Glob of a table's files: the table itself plus files appended beside it.

    Streaming file sources need a folder or a pattern; this pattern covers
    ``<table>.parquet`` as a file or folder and any ``<table>-*.parquet`` that
    lands later.
    """
    return f"{data_dir.rstrip('/')}/{table}*.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one travel table stored as ``<data_dir>/<table>.parquet``."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def read_stored(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """The table with the columns its files really have, for checks of those columns."""
    return spark.read.parquet(table_path(data_dir, table))


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None before its first write; other read errors are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def read_travel_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a headed CSV export of users, flights or hotels by column name.

    Every field is read as text, the missing-value tokens become null, and each
    column of the fixed schema is taken by its header name and cast with
    ``try_cast`` (text that is not a number becomes null instead of failing the
    job). Surrounding spaces are kept, since they tell value variants apart.
    Quoted text may hold commas, line breaks and doubled quotes, so one task
    reads a whole file: large exports should come as many files.
    Columns outside the schema are kept as text, so validation can still
    see them; a schema column absent from the header becomes an all-null column
    only after ``validate_table`` has seen the header.
    """
    schema = SCHEMAS[table]
    raw = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("multiLine", True)
        .option("escape", '"')
        .csv(path)
    )
    cleaned = {
        c: F.when(~F.col(f"`{c}`").isin(CSV_NULL_TOKENS), F.col(f"`{c}`")) for c in raw.columns
    }
    raw = raw.withColumns(cleaned)
    typed = [
        (F.col(f"`{f.name}`").try_cast(f.dataType) if f.name in raw.columns else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ]
    extras = [F.col(f"`{c}`") for c in raw.columns if c not in schema.fieldNames()]
    return raw.select(*typed, *extras)


def rename_route_columns(flights: DataFrame) -> DataFrame:
    """``from``/``to`` are SQL keywords; typed tables call them origin/destination."""
    return flights.withColumnsRenamed({"from": "origin", "to": "destination"})
