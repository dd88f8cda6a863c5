"""Feature preprocessing fitted on training rows and frozen into SQL.

The fitted encoders are small: the list of category values per column and
one mean and scale per numeric column. They are collected once and written as
literals into a ``SQLTransformer`` statement, so a saved pipeline replays the
exact same encoding in batch and streaming scoring with built-in expressions
only, and nothing is refitted at scoring time.

* One-hot: each distinct non-null training value of a column gets a slot,
  numbered by value in binary string order; unseen and null values set no slot.
* Standardise: (x - mean) / scale, with the population deviation as scale, or
  1 when it is 0, so a constant column becomes 0.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass, field

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Upper bound on one-hot slots collected to the driver.
MAX_SLOTS = 100_000


@dataclass
class FeatureSpec:
    """Frozen preprocessing: category slots per column, numeric statistics."""

    categorical: list[str]
    numeric: list[str]
    slots: dict[str, list[str]] = field(default_factory=dict)
    means: list[float] = field(default_factory=list)
    stds: list[float] = field(default_factory=list)

    @property
    def scales(self) -> list[float]:
        return [s if s and s > 0 else 1.0 for s in self.stds]

    def slot_names(self) -> list[str]:
        return [f"_oh{i}" for i in range(sum(len(v) for v in self.slots.values()))]

    def scaled_names(self) -> list[str]:
        return [f"_z{i}" for i in range(len(self.numeric))]

    def input_names(self) -> list[str]:
        return self.slot_names() + self.scaled_names()

    def to_dict(self) -> dict:
        return asdict(self)

    @classmethod
    def from_dict(cls, d: dict) -> "FeatureSpec":
        return cls(d["categorical"], d["numeric"], d["slots"], d["means"], d["stds"])


def one_hot_slots(train: DataFrame, columns: list[str]) -> DataFrame:
    """(column, value, slot, offset): the indicator slots learned from ``train``."""
    # Rows have few combinations of values: these are spelled out, not all rows.
    long = train.select(*[F.col(f"`{c}`") for c in columns]).distinct().select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"`{c}`").cast("string").alias("value")) for c in columns])).alias("kv")
    ).select("kv.column", "kv.value")
    distinct = long.where(F.col("value").isNotNull()).distinct()
    order = F.lit(0)
    for i, c in reversed(list(enumerate(columns))):
        order = F.when(F.col("column") == c, F.lit(i)).otherwise(order)
    slot = F.row_number().over(Window.partitionBy("column").orderBy("value")) - 1
    ranked = distinct.withColumn("slot", slot.cast("int")).withColumn("_order", order)
    sizes = ranked.groupBy("column", "_order").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "offset",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_order").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).cast("int"),
    ).select("column", "offset")
    return ranked.join(F.broadcast(offsets), "column").select("column", "value", "slot", "offset")


def numeric_stats(train: DataFrame, columns: list[str], weight: str | None = None) -> DataFrame:
    """(column, position, mean, std, scale): population statistics from ``train``.

    A row with a ``weight`` stands for so many equal rows.
    """
    number = {c: F.col(c).cast("double") for c in columns}
    if weight is None:
        row = train.agg(*[F.avg(x).alias(f"m_{c}") for c, x in number.items()], *[F.stddev_pop(x).alias(f"s_{c}") for c, x in number.items()])
    else:
        mean = lambda x, value: F.sum(value * F.col(weight)) / F.sum(F.when(x.isNotNull(), F.col(weight)))
        means = train.agg(*[mean(x, x).alias(f"m_{c}") for c, x in number.items()])
        # Squares are taken of distances from the mean, so that large numbers do not cancel out.
        off = {c: F.pow(x - F.col(f"m_{c}"), 2) for c, x in number.items()}
        row = train.crossJoin(F.broadcast(means)).agg(
            *[F.first(f"m_{c}").alias(f"m_{c}") for c in columns], *[F.sqrt(mean(x, off[c])).alias(f"s_{c}") for c, x in number.items()]
        )
    entries = F.array(
        *[
            F.struct(F.lit(c).alias("column"), F.lit(i).alias("position"), F.col(f"m_{c}").alias("mean"), F.col(f"s_{c}").alias("std"))
            for i, c in enumerate(columns)
        ]
    )
    return row.select(F.inline(entries)).withColumn(
        "scale", F.when(F.col("std") > 0, F.col("std")).otherwise(F.lit(1.0))
    )


def fit_spec(train: DataFrame, categorical: list[str], numeric: list[str], weight: str | None = None) -> FeatureSpec:
    """Learn slots and statistics from ``train`` (two small aggregates), whose rows may have a ``weight``."""
    slots: dict[str, list[str]] = {c: [] for c in categorical}
    if categorical:
        rows = one_hot_slots(train, categorical).limit(MAX_SLOTS + 1).collect()
        if len(rows) > MAX_SLOTS:
            raise ValueError("too many category values to one-hot encode")
        for r in sorted(rows, key=lambda r: (r["offset"], r["slot"])):
            slots[r["column"]].append(r["value"])
    stats = sorted(numeric_stats(train, numeric, weight).collect(), key=lambda r: r["position"]) if numeric else []
    return FeatureSpec(
        categorical,
        numeric,
        slots,
        [float(r["mean"]) if r["mean"] is not None else 0.0 for r in stats],
        [float(r["std"]) if r["std"] is not None else 0.0 for r in stats],
    )


def _sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _sql_double(value: float) -> str:
    return f"CAST('{float(value)!r}' AS DOUBLE)"


def encoding_sql(spec: FeatureSpec) -> str:
    """The ``SQLTransformer`` statement adding one column per slot and per scaled numeric."""
    cols = []
    names = iter(spec.slot_names())
    for c in spec.categorical:
        for value in spec.slots[c]:
            cols.append(f"IF(`{c}` = {_sql_string(value)}, 1.0D, 0.0D) AS `{next(names)}`")
    for c, m, s, z in zip(spec.numeric, spec.means, spec.scales, spec.scaled_names()):
        cols.append(f"(CAST(`{c}` AS DOUBLE) - {_sql_double(m)}) / {_sql_double(s)} AS `{z}`")
    return "SELECT *, " + ", ".join(cols) + " FROM __THIS__"


def encoder(spec: FeatureSpec, output: str = "features") -> PipelineModel:
    """Fitted stages turning raw columns into the ``features`` vector."""
    return PipelineModel(
        stages=[
            SQLTransformer(statement=encoding_sql(spec)),
            VectorAssembler(inputCols=spec.input_names(), outputCol=output, handleInvalid="keep"),
        ]
    )


def feature_arrays(vectors: DataFrame, col: str = "features") -> DataFrame:
    """Replace a vector column by ``array<double>`` (for storage and comparison)."""
    return vectors.withColumn(col, vector_to_array(col))


def drop_encoding_columns(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    return df.drop(*spec.input_names())


def linear_stage(spec: FeatureSpec, intercept: float, weights: list[float], output: str = "prediction") -> Transformer:
    """A fitted linear model as a SQL stage over the encoded columns."""
    terms = [_sql_double(intercept)] + [f"{_sql_double(w)} * `{n}`" for w, n in zip(weights, spec.input_names()) if w != 0.0]
    return SQLTransformer(statement=f"SELECT *, {' + '.join(terms)} AS `{output}` FROM __THIS__")
