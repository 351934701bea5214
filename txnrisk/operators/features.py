"""Model features, the repeatable hash split and class weights.

The feature stage is a fitted ``pyspark.ml`` transformer that carries the
per-category mean amounts learned on the training rows. It is saved inside
every model pipeline, so batch scoring, stream scoring and training build
the same vectors from the same means.
"""

from __future__ import annotations

import json

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.columns import (
    day_of_week_sunday1,
    haversine_km,
    parse_dob,
    parse_txn_time,
    split_label,
    utc_date,
    utc_hour,
)

RAW_FEATURES = ["amt", "lat", "long", "city_pop", "unix_time", "merch_lat", "merch_long"]
DERIVED_FEATURES = ["trans_date", "hour", "day_of_week", "month", "age", "distance", "amt_vs_category_avg"]
FEATURE_COLUMNS = RAW_FEATURES + DERIVED_FEATURES
# The assembler reads imputed copies, so the raw fields of a scored row stay as they were.
MODEL_INPUTS = [f"f_{c}" for c in FEATURE_COLUMNS]
# All but the last, the amount against its category's mean, follow from the row itself.
OWN_INPUTS = MODEL_INPUTS[:-1]
LABEL = "is_fraud"
WEIGHT = "class_weight"

def group_means(df: DataFrame, group_col: str = "category", value_col: str = "amt") -> DataFrame:
    """Mean of ``value_col`` per group, skipping null and NaN values.

    A hash aggregate with a map-side partial step: a hot group is combined
    in every task before the shuffle.
    """
    v = F.col(value_col)
    return df.groupBy(F.col(group_col).alias("_g")).agg(F.avg(F.when(~F.isnan(v), v)).alias("_mean"))


def ratio_to_mean(amt: Column, mean: Column) -> Column:
    """amt / mean; 1.0 when the mean is missing or 0; null when amt is null."""
    return (
        F.when(amt.isNull(), F.lit(None).cast("double"))
        .when(mean.isNull() | (mean == 0), F.lit(1.0))
        .otherwise(amt / mean)
    )


def with_time_and_place(df: DataFrame) -> DataFrame:
    """Add the six features that a transaction gives by itself: time, age and distance."""
    t = parse_txn_time("trans_date_trans_time")
    d = utc_date(t)
    return df.withColumns(
        {
            "trans_date": F.unix_seconds(t),
            "hour": utc_hour(t),
            "day_of_week": day_of_week_sunday1(t),
            "month": F.month(d),
            "age": F.year(d) - F.year(parse_dob("dob")),
            "distance": haversine_km("lat", "long", "merch_lat", "merch_long"),
        }
    )


def derive_features(df: DataFrame, means: DataFrame, group_col: str = "category",
                    impute: bool = False) -> DataFrame:
    """Add the seven derived features to the raw columns.

    ``means`` has one row per group (``_g``, ``_mean``), as ``group_means`` returns
    it; adaptive execution picks the join by its size. With ``impute``
    the model inputs ``f_<feature>`` are added as doubles, derived from numbers in
    which null and NaN are 0 already, as live scoring fills them; a feature that is
    missing even so is 0. The feature columns themselves keep their nulls. Rows that
    have the inputs of ``with_own_inputs`` already keep them.
    """
    joined = df.join(means, F.col(group_col).cast("string") == F.col("_g").cast("string"), "left")
    if not impute:
        joined = with_time_and_place(joined)
    elif not set(OWN_INPUTS) <= set(df.columns):
        joined = with_own_inputs(joined)
    out = joined.withColumn("amt_vs_category_avg", ratio_to_mean(F.col("amt").cast("double"), F.col("_mean")))
    if impute:
        out = out.withColumn(MODEL_INPUTS[-1], ratio_to_mean(_filled("amt"), F.col("_mean")))
    return out.drop("_g", "_mean")


def _filled(c: str) -> Column:
    return F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0))


def with_own_inputs(df: DataFrame) -> DataFrame:
    """Add the model inputs that don't depend on other rows, with missing values as 0.

    Models that are fitted or tried on the same rows again and again take them from here.
    """
    out = with_time_and_place(df)
    inputs = {f: _filled(c) for f, c in zip(OWN_INPUTS, FEATURE_COLUMNS)}
    inputs["f_distance"] = haversine_km(*map(_filled, ("lat", "long", "merch_lat", "merch_long")))
    return out.withColumns(inputs)


class _FeatureParams(Params):
    groupCol = Param(Params._dummy(), "groupCol", "column whose groups normalise the amount",
                     typeConverter=TypeConverters.toString)
    impute = Param(Params._dummy(), "impute", "replace null or NaN features by 0.0",
                   typeConverter=TypeConverters.toBoolean)

    def __init__(self):
        super().__init__()
        self._setDefault(groupCol="category", impute=True)


class TransactionFeatures(Estimator, _FeatureParams, DefaultParamsReadable, DefaultParamsWritable):
    """Learns the per-group mean amount on the training rows."""

    @keyword_only
    def __init__(self, *, groupCol: str = "category", impute: bool = True):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "TransactionFeaturesModel":
        group = self.getOrDefault(self.groupCol)
        # One row per group: the means are saved with the model.
        means = {str(g): mean for g, mean in group_means(dataset, group).where("_g is not null").collect()}
        model = TransactionFeaturesModel(
            groupCol=self.getOrDefault(self.groupCol),
            impute=self.getOrDefault(self.impute),
            groupMeans=json.dumps(means, sort_keys=True),
        )
        return model


class TransactionFeaturesModel(Model, _FeatureParams, DefaultParamsReadable, DefaultParamsWritable):
    """Derives the fourteen model features with the fitted group means."""

    groupMeans = Param(Params._dummy(), "groupMeans", "fitted group means as JSON",
                       typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, *, groupCol: str = "category", impute: bool = True, groupMeans: str = "{}"):
        super().__init__()
        self._setDefault(groupMeans="{}")
        self._set(**self._input_kwargs)

    def means(self) -> dict:
        return json.loads(self.getOrDefault(self.groupMeans))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        means = dataset.sparkSession.createDataFrame(list(self.means().items()), "_g string, _mean double")
        # The means are part of the model. Without the hint all rows would be shuffled by group to join them.
        return derive_features(
            dataset, F.broadcast(means), self.getOrDefault(self.groupCol), self.getOrDefault(self.impute)
        )


def with_split(df: DataFrame, key: str = "trans_num", train_percent: int = 80) -> DataFrame:
    """Add ``split``: ``train`` or ``test`` by the MD5 hash of the key."""
    return df.withColumn("split", split_label(key, train_percent))


def class_counts(train: DataFrame) -> dict[int, int]:
    """Rows per label in the training part (at most a handful of rows collected)."""
    rows = train.where(F.col(LABEL).isNotNull()).groupBy(LABEL).count().collect()
    return {int(r[LABEL]): int(r["count"]) for r in rows}


def class_weights(counts: dict[int, int], classes: tuple[int, ...] = (0, 1)) -> dict[int, float]:
    """Weight N / (2·n_c) per class, so each class carries total weight N/2."""
    missing = [c for c in classes if counts.get(c, 0) == 0]
    if missing:
        names = {0: "legitimate (is_fraud = 0)", 1: "fraud (is_fraud = 1)"}
        raise ValueError(
            "cannot weight classes: the training part has no "
            + " and no ".join(names.get(c, str(c)) for c in missing)
            + " rows"
        )
    total = sum(counts[c] for c in classes)
    return {c: total / (len(classes) * counts[c]) for c in classes}


def with_class_weight(df: DataFrame, weights: dict[int, float]) -> DataFrame:
    expr = None
    for c, w in weights.items():
        cond = F.col(LABEL) == c
        expr = F.when(cond, F.lit(float(w))) if expr is None else expr.when(cond, F.lit(float(w)))
    return df.withColumn(WEIGHT, expr)


def amount_vs_group_avg(df: DataFrame, group_col: str = "category") -> DataFrame:
    """``ratio`` = amt / mean amt of the row's group; null groups form one group.

    The means are one row per group and adaptive execution picks the join by
    their size, splitting any hot group's partition. A window over the group
    would instead put a hot group in one task.
    """
    means = group_means(df, group_col)
    joined = df.join(means, df[group_col].eqNullSafe(means["_g"]), "left")
    amt = F.col("amt").cast("double")
    mean = F.col("_mean")
    ratio = (
        F.when(amt.isNull(), F.lit(None).cast("double"))
        .when(F.isnan(amt), F.lit(float("nan")))
        .when(mean.isNull() | (mean == 0), F.lit(None).cast("double"))
        .otherwise(amt / mean)
    )
    return joined.select(
        "row_index",
        F.col(group_col).cast("string").alias("group_value"),
        F.col("amt"),
        ratio.alias("ratio"),
    )


def align_features(df: DataFrame, required: list[str] | None = None) -> DataFrame:
    """Add each required model input that ``df`` lacks as a constant 0.0.

    Opt-in only: scoring normally derives every feature through the saved
    feature stage, and a missing input is an error there.
    """
    missing = [c for c in (required or FEATURE_COLUMNS) if c not in df.columns]
    return df.withColumns({c: F.lit(0.0) for c in missing}) if missing else df


def timestamps_to_epoch(df: DataFrame) -> DataFrame:
    """Replace every timestamp column (with or without time zone) by epoch seconds."""
    cols = {
        name: F.unix_seconds(F.col(name).cast("timestamp")) if dtype == "timestamp_ntz" else F.unix_seconds(F.col(name))
        for name, dtype in df.dtypes
        if dtype in ("timestamp", "timestamp_ntz")
    }
    return df.withColumns(cols) if cols else df
