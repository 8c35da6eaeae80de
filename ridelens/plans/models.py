"""Regression models over enriched trips, trained and scored with Spark ML.

Both models are linear regressions on one-hot encoded categories and numeric
fields, fitted by the normal equations: one distributed pass builds the
small Gram matrix of the features, so training cost grows with the rows but
the model does not. A fixed-seed random split holds out a share of the trips
for scoring; the result is the held-out trips with their predictions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.functions.parsing import hour_of_day, parse_number

MISSING = "(missing)"
SPLIT_SEED = 7


def _pipeline(categorical: Sequence[str], numeric: Sequence[str], label: str, reg: float) -> Pipeline:
    # One indexer for all category columns: their values are counted in a single pass.
    indexer = StringIndexer(
        inputCols=list(categorical),
        outputCols=[f"{c}__idx" for c in categorical],
        handleInvalid="keep",
        stringOrderType="alphabetAsc",
    )
    encoder = OneHotEncoder(
        inputCols=[f"{c}__idx" for c in categorical],
        outputCols=[f"{c}__vec" for c in categorical],
        handleInvalid="keep",
    )
    assembler = VectorAssembler(
        inputCols=[f"{c}__vec" for c in categorical] + list(numeric), outputCol="features"
    )
    lr = LinearRegression(featuresCol="features", labelCol=label, regParam=reg, elasticNetParam=0.0,
                          solver="auto")
    return Pipeline(stages=[indexer, encoder, assembler, lr])


def _prepare(e: DataFrame, categorical, numeric_exprs: dict, label_expr, keep: Sequence[str]) -> DataFrame:
    cols = [F.coalesce(F.col(c).cast("string"), F.lit(MISSING)).alias(c) for c in categorical]
    cols += [expr.alias(name) for name, expr in numeric_exprs.items()]
    cols += [label_expr.alias("label")]
    cols += [F.col(k).alias(f"trip_{k}") for k in keep]
    out = e.select(*cols).where(F.col("label").isNotNull())
    for name in numeric_exprs:
        out = out.where(F.col(name).isNotNull())
    return out


def fit_and_score(
    data: DataFrame,
    categorical: Sequence[str],
    numeric: Sequence[str],
    test_fraction: float = 0.2,
    seed: int = SPLIT_SEED,
    reg: float = 1e-3,
) -> DataFrame:
    """Train on about `1 - test_fraction` of `data`, predict the rest.

    A seeded hash of all its columns puts a row in the training or the held-out
    part, so repeated rows fall on the same side. Returns the held-out rows
    with `label` and `prediction`.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), *data.columns), F.lit(1_000_000))
    held_out = draw < F.lit(int(test_fraction * 1_000_000))
    train, test = data.where(~held_out), data.where(held_out)
    model = _pipeline(categorical, numeric, "label", reg).fit(train)
    scored = model.transform(test)
    keep = [c for c in data.columns if c not in {*categorical, *numeric, "label"}]
    return scored.select(*keep, *categorical, *numeric, "label", "prediction")


def wait_time_model(e: DataFrame, test_fraction: float = 0.2) -> DataFrame:
    """Predict waiting time from pickup zone, time of day, hour and business; score held-out trips."""
    categorical = ["pickup_location", "time_of_day", "hour", "business"]
    data = _prepare(
        with_hour(e), categorical, {}, F.col("request_to_pickup").cast("double"), keep=["month"]
    )
    return fit_and_score(data, categorical, [], test_fraction)


def driver_pay_model(e: DataFrame, test_fraction: float = 0.2) -> DataFrame:
    """Predict driver pay from trip length, ride time, both zones and time of day; score held-out trips."""
    numeric = {
        "trip_length": F.col("trip_length").cast("double"),
        "ride_seconds": parse_number("total_ride_time", "double"),
    }
    data = _prepare(
        e,
        ["pickup_location", "dropoff_location", "time_of_day"],
        numeric,
        F.col("driver_total_pay").cast("double"),
        keep=["month"],
    )
    return fit_and_score(
        data, ["pickup_location", "dropoff_location", "time_of_day"], list(numeric), test_fraction
    )


def with_hour(e: DataFrame) -> DataFrame:
    """Enriched trips with `hour`, the pickup hour read from its text."""
    return e.withColumn("hour", hour_of_day("hour_of_day"))


def model_metrics(scored: DataFrame) -> DataFrame:
    """RMSE and MAE of the predictions, and the RMSE of always predicting the mean label."""
    err = F.col("prediction") - F.col("label")
    return scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        F.stddev_pop("label").alias("baseline_rmse"),
    )
