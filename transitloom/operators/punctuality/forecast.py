"""Fit and apply a model that predicts a vehicle's delay at its next stop.

The model adds a sequence of fitted effects to the current delay. Each effect is the median residual
of the previous stages, since the median minimises the absolute error. Effects are lookup tables
fitted by aggregation and applied by joins, so the model scales to any number of segments.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    floor,
    lit,
    log2,
    percentile_approx,
    signum,
    zeroifnull,
)

from transitloom.execution import materialize
from transitloom.functions.clock import local_hour
from transitloom.network import DEFAULT_NETWORK, Network
from transitloom.operators.punctuality.calls import RUN_KEYS, SEGMENT_KEYS, journey_legs

# Factors capture late or early vehicles returning to schedule, segment slack and peak-hour delays.
_FACTORS = (["delay_band"], SEGMENT_KEYS, ["hour", "is_long_train"])

# An effect fitted on n legs is weighted by n / (n + _SHRINKAGE_LEGS) to regularize small groups.
_SHRINKAGE_LEGS = 1.0
_BAND_UNIT_S = 15
_MEDIAN_ACCURACY = 500


def _with_factors(legs: DataFrame, time_zone: str) -> DataFrame:
    delay = col("current_delay_s")
    band = signum(delay) * floor(2 * log2(1 + F.abs(delay) / _BAND_UNIT_S))
    return legs.withColumns(
        {
            "delay_band": band.cast("int"),
            "hour": local_hour("aim_time", time_zone),
            "is_long_train": col("longtrain").eqNullSafe(True),
            "predicted_delay_s": delay.cast("double"),
        }
    )


@dataclass(frozen=True)
class DelayModel:
    """Additive delay model with one lookup table of effects, in seconds, per factor."""

    zone: str
    effects: tuple[DataFrame, ...] = ()

    def predict(self, legs: DataFrame) -> DataFrame:
        """Add `predicted_delay_s`. A line, stop or hour never seen in training has no effect."""
        scored = _with_factors(legs, self.zone)
        for factor_cols, effect in zip(_FACTORS, self.effects):
            prediction = col("predicted_delay_s") + zeroifnull("effect_s")
            scored = scored.join(effect, factor_cols, "left")
            scored = scored.withColumn("predicted_delay_s", prediction).drop("effect_s")
        return scored


def fit_delay_model(legs: DataFrame, network: Network = DEFAULT_NETWORK) -> DelayModel:
    """Fit a delay model on historical legs."""
    model = DelayModel(network.time_zone)
    residual = col("actual_delay_s") - col("predicted_delay_s")
    weight = count("*") / (count("*") + _SHRINKAGE_LEGS)
    effect_s = (weight * percentile_approx(residual, 0.5, _MEDIAN_ACCURACY)).alias(
        "effect_s"
    )
    for factor_cols in _FACTORS:
        effect = materialize(model.predict(legs).groupBy(*factor_cols).agg(effect_s))
        model = DelayModel(model.zone, (*model.effects, effect))
    return model


def forecast_last_day(
    calls: DataFrame, network: Network = DEFAULT_NETWORK
) -> DataFrame:
    """Predict leg delays for the latest service date with a model fitted on earlier dates."""
    legs = materialize(journey_legs(calls))
    last_day = lit(legs.agg(F.max("service_date")).first()[0])
    model = fit_delay_model(legs.filter(col("service_date") < last_day), network)
    return model.predict(legs.filter(col("service_date") == last_day)).select(
        *RUN_KEYS,
        "from_stop_ref",
        "to_stop_ref",
        "current_delay_s",
        "actual_delay_s",
        "predicted_delay_s",
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Compute the mean absolute error of the forecasts and of a no-change baseline."""
    actual = col("actual_delay_s")
    return forecasts.agg(
        count("*").alias("legs"),
        avg(F.abs(actual - col("predicted_delay_s"))).alias("model_error_s"),
        avg(F.abs(actual - col("current_delay_s"))).alias("no_change_error_s"),
    )
