"""Forecast member inactivity from point-in-time feature snapshots."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit, when

from holdfast.models.examples import TrainingSet, get_input_names
from holdfast.models.fitting import fit
from holdfast.operators.frames import union_by_name
from holdfast.operators.splits import TEST, TRAIN, in_train
from holdfast.session import materialize
from holdfast.settings import Learner
from holdfast.sources.tables import LOG_LAYOUTS, Logs

FORECAST = "forecast"
SILENT_DAYS = 30

_SNAPSHOT_KEY = ["snapshot_date", "member_id"]


def forecast_lapses(
    snapshots_df: DataFrame,
    logs: Logs,
    snapshot_dates: Sequence[date],
    learner: Learner,
    seed: int,
    inactivity_days: int = SILENT_DAYS,
) -> DataFrame:
    """Predict the probability of no visit or session in the `inactivity_days` after each snapshot.

    The latest of the `snapshot_dates` is the forecast date and has no label yet. The one before it
    is the test set, and only earlier dates are used for training.
    """
    *_, test_date, forecast_date = sorted(snapshot_dates)
    snapshot_date = col("snapshot_date")
    outcome_columns = {
        "split": when(snapshot_date == forecast_date, FORECAST)
        .when(snapshot_date == test_date, TEST)
        .otherwise(TRAIN),
        "lapsed": when(
            snapshot_date < forecast_date, col("active").isNull().cast("int")
        ),
    }
    active_df = _get_active_members_after(logs, snapshot_dates, inactivity_days)
    labelled_df = materialize(
        snapshots_df.join(active_df, _SNAPSHOT_KEY, "left").withColumns(outcome_columns)
    )

    train_df = labelled_df.filter(in_train()).withColumnRenamed("lapsed", "churn")
    model = fit(
        learner,
        TrainingSet.of(train_df, get_input_names(snapshots_df.drop("snapshot_date"))),
        seed,
    )
    return model.score(labelled_df).select(
        *_SNAPSHOT_KEY, *outcome_columns, col("score").alias("lapse_probability")
    )


def _get_active_members_after(
    logs: Logs, snapshot_dates: Sequence[date], window_days: int
) -> DataFrame:
    """Return members active in the window after each snapshot date, regardless of load time."""
    activity_df = union_by_name(
        *(
            logs[name]
            .dropna(subset=["member_id", LOG_LAYOUTS[name].value])
            .select("member_id", "ts")
            for name in ("web_visits", "app_usage")
        )
    )
    event_date = col("ts").cast("date")
    matching_dates = array(
        *(
            when((event_date > day) & (event_date <= day + timedelta(window_days)), day)
            for day in snapshot_dates
        )
    )
    active_df = activity_df.select(
        "member_id", explode(matching_dates).alias("snapshot_date")
    ).dropna()
    return active_df.distinct().withColumn("active", lit(True))
