"""Lightweight models for run planning: contact deletion risk and hourly change volume."""

from __future__ import annotations

from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lockstep.entities import CONTACTS, KEY
from lockstep.functions.text import email_domain, match_key
from lockstep.functions.times import timestamp_lit
from lockstep.operators.duplicates import collapse_max
from lockstep.operators.tombstones import is_tombstone
from lockstep.scratch import Scratch

_RIDGE = 1.0
_NEWTON_STEPS = 25


def _contact_features() -> list[Column]:
    """Return binary contact features. Sparse records and personal emails are deleted more often."""
    company_token = F.substring_index(match_key("company"), " ", 1)
    return [
        *(F.col(name).isNull() for name in (*CONTACTS.payload, "created_at")),
        email_domain("email").contains(company_token),
    ]


def _fit_logistic(
    design: np.ndarray, positives: np.ndarray, totals: np.ndarray
) -> np.ndarray:
    """Fit an L2-regularized logistic regression and return each row's fitted probability.

    The first column of the ``design`` matrix must be the intercept.
    """
    penalty = np.diag([_RIDGE / 100] + [_RIDGE] * (design.shape[1] - 1))
    weights = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = 1 / (1 + np.exp(-design @ weights))
        gradient = design.T @ (positives - totals * probs) - penalty @ weights
        hessian = (design.T * (totals * probs * (1 - probs))) @ design + penalty
        weights += np.linalg.solve(hessian, gradient)
    return 1 / (1 + np.exp(-design @ weights))


def deletion_risk(contacts: DataFrame, scratch: Scratch, n_folds: int = 5) -> DataFrame:
    """Return the ``was_deleted`` label and out-of-fold deletion ``risk`` for each id.

    Each fold is scored by a logistic regression trained on the other folds. The binary features
    have a small, fixed number of combinations, so training only needs counts per fold and
    combination, regardless of table size. Results are deterministic.
    """
    features = _contact_features()
    n_combos = 2 ** len(features)
    bitmask = sum(
        F.when(feature, 1 << bit).otherwise(0) for bit, feature in enumerate(features)
    )
    cell = F.pmod(F.hash(KEY, F.lit("fold")), F.lit(n_folds)) * n_combos + bitmask
    examples = scratch.keep(
        collapse_max(contacts).select(
            KEY, is_tombstone().alias("was_deleted"), cell.alias("cell")
        )
    )

    totals, deleted = np.zeros((2, n_folds, n_combos))
    counts = examples.groupBy("cell").agg(F.count("*"), F.count_if("was_deleted"))
    for index, total, positives in counts.collect():
        totals.flat[index], deleted.flat[index] = total, positives

    if deleted.sum() in (0, totals.sum()):
        risk = F.col("was_deleted").cast("double")
    else:
        bits = np.arange(n_combos)[:, None] >> np.arange(len(features)) & 1
        design = np.column_stack([np.ones(n_combos), bits])
        risks = np.concatenate(
            [
                _fit_logistic(
                    design, deleted.sum(0) - deleted[fold], totals.sum(0) - totals[fold]
                )
                for fold in range(n_folds)
            ]
        )
        risk = F.get(F.from_json(F.lit(str(risks.tolist())), "array<double>"), "cell")
    return examples.select(KEY, "was_deleted", risk.alias("risk"))


def forecast_hourly_volume(
    feed: DataFrame, start: datetime, training_hours: int, forecast_hours: int
) -> DataFrame:
    """Return ``predicted`` and ``actual`` record counts for each hour after the training period.

    The prediction is the training median for the same hour of day and day type (weekday or
    weekend). The median is robust to bulk edits, which would inflate the mean.
    """
    total_hours = training_hours + forecast_hours
    received = feed.select(
        (F.col("received_at") - timestamp_lit(start)).alias("elapsed")
    ).where(F.col("received_at") >= timestamp_lit(start))
    arrivals = received.selectExpr(
        "elapsed div INTERVAL '1' HOUR AS hour", "1 AS records"
    )
    hour_spine = feed.sparkSession.range(total_hours, numPartitions=1).selectExpr(
        "id", "0"
    )
    hourly_counts = (
        arrivals.where(f"hour < {total_hours}")
        .union(hour_spine)
        .groupBy("hour")
        .agg(F.sum("records").alias("actual"))
        .withColumn("hour_start", F.timestamp_add("HOUR", "hour", timestamp_lit(start)))
    )
    median_sql = f"""median(IF(hour < {training_hours}, actual, NULL))
      OVER (PARTITION BY hour % 24, weekday(hour_start) >= 5)"""
    return (
        hourly_counts.withColumn("predicted", F.expr(f"coalesce({median_sql}, 0D)"))
        .where(f"hour >= {training_hours}")
        .select("hour_start", "actual", "predicted")
    )
