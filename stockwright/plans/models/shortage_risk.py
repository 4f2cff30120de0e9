"""Estimate each series' shortage probability from its historical projection errors.

Actual stock is modelled as the projected balance plus a random walk with Gaussian daily steps. Past
differences between stock counts and projections determine the drift and part of the variance. The
remaining variance comes from the series' month-to-month consumption variability.
"""

from datetime import date, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, pandas_udf
from pyspark.sql.types import ArrayType, DoubleType

from stockwright.clock import DEFAULT_AS_OF
from stockwright.functions import alias_columns
from stockwright.functions.horizon import day
from stockwright.functions.keys import SERIES_KEY
from stockwright.functions.quantities import clamp_to_zero
from stockwright.functions.stock import REQUIREMENT
from stockwright.operators.balance import (
    OUTLOOK_AGGREGATES,
    stock_count_variances,
    fill_missing_days,
)
from stockwright.operators.consumption import variability
from stockwright.operators.joins import lookup_join
from stockwright.sources.extract import read_extract
from stockwright.sources.workspace import stage

# Weight, in days, of the location-level prior that is blended with a series' own stock counts.
PRIOR_DAYS = 7
DAYS_PER_MONTH = 30
# Number of Monte Carlo paths; keeps the standard error of each probability below 0.008.
NUM_SIMULATIONS = 4096


@pandas_udf(ArrayType(DoubleType()))
def chance_by_day(margins: pd.Series, daily_sd: pd.Series) -> pd.Series:
    """Estimate the cumulative probability that a random walk has exceeded the margin by each day.

    All series share one seeded set of walks, so results do not depend on partitioning or retries.
    """
    num_days = max(map(len, margins), default=0)
    steps = np.random.default_rng(0).standard_normal((num_days, NUM_SIMULATIONS // 2))
    walks = np.hstack([steps, -steps]).cumsum(axis=0).astype(np.float32)

    def estimate_probabilities(margin: np.ndarray, sd: float) -> np.ndarray:
        thresholds = margin / sd if sd > 0 else np.where(margin < 0, -np.inf, np.inf)
        crossed = np.packbits(
            walks[: len(margin)] > thresholds[:, None].astype(np.float32), axis=1
        )
        return (
            np.bitwise_count(np.bitwise_or.accumulate(crossed)).sum(axis=1)
            / NUM_SIMULATIONS
        )

    return pd.Series(
        [estimate_probabilities(*series) for series in zip(margins, daily_sd)],
        dtype=object,
    )


def fit_random_walks(
    daily_projection: DataFrame, count_errors: DataFrame, demand_stats: DataFrame
) -> DataFrame:
    """Return each series' ``balances`` and the drift and standard deviation of its random walk.

    The inputs come from ``fill_missing_days``, ``stock_count_variances`` and ``variability``,
    respectively. Series with few stock counts are shrunk towards their location's typical error,
    relative to requirements. The mean error is used as drift only to the extent that the location's
    errors show more bias than expected by chance.
    """
    outlook = daily_projection.groupBy(SERIES_KEY).agg(
        *alias_columns(
            **OUTLOOK_AGGREGATES,
            daily_need=f"avg(double({clamp_to_zero(REQUIREMENT)}))",
            balances="sort_array(collect_list(struct(balance_date, end_balance))).end_balance",
        )
    )
    error_stats = count_errors.groupBy(SERIES_KEY).agg(
        *alias_columns(
            counts="count(*)",
            errors="double(sum(variance))",
            squares="sum(pow(variance, 2))",
        )
    )
    series_stats = stage(
        outlook.join(error_stats, SERIES_KEY, "left")
        .join(demand_stats.selectExpr(*SERIES_KEY, "sd_qty"), SERIES_KEY, "left")
        .fillna(0, ["counts", "errors", "squares", "sd_qty"])
    )
    location_stats = series_stats.groupBy("location").agg(
        *alias_columns(
            usual_error="nvl(try_divide(sum(sqrt(squares * counts)), sum(daily_need * counts)), 0)",
            leaning="greatest(avg(try_divide(errors * errors, squares)), 1)",
        )
    )
    count_variance = f"(squares + {PRIOR_DAYS} * pow(usual_error * daily_need, 2)) / (counts + {PRIOR_DAYS})"
    demand_variance = f"pow(sd_qty, 2) / {DAYS_PER_MONTH}"
    return lookup_join(series_stats, location_stats, ["location"]).selectExpr(
        *SERIES_KEY,
        *OUTLOOK_AGGREGATES,
        "balances",
        "(1 - 1 / leaning) * errors / greatest(counts, 1) AS daily_drift",
        f"sqrt({count_variance} + {demand_variance}) AS daily_sd",
    )


def estimate_shortage_probabilities(
    walks: DataFrame, material_sites: DataFrame
) -> DataFrame:
    """Estimate three probabilities for each series from ``fit_random_walks``.

    These are the probabilities that stock falls below 0 on any day, below 0 within the lead time,
    and below safety stock on any day.
    """

    def estimate_probability_below(threshold: str) -> Column:
        margins = f"transform(balances, (stock, at) -> stock - {threshold} + daily_drift * (at + 1))"
        return chance_by_day(expr(margins), "daily_sd")

    capped_lead_time = f"least({clamp_to_zero('lead_time_days')}, projected_days)"
    return (
        walks.join(material_sites, SERIES_KEY, "left")
        .withColumns(
            {
                "short": estimate_probability_below("0"),
                "low": estimate_probability_below(clamp_to_zero("safety_stock")),
            }
        )
        .selectExpr(
            *SERIES_KEY,
            *OUTLOOK_AGGREGATES,
            "daily_drift",
            "daily_sd",
            "element_at(short, -1) AS shortage_probability",
            f"coalesce(get(short, {capped_lead_time} - 1), 0) AS within_lead_time_probability",
            "element_at(low, -1) AS below_safety_probability",
        )
    )


def shortage_probability(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    days_ahead: int = 30,
) -> DataFrame:
    """Estimate each series' probability of a shortage within ``days_ahead``, even if none is projected."""
    extract = read_extract(
        spark, data_dir, "daily_balance", "reservations", "material_sites"
    )
    in_horizon = f"balance_date <= {day(as_of + timedelta(days_ahead))}"
    walks = fit_random_walks(
        fill_missing_days(extract.daily_balance, as_of).where(in_horizon),
        stock_count_variances(extract.daily_balance, as_of),
        variability(extract.reservations, as_of),
    )
    return estimate_shortage_probabilities(walks, extract.material_sites)
