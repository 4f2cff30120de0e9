"""A global regression model of monthly consumption, trained across all series.

The last two years of each series are summarized as two yearly means, a noise level, and yearly and
quarterly seasonal components. A linear model uses these features to predict the next six months.
It has no intercept, so it does not depend on a material's unit of measure.
"""

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession

from stockwright.clock import DEFAULT_AS_OF
from stockwright.functions import alias_columns
from stockwright.functions.horizon import bucket_start
from stockwright.functions.keys import SERIES_KEY
from stockwright.functions.quantities import clamp_to_zero
from stockwright.operators.consumption import HISTORY_MONTHS, monthly_consumption
from stockwright.operators.joins import union_by_name
from stockwright.sources.extract import read_table
from stockwright.sources.models import save_and_reload_model
from stockwright.sources.workspace import stage

MONTHS_AHEAD = 6
LOOKBACK_MONTHS = 24
# History starts at the first month whose active series count reaches this fraction of the peak.
MIN_RECORDED_SHARE = 0.1
SEASONAL_PERIODS = {"yearly": 12, "quarterly": 3}
# Features and their prior coefficients. With no training data, the forecast is last year's mean.
PRIOR_COEFFICIENTS = {
    "last_year": 1.0,
    "year_before": 0.0,
    "noise": 0.0,
    "yearly": 0.0,
    "quarterly": 0.0,
}


def find_history_start(monthly: DataFrame) -> int:
    """Return the first month of consumption history, ignoring sparse earlier records."""
    active_counts = monthly.groupBy("month").count()
    peak_count = active_counts.selectExpr("max(count)").scalar()
    recorded_months = active_counts.filter(
        active_counts["count"] >= MIN_RECORDED_SHARE * peak_count
    )
    return recorded_months.selectExpr("coalesce(min(month), 0)").first()[0]


def build_examples(
    monthly: DataFrame, origin: int, history_start: int = 0
) -> DataFrame:
    """Build features and ``actual_qty`` per series for the six months starting at ``origin``.

    Only series with consumption before the origin are included, and features use only those
    earlier months. Months before ``history_start`` are treated as missing, because counting them
    as 0 would make a short history look like growth.
    """
    num_months = min(max(origin - history_start, 1), LOOKBACK_MONTHS)
    seasonal_window = num_months // 12 * 12 or num_months

    def mean_expr(
        value: str, start_lag: int = seasonal_window, end_lag: int = 0
    ) -> str:
        in_window = f"month >= {origin - start_lag} AND month < {origin - end_lag}"
        return f"sum(IF({in_window}, {value}, 0)) / {start_lag - end_lag}"

    def angle_expr(season: str) -> str:
        return f"2 * pi() * month / {SEASONAL_PERIODS[season]}"

    def power_expr(season: str) -> str:
        return f"(pow({season}_cos, 2) + pow({season}_sin, 2)) / 2"

    def damped_seasonal_expr(season: str) -> str:
        """Build the target month's seasonal component, shrunk when it is weak relative to noise."""
        component = f"{season}_cos * cos({angle_expr(season)}) + {season}_sin * sin({angle_expr(season)})"
        shrinkage = f"try_divide({power_expr(season)}, {power_expr(season)} + noise * noise / 2)"
        return f"coalesce(({component}) * {shrinkage}, 0) AS {season}"

    fourier_coefficients = {
        f"{season}_{trig_fn}": mean_expr(
            f"2 * double(qty) * {trig_fn}({angle_expr(season)})"
        )
        for season in SEASONAL_PERIODS
        for trig_fn in ("cos", "sin")
    }
    explained_power = " + ".join(["pow(level, 2)", *map(power_expr, SEASONAL_PERIODS)])
    future_actuals = f"collect_list(IF(month >= {origin}, struct(month, qty), NULL))"
    return (
        monthly.groupBy(SERIES_KEY)
        .agg(
            *alias_columns(
                first_month="min(month)",
                last_year=mean_expr("double(qty)", start_lag=min(num_months, 12)),
                year_before=mean_expr(
                    "double(qty)",
                    start_lag=num_months,
                    end_lag=12 if num_months > 12 else 0,
                ),
                level=mean_expr("double(qty)"),
                mean_square=mean_expr("pow(qty, 2)"),
                actuals=f"map_from_entries({future_actuals})",
                **fourier_coefficients,
            )
        )
        .filter(f"first_month < {origin}")
        .selectExpr(
            "*", f"sqrt({clamp_to_zero(f'mean_square - ({explained_power})')}) AS noise"
        )
        .selectExpr(
            "*", f"explode(sequence({origin}, {origin + MONTHS_AHEAD - 1})) AS month"
        )
        .selectExpr(
            *SERIES_KEY,
            "month",
            "coalesce(actuals[month], 0) AS actual_qty",
            "noise + (last_year + year_before) / 20 AS scale",
            "last_year",
            "year_before",
            "noise",
            *map(damped_seasonal_expr, SEASONAL_PERIODS),
        )
    )


def fit_consumption_model(training: DataFrame) -> LinearRegressionModel:
    """Fit a linear model to ``build_examples`` output, approximately minimizing absolute error.

    The first fit weights each series by its inverse scale so that large series do not dominate.
    The second weights each example by its inverse absolute residual from the first, which moves
    predictions from the mean towards the median. Each fit takes one pass over the data. The prior
    is encoded as one unit example per feature, which keeps the fit solvable with little or no
    history. Series with no recorded consumption have all-zero features and are excluded.
    """
    columns = ", ".join(["actual_qty", "scale", *PRIOR_COEFFICIENTS])
    prior_rows = ", ".join(
        f"({coefficient}, 1D, {', '.join(str(float(other == name)) for other in PRIOR_COEFFICIENTS)})"
        for name, coefficient in PRIOR_COEFFICIENTS.items()
    )
    prior = training.sparkSession.sql(f"VALUES {prior_rows} AS prior({columns})")
    examples = _assemble_features(
        union_by_name([stage(training.filter("scale > 0")), prior])
    )
    regression = LinearRegression(
        labelCol="actual_qty", weightCol="weight", fitIntercept=False, solver="normal"
    )
    initial_model = regression.fit(examples.selectExpr("*", "1 / scale AS weight"))
    weight_expr = "1 / greatest(abs(actual_qty - prediction), scale / 10) AS weight"
    return regression.fit(
        initial_model.transform(examples).selectExpr(
            "features", "actual_qty", weight_expr
        )
    )


def predict_consumption(
    model: LinearRegressionModel, examples: DataFrame, as_of: date
) -> DataFrame:
    """Return the actual and predicted quantity for each row from ``build_examples``."""
    return model.transform(_assemble_features(examples)).selectExpr(
        *SERIES_KEY,
        f"{bucket_start(f'month - {HISTORY_MONTHS}', as_of)} AS month_start",
        "actual_qty",
        f"{clamp_to_zero('prediction')} AS predicted_qty",
    )


def _assemble_features(df: DataFrame) -> DataFrame:
    return VectorAssembler(
        inputCols=list(PRIOR_COEFFICIENTS), outputCol="features"
    ).transform(df)


def consumption_model(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit and save the consumption model; return predictions and actuals for the last six months.

    Training labels come from the six months before the holdout, so no holdout data leaks into the fit.
    """
    monthly = stage(
        monthly_consumption(read_table(spark, data_dir, "reservations"), as_of)
    )
    holdout_start = HISTORY_MONTHS - MONTHS_AHEAD
    training_history = monthly.filter(f"month < {holdout_start}")
    history_start = find_history_start(training_history)
    training = build_examples(
        training_history, holdout_start - MONTHS_AHEAD, history_start
    )
    model = save_and_reload_model(
        spark, fit_consumption_model(training), output_dir, "consumption_model"
    )
    return predict_consumption(
        model, build_examples(monthly, holdout_start, history_start), as_of
    )
