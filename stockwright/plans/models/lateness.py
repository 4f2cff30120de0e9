"""Predict the risk that an order item's first shipment misses its first scheduled date."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from stockwright.clock import DEFAULT_AS_OF
from stockwright.functions import alias_columns
from stockwright.functions.horizon import bucket_start, day
from stockwright.functions.keys import ITEM_KEY
from stockwright.operators.joins import lookup_join, union_by_name
from stockwright.operators.sales import deduplicate_order_headers, shipments
from stockwright.sources.extract import DELIVERY_TABLES, Extract, read_extract
from stockwright.sources.models import save_and_reload_model
from stockwright.sources.workspace import stage

# To avoid target leakage, all features are known at order time; none comes from deliveries.
FEATURES = ["location", "ship_mode", "notice_kind", "log_notice"]
MAX_NOTICE_DAYS = 365
HOLDOUT_MONTHS = 6


def build_labeled_items(extract: Extract, as_of: date) -> DataFrame:
    """Return features, ``due_date`` and a ``late`` label per scheduled item with an order header.

    An item is late if nothing shipped by its due date. The label is null until that date has passed.
    """
    items = extract.sales_items.groupBy(ITEM_KEY).agg(
        *alias_columns(location="min(location)")
    )
    due_dates = (
        extract.schedule_lines.filter("scheduled_qty > 0 AND schedule_date IS NOT NULL")
        .groupBy(ITEM_KEY)
        .agg(*alias_columns(due_date="min(schedule_date)"))
    )
    first_shipments = (
        shipments(
            extract.delivery_items.filter("delivered_qty > 0"), extract.deliveries
        )
        .groupBy(ITEM_KEY)
        .agg(*alias_columns(first_shipped="min(shipped_date)"))
    )
    scheduled_items = items.join(due_dates, ITEM_KEY).join(
        first_shipments, ITEM_KEY, "left"
    )
    notice_days = "datediff(due_date, order_date)"
    return lookup_join(
        scheduled_items,
        deduplicate_order_headers(extract.sales_orders),
        ["order_id"],
        "inner",
    ).selectExpr(
        *ITEM_KEY,
        "due_date",
        f"IF(due_date < {day(as_of)}, coalesce(first_shipped > due_date, true), NULL) AS late",
        "location",
        "ship_mode",
        f"CASE WHEN {notice_days} < 0 THEN 'backdated' WHEN {notice_days} IS NULL THEN 'unknown' END"
        " AS notice_kind",
        f"log1p(least(greatest({notice_days}, 0), {MAX_NOTICE_DAYS})) AS log_notice",
    )


def fit_lateness_model(labeled_items: DataFrame) -> PipelineModel:
    """Fit a logistic regression, grouping items with equal features and label into one weighted row.

    One row with null features is added per class as a prior, so the model can still be fitted
    when the training set is empty or has only one class.
    """
    weighted = labeled_items.groupBy(
        *FEATURES, *alias_columns(label="double(late)")
    ).count()
    prior = labeled_items.sparkSession.sql(
        "VALUES (0D, 1L), (1D, 1L) AS prior(label, count)"
    )
    stages = [
        FeatureHasher(inputCols=FEATURES, outputCol="features", numFeatures=2**13),
        LogisticRegression(weightCol="count", regParam=0.01, tol=1e-4),
    ]
    return Pipeline(stages=stages).fit(union_by_name([weighted, prior]))


def late_delivery_risk(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit and save the lateness model, and predict delay probability for recent and upcoming items.

    Items due in the six months before the ``as_of`` month, or later, are held out and scored.
    """
    tables = ("sales_orders", "sales_items", "schedule_lines", *DELIVERY_TABLES)
    labeled_items = stage(
        build_labeled_items(read_extract(spark, data_dir, *tables), as_of)
    )
    is_holdout = f"due_date >= {bucket_start(-HOLDOUT_MONTHS, as_of)}"
    fitted_model = fit_lateness_model(labeled_items.filter(f"NOT {is_holdout}"))
    model = save_and_reload_model(spark, fitted_model, output_dir, "lateness_model")
    risk = vector_to_array("probability")[1].alias("risk")
    return model.transform(labeled_items.filter(is_holdout)).select(
        *ITEM_KEY, "due_date", "late", risk
    )
