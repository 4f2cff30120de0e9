"""Detection of delivery items that the forecast excludes because their header is missing."""

from pyspark.sql import DataFrame, SparkSession

from stockwright.functions import alias_columns
from stockwright.functions.keys import all_not_null
from stockwright.operators.joins import (
    semi_join,
    filter_by_key_range,
    lookup_join,
    union_by_name,
)
from stockwright.sources.schemas import SCHEMAS
from stockwright.sources.tables import KeyedTable, AppendOnlyTable
from stockwright.streaming.job import DEFAULT_BATCHES, StreamJob

POSTING_COLUMNS = ["delivery_id", "posted_at"]
TOLERANCE_MICROS = 24 * 3_600_000_000


def with_match_flag(items: DataFrame, headers: DataFrame) -> DataFrame:
    """Add ``matched``: whether a header of the delivery was posted within 24 hours of the item.

    Timestamps are binned into 24-hour slots. A header's match window spans the end of the previous
    slot, all of its own, and the start of the next. Two bounds per delivery and slot are therefore
    sufficient, and each item joins to at most one row regardless of the number of headers.
    """
    micros = "unix_micros(posted_at)"
    slot_expr = (
        f"({micros} - pmod({micros}, {TOLERANCE_MICROS})) div {TOLERANCE_MICROS}"
    )
    slot_bounds = (
        headers.selectExpr(*POSTING_COLUMNS, "explode(array(-1, 0, 1)) AS shift")
        .groupBy("delivery_id", *alias_columns(slot=f"{slot_expr} + shift"))
        .agg(
            *alias_columns(
                covered_from=f"min(IF(shift < 0, {micros}, NULL)) - {TOLERANCE_MICROS}",
                covered_until=f"max(IF(shift < 0, NULL, {micros})) + {TOLERANCE_MICROS}",
            )
        )
    )
    is_matched = f"({micros} >= covered_from OR {micros} <= covered_until) IS TRUE"
    joined = lookup_join(
        items.selectExpr("*", f"{slot_expr} AS slot"),
        slot_bounds,
        ["delivery_id", "slot"],
    )
    return joined.selectExpr(*items.columns, f"{is_matched} AS matched")


class UnmatchedDeliveryStream(StreamJob):
    """Records unmatched items on arrival and retracts them if a matching header arrives later.

    A watermarked stream-stream join would drop late headers and could not emit the last unmatched
    items of the stream. The key includes the batch label to preserve duplicate rows across batches.
    """

    name = "stream_unmatched_deliveries"
    inputs = ("delivery_items", "deliveries")

    def __init__(self, spark: SparkSession, output_dir: str | None):
        super().__init__(spark, output_dir)
        self.headers = AppendOnlyTable(spark, self.folder, "headers")
        self.unmatched = KeyedTable(
            spark, self.folder, "unmatched_items", ["batch", *POSTING_COLUMNS]
        )

    def events(self, *streams: DataFrame) -> DataFrame:
        items, headers = streams
        return union_by_name(
            [
                items.selectExpr("*", "false AS is_header"),
                headers.filter(all_not_null(POSTING_COLUMNS)).selectExpr(
                    *POSTING_COLUMNS, "true AS is_header"
                ),
            ]
        )

    def apply(self, batch: DataFrame, label: str) -> None:
        new_headers = self.headers.append(
            batch.filter("is_header").selectExpr(*POSTING_COLUMNS), label
        )
        items = batch.filter("NOT is_header").selectExpr(
            *SCHEMAS["delivery_items"].names, f"'{label}' AS batch"
        )
        headers = filter_by_key_range(self.headers.read(), items, "delivery_id")
        flagged_items = with_match_flag(
            items, semi_join(headers, items, ["delivery_id"])
        )
        retractions = None
        if self.unmatched.exists():
            retractions = with_match_flag(self.unmatched.read(), new_headers).filter(
                "matched"
            )
        self.unmatched.replace(
            flagged_items.filter("NOT matched").drop("matched"), retractions, label
        )

    def result(self) -> DataFrame:
        return self.unmatched.read().drop("batch")


def stream_unmatched_deliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Stream delivery items and headers, and return the items with no header within 24 hours."""
    return UnmatchedDeliveryStream(spark, output_dir).replay(data_dir, batches)
