"""Jobs that load the balance feed, upsert it into the daily balance, and report its impact."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stockwright.clock import DEFAULT_AS_OF
from stockwright.functions import alias_columns
from stockwright.functions.keys import SERIES_KEY, SERIES_DAY_KEY
from stockwright.operators.balance import projection
from stockwright.operators.feed import (
    FIELDS,
    accepted_lines,
    get_latest_revisions,
    parse_lines,
    rejected_lines,
    upsert_revisions,
    revised_projection,
)
from stockwright.operators.joins import semi_join, lookup_join, union_by_name
from stockwright.session import run_concurrently
from stockwright.sources.extract import read_extract, read_table
from stockwright.sources.tables import KeyedTable, AppendOnlyTable
from stockwright.sources.workspace import stage


class ControlTotalError(RuntimeError):
    """Raised when a feed's stored line count does not match the number of distinct lines read."""


def load_lines(
    feed: DataFrame, accepted: AppendOnlyTable, quarantine: AppendOnlyTable
) -> DataFrame:
    """Append new lines to the accepted and quarantine tables and return the feed's stored lines."""
    parsed = stage(parse_lines(feed))

    def append_and_read(table: AppendOnlyTable, lines: DataFrame) -> DataFrame:
        table.append_unseen(lines, "line_id")
        return table.read()

    accepted_df, quarantined_df = run_concurrently(
        feed.sparkSession,
        partial(append_and_read, accepted, accepted_lines(parsed)),
        partial(append_and_read, quarantine, rejected_lines(parsed)),
    )
    all_lines = union_by_name(
        [accepted_df.selectExpr("*", "'ok' AS status"), quarantined_df]
    )
    stored_lines = semi_join(
        all_lines.selectExpr("line_id", "status", *FIELDS), feed, ["line_id"]
    )
    input_ids = feed.selectExpr("line_id").distinct()
    counts = (
        union_by_name(
            [input_ids.selectExpr("1 AS read"), stored_lines.selectExpr("1 AS stored")]
        )
        .agg(*alias_columns(read="count(read)", stored="count(stored)"))
        .first()
    )
    if counts.read != counts.stored:
        raise ControlTotalError(
            f"Read {counts.read} distinct lines but stored {counts.stored}"
        )
    return stored_lines


def upsert_days(daily_balance: DataFrame, revisions: DataFrame) -> DataFrame:
    """Upsert the revisions and tag each row with an ``action``: kept, updated or inserted."""
    updated_keys = (
        lookup_join(daily_balance, revisions, SERIES_DAY_KEY, "semi")
        .selectExpr(*SERIES_DAY_KEY, "'updated' AS action")
        .distinct()
    )
    tagged = revisions.join(updated_keys, SERIES_DAY_KEY, "left").fillna(
        "inserted", "action"
    )
    return upsert_revisions(daily_balance.selectExpr("*", "'kept' AS action"), tagged)


def find_changed_days(
    old_projection: DataFrame, new_projection: DataFrame
) -> DataFrame:
    """Return the days whose end balance differs between two projections or exists in only one."""
    return (
        old_projection.withColumnRenamed("end_balance", "old_end")
        .join(
            new_projection.withColumnRenamed("end_balance", "new_end"),
            SERIES_DAY_KEY,
            "full",
        )
        .filter("NOT old_end <=> new_end")
        .selectExpr(
            "*", "coalesce(new_end, 0) < 0 AND coalesce(old_end, 0) >= 0 AS newly_short"
        )
    )


def _stage_latest_revisions(feed: DataFrame) -> DataFrame:
    return stage(get_latest_revisions(accepted_lines(parse_lines(feed))))


def balance_feed_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store each feed line once, as a typed row if valid or in quarantine with its rejection reason.

    Raises ``ControlTotalError`` unless the two tables account for every distinct input line.
    """
    return load_lines(
        read_table(spark, data_dir, "balance_feed"),
        AppendOnlyTable(spark, output_dir, "feed_accepted"),
        AppendOnlyTable(spark, output_dir, "feed_quarantine"),
    )


def balance_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest valid feed line per series and day into the stored daily balance.

    The first run initializes the table from the extract. Later runs write only the revised days,
    and skip a line if the stored row has a higher ``line_id``.
    """
    extract = read_extract(spark, data_dir, "daily_balance", "balance_feed")
    table = KeyedTable(spark, output_dir, "revised_balance", SERIES_DAY_KEY)
    revisions = _stage_latest_revisions(extract.balance_feed)
    if not table.exists():
        return table.publish(upsert_days(extract.daily_balance, revisions)).drop(
            "line_id"
        )
    stored = table.read().drop("action")
    stored_ids = stored.filter("line_id IS NOT NULL").selectExpr(
        *SERIES_DAY_KEY, "line_id AS stored_id"
    )
    updates = revisions.join(stored_ids, SERIES_DAY_KEY, "left").filter(
        "(line_id < stored_id) IS NOT TRUE"
    )
    merged = upsert_days(stored, updates.drop("stored_id"))
    table.replace(merged.filter("action <> 'kept'"))
    return merged.drop("line_id")


def balance_net_change(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Report the daily projection changes caused by a feed and flag new shortages.

    The projection is stored once per planning date, then updated incrementally for the revised
    series. Revisions are logged alongside it, so it matches a full recompute after any number of feeds.
    """
    extract = read_extract(spark, data_dir, "daily_balance", "balance_feed")
    table = KeyedTable(spark, output_dir, "running_balance", SERIES_KEY)

    def get_or_create_projection() -> DataFrame:
        if table.last_label() == str(as_of):
            return table.read()
        return table.publish(projection(extract.daily_balance, as_of), label=str(as_of))

    previous, new_revisions = run_concurrently(
        spark,
        get_or_create_projection,
        partial(_stage_latest_revisions, extract.balance_feed),
    )
    revision_log = AppendOnlyTable(
        spark, table.folder, f"revisions/{table.last_labelled().number}"
    )
    revised_keys = revision_log.append(new_revisions).selectExpr(*SERIES_KEY).distinct()
    revisions = get_latest_revisions(
        lookup_join(revision_log.read(), revised_keys, SERIES_KEY, "semi")
    )
    updated = revised_projection(extract.daily_balance, revisions, revised_keys, as_of)
    return find_changed_days(
        lookup_join(previous, revised_keys, SERIES_KEY, "semi"),
        table.replace(updated, revised_keys),
    )
