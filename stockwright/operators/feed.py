"""Parse and apply the balance feed: raw text lines that update or insert daily balance rows."""

from datetime import date

from pyspark.sql import DataFrame

from stockwright.functions import alias_columns
from stockwright.functions.keys import SERIES_KEY, SERIES_DAY_KEY
from stockwright.functions.quantities import QTY
from stockwright.functions.stock import QUANTITY_COLUMNS, SAME_DATE_WINDOW
from stockwright.operators.balance import projection, split_skewed_series
from stockwright.operators.joins import semi_join, lookup_join, union_by_name

# Line format: these fields, semicolon-delimited and unquoted.
FIELDS = [*SERIES_DAY_KEY, *QUANTITY_COLUMNS]
# Dates are yyyyMMdd in the years 1900..2999. Quantities may be empty.
DAY_PATTERN = r"\A(19|2[0-9])[0-9]{6}\z"
QUANTITY_PATTERN = r"\A(-?[0-9]{1,15}(\.[0-9]{1,3})?)?\z"

IS_ACCEPTED = "status = 'ok'"


def parse_lines(feed: DataFrame) -> DataFrame:
    """Parse each distinct line into a row with its ``status``, typed fields and ``raw_line``.

    The status is the first validation error (bad_shape, bad_key, bad_date, bad_number) or ok.
    Fields are trimmed of spaces, and are all null unless the line is ok. Malformed lines never
    fail the job.
    """
    iso_date = "concat_ws('-', left(balance_date, 4), substr(balance_date, 5, 2), right(balance_date, 2))"
    all_numeric = " AND ".join(
        f"{column} RLIKE r'{QUANTITY_PATTERN}'" for column in QUANTITY_COLUMNS
    )
    typed_fields = {
        "location": "location",
        "material": "material",
        "balance_date": "parsed_date",
        **{column: f"try_cast({column} AS {QTY})" for column in QUANTITY_COLUMNS},
    }
    return (
        feed.selectExpr("line_id", "raw_line")
        .distinct()
        # The explode blocks predicate pushdown, which would duplicate the split in every filter.
        .selectExpr("*", "explode(array(split(raw_line, ';', -1))) AS fields")
        .selectExpr(
            "*", *(f"trim(get(fields, {i})) AS {name}" for i, name in enumerate(FIELDS))
        )
        .selectExpr(
            "*",
            f"IF(balance_date RLIKE r'{DAY_PATTERN}', try_cast({iso_date} AS DATE), NULL)"
            " AS parsed_date",
            f"""CASE
                WHEN raw_line IS NULL OR size(fields) <> {len(FIELDS)} THEN 'bad_shape'
                WHEN location = '' OR material = '' THEN 'bad_key'
                WHEN parsed_date IS NULL THEN 'bad_date'
                WHEN NOT ({all_numeric}) THEN 'bad_number'
                ELSE 'ok'
            END AS status""",
        )
        .selectExpr(
            "line_id",
            "status",
            *(
                f"IF({IS_ACCEPTED}, {expr}, NULL) AS {name}"
                for name, expr in typed_fields.items()
            ),
            "raw_line",
        )
    )


def accepted_lines(parsed: DataFrame) -> DataFrame:
    """Return ``line_id`` and the typed fields of lines that passed validation."""
    return parsed.filter(IS_ACCEPTED).selectExpr("line_id", *FIELDS)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return ``line_id``, ``status`` and the raw text of lines that failed validation."""
    return parsed.filter(f"NOT {IS_ACCEPTED}").selectExpr(
        "line_id", "status", "raw_line"
    )


def get_latest_revisions(accepted: DataFrame) -> DataFrame:
    """Return the line with the highest ``line_id`` per series and day, ignoring arrival order."""
    return (
        accepted.groupBy(SERIES_DAY_KEY)
        .agg(
            *alias_columns(
                winner=f"max_by(struct({', '.join(QUANTITY_COLUMNS)}, line_id), line_id)"
            )
        )
        .selectExpr(*SERIES_DAY_KEY, "winner.*")
    )


def upsert_revisions(daily_balance: DataFrame, revisions: DataFrame) -> DataFrame:
    """Upsert revisions by series and day, replacing all matching rows. Their balances are null."""
    return union_by_name(
        [lookup_join(daily_balance, revisions, SERIES_DAY_KEY, "anti"), revisions]
    )


def update_existing_days(daily_balance: DataFrame, revisions: DataFrame) -> DataFrame:
    """Like ``upsert_revisions``, but ignore revisions for days that have no existing row.

    ``revisions`` must have non-null keys. It is read three times, so it should be materialized.
    """
    non_skewed, skewed = split_skewed_series(daily_balance)
    tagged_dfs = [
        non_skewed.selectExpr("*", "true AS _old"),
        revisions.selectExpr("*", "false AS _old"),
    ]
    updated = (
        union_by_name(tagged_dfs)
        .selectExpr(
            "*",
            f"min(_old) {SAME_DATE_WINDOW} <> max(_old) {SAME_DATE_WINDOW} AS _replaced",
        )
        .filter("_old <> _replaced")
        .drop("_old", "_replaced")
    )
    return union_by_name(
        [
            updated,
            upsert_revisions(skewed, semi_join(revisions, skewed, SERIES_DAY_KEY)),
        ]
    )


def revised_projection(
    daily_balance: DataFrame,
    revisions: DataFrame,
    affected_series: DataFrame,
    as_of: date,
) -> DataFrame:
    """Apply the revisions and compute the ``projection`` for ``affected_series`` only."""
    return projection(
        upsert_revisions(
            lookup_join(daily_balance, affected_series, SERIES_KEY, "semi"), revisions
        ),
        as_of,
    )
