"""Test the forecast and balance jobs on tables with the ERP system's native names and types."""

import pytest

from stockwright.clock import now
from stockwright.operators.balance import projection
from stockwright.operators.forecast import build_forecast, with_load_timestamp
from stockwright.sources.erp import ERP_TABLES, erp_balance, erp_forecast, read_erp
from stockwright.sources.extract import read_table
from stockwright.sources.schemas import SchemaError
from tests.builders import AS_OF
from tests.comparison import assert_matches_sql

TO_STRING_EXPRS = {
    "date": "nvl(date_format({}, 'yyyyMMdd'), '00000000')",
    "int": "lpad({}, 6, '0')",
}


@pytest.fixture
def raw_tables(spark, messy_dir):
    tables = {}
    for table, (erp_table, column_mapping) in ERP_TABLES.items():
        df = read_table(spark, messy_dir, table).select(*column_mapping)
        exprs = [
            TO_STRING_EXPRS.get(dtype, "{}").format(name) for name, dtype in df.dtypes
        ]
        tables[erp_table] = df.selectExpr(*exprs).toDF(
            *map(str.lower, column_mapping.values())
        )
    return tables


def test_raw_table_results_match_sql(raw_tables, messy_dir):
    extract = read_erp(raw_tables.get)
    forecast_df = build_forecast(extract, AS_OF)
    assert_matches_sql(forecast_df, messy_dir, "forecast_months")
    assert_matches_sql(
        projection(extract.daily_balance, AS_OF), messy_dir, "running_balance"
    )

    columns = erp_forecast(with_load_timestamp(forecast_df, now())).columns
    assert columns[:5] == [
        "LOCATION",
        "MATERIAL",
        "DEMAND_TYPE",
        "Current_Month",
        "Current_Month+1",
    ]
    assert columns[-2:] == ["Current_Month+18", "TIMESTAMP"]
    assert erp_balance(extract.daily_balance).columns[-2:] == ["z_START", "z_END"]


def test_schema_error_names_missing_column(raw_tables):
    raw_tables["VBEP"] = raw_tables["VBEP"].drop("wmeng")
    with pytest.raises(SchemaError, match="VBEP lacks WMENG"):
        read_erp(raw_tables.get)
