"""Material requirements planning (MRP): net demand against stock, one BOM level at a time."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockwright.clock import DEFAULT_AS_OF
from stockwright.functions import alias_columns
from stockwright.functions.horizon import day, in_horizon
from stockwright.functions.keys import IS_PLANNABLE, SERIES_KEY, SERIES_DAY_KEY
from stockwright.functions.quantities import WIDE_QTY, clamp_to_zero, wide_qty
from stockwright.functions.stock import CUMULATIVE_WINDOW, SUPPLY
from stockwright.operators.balance import counted_stock, fill_missing_days
from stockwright.operators.forecast import positive_cells
from stockwright.operators.joins import lookup_join, union_by_name
from stockwright.operators.lot_sizing import planned_orders
from stockwright.operators.order_book import demand_lines
from stockwright.operators.structure import ProductStructure, plan_by_level
from stockwright.plans.structure.stored import open_structure
from stockwright.sources.extract import DEMAND_TABLES, read_extract


def compute_net_requirements(
    forecast_cells: DataFrame, stock: DataFrame, structure: ProductStructure
) -> DataFrame:
    """Compute gross and net requirements per location and material over the whole horizon.

    Stock is netted once against the combined demand of all parents, and only the net requirement
    is exploded to components. Each parent's dependent demand is rounded half up to three decimals.
    """

    def net_against_stock(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(SERIES_KEY)
            .agg(
                *alias_columns(
                    gross_qty="sum(need)", stock_qty="coalesce(max(stock_qty), 0)"
                )
            )
            .filter("gross_qty > 0")
            .selectExpr(
                "*", f"{wide_qty(clamp_to_zero('gross_qty - stock_qty'))} AS net_qty"
            )
        )

    def derive_dependent_demand(components: DataFrame) -> DataFrame:
        component_qty = wide_qty("round(net_qty * qty_per, 3)")
        return components.filter("net_qty > 0").selectExpr(
            *SERIES_KEY, f"{component_qty} AS need"
        )

    plan_inputs = union_by_name(
        [forecast_cells.selectExpr(*SERIES_KEY, f"{wide_qty('qty')} AS need"), stock]
    )
    return plan_by_level(
        plan_inputs, structure, net_against_stock, derive_dependent_demand
    ).planned


def generate_planned_orders(
    daily_balance: DataFrame,
    open_demand: DataFrame,
    material_sites: DataFrame,
    structure: ProductStructure,
    as_of: date,
) -> DataFrame:
    """Plan lot-sized orders at every BOM level from ``daily_balance`` supply and ``open_demand``.

    Each location and material starts from its counted stock and expected receipts, or from zero
    at its first requirement. Components are required on the parent order's release date.
    Requirements before the planning date are moved to that date. ``sourcing`` is 'make' for a
    material that has components and 'buy' otherwise. Demand with no due date, or due after the
    forecast horizon, is excluded.
    """

    def plan_level(df: DataFrame) -> DataFrame:
        balances = (
            df.groupBy(SERIES_DAY_KEY)
            .agg(*alias_columns(change="sum(change)"))
            .selectExpr(
                *SERIES_DAY_KEY, f"sum(change) {CUMULATIVE_WINDOW} AS end_balance"
            )
        )
        return planned_orders(balances, material_sites, as_of, WIDE_QTY)

    def build_requirement_exprs(date_expr: str, qty_expr: str) -> list[str]:
        return [
            f"greatest({date_expr}, {day(as_of)}) AS balance_date",
            f"-{wide_qty(qty_expr)} AS change",
        ]

    def derive_dependent_demand(components: DataFrame) -> DataFrame:
        requirement_exprs = build_requirement_exprs(
            "release_date", "round(order_qty * qty_per, 3)"
        )
        return components.selectExpr(*SERIES_KEY, *requirement_exprs)

    is_first_day = f"balance_date = {day(as_of)}"
    supply_qty = wide_qty(f"{SUPPLY} + IF({is_first_day}, start_balance, 0)")
    supply = daily_balance.selectExpr(*SERIES_DAY_KEY, f"{supply_qty} AS change")
    demand = open_demand.filter(in_horizon("due_date", as_of))
    plan_inputs = union_by_name(
        [
            supply.filter(f"change <> 0 OR {is_first_day}"),
            demand.selectExpr(
                *SERIES_KEY, *build_requirement_exprs("due_date", "open_qty")
            ),
        ]
    )
    orders, levels = plan_by_level(
        plan_inputs.filter(IS_PLANNABLE), structure, plan_level, derive_dependent_demand
    )
    return lookup_join(orders, levels, ["material"]).selectExpr(
        *SERIES_KEY,
        "coalesce(level, 0) AS level",
        "IF(has_components, 'make', 'buy') AS sourcing",
        "release_date",
        "due_date",
        "order_qty",
        "stock_after",
        "overdue",
    )


def multilevel_netting(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    structure_dir: str | None = None,
) -> DataFrame:
    """Derive net requirements for the whole horizon, from end products down to raw materials."""
    extract = read_extract(spark, data_dir, *DEMAND_TABLES, "daily_balance")
    structure = open_structure(spark, data_dir, structure_dir)
    stock = counted_stock(extract.daily_balance, as_of)
    return compute_net_requirements(positive_cells(extract, as_of), stock, structure)


def time_phased_material_plan(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    structure_dir: str | None = None,
) -> DataFrame:
    """Run time-phased MRP to plan make and buy orders at every BOM level.

    Demand comes from open reservations and sales orders, not the balance's requirement columns.
    """
    extract = read_extract(
        spark, data_dir, *DEMAND_TABLES, "daily_balance", "material_sites"
    )
    structure = open_structure(spark, data_dir, structure_dir)
    daily_balance = fill_missing_days(extract.daily_balance, as_of)
    open_demand = demand_lines(extract)
    return generate_planned_orders(
        daily_balance, open_demand, extract.material_sites, structure, as_of
    )
