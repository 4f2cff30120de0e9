"""Test statistics against reference implementations and evaluate trained models on holdout data."""

import math
from collections import defaultdict
from datetime import date
from pathlib import Path
from statistics import NormalDist

import numpy as np
import pytest

from stockwright.plans import models
from stockwright.plans.models.lateness import build_labeled_items
from stockwright.plans.models.shortage_risk import chance_by_day
from stockwright.sources.extract import SALES_TABLES, read_extract
from stockwright.sources.tables import Table
from tests.builders import (
    AS_OF,
    balance,
    assign_reservation_ids,
    reservation,
    make_rows,
    shift_months,
    read_table_rows,
)
from tests.comparison import to_tuples


def load_consumption_series(data_dir: str) -> dict[tuple, np.ndarray]:
    """Return 36 monthly totals for each (location, material) that has any consumption."""
    monthly_qty = defaultdict(lambda: np.zeros(36))
    for row in read_table_rows(data_dir, "reservations"):
        due_date = row["required_date"] or date.min
        withdrawn_qty = row["withdrawn_qty"] or 0
        if row["location"] is not None and row["material"] and withdrawn_qty > 0:
            if 2021 <= due_date.year <= 2023:
                month_index = (due_date.year - 2021) * 12 + due_date.month - 1
                monthly_qty[row["location"], row["material"]][month_index] += float(
                    withdrawn_qty
                )
    return dict(monthly_qty)


def assert_by_series(result_df, expected: dict[tuple, tuple]) -> None:
    actual = {row[:2]: row[2:] for row in to_tuples(result_df)}
    assert expected and actual == {
        key: pytest.approx(row) for key, row in expected.items()
    }


@pytest.fixture(params=["messy_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_variability_matches_reference(spark, data_dir):
    sites = {
        (s["location"], s["material"]): s
        for s in read_table_rows(data_dir, "material_sites")
    }
    expected = {}
    for key, monthly_qty in load_consumption_series(data_dir).items():
        site = sites.get(key, {})
        mean = monthly_qty.mean()
        sd = monthly_qty.std()
        lead_time = site.get("lead_time_days")
        suggested_stock = (
            None
            if lead_time is None or lead_time < 0
            else 1.645 * sd * math.sqrt(lead_time / 30)
        )
        active_months = np.count_nonzero(monthly_qty)
        expected[key] = (
            active_months,
            mean,
            sd,
            sd / mean,
            suggested_stock,
            site.get("safety_stock"),
        )
    assert_by_series(models.consumption_variability(spark, data_dir), expected)


def reference_smoothing(values, alpha: float) -> tuple[float, float]:
    """Apply simple exponential smoothing and return the final level and sum of squared errors."""
    level, sse = values[0], 0.0
    for value in values[1:]:
        sse += (value - level) ** 2
        level += alpha * (value - level)
    return level, sse


def test_smoothing_matches_reference(spark, data_dir):
    expected = {}
    for key, monthly_qty in load_consumption_series(data_dir).items():
        if np.count_nonzero(monthly_qty) >= 12:
            fits = [
                (tenths / 10, *reference_smoothing(monthly_qty, tenths / 10))
                for tenths in range(1, 10)
            ]
            alpha, level, sse = min(fits, key=lambda fit: fit[2])
            expected[key] = (alpha, level, math.sqrt(sse / 35))
    assert_by_series(models.consumption_smoothing(spark, data_dir), expected)


def test_constant_consumption_has_zero_variance_and_smallest_alpha(spark, extract_of):
    months = [date(2021 + month // 12, month % 12 + 1, 1) for month in range(36)]
    constant_dir = extract_of(
        reservations=assign_reservation_ids(
            [reservation("A", 1, 1e6 + 0.1, m) for m in months]
        )
    )
    assert to_tuples(models.consumption_smoothing(spark, constant_dir)) == [
        ("P1", "A", 0.1, 1e6 + 0.1, 0)
    ]
    assert to_tuples(
        models.consumption_variability(spark, constant_dir).select("sd_qty")
    ) == [(0,)]


def test_intermittent_rates_match_croston_reference(spark, data_dir):
    expected = {}
    for key, monthly_qty in load_consumption_series(data_dir).items():
        nonzero_idx = np.flatnonzero(monthly_qty)
        if len(nonzero_idx) < 12:
            size = reference_smoothing(monthly_qty[nonzero_idx], 0.1)[0]
            interval = reference_smoothing(np.diff(nonzero_idx, prepend=-1), 0.1)[0]
            expected[key] = (len(nonzero_idx), size, interval, size / interval)
    assert_by_series(models.intermittent_consumption(spark, data_dir), expected)


def test_consumption_model_outperforms_trailing_year_mean(
    spark, large_sample_dir, output_dir
):
    rows = sorted(
        to_tuples(
            models.consumption_model(spark, large_sample_dir, output_dir=output_dir)
        )
    )
    series = sorted(
        item
        for item in load_consumption_series(large_sample_dir).items()
        if item[1][:30].any()
    )
    monthly_qty = np.array([values for _, values in series])
    holdout_months = [date(2023, month, 1) for month in range(7, 13)]
    assert [row[:3] for row in rows] == [
        (*key, month) for key, _ in series for month in holdout_months
    ]
    actual, predicted = np.array([row[3:] for row in rows], float).T.reshape(2, -1, 6)
    assert actual == pytest.approx(monthly_qty[:, 30:])
    assert predicted.min() >= 0 and 0.7 <= predicted.sum() / actual.sum() <= 1.3
    baseline = monthly_qty[:, 18:30].mean(axis=1, keepdims=True)
    assert np.abs(actual - predicted).sum() <= 0.9 * np.abs(actual - baseline).sum()
    assert list(Path(output_dir).glob("consumption_model/*/metadata"))


def test_consumption_model_outperforms_baseline_at_earlier_origin(
    spark, large_sample_dir
):
    rows = sorted(
        to_tuples(models.consumption_model(spark, large_sample_dir, date(2023, 7, 15)))
    )
    series = sorted(
        item
        for item in load_consumption_series(large_sample_dir).items()
        if item[1][:24].any()
    )
    monthly_qty = np.array([values for _, values in series])
    holdout_months = [date(2023, month, 1) for month in range(1, 7)]
    prediction_lookup = {row[:3]: row[4] for row in rows}
    predicted = np.array(
        [
            [prediction_lookup[*key, month] for month in holdout_months]
            for key, _ in series
        ]
    )
    actual = monthly_qty[:, 24:30]
    baseline = monthly_qty[:, 12:24].mean(axis=1, keepdims=True)
    assert 0.7 <= predicted.sum() / actual.sum() <= 1.3
    assert np.abs(actual - predicted).sum() / np.abs(actual - baseline).sum() <= 0.95


def test_short_history_is_not_treated_as_upward_trend(spark, extract_of):
    months = [shift_months(date(2022, 7, 1), month) for month in range(18)]
    constant_rows = [
        reservation(f"M{n}", 100, 100, month) for n in range(20) for month in months
    ]
    early_outlier = reservation("M0", 100, 100, date(2021, 2, 1))
    data_dir = extract_of(
        reservations=assign_reservation_ids([*constant_rows, early_outlier])
    )
    rows = to_tuples(models.consumption_model(spark, data_dir))
    assert [row[4] for row in rows] == pytest.approx([100] * 120, rel=0.01)


def test_holdout_months_do_not_leak_into_predictions(spark, messy_dir, extract_of):
    rows = read_table_rows(messy_dir, "reservations")
    training_rows = [
        row for row in rows if (row["required_date"] or date.min) < date(2023, 7, 1)
    ]
    with_holdout, without_holdout = (
        {
            row[:3]: row[4]
            for row in to_tuples(models.consumption_model(spark, input_dir))
        }
        for input_dir in (messy_dir, extract_of(reservations=training_rows))
    )
    assert with_holdout == pytest.approx(without_holdout)


def test_segments_are_compact_and_centroids_are_stored(spark, sample_dir, output_dir):
    rows = to_tuples(
        models.consumption_segments(spark, sample_dir, output_dir=output_dir)
    )
    monthly_qty = load_consumption_series(sample_dir)
    assert {row[:2] for row in rows} == {
        key for key in monthly_qty if np.count_nonzero(monthly_qty[key]) >= 12
    }
    totals = np.array([monthly_qty[row[:2]].reshape(3, 12).sum(axis=0) for row in rows])
    profiles = totals / totals.sum(axis=1, keepdims=True)
    segments = np.array([row[2] for row in rows])
    centroids = np.array(
        [profiles[segments == segment].mean(axis=0) for segment in range(6)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), segments]
    assert [row[3] for row in rows] == pytest.approx(assigned_distances, abs=1e-9)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.95
    assert (assigned_distances**2).sum() <= 0.72 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()
    stored_profiles = sorted(
        to_tuples(Table(spark, output_dir, "segment_profiles").read())
    )
    assert [row[1] for row in stored_profiles] == np.bincount(segments).tolist()
    assert np.array([row[2] for row in stored_profiles]) == pytest.approx(centroids)


def test_fewer_profiles_than_segments(spark, extract_of):
    reservations = [
        reservation(material, 1, 1, date(2022, n, 1))
        for material in "AB"
        for n in range(1, 13)
    ]
    rows = to_tuples(
        models.consumption_segments(
            spark, extract_of(reservations=assign_reservation_ids(reservations))
        )
    )
    assert [row[2:] for row in rows] == [(0, 0), (0, 0)]


def test_late_risk_outperforms_base_rate(spark, large_sample_dir):
    scored_df = models.late_delivery_risk(spark, large_sample_dir)
    late, risk = np.array(
        to_tuples(scored_df.where("late IS NOT NULL").select("late", "risk"))
    ).T
    labeled_df = build_labeled_items(
        read_extract(spark, large_sample_dir, *SALES_TABLES), AS_OF
    )
    [(base_rate,)] = to_tuples(
        labeled_df.where("due_date < '2023-07-01'").selectExpr("avg(int(late))")
    )
    assert 0 <= risk.min() and risk.max() <= 1
    assert np.mean((late - risk) ** 2) <= 0.85 * np.mean((late - base_rate) ** 2)


def test_late_risk_has_correct_labels_and_no_target_leakage(
    spark, messy_dir, extract_of
):
    tables = {name: read_table_rows(messy_dir, name) for name in SALES_TABLES}

    def get_item_key(row):
        return row["order_id"], row["item_no"]

    order_ids = {row["order_id"] for row in tables["sales_orders"]}
    expected = {}
    for item_key in {
        get_item_key(row)
        for row in tables["sales_items"]
        if None not in get_item_key(row)
    }:
        schedule_lines = [
            row for row in tables["schedule_lines"] if get_item_key(row) == item_key
        ]
        schedule_dates = [
            row["schedule_date"]
            for row in schedule_lines
            if (row["scheduled_qty"] or 0) > 0
        ]
        due_date = min(filter(None, schedule_dates), default=date.min)
        shipped_deliveries = [
            row for row in tables["deliveries"] if row["shipped_date"]
        ]
        on_time_ids = {
            row["delivery_id"]
            for row in shipped_deliveries
            if row["shipped_date"] <= due_date
        }
        item_delivery_ids = {
            row["delivery_id"]
            for row in tables["delivery_items"]
            if get_item_key(row) == item_key and (row["delivered_qty"] or 0) > 0
        }
        if item_key[0] in order_ids and due_date >= date(2023, 7, 1):
            expected[item_key] = (
                due_date,
                (
                    None
                    if due_date >= AS_OF
                    else not on_time_ids & item_delivery_ids - {None}
                ),
            )

    rows = to_tuples(models.late_delivery_risk(spark, messy_dir))
    assert {row[:2]: row[2:4] for row in rows} == expected
    delivery_items = tables["delivery_items"]
    tables["delivery_items"] = [
        row for row in delivery_items if get_item_key(row) not in expected
    ]
    rows_without_outcomes = to_tuples(
        models.late_delivery_risk(spark, extract_of(**tables))
    )
    assert {row[:2]: row[4] for row in rows_without_outcomes} == pytest.approx(
        {row[:2]: row[4] for row in rows}
    )


def test_random_walk_matches_analytical_probabilities(spark):
    cases = [([3.0], 2.0), ([0.0] * 10, 5.0), ([1.0, 0.0, -1.0, 5.0], 0.0)]
    walks_df = spark.createDataFrame(cases, "margins array<double>, sd double")
    one_day, zero_margin, deterministic = (
        row[0] for row in to_tuples(walks_df.select(chance_by_day(*walks_df)))
    )
    assert one_day == pytest.approx([NormalDist().cdf(-1.5)], abs=0.02)
    # A symmetric random walk stays on one side of its origin for n steps with probability
    # C(2n, n) / 4^n.
    crossing_probs = [1 - math.comb(2 * n, n) / 4**n for n in range(1, 11)]
    assert zero_margin == pytest.approx(crossing_probs, abs=0.02)
    assert deterministic == [0, 0, 1, 1]


def test_shortage_probabilities_predict_holdout_outcomes(spark, extract_of):
    """Simulate past and future stock count errors with the same latent variance per series."""
    rng = np.random.default_rng(11)
    balances = []
    had_shortage = {}
    for i in range(500):
        material, noise_sd, stock = (
            f"M{i}",
            rng.choice([2, 10, 30]),
            rng.integers(270, 450),
        )
        for offset, error in enumerate(rng.normal(0, noise_sd, 15).round(), -14):
            balances.append(
                balance(material, offset, stock + error, need=10, end_balance=stock)
            )
        future_stock = balances[-1]["opening_actual"] + np.cumsum(
            rng.normal(-10, noise_sd, 31)
        )
        balances += [balance(material, offset, need=10) for offset in range(1, 31)]
        had_shortage[material] = future_stock.min() < 0
    sites = make_rows(
        "material_sites", *((material, "P1", 25, 20) for material in had_shortage)
    )
    data_dir = extract_of(daily_balance=balances, material_sites=sites)
    result_pdf = models.shortage_probability(spark, data_dir).toArrow().to_pandas()

    outcome = result_pdf.material.map(had_shortage).astype(float)
    probability = result_pdf.shortage_probability
    deterministic_baseline = result_pdf.first_short_date.notna().astype(float)
    assert abs(probability.mean() - outcome.mean()) < 0.06
    assert ((probability - outcome) ** 2).mean() < 0.9 * (
        (deterministic_baseline - outcome) ** 2
    ).mean()
    assert (result_pdf.within_lead_time_probability <= probability).all()
    assert (probability <= result_pdf.below_safety_probability).all()


def test_volatile_consumption_increases_shortage_probability(spark, extract_of):
    months = [date(2021 + month // 12, month % 12 + 1, 1) for month in range(36)]
    reservations = [reservation("STEADY", 1, 300, month) for month in months]
    reservations += [reservation("LUMPY", 1, 900, month) for month in months[::3]]
    balances = [
        balance(material, day, 400, need=10)
        for material in ("STEADY", "LUMPY")
        for day in range(31)
    ]
    data_dir = extract_of(
        reservations=assign_reservation_ids(reservations), daily_balance=balances
    )
    result_df = models.shortage_probability(spark, data_dir)
    probabilities = dict(
        to_tuples(result_df.select("material", "shortage_probability"))
    )
    assert probabilities["STEADY"] < 0.01 and probabilities["LUMPY"] > 0.3
