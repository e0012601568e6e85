"""Queries without reference SQL: an estimate and a learned forecast."""

import datetime as dt
import os

import pandas as pd
import pytest

from lotwise.plans import reports
from lotwise.plans.defaults import AS_OF


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_active_retailers_within_two_percent(spark, scale):
    d = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    orders = pd.read_parquet(os.path.join(d, "retail_orders.parquet"))
    orders = orders[orders.created_at.notna() & orders.retailer_name.notna()]
    month = orders.created_at.dt.to_period("M").dt.to_timestamp().dt.date
    exact = orders.groupby(month).agg(n=("retailer_name", "nunique"), orders=("id", "size"))
    got = {r.month: (r.active_retailers, r.orders) for r in reports.active_retailers_by_month(spark, d).collect()}
    assert set(got) == set(exact.index)
    for m, row in exact.iterrows():
        est, n = got[m]
        assert n == row.orders
        assert abs(est - row.n) <= 0.02 * row.n


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_demand_forecast_beats_recent_baseline(spark, scale):
    d = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    meds = pd.read_parquet(os.path.join(d, "medicines.parquet"))
    orders = pd.read_parquet(os.path.join(d, "retail_orders.parquet"))
    items = pd.read_parquet(os.path.join(d, "order_items.parquet"))
    cutoff = pd.Timestamp(AS_OF - dt.timedelta(days=27))
    lines = items.merge(orders[["id", "created_at"]].rename(columns={"id": "order_id"}), on="order_id")
    lines = lines[lines.medicine_id.isin(meds.id)]
    actual = lines[(lines.created_at >= cutoff) & (lines.created_at < pd.Timestamp(AS_OF + dt.timedelta(days=1)))]
    actual = actual.groupby("medicine_id").quantity.sum()
    before = lines[(lines.created_at >= cutoff - pd.Timedelta(days=28)) & (lines.created_at < cutoff)]
    baseline = before.groupby("medicine_id").quantity.sum()
    pred = {r.medicine_id: r.predicted_units for r in reports.demand_forecast(spark, d).collect()}
    assert set(pred) == set(meds.id) and all(v >= 0 for v in pred.values())
    ids = list(meds.id)
    act = [actual.get(i, 0) for i in ids]

    def wae(p):
        return sum(abs(a - b) for a, b in zip(p, act)) / sum(act)

    assert wae([pred[i] for i in ids]) <= wae([baseline.get(i, 0) for i in ids])
