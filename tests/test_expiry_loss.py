"""Projected losses against selling day by day."""

import datetime as dt
import os

import pandas as pd
import pytest

from lotwise.plans import reports
from lotwise.plans.defaults import AS_OF


def _sell(lots, demand):
    """Unsold units per lot; ``lots`` as (expiry, id, quantity)."""
    left = {i: q for _, i, q in lots}
    day = AS_OF
    while lots and day <= max(lots)[0]:
        wanted = demand
        for expiry, i, _ in sorted(lots):
            if expiry >= day:
                sold = min(wanted, left[i])
                left[i] -= sold
                wanted -= sold
        day += dt.timedelta(days=1)
    return left


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_projected_expiry_loss(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    products = pd.read_parquet(os.path.join(folder, "medicines.parquet"))
    lots = pd.read_parquet(os.path.join(folder, "batches.parquet"))
    lots = lots[(lots.quantity > 0) & lots.expiry_date.map(lambda d: pd.notna(d) and d >= AS_OF)]
    want = {}
    for p in products.itertuples():
        demand = 15 if pd.isna(p.average_daily_demand) else max(0, int(p.average_daily_demand))
        own = [(r.expiry_date, r.id, r.quantity) for r in lots[lots.medicine_id == p.id].itertuples()]
        want |= _sell(own, demand)
    rows = reports.projected_expiry_loss(spark, folder).collect()
    assert {r.batch_id: r.unsold_units for r in rows} == want
    assert len(rows) == len(want)
