"""Orders that each hang on the decision about the one before."""

import datetime as dt

import pytest

from lotwise.operators import fefo

AS_OF = dt.date(2026, 1, 1)
ORDERS = 12


def _chain(spark, linked: bool):
    """Order ``i`` wants the only unit of products ``i`` and ``i + 1``, so every other order
    is delivered. ``linked`` lines name one product and carry the id of the next."""
    medicines = spark.createDataFrame([(i, f"product {i}") for i in range(1, ORDERS + 2)], "id bigint, name string")
    batches = spark.createDataFrame(
        [(100 + i, i, 1, dt.date(2027, 1, 1)) for i in range(1, ORDERS + 2)],
        "id bigint, medicine_id bigint, quantity int, expiry_date date",
    )
    if linked:
        lines = [(i, i, i + 1, f"product {i}", 2) for i in range(1, ORDERS + 1)]
    else:
        lines = [(10 * i + k, i, i + k, f"product {i + k}", 1) for i in range(1, ORDERS + 1) for k in (0, 1)]
    lines = spark.createDataFrame(lines, "id bigint, order_id bigint, medicine_id bigint, medicine_name string, quantity int")
    requests = spark.createDataFrame([(i, i) for i in range(1, ORDERS + 1)], "order_id bigint, akey bigint")
    return lines, requests, medicines, batches


@pytest.mark.parametrize("linked", [False, True])
def test_a_chain_of_orders_is_decided_in_few_rounds(spark, linked):
    result = fefo.admit_and_allocate(*_chain(spark, linked), AS_OF)
    admitted = {r.order_id for r in result.decisions.where("admitted").collect()}
    assert admitted == set(range(1, ORDERS + 1, 2))
    assert result.rounds <= 2
    assert result.takes.count() == ORDERS
    assert {r.order_id: r.shortfall for r in result.shortfalls.collect()} == dict.fromkeys(range(2, ORDERS + 1, 2), 1)


def test_rounds_alone_decide_the_same(spark, monkeypatch):
    monkeypatch.setattr(fefo, "LAST_ROWS", -1)
    result = fefo.admit_and_allocate(*_chain(spark, False), AS_OF)
    assert {r.order_id for r in result.decisions.where("admitted").collect()} == set(range(1, ORDERS + 1, 2))
    assert result.rounds > 2


def test_demand_that_surely_fits_takes_no_further_rounds(spark, monkeypatch):
    lines, requests, medicines, batches = _chain(spark, False)
    plenty = range(101, 106)
    medicines = medicines.union(spark.createDataFrame([(i, f"product {i}") for i in plenty], medicines.schema))
    batches = batches.union(spark.createDataFrame([(100 + i, i, 1000, dt.date(2027, 1, 1)) for i in plenty], batches.schema))
    more = [(1000 * i + k, i, k, f"product {k}", 1) for i in range(1, ORDERS + 1) for k in plenty]
    monkeypatch.setattr(fefo, "LAST_ROWS", 40)
    result = fefo.admit_and_allocate(lines.union(spark.createDataFrame(more, lines.schema)), requests, medicines, batches, AS_OF)
    assert {r.order_id for r in result.decisions.where("admitted").collect()} == set(range(1, ORDERS + 1, 2))
    assert result.rounds <= 2
