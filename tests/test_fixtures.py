"""Expected figures and edge cases, on small tables built here."""

import datetime as dt
from decimal import Decimal

from lotwise.operators import fefo, stock
from lotwise.schemas import BATCHES, MEDICINES, ORDER_ITEMS

from .fixtures import AS_OF, CREATED


def test_runout_rounds_the_binary_double(spark):
    # 61 / 20 is 3.04999... in binary, so it rounds to 3.0 and is critical at lead time 3.
    m = spark.createDataFrame([(1, "S", "X", None, None, 20, 3, CREATED), (2, "T", "Y", None, None, 0, 3, CREATED)], MEDICINES)
    b = spark.createDataFrame([(1, 1, "B1", AS_OF, 61, Decimal("1.00"), Decimal("2.00"), None, CREATED)], BATCHES)
    rows = {r.medicine_id: (r.runout_days, r.is_critical) for r in stock.runout_indicator(m, b).collect()}
    assert rows == {1: (Decimal("3.0"), True), 2: (None, False)}
    f = {r.medicine_id: (r.days_to_stockout, r.is_critical) for r in stock.stockout_forecast(m, b, AS_OF).collect()}
    assert f == {1: (3.05, False), 2: (999.0, False)}


def test_runout_matches_exact_rounding(spark):
    from decimal import ROUND_HALF_UP

    pairs = [(q, d) for q in range(0, 400, 7) for d in range(1, 60, 3)]
    m = spark.createDataFrame([(i, f"S{i}", f"N{i}", None, None, d, 3, CREATED) for i, (q, d) in enumerate(pairs)], MEDICINES)
    b = spark.createDataFrame(
        [(i, i, "B", AS_OF, q, Decimal("1.00"), Decimal("1.00"), None, CREATED) for i, (q, d) in enumerate(pairs) if q > 0],
        BATCHES,
    )
    got = {r.medicine_id: r.runout_days for r in stock.runout_indicator(m, b).collect()}
    for i, (q, d) in enumerate(pairs):
        exact = Decimal(q / d).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP)
        assert got[i] == exact, (q, d)


def _deliver(spark, products, lots, orders):
    """products: (id, name); lots: (id, product, days, qty); orders: (id, [(line id, product id, name, qty)])."""
    m = spark.createDataFrame([(p, f"S{p}", n, None, None, 15, 3, CREATED) for p, n in products], MEDICINES)
    b = spark.createDataFrame(
        [(i, p, f"B{i}", AS_OF + dt.timedelta(days=d), q, Decimal("1.00"), Decimal("2.00"), None, CREATED)
         for i, p, d, q in lots], BATCHES)
    items = spark.createDataFrame(
        [(lid, oid, pid, name, q, Decimal("1.00")) for oid, ls in orders for lid, pid, name, q in ls], ORDER_ITEMS
    )
    requests = spark.createDataFrame([(oid, oid) for oid, _ in orders], "order_id bigint, akey bigint")
    return fefo.admit_and_allocate(items, requests, m, b, AS_OF)


def _takes(result):
    return sorted((r.line_id, r.batch_id, r.quantity) for r in result.takes.collect())


def _admitted(result):
    return {r.order_id: r.admitted for r in result.decisions.collect()}


def test_split_line_and_shortfall(spark):
    products = [(1, "Northwell Drops")]
    lots = [(1, 1, -3, 10), (2, 1, 0, 30), (3, 1, 31, 50), (4, 1, 200, 90)]
    r = _deliver(spark, products, lots, [(1, [(1, 1, "Northwell Drops", 100)])])
    assert _takes(r) == [(1, 2, 30), (1, 3, 50), (1, 4, 20)]
    r = _deliver(spark, products, lots, [(1, [(1, 1, "Northwell Drops", 180)])])
    assert _admitted(r) == {1: False}
    assert [(s.line_id, s.shortfall) for s in r.shortfalls.collect()] == [(1, 10)]


def test_refused_order_gives_stock_back(spark):
    products = [(1, "A"), (2, "B")]
    lots = [(1, 1, 10, 10)]
    orders = [(1, [(1, 1, "A", 8), (2, 2, "B", 1)]), (2, [(3, 1, "A", 7)])]
    r = _deliver(spark, products, lots, orders)
    assert _admitted(r) == {1: False, 2: True}
    assert _takes(r) == [(3, 1, 7)]


def test_same_product_twice_in_one_order(spark):
    r = _deliver(spark, [(1, "A")], [(1, 1, 10, 10)], [(1, [(1, 1, "A", 6), (2, 1, "A", 6)])])
    assert _admitted(r) == {1: False}
    assert [(s.line_id, s.shortfall) for s in r.shortfalls.collect()] == [(2, 2)]


def test_shared_name_draws_from_both_products(spark):
    r = _deliver(spark, [(1, "Same"), (2, "same")], [(1, 1, 10, 5), (2, 2, 20, 5)], [(1, [(1, None, "SAME", 8)])])
    assert _takes(r) == [(1, 1, 5), (1, 2, 3)]


def test_crossed_id_and_name(spark):
    # Line names product Y but links product X: it draws on both, by expiry.
    products = [(1, "X"), (2, "Y"), (3, "Y")]
    lots = [(1, 1, 30, 4), (2, 2, 10, 3), (3, 3, 20, 2)]
    orders = [(1, [(1, 1, "Y", 8)]), (2, [(2, None, "Y", 2)]), (3, [(3, 1, None, 1)])]
    r = _deliver(spark, products, lots, orders)
    assert _admitted(r) == {1: True, 2: False, 3: True}
    assert _takes(r) == [(1, 1, 3), (1, 2, 3), (1, 3, 2), (3, 1, 1)]


def test_part_of_group_line(spark):
    # Product 1 shares its name; a line with its id and an unknown name may
    # only use product 1's lots.
    products = [(1, "Z"), (2, "Z")]
    lots = [(1, 2, 5, 4), (2, 1, 10, 4)]
    orders = [(1, [(1, None, "z", 6)]), (2, [(2, 1, "old name", 3)]), (3, [(3, 1, "old name", 2)])]
    r = _deliver(spark, products, lots, orders)
    assert _admitted(r) == {1: True, 2: False, 3: True}
    assert _takes(r) == [(1, 1, 4), (1, 2, 2), (3, 2, 2)]


def test_expiring_today_is_deliverable_but_not_orderable(spark):
    from lotwise.operators import catalog

    m = spark.createDataFrame([(1, "S", "A", None, None, 15, 3, CREATED)], MEDICINES)
    b = spark.createDataFrame([(1, 1, "B", AS_OF, 10, Decimal("1.00"), Decimal("3.00"), None, CREATED)], BATCHES)
    assert stock.available_stock(m, b, AS_OF).first().available_stock == 10
    cat = catalog.retail_catalog(m, b, AS_OF).first()
    assert (cat.orderable_stock, cat.price) == (0, Decimal("3.00"))
    assert stock.expired_lot_flags(m, b, AS_OF).first().is_expired is True
    empty = spark.createDataFrame([(2, "T", "B", None, None, 15, 3, CREATED)], MEDICINES)
    assert catalog.retail_catalog(empty, b.limit(0), AS_OF).first().price == Decimal("50.00")
