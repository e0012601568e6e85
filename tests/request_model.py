"""Plain Python models of goods receipt and order placement, one request at
a time, for tests. Bodies are parsed with exact decimals."""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pandas as pd

NUMBER = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
DATE = re.compile(r"^([0-9]{4}-[0-9]{2}-[0-9]{2})(T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})?)?$")
LIMIT = Decimal("99999999.99")
INT_MAX = 2**31 - 1


def parse(body):
    try:
        obj = json.loads(body, parse_float=Decimal, parse_int=Decimal)
    except (TypeError, ValueError):
        return None
    return obj if isinstance(obj, dict) else None


def text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, Decimal):
        return str(v)
    return json.dumps(v)


def blank(v):
    return v is None or (isinstance(v, str) and v.strip(" \t\n\r\f\v") == "")


def number(v):
    """(present_nonempty, Decimal or None)."""
    t = text(v)
    if t is None or t.strip(" \t\n\r\f\v") == "":
        return False, None
    t = t.strip(" \t\n\r\f\v")
    if isinstance(v, bool) or not NUMBER.match(t):
        return True, None
    try:
        return True, Decimal(t)
    except InvalidOperation:
        return True, None


def half_up(d, places=0):
    q = Decimal(1).scaleb(-places)
    return d.quantize(q, rounding=ROUND_HALF_UP)


def read_date(v):
    t = v if isinstance(v, str) else None
    if t is None:
        return None
    m = DATE.match(t)
    if not m:
        return None
    try:
        return dt.date.fromisoformat(m.group(1))
    except ValueError:
        return None


def judge_receipt(body):
    obj = parse(body)
    if obj is None:
        return "malformed", None
    g = obj.get
    if any(blank(text(g(k))) for k in ("sku", "name", "batchNumber", "expiryDate")) or g("quantity") is None:
        return "missing_field", None
    given, q = number(g("quantity"))
    if not given:
        qty = 0
    else:
        if q is None:
            return "bad_quantity", None
        qty = int(half_up(q))
        if qty < 0 or qty > INT_MAX:
            return "bad_quantity", None
    expiry = read_date(g("expiryDate"))
    if expiry is None:
        return "bad_date", None
    prices = []
    for k in ("purchasePrice", "mrp"):
        given, p = number(g(k))
        if not given:
            prices.append(Decimal("0.00"))
            continue
        if p is None or abs(half_up(p, 2)) > LIMIT:
            return "bad_price", None
        prices.append(half_up(p, 2))
    supplier = text(g("supplier"))
    composition = text(g("composition"))
    return None, dict(
        sku=text(g("sku")).strip(" \t\n\r\f\v"),
        name=text(g("name")),
        composition="Pharmaceutical Formula" if blank(composition) else composition,
        batch_number=text(g("batchNumber")),
        expiry_date=expiry,
        quantity=qty,
        purchase_price=prices[0],
        mrp=prices[1],
        supplier="Apex Pharma Labs" if blank(supplier) else supplier,
    )


def receive_goods(log: pd.DataFrame, medicines: pd.DataFrame, batches: pd.DataFrame):
    """Outcomes per seq, final products {id: row dict}, final lots {id: row dict}."""
    products = {int(r.id): r._asdict() for r in medicines.itertuples(index=False)}
    by_sku: dict[str, int] = {}
    for pid in sorted(products):
        s = products[pid]["sku"]
        by_sku.setdefault(s.strip(" \t\n\r\f\v").lower(), pid)
    lots = {int(r.id): r._asdict() for r in batches.itertuples(index=False)}
    by_lot: dict[tuple, int] = {}
    for lid in sorted(lots):
        row = lots[lid]
        by_lot.setdefault((int(row["medicine_id"]), row["batch_number"].lower()), lid)
    next_pid = max(products, default=0)
    next_lid = max(lots, default=0)
    out = {}
    for r in log.drop_duplicates("seq").sort_values("seq").itertuples():
        reason, v = judge_receipt(r.body)
        if reason:
            out[int(r.seq)] = (False, reason, None, None)
            continue
        key = v["sku"].lower()
        if key not in by_sku:
            next_pid += 1
            by_sku[key] = next_pid
            products[next_pid] = dict(id=next_pid, sku=v["sku"], name=v["name"], composition=v["composition"],
                                      category="General", average_daily_demand=15, lead_time_days=3)
        pid = by_sku[key]
        lk = (pid, v["batch_number"].lower())
        if lk not in by_lot:
            next_lid += 1
            by_lot[lk] = next_lid
            lots[next_lid] = dict(id=next_lid, medicine_id=pid, batch_number=v["batch_number"], quantity=0)
        lid = by_lot[lk]
        lot = lots[lid]
        lot["quantity"] = int(lot["quantity"]) + v["quantity"]
        lot.update(expiry_date=v["expiry_date"], purchase_price=v["purchase_price"], mrp=v["mrp"], supplier=v["supplier"])
        out[int(r.seq)] = (True, None, pid, lid)
    return out, products, lots


def judge_order(body, product_ids):
    obj = parse(body)
    if obj is None:
        return "malformed", None, None
    items = obj.get("items")
    if not isinstance(items, list) or not items:
        return "no_items", None, None
    lines, total, over = [], Decimal("0"), False
    for pos, it in enumerate(items, 1):
        it = it if isinstance(it, dict) else {}
        _, q = number(it.get("quantity"))
        qty = int(half_up(q)) if q is not None else None
        name = text(it.get("name"))
        _, p = number(it.get("unitPrice"))
        id_given, mid = number(it.get("medicineId"))
        bad_id = False
        if id_given and mid is not None and mid == 0:
            mid = None
        elif id_given:
            bad_id = mid is None or mid != mid.to_integral_value() or int(mid) not in product_ids
        if qty is None or qty <= 0 or qty > INT_MAX or blank(name) or p is None or bad_id:
            return "bad_line", pos, None
        price = half_up(p, 2)
        over = over or abs(price) > LIMIT
        total += qty * price
        lines.append((None if mid is None else int(mid), name, qty, price))
    if over or abs(total) > LIMIT:
        return "overflow", None, None
    return None, None, (obj.get("retailerName"), obj.get("retailerContact"), lines, total)


def place_orders(log: pd.DataFrame, medicines: pd.DataFrame, orders: pd.DataFrame, items: pd.DataFrame):
    product_ids = set(int(i) for i in medicines.id)
    next_order = int(orders.id.max()) if len(orders) else 0
    next_line = int(items.id.max()) if len(items) else 0
    out, heads, lines = {}, {}, {}
    for r in log.drop_duplicates("seq").sort_values("seq").itertuples():
        reason, bad, v = judge_order(r.body, product_ids)
        if reason:
            out[int(r.seq)] = (False, reason, None, None, None, None)
            continue
        name, contact, ls, total = v
        next_order += 1
        number_text = "ORD-%06d" % next_order
        heads[next_order] = (
            "General Chemist" if blank(text(name)) else text(name),
            "+91 98000 00000" if blank(text(contact)) else text(contact),
            total,
        )
        for mid, nm, q, p in ls:
            next_line += 1
            lines[next_line] = (next_order, mid, nm, q, p)
        out[int(r.seq)] = (True, None, next_order, number_text, total, len(ls))
    return out, heads, lines
