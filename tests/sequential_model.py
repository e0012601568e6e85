"""A plain one-request-at-a-time model of stock deduction, for tests.

It follows the service's rules literally: for each line, lock the candidate
lots (by name ignoring case or by product id, unexpired, in stock) in
expiry-then-id order and take greedily; an all-or-nothing delivery that falls
short restores the stock it took.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd

FLOW = ["PLACED", "CONFIRMED", "DISPATCHED", "DELIVERED"]


class Stock:
    def __init__(self, medicines: pd.DataFrame, batches: pd.DataFrame, as_of: dt.date):
        names = {int(r.id): (r.name.lower() if isinstance(r.name, str) else None) for r in medicines.itertuples()}
        self.lots = {}
        self.by_name: dict[str, list[int]] = {}
        self.by_id: dict[int, list[int]] = {}
        for r in batches.itertuples():
            mid = int(r.medicine_id)
            if mid not in names or pd.isna(r.quantity) or r.expiry_date is None or pd.isna(r.expiry_date):
                continue
            self.lots[int(r.id)] = [int(r.quantity), r.expiry_date, mid]
            self.by_name.setdefault(names[mid], []).append(int(r.id))
            self.by_id.setdefault(mid, []).append(int(r.id))
        self.as_of = as_of

    def candidates(self, name, medicine_id):
        ids = set()
        if isinstance(name, str):
            ids.update(self.by_name.get(name.lower(), []))
        if medicine_id is not None and not pd.isna(medicine_id):
            ids.update(self.by_id.get(int(medicine_id), []))
        good = [i for i in ids if self.lots[i][0] > 0 and self.lots[i][1] >= self.as_of]
        return sorted(good, key=lambda i: (self.lots[i][1], i))

    def take_line(self, name, medicine_id, quantity, record):
        need = int(quantity)
        for lot in self.candidates(name, medicine_id):
            if need <= 0:
                break
            t = min(self.lots[lot][0], need)
            self.lots[lot][0] -= t
            need -= t
            record.append((lot, t))
        return need

    def deliver(self, lines, all_or_nothing=True):
        """lines: (line_id, name, medicine_id, quantity) in line order.
        Returns (ok, takes [(line, lot, qty)], first short (line, shortfall))."""
        takes, short = [], None
        for line_id, name, mid, q in lines:
            record = []
            left = self.take_line(name, mid, q, record)
            takes.extend((line_id, lot, t) for lot, t in record)
            if left > 0 and short is None:
                short = (line_id, left)
                if all_or_nothing:
                    break
        if all_or_nothing and short is not None:
            for _, lot, t in takes:
                self.lots[lot][0] += t
            return False, [], short
        return short is None, takes, short


def order_lines(items: pd.DataFrame) -> dict[int, list]:
    out: dict[int, list] = {}
    for r in items.sort_values("id").itertuples():
        out.setdefault(int(r.order_id), []).append((int(r.id), r.medicine_name, r.medicine_id, r.quantity))
    return out


def parse_status(body):
    import json

    try:
        obj = json.loads(body)
    except (TypeError, ValueError):
        return None
    if not isinstance(obj, dict):
        return None
    s = obj.get("status")
    return s if isinstance(s, str) else None


def replay_status_log(log: pd.DataFrame, orders: pd.DataFrame, items: pd.DataFrame, stock: Stock | None):
    """Outcome and status after each distinct seq; with ``stock``, deliveries
    deduct all or nothing and a short one leaves the status unchanged."""
    current = {}
    for r in orders.itertuples():
        s = r.status
        current[int(r.id)] = s.upper() if isinstance(s, str) and s.upper() in FLOW else s
    lines = order_lines(items)
    out = {}
    for r in log.drop_duplicates("seq").sort_values("seq").itertuples():
        oid = int(r.order_id)
        status = parse_status(r.body)
        exists = oid in current
        cur = current.get(oid)
        after = cur if exists else None
        first = False
        if status not in FLOW:
            outcome = "invalid_status"
        elif not exists:
            outcome = "not_found"
        elif cur not in FLOW:
            outcome = "illegal"
        elif status == cur:
            outcome = "unchanged"
        elif FLOW.index(status) == FLOW.index(cur) + 1:
            outcome = "applied"
            if status == "DELIVERED" and stock is not None:
                ok, _, _ = stock.deliver(lines.get(oid, []))
                if not ok:
                    outcome = "short"
            if outcome == "applied":
                current[oid] = status
                after = status
                first = status == "DELIVERED"
        else:
            outcome = "illegal"
        out[int(r.seq)] = (oid, outcome, after, first)
    return out, current
