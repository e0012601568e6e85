"""One-request-at-a-time model of all three logs merged by seq, for tests."""

from __future__ import annotations

import pandas as pd

from . import request_model as rm
from .sequential_model import FLOW, parse_status


def _isnull(v):
    return v is None or (isinstance(v, float) and pd.isna(v))


class Service:
    def __init__(self, medicines, batches, orders, items, as_of):
        self.as_of = as_of
        self.products = {int(r.id): dict(r._asdict()) for r in medicines.itertuples(index=False)}
        self.by_sku = {}
        for pid in sorted(self.products):
            self.by_sku.setdefault(self.products[pid]["sku"].strip(" \t\n\r\f\v").lower(), pid)
        self.lots = {int(r.id): dict(r._asdict()) for r in batches.itertuples(index=False)}
        self.by_lot = {}
        for lid in sorted(self.lots):
            row = self.lots[lid]
            self.by_lot.setdefault((int(row["medicine_id"]), row["batch_number"].lower()), lid)
        self.orders = {}
        for r in orders.itertuples(index=False):
            s = r.status
            self.orders[int(r.id)] = s.upper() if isinstance(s, str) and s.upper() in FLOW else s
        self.lines = {}
        for r in items.sort_values("id").itertuples(index=False):
            self.lines.setdefault(int(r.order_id), []).append((int(r.id), r.medicine_name, r.medicine_id, r.quantity))
        self.next_pid = max(self.products, default=0)
        self.next_lid = max(self.lots, default=0)
        self.next_oid = max(self.orders, default=0)
        self.next_line = int(items.id.max()) if len(items) else 0
        self.outcomes = {}

    def receipt(self, seq, body):
        reason, v = rm.judge_receipt(body)
        if reason:
            return
        key = v["sku"].lower()
        if key not in self.by_sku:
            self.next_pid += 1
            self.by_sku[key] = self.next_pid
            self.products[self.next_pid] = dict(id=self.next_pid, sku=v["sku"], name=v["name"])
        pid = self.by_sku[key]
        lk = (pid, v["batch_number"].lower())
        if lk not in self.by_lot:
            self.next_lid += 1
            self.by_lot[lk] = self.next_lid
            self.lots[self.next_lid] = dict(id=self.next_lid, medicine_id=pid, batch_number=v["batch_number"], quantity=0)
        lot = self.lots[self.by_lot[lk]]
        lot["quantity"] = int(lot["quantity"]) + v["quantity"]
        lot.update(expiry_date=v["expiry_date"], purchase_price=v["purchase_price"], mrp=v["mrp"], supplier=v["supplier"])

    def order(self, seq, body):
        reason, _, v = rm.judge_order(body, set(self.products))
        if reason:
            return
        self.next_oid += 1
        self.orders[self.next_oid] = "PLACED"
        for mid, name, q, p in v[2]:
            self.next_line += 1
            self.lines.setdefault(self.next_oid, []).append((self.next_line, name, mid, q))

    def _candidates(self, name, mid):
        names = {pid: (p["name"].lower() if isinstance(p["name"], str) else None) for pid, p in self.products.items()}
        out = []
        for lid, lot in self.lots.items():
            pid = int(lot["medicine_id"])
            if pid not in names or _isnull(lot.get("expiry_date")) or _isnull(lot["quantity"]):
                continue
            if int(lot["quantity"]) <= 0 or lot["expiry_date"] < self.as_of:
                continue
            by_name = isinstance(name, str) and names[pid] == name.lower()
            by_id = not _isnull(mid) and int(mid) == pid
            if by_name or by_id:
                out.append(lid)
        return sorted(out, key=lambda i: (self.lots[i]["expiry_date"], i))

    def _deliver(self, oid):
        taken = []
        for line_id, name, mid, q in self.lines.get(oid, []):
            need = int(q)
            for lid in self._candidates(name, mid):
                if need <= 0:
                    break
                t = min(int(self.lots[lid]["quantity"]), need)
                self.lots[lid]["quantity"] = int(self.lots[lid]["quantity"]) - t
                need -= t
                taken.append((lid, t))
            if need > 0:
                for lid, t in taken:
                    self.lots[lid]["quantity"] = int(self.lots[lid]["quantity"]) + t
                return False
        return True

    def status(self, seq, order_id, body):
        status = parse_status(body)
        oid = int(order_id)
        cur = self.orders.get(oid)
        if status not in FLOW:
            outcome = "invalid_status"
        elif oid not in self.orders:
            outcome = "not_found"
        elif cur not in FLOW:
            outcome = "illegal"
        elif status == cur:
            outcome = "unchanged"
        elif FLOW.index(status) == FLOW.index(cur) + 1:
            outcome = "applied"
            if status == "DELIVERED" and not self._deliver(oid):
                outcome = "short"
            if outcome == "applied":
                self.orders[oid] = status
        else:
            outcome = "illegal"
        self.outcomes[int(seq)] = outcome

    def run(self, receipts, order_requests, status_requests):
        events = []
        for r in receipts.drop_duplicates("seq").itertuples():
            events.append((int(r.seq), "r", r))
        for r in order_requests.drop_duplicates("seq").itertuples():
            events.append((int(r.seq), "o", r))
        for r in status_requests.drop_duplicates("seq").itertuples():
            events.append((int(r.seq), "s", r))
        for seq, kind, r in sorted(events, key=lambda e: e[0]):
            if kind == "r":
                self.receipt(seq, r.body)
            elif kind == "o":
                self.order(seq, r.body)
            else:
                self.status(seq, r.order_id, r.body)
        return self
