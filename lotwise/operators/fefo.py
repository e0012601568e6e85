"""First-expired-first-out (FEFO) allocation and all-or-nothing delivery.

A delivered line draws on the unexpired, in-stock lots of every product whose
name equals the line's name (ignoring case) or whose id equals the line's
product id, earliest expiry first (ties by lot id). Lines are served in a
fixed sequence; what one takes is gone for the next.

Pools. Most lines draw on exactly one *name group* (all products sharing a
name). Within such a pool stock is fungible, so running totals turn the
greedy loop into arithmetic: a line covers ``[demand before, demand before +
quantity)`` of the pool's cumulative demand, a lot covers ``[supply before,
supply before + quantity)`` of cumulative supply, and the line takes the
overlap from each lot. Running totals use two-level prefix sums
(:mod:`lotwise.functions.prefix`) and the overlap is an equi-join on
``(pool, bucket)`` of unit ranges, so a hot pool is spread over many tasks.

Lines whose candidates are only part of a name group (a product link with an
unknown name) or span two groups (name of one product, id of another) make
pools overlap. The name groups they touch are merged into connected
components and simulated one component at a time with a cogrouped pandas
function; such components are small by construction.

All or nothing. Orders are asked for delivery in a sequence. An order is
admitted only if all its lines fill; a refused order consumes nothing, so a
later order may still succeed. Decisions come in exact rounds: with ``low``
the demand of earlier admitted orders and ``high`` that plus the demand of
earlier undecided ones, an undecided order is refused when ``low + own >
supply`` in some pool and admitted when ``high + own <= supply`` in all.
Greedy FEFO is monotone (more earlier demand never leaves more stock), so
both rules are safe, and the earliest undecided order always has ``low =
high``, so each round decides at least one order. Simulated components
report the same two verdicts from a low and a high replay. A round passes on only
the demand that is still in doubt, and what comes before it in the same pool.

Rounds decide nearly all orders at once, but a chain of orders that each hang on the
one before takes a round for each. Once the open orders, and the lines and lots they
compete with, fit one task, that task decides the rest one order at a time.

Receipts between deliveries. An order is then compared with the pool's running
supply at its place in the sequence. That holds while lots only gain units; pools
where a receipt moves a lot's expiry across the reporting date join the simulated
components. Which lots were drawn on depends on the order of all movements, so
pools with receipts are replayed once, after everything is decided.
"""

from __future__ import annotations

import datetime as dt
import heapq
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwise.functions.graph import connected_components
from lotwise.functions.prefix import prefix_sums
from lotwise.functions.ranking import with_position
from lotwise.functions.steps import settle
from lotwise.session import ensure_checkpoint_dir, shuffle_partitions

CHUNK = 1024
# Rows of small components that one pandas call replays, on average.
BIN_ROWS = 50_000
# Rows of open orders, and of what they compete with, that one task decides in turn.
LAST_ROWS = 500_000

SIM_SCHEMA = (
    "kind string, order_id bigint, line_id bigint, batch_id bigint, qty bigint, refuse boolean, ok boolean"
)


def dispatched_orders(orders: DataFrame) -> DataFrame:
    """Orders whose status, ignoring case, is DISPATCHED."""
    return orders.where(F.upper("status") == "DISPATCHED")


def eligible_lots(medicines: DataFrame, batches: DataFrame, as_of: dt.date) -> DataFrame:
    """Lots a delivery may draw on: in stock, not expired, of an existing product."""
    products = medicines.select(F.col("id").alias("medicine_id"), F.lower("name").alias("nk"))
    return (
        batches.where((F.col("quantity") > 0) & (F.col("expiry_date") >= F.lit(as_of).cast("date")))
        .join(products, "medicine_id")
        .select(F.col("id").alias("batch_id"), "medicine_id", "nk", "expiry_date", "quantity")
    )


def fefo_candidates(lines: DataFrame, medicines: DataFrame, batches: DataFrame, as_of: dt.date) -> DataFrame:
    """Every (line, lot) a line may draw on, ranked by expiry then lot id.

    The disjunctive match (name or id) is two equi-joins and a union; a lot
    matching both ways appears once. Lines that name the same product share their
    lots, so lots are matched and ranked once for each name and id, and the
    (line, lot) rows come out of the last join without being moved again.
    """
    lots = eligible_lots(medicines, batches, as_of)
    ln = lines.select(
        F.col("id").alias("line_id"), F.lower("medicine_name").alias("nk"), F.col("medicine_id").alias("pid")
    )
    asked = ln.select(F.col("nk").alias("_nk"), F.col("pid").alias("_pid")).distinct()
    found = ["_nk", "_pid", "batch_id", "medicine_id", "expiry_date", "quantity"]
    by_name = asked.join(lots, F.col("_nk") == F.col("nk")).select(*found)
    by_id = asked.join(lots, F.col("_pid") == F.col("medicine_id")).select(*found)
    matched = by_name.unionByName(by_id).dropDuplicates(["_nk", "_pid", "batch_id"])
    rank = F.row_number().over(Window.partitionBy("_nk", "_pid").orderBy("expiry_date", "batch_id"))
    ranked = matched.withColumn("rank", rank.cast("int"))
    return ln.join(ranked, F.col("nk").eqNullSafe(F.col("_nk")) & F.col("pid").eqNullSafe(F.col("_pid"))).select(
        "line_id", "batch_id", "medicine_id", "expiry_date", "quantity", "rank"
    )


class Classified(NamedTuple):
    pure: DataFrame  # lines drawing on one whole name group: pool
    none: DataFrame  # lines with no candidate product at all
    sim: DataFrame  # lines simulated per component: comp
    sim_lots: DataFrame
    pure_lots: DataFrame


def classify(lines: DataFrame, medicines: DataFrame, lots: DataFrame, simulated: DataFrame | None = None) -> Classified:
    """Split lines (``line_id, order_id, akey, medicine_id, medicine_name,
    quantity``) by how their candidate set relates to name groups.

    Lines of the pools in ``simulated`` (column ``pool``) go to a simulated
    component in any case."""
    groups = medicines.groupBy(F.lower("name").alias("nk_line")).agg(F.count(F.lit(1)).alias("_gsize"))
    products = medicines.select(F.col("id").alias("pid"), F.lower("name").alias("nk_pid")).join(
        groups.withColumnRenamed("nk_line", "nk_pid").withColumnRenamed("_gsize", "_psize"), "nk_pid"
    )
    ln = (
        lines.withColumn("nk_line", F.lower("medicine_name"))
        .join(groups.select("nk_line"), "nk_line", "left_semi")
        .unionByName(
            lines.withColumn("nk_line", F.lower("medicine_name"))
            .join(groups.select("nk_line"), "nk_line", "left_anti")
            .withColumn("nk_line", F.lit(None).cast("string"))
        )
        .withColumn("pid", F.col("medicine_id"))
        .join(products, "pid", "left")
        .withColumn("pid", F.when(F.col("nk_pid").isNotNull(), F.col("pid")))
    )
    pure_rule = (F.col("nk_line").isNotNull() & (F.col("pid").isNull() | (F.col("nk_pid") == F.col("nk_line")))) | (
        F.col("nk_line").isNull() & F.col("pid").isNotNull() & (F.col("_psize") == 1)
    )
    none_rule = F.col("nk_line").isNull() & F.col("pid").isNull()
    ln = ln.withColumn(
        "kind", F.when(none_rule, "none").when(pure_rule, "pure").otherwise("impure")
    ).withColumn("pool", F.when(F.col("kind") == "pure", F.coalesce("nk_line", "nk_pid")))
    ln = ln.checkpoint(eager=True)
    impure = ln.where(F.col("kind") == "impure")
    edges = impure.select(F.col("nk_pid").alias("src"), F.coalesce("nk_line", "nk_pid").alias("dst"))
    if simulated is not None:
        pools = ln.join(simulated, "pool", "left_semi").select(F.col("pool").alias("src"), F.col("pool").alias("dst"))
        edges = edges.unionByName(pools)
    edges = settle(edges.distinct())
    if edges.where(F.col("src") != F.col("dst")).isEmpty():
        # Only part-of-group lines: each touched name group is its own component.
        comps = edges.select(F.col("src").alias("node")).distinct().withColumn("label", F.col("node"))
    else:
        comps = connected_components(edges)
    comps = settle(comps.select(F.col("node").alias("nk"), F.col("label").alias("comp")))
    pure_all = ln.where(F.col("kind") == "pure")
    pure_sim = pure_all.join(comps.withColumnRenamed("nk", "pool"), "pool")
    impure_sim = impure.join(comps.withColumnRenamed("nk", "nk_pid"), "nk_pid")
    cols = ["line_id", "order_id", "akey", "quantity", "nk_line", "pid", "comp"]
    sim = pure_sim.select(*cols).unionByName(impure_sim.select(*cols))
    pure = pure_all.join(comps.withColumnRenamed("nk", "pool"), "pool", "left_anti")
    sim_lots = lots.join(comps, "nk")
    pure_lots = lots.join(comps, "nk", "left_anti").withColumnRenamed("nk", "pool")
    return Classified(pure, ln.where(F.col("kind") == "none"), sim, sim_lots, pure_lots)


def _simulator(mode: str, as_of: dt.date):
    """Sequential greedy FEFO over one component (lines and lots of a few
    name groups). ``mode``: 'round' reports low/high verdicts of undecided
    orders, 'last' the decision on each of them, 'final' the takes of admitted
    orders and the shortfalls of refused ones, 'partial' the takes of every line
    without all-or-nothing.

    In mode 'last', lines that are ``pooled`` stand for an order's demand on a pool
    that is not simulated, with ``room`` for it beside the orders admitted before.

    Lot rows with a null ``ev_seq`` are the starting state; rows with an
    ``ev_seq`` are receipts applied at that point of the sequence (units
    added, expiry replaced, the lot created if new), before any order whose
    ``akey`` is larger.
    """

    def run(key, lines: pd.DataFrame, lots: pd.DataFrame) -> pd.DataFrame:
        # One call holds every component of one hash bucket; each is replayed
        # alone, on plain arrays taken from the frames once.
        out: list[tuple] = []
        if lines.empty:
            return pd.DataFrame(out, columns=["kind", "order_id", "line_id", "batch_id", "qty", "refuse", "ok"])
        la = {
            "akey": lines["akey"].to_numpy(),
            "order_id": lines["order_id"].to_numpy(),
            "line_id": lines["line_id"].to_numpy(),
            "quantity": lines["quantity"].to_numpy(),
            "nk": lines["nk_line"].to_numpy(dtype=object),
            "pid": lines["pid"].to_numpy(dtype=object),
            "st": lines["st"].to_numpy(dtype=object) if "st" in lines else np.full(len(lines), "A", dtype=object),
        }
        if mode == "last":
            la |= {c: lines[c].to_numpy() for c in ("line_order", "pooled", "room")}
        ev_col = lots["ev_seq"] if "ev_seq" in lots.columns else pd.Series([None] * len(lots), dtype=object)
        ta = {
            "batch_id": lots["batch_id"].to_numpy(),
            "medicine_id": lots["medicine_id"].to_numpy(),
            "nk": lots["nk"].to_numpy(dtype=object),
            "expiry": lots["expiry_date"].to_numpy(dtype=object),
            "quantity": lots["quantity"].to_numpy(),
            "is_event": ev_col.notna().to_numpy(),
            "ev_seq": ev_col.to_numpy(dtype=object),
        }
        lot_groups = lots.groupby("comp", sort=False).indices if not lots.empty else {}
        for comp, rows in lines.groupby("comp", sort=False).indices.items():
            run_component(la, rows, ta, lot_groups.get(comp, np.array([], dtype=np.int64)), out)
        return pd.DataFrame(out, columns=["kind", "order_id", "line_id", "batch_id", "qty", "refuse", "ok"])

    def run_component(la, rows, ta, lot_rows, out) -> None:
        is_ev = ta["is_event"][lot_rows]
        base_rows = lot_rows[~is_ev]
        ev_rows = lot_rows[is_ev]
        ev_rows = ev_rows[np.argsort(np.array([int(x) for x in ta["ev_seq"][ev_rows]], dtype=np.int64), kind="stable")] if len(ev_rows) else ev_rows
        ids = list(dict.fromkeys(int(x) for x in np.concatenate([ta["batch_id"][base_rows], ta["batch_id"][ev_rows]])))
        n = len(ids)
        pos = {b: i for i, b in enumerate(ids)}
        lot_id = np.array(ids, dtype=np.int64)
        qty = np.zeros(n, dtype=np.int64)
        expiry = np.empty(n, dtype=object)
        exists = np.zeros(n, dtype=bool)
        lot_nk = np.empty(n, dtype=object)
        lot_pid = np.zeros(n, dtype=np.int64)
        for r in base_rows:
            i = pos[int(ta["batch_id"][r])]
            qty[i] = int(ta["quantity"][r])
            expiry[i] = ta["expiry"][r]
            exists[i] = True
            lot_nk[i] = ta["nk"][r]
            lot_pid[i] = int(ta["medicine_id"][r])
        ev = []
        for r in ev_rows:
            i = pos[int(ta["batch_id"][r])]
            lot_nk[i] = ta["nk"][r]
            lot_pid[i] = int(ta["medicine_id"][r])
            ev.append((int(ta["ev_seq"][r]), i, int(ta["quantity"][r]), ta["expiry"][r]))
        def valid(x):
            return x is not None and x == x

        def entry(i):
            e = expiry[i]
            return (e, int(lot_id[i]), i) if exists[i] and valid(e) and e >= as_of else None

        current = [entry(i) for i in range(n)]
        of_nk: dict = {}
        of_pid: dict = {}
        for i in range(n):
            of_nk.setdefault(lot_nk[i], []).append(i)
            of_pid.setdefault(int(lot_pid[i]), []).append(i)
        # The (name, product id) keys whose lines may draw on a lot.
        keys: set = set()
        keys_by_nk: dict = {}
        keys_by_pid: dict = {}

        def register(k):
            keys.add(k)
            if k[0] is not None:
                keys_by_nk.setdefault(k[0], []).append(k)
            if k[1] is not None:
                keys_by_pid.setdefault(k[1], []).append(k)

        class Stock:
            """Units of each lot, and per key a heap of lots by expiry. Emptied and re-dated
            lots leave a heap when they come to its top, and filled ones are put in again."""

            def __init__(self):
                self.units = [int(q) for q in qty]
                self.heaps: dict = {}

            def heap(self, k):
                if k not in self.heaps:
                    if k not in keys:
                        register(k)
                    match = {*of_nk.get(k[0], ()), *of_pid.get(k[1], ())}
                    self.heaps[k] = [current[i] for i in match if current[i] and self.units[i] > 0]
                    heapq.heapify(self.heaps[k])
                return self.heaps[k]

            def offer(self, i):
                if current[i] and self.units[i] > 0:
                    for k in {*keys_by_nk.get(lot_nk[i], ()), *keys_by_pid.get(int(lot_pid[i]), ())}:
                        if k in self.heaps:
                            heapq.heappush(self.heaps[k], current[i])

            def add(self, i, units):
                empty = self.units[i] <= 0
                self.units[i] += units
                if empty:
                    self.offer(i)

        def fill(stock, order_lines, takes=None, undo=None):
            shorts = []
            for line_id, q, nk, pid in order_lines:
                need = int(q)
                if need <= 0:
                    continue
                heap = stock.heap((nk if valid(nk) else None, int(pid) if valid(pid) else None))
                while need and heap:
                    top = heap[0]
                    idx = top[2]
                    t = min(stock.units[idx], need)
                    if t <= 0 or current[idx] != top:
                        heapq.heappop(heap)
                        continue
                    stock.units[idx] -= t
                    need -= t
                    if undo is not None:
                        undo.append((idx, t))
                    if takes is not None:
                        takes.append((line_id, int(lot_id[idx]), t))
                if need > 0:
                    shorts.append((line_id, need))
            return shorts

        def revert(stock, undo):
            for idx, t in undo:
                stock.add(idx, t)

        order = np.lexsort((la["line_id"][rows], la["order_id"][rows], la["akey"][rows]))
        rows = rows[order]
        low = Stock()
        high = Stock()
        nxt = 0

        def advance(upto):
            nonlocal nxt
            while nxt < len(ev) and ev[nxt][0] < upto:
                _, i, q, e = ev[nxt]
                exists[i] = True
                expiry[i] = e
                moved = current[i] != entry(i)
                current[i] = entry(i)
                for stock in (low, high):
                    stock.add(i, q)
                    if moved:
                        stock.offer(i)
                nxt += 1

        start = 0
        total = len(rows)
        pool_taken: dict = {}
        served: set = set()
        while start < total:
            r0 = rows[start]
            akey, order_id = la["akey"][r0], la["order_id"][r0]
            end = start + 1
            while end < total and la["akey"][rows[end]] == akey and la["order_id"][rows[end]] == order_id:
                end += 1
            grp = rows[start:end]
            start = end
            if ev:
                advance(akey)
            pooled = [r for r in grp if la["pooled"][r]] if mode == "last" else []
            if pooled:
                grp = [r for r in grp if not la["pooled"][r]]
            ol = [(int(la["line_id"][r]), la["quantity"][r], la["nk"][r], la["pid"][r]) for r in grp]
            st = la["st"][r0]
            if mode == "last":
                if st == "A":
                    fill(low, ol)
                elif la["line_order"][r0] in served:
                    out.append(("verdict", int(order_id), None, None, None, False, False))
                else:
                    undo: list = []
                    fits = all(pool_taken.get(la["nk"][r], 0) + la["quantity"][r] <= la["room"][r] for r in pooled)
                    fits = fits and not fill(low, ol, undo=undo)
                    if fits:
                        served.add(la["line_order"][r0])
                        for r in pooled:
                            pool_taken[la["nk"][r]] = pool_taken.get(la["nk"][r], 0) + la["quantity"][r]
                    else:
                        revert(low, undo)
                    out.append(("verdict", int(order_id), None, None, None, not fits, fits))
            elif mode == "round":
                if st == "A":
                    fill(low, ol)
                    fill(high, ol)
                elif st == "U":
                    undo = []
                    feasible_low = not fill(low, ol, undo=undo)
                    revert(low, undo)
                    feasible_high = not fill(high, ol)
                    out.append(("verdict", int(order_id), None, None, None, not feasible_low, feasible_high))
                elif st == "W":
                    fill(high, ol)
            elif mode == "final":
                if st == "A":
                    takes: list = []
                    fill(low, ol, takes=takes)
                    out.extend(("take", int(order_id), int(li), b, t, None, None) for li, b, t in takes)
                elif st == "R":
                    undo = []
                    for li, need in fill(low, ol, undo=undo):
                        out.append(("short", int(order_id), int(li), None, int(need), None, None))
                    revert(low, undo)
            else:
                takes = []
                fill(low, ol, takes=takes)
                out.extend(("take", int(order_id), int(li), b, t, None, None) for li, b, t in takes)

    return run


def _simulate(sim_lines: DataFrame, sim_lots: DataFrame, mode: str, as_of: dt.date, rows: int | None = None) -> DataFrame:
    # Fresh aliases: both sides derive from one component table.
    cols = ["comp", "batch_id", "medicine_id", "nk", "expiry_date", "quantity"]
    if "ev_seq" in sim_lots.columns:
        cols.append("ev_seq")
    # Components are hashed into buckets so one pandas call replays many small
    # components; a component never spans buckets.
    if rows is None:
        rows = sim_lines.count() + sim_lots.count()
    buckets = max(2 * shuffle_partitions(sim_lines.sparkSession), rows // BIN_ROWS)
    bucket = F.pmod(F.xxhash64("comp"), F.lit(buckets))
    lots = sim_lots.select(*[F.col(c).alias(c) for c in cols]).withColumn("_bucket", bucket)
    lines = sim_lines.select(*[F.col(c).alias(c) for c in sim_lines.columns]).withColumn("_bucket", bucket)
    return lines.groupBy("_bucket").cogroup(lots.groupBy("_bucket")).applyInPandas(_simulator(mode, as_of), SIM_SCHEMA)


def _interval_takes(demand: DataFrame, supply: DataFrame) -> DataFrame:
    """Overlap of line intervals ``[ds, de)`` and lot intervals ``[ss, se)``
    per pool, as (line_id, batch_id, order_id, quantity).

    Units are cut into buckets of the pool's average lot size; both sides are
    exploded into the buckets they cover and equi-joined on (pool, bucket). A
    pair is emitted only in the bucket where its overlap starts.
    """
    width = supply.groupBy("pool").agg(
        F.greatest(F.lit(1), F.ceil(F.sum("quantity") / F.count(F.lit(1)))).cast("bigint").alias("_w")
    )
    s = supply.join(width, "pool").withColumn("_b", F.explode(F.expr("sequence(ss div _w, (se - 1) div _w)")))
    d = demand.join(width, "pool").withColumn("_b", F.explode(F.expr("sequence(ds div _w, (de - 1) div _w)")))
    j = d.select("pool", "_b", "_w", "line_id", "order_id", "ds", "de").join(
        s.select("pool", "_b", "batch_id", "ss", "se"), ["pool", "_b"]
    )
    start = F.greatest("ds", "ss")
    take = F.least("de", "se") - start
    return j.where((take > 0) & (F.expr("greatest(ds, ss) div _w") == F.col("_b"))).select(
        "line_id", "batch_id", "order_id", take.cast("bigint").alias("quantity")
    )


def _lot_intervals(pure_lots: DataFrame) -> DataFrame:
    # Chunks by rank, so that each holds CHUNK lots however they are spread over expiry dates.
    ranked = with_position(pure_lots, [F.col("pool"), F.col("expiry_date"), F.col("batch_id")], "_rank")
    return prefix_sums(
        ranked,
        ["pool"],
        [F.col("_rank")],
        [F.floor(F.col("_rank") / CHUNK)],
        {"ss": F.col("quantity")},
    ).withColumn("se", F.col("ss") + F.col("quantity"))


def _line_intervals(pure_lines: DataFrame, clip: bool, supply_totals: DataFrame) -> DataFrame:
    d = prefix_sums(
        pure_lines.where(F.col("quantity") > 0),
        ["pool"],
        [F.col("apos"), F.col("line_id")],
        [F.floor(F.col("apos") / CHUNK)],
        {"ds": F.col("quantity")},
    ).withColumn("de", F.col("ds") + F.col("quantity"))
    if clip:
        d = d.join(supply_totals, "pool").withColumn("de", F.least("de", "S")).where(F.col("ds") < F.col("de"))
    return d


def _positions(lines: DataFrame) -> DataFrame:
    """Dense sequence number ``apos`` of each order by (akey, order_id)."""
    orders = lines.select("order_id", "akey").distinct()
    return with_position(orders, [F.col("akey").asc(), F.col("order_id").asc()], "apos").select("order_id", "apos")


def allocate_partial(lines: DataFrame, medicines: DataFrame, batches: DataFrame, as_of: dt.date) -> DataFrame:
    """Serve ``lines`` one at a time by (akey, order, line), each taking what
    its candidates still hold; no all-or-nothing. Returns (line_id, batch_id,
    order_id, quantity) with positive takes."""
    ensure_checkpoint_dir(lines.sparkSession)
    lots = eligible_lots(medicines, batches, as_of)
    c = classify(lines, medicines, lots)
    pos = _positions(lines)
    pure = c.pure.join(pos, "order_id")
    supply_totals = c.pure_lots.groupBy("pool").agg(F.sum("quantity").alias("S"))
    takes = _interval_takes(_line_intervals(pure, True, supply_totals), _lot_intervals(c.pure_lots))
    sim = _simulate(c.sim, c.sim_lots, "partial", as_of).select(
        "line_id", "batch_id", "order_id", F.col("qty").alias("quantity")
    )
    return takes.unionByName(sim)


def _unsteady_pools(lots: DataFrame, as_of: dt.date) -> DataFrame:
    """Pools of ``timeline_lots`` in which a lot does more than gain units: a receipt moves
    its expiry across ``as_of``, or fills up a stored negative quantity."""
    fresh = F.coalesce(F.col("expiry_date") >= F.lit(as_of).cast("date"), F.lit(False))
    return (
        lots.groupBy("nk", "batch_id")
        .agg(
            (F.min(fresh) != F.max(fresh)).alias("_moves"),
            (F.min(F.when(F.col("ev_seq").isNull(), F.col("quantity"))) < 0).alias("_negative"),
            F.count("ev_seq").alias("_events"),
        )
        .where((F.col("_events") > 0) & (F.col("_moves") | F.coalesce("_negative", F.lit(False))))
        .select(F.col("nk").alias("pool"))
        .distinct()
    )


def _with_receipts(demand: DataFrame, receipts: DataFrame) -> DataFrame:
    """``demand`` with the units received into its pool before it added to its supply ``S``."""
    asked = demand.select("*", F.lit(0).cast("bigint").alias("_units"))
    columns = [F.lit(None).cast(f.dataType).alias(f.name) for f in demand.schema.fields if f.name not in ("pool", "akey")]
    received = receipts.select("pool", F.col("ev_seq").alias("akey"), F.col("quantity").cast("bigint").alias("_units"), *columns)
    rows = prefix_sums(
        asked.unionByName(received), ["pool"], [F.col("akey")], [F.floor(F.col("akey") / CHUNK)], {"_received": F.col("_units")}
    )
    return rows.where(F.col("order_id").isNotNull()).withColumn("S", F.col("S") + F.col("_received")).select(*demand.columns)


class Deliveries(NamedTuple):
    decisions: DataFrame  # order_id, admitted, units
    takes: DataFrame  # line_id, batch_id, order_id, quantity
    shortfalls: DataFrame  # order_id, line_id, shortfall (first failing line)
    rounds: int


def timeline_lots(medicines: DataFrame, batches: DataFrame, lot_events: DataFrame) -> DataFrame:
    """Starting lot rows (``ev_seq`` null) and receipt events (``seq,
    batch_id, medicine_id, quantity, expiry_date``) as one table."""
    products = medicines.select(F.col("id").alias("medicine_id"), F.lower("name").alias("nk"))
    start = batches.join(products, "medicine_id").select(
        F.col("id").alias("batch_id"), "medicine_id", "nk", "expiry_date", "quantity",
        F.lit(None).cast("bigint").alias("ev_seq"),
    )
    events = lot_events.join(products, "medicine_id").select(
        "batch_id", "medicine_id", "nk", "expiry_date", F.col("quantity").cast("int").alias("quantity"),
        F.col("seq").alias("ev_seq"),
    )
    return start.unionByName(events)


def admit_and_allocate(
    lines: DataFrame,
    requests: DataFrame,
    medicines: DataFrame,
    batches: DataFrame,
    as_of: dt.date,
    lot_events: DataFrame | None = None,
) -> Deliveries:
    """All-or-nothing delivery of the orders in ``requests`` (order_id, akey),
    decided one at a time in akey order; ``lines`` are their order lines
    (id, order_id, medicine_id, medicine_name, quantity).

    ``lot_events`` are receipts with their seq, interleaved with the requests'
    akeys; each takes effect before the deliveries that follow it."""
    spark = lines.sparkSession
    ensure_checkpoint_dir(spark)
    # A request may name whose lines it delivers (``line_order``) and the
    # request it retries (``prev``): a retry waits ('W') until that one is
    # decided, then is asked only if it was refused, else it is moot ('M').
    # Without receipts stock only falls, so a retry is refused like the first.
    retries = "prev" in requests.columns
    open_states = ["U", "W"] if lot_events is not None else ["U"]
    if retries:
        req = requests.select("order_id", "akey", "line_order", "prev")
    else:
        req = requests.select("order_id", "akey", F.col("order_id").alias("line_order"), F.lit(None).cast("bigint").alias("prev"))
    ln = lines.select(
        F.col("id").alias("line_id"), F.col("order_id").alias("line_order"), "medicine_id", "medicine_name", "quantity"
    )
    # Lines and lots are read by nearly every step below.
    ln = settle(ln.join(req.select("order_id", "akey", "line_order"), "line_order").drop("line_order"))
    if lot_events is None:
        lots = settle(eligible_lots(medicines, batches, as_of))
        c = classify(ln, medicines, lots)
    else:
        lots = settle(timeline_lots(medicines, batches, lot_events))
        c = classify(ln, medicines, lots, _unsteady_pools(lots, as_of))
    pos = with_position(req.select("order_id", "akey"), [F.col("akey").asc(), F.col("order_id").asc()], "apos").select(
        "order_id", "akey", "apos"
    )
    prev_of = settle(req.select("order_id", "line_order", "prev"))
    stored_lots, receipts = c.pure_lots, None
    if lot_events is not None:
        usable = c.pure_lots.where(F.col("expiry_date") >= F.lit(as_of).cast("date"))
        stored_lots = usable.where(F.col("ev_seq").isNull() & (F.col("quantity") > 0))
        receipts = usable.where(F.col("ev_seq").isNotNull())
    supply = stored_lots.groupBy("pool").agg(F.sum("quantity").cast("bigint").alias("S"))
    demand = (
        c.pure.where(F.col("quantity") > 0)
        .groupBy("order_id", "pool")
        .agg(F.sum("quantity").cast("bigint").alias("D"))
        .join(pos, "order_id")
        .join(supply, "pool", "left")
        .withColumn("S", F.coalesce("S", F.lit(0)))
    )
    demand = settle(demand if receipts is None else _with_receipts(demand, receipts)).drop("akey")
    # A line with quantity > 0 and no candidate at all can never be filled.
    hopeless = c.none.where(F.col("quantity") > 0).select("order_id").distinct()
    state = settle(
        pos.join(hopeless.withColumn("_h", F.lit(True)), "order_id", "left")
        .join(prev_of, "order_id")
        .select(
            "order_id",
            "akey",
            "apos",
            F.when(F.col("_h"), "R").when(F.col("prev").isNotNull(), "W").otherwise("U").alias("st"),
            F.col("_h"),
        )
    )
    sim_lines = settle(c.sim)
    sim_lots = settle(c.sim_lots)
    waiting = demand.withColumnRenamed("S", "room")
    reopened = retries and lot_events is not None
    rounds = 0
    while True:
        if reopened:
            state = _release_retries(state, prev_of)
        if state.where(F.col("st") == "U").isEmpty():
            if reopened and not state.where(F.col("st") == "W").isEmpty():
                continue
            break
        rounds += 1
        waiting = _contested(waiting, state, open_states)
        sim_in = sim_lines.join(state.select("order_id", "st"), "order_id").where(F.col("st").isin("A", *open_states))
        # Only components with an undecided order can yield a verdict.
        live = sim_in.where(F.col("st") == "U").select("comp").distinct()
        sim_in = settle(sim_in.join(live, "comp", "left_semi"))
        live_lots = sim_lots.join(sim_in.select("comp").distinct(), "comp", "left_semi")
        sim_rows = sim_in.count()
        if sim_rows:
            sim_rows += live_lots.count()
        if rounds > 1:
            size = waiting.count() + sim_rows
            if size <= LAST_ROWS:
                state = _decide_in_turn(state, prev_of, waiting, sim_in, live_lots, as_of, size)
                continue
        per_order = waiting.where(F.col("st") == "U").select(
            "order_id",
            (F.col("D") > F.col("room")).alias("refuse"),
            (F.col("ahead") + F.col("D") <= F.col("room")).alias("ok"),
        )
        if sim_rows:
            simulated = _simulate(sim_in, live_lots, "round", as_of, sim_rows).where(F.col("kind") == "verdict")
            per_order = per_order.unionByName(simulated.select("order_id", "refuse", "ok"))
        per_order = per_order.groupBy("order_id").agg(F.bool_or("refuse").alias("_refuse"), F.bool_and("ok").alias("_ok"))
        state = settle(
            state.join(per_order, "order_id", "left")
            .select(
                "order_id",
                "akey",
                "apos",
                F.when(F.col("st") != "U", F.col("st"))
                .when(F.coalesce("_refuse", F.lit(False)), "R")
                .when(F.coalesce("_ok", F.lit(True)), "A")
                .otherwise("U")
                .alias("st"),
                "_h",
            )
        )
    if retries and not reopened:
        state = _refuse_retries(state, prev_of)

    admitted = state.where(F.col("st") == "A").select("order_id", "apos")
    # Takes of admitted orders: interval overlap in pure pools, replay in components.
    pure_lines = c.pure.join(admitted, "order_id")
    sim_final_in = sim_lines.join(state.select("order_id", "st"), "order_id")
    if receipts is not None:
        moving = settle(receipts.select("pool").distinct())
        replayed = pure_lines.join(moving, "pool").withColumn("comp", F.col("pool")).withColumn("st", F.lit("A"))
        sim_final_in = settle(sim_final_in.unionByName(replayed.select(*sim_final_in.columns)))
        replayed_lots = c.pure_lots.join(moving, "pool").withColumn("comp", F.col("pool")).withColumnRenamed("pool", "nk")
        sim_lots = settle(sim_lots.unionByName(replayed_lots.select(*sim_lots.columns)))
        pure_lines = pure_lines.join(moving, "pool", "left_anti")
        stored_lots = stored_lots.join(moving, "pool", "left_anti")
    takes = _interval_takes(_line_intervals(pure_lines, False, supply), _lot_intervals(stored_lots))
    sim_final = _simulate(sim_final_in, sim_lots, "final", as_of).checkpoint(eager=True)
    takes = takes.unionByName(
        sim_final.where(F.col("kind") == "take").select("line_id", "batch_id", "order_id", F.col("qty").alias("quantity"))
    )

    # Shortfalls of refused orders: each line against what earlier admitted
    # orders left in its pool, after the same order's earlier lines there.
    refused = state.where(F.col("st") == "R").select("order_id", "apos")
    admitted_before = prefix_sums(
        demand.join(state.select("order_id", "st"), "order_id"),
        ["pool"],
        [F.col("apos")],
        [F.floor(F.col("apos") / CHUNK)],
        {"low": F.when(F.col("st") == "A", F.col("D"))},
    ).select("order_id", "pool", "low", "S")
    own = c.pure.join(refused, "order_id").where(F.col("quantity") > 0)
    w = Window.partitionBy("order_id", "pool").orderBy("line_id").rowsBetween(Window.unboundedPreceding, -1)
    own = own.withColumn("_own", F.coalesce(F.sum("quantity").over(w), F.lit(0)))
    left = F.greatest(F.lit(0), F.col("S") - F.col("low") - F.col("_own"))
    pure_short = own.join(admitted_before, ["order_id", "pool"]).select(
        "order_id", "line_id", (F.col("quantity") - F.least(F.col("quantity"), left)).cast("bigint").alias("shortfall")
    )
    none_short = c.none.where(F.col("quantity") > 0).select(
        "order_id", "line_id", F.col("quantity").cast("bigint").alias("shortfall")
    )
    sim_short = sim_final.where(F.col("kind") == "short").select("order_id", "line_id", F.col("qty").alias("shortfall"))
    shorts = (
        pure_short.unionByName(none_short)
        .unionByName(sim_short)
        .where(F.col("shortfall") > 0)
        .join(refused.select("order_id"), "order_id")
        .groupBy("order_id")
        .agg(F.min_by(F.struct("line_id", "shortfall"), "line_id").alias("_f"))
        .select("order_id", F.col("_f.line_id").alias("line_id"), F.col("_f.shortfall").alias("shortfall"))
    )
    units = ln.where(F.col("quantity") > 0).groupBy("order_id").agg(F.sum("quantity").cast("bigint").alias("_u"))
    decisions = state.where(F.col("st") != "M").join(units, "order_id", "left").select(
        "order_id",
        (F.col("st") == "A").alias("admitted"),
        F.when(F.col("st") == "A", F.coalesce("_u", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("units"),
    )
    return Deliveries(decisions, takes, shorts, rounds)


def _contested(waiting: DataFrame, state: DataFrame, open_states: list[str]) -> DataFrame:
    """The open orders' demand on pools (``D``) that is still in doubt, or comes before such demand.

    ``room`` is what the admitted orders before it leave, ``ahead`` the demand of open
    orders before it. Orders admitted since the last call are taken off ``room`` here, so
    each round reads only what the one before left open. Demand that fits even if every
    open order before it is admitted always will; it matters only to later demand."""
    rows = waiting.select("order_id", "pool", "apos", "D", "room").join(state.select("order_id", "st"), "order_id")
    rows = prefix_sums(
        rows.where(F.col("st").isin("A", *open_states)),
        ["pool"],
        [F.col("apos")],
        [F.floor(F.col("apos") / CHUNK)],
        {"low": F.when(F.col("st") == "A", F.col("D")), "ahead": F.when(F.col("st") != "A", F.col("D"))},
    )
    rows = settle(rows.where(F.col("st") != "A").withColumn("room", F.col("room") - F.col("low")).drop("low"))
    last = rows.where(F.col("ahead") + F.col("D") > F.col("room")).groupBy("pool").agg(F.max("apos").alias("_last"))
    return settle(rows.join(last, "pool").where(F.col("apos") <= F.col("_last")).drop("_last"))


def _decide_in_turn(
    state: DataFrame, prev_of: DataFrame, waiting: DataFrame, sim_lines: DataFrame, sim_lots: DataFrame, as_of: dt.date, rows: int
) -> DataFrame:
    """``state`` with every open order decided, one at a time in one task.

    ``waiting`` has the open orders' demand on pools that is in doubt, ``sim_lines`` and
    ``sim_lots`` the components they draw on; together they have ``rows`` rows."""
    lines = sim_lines.withColumns({"pooled": F.lit(False), "room": F.lit(0).cast("bigint")})
    pooled = waiting.join(state.select("order_id", "akey"), "order_id").select(
        F.lit(0).cast("bigint").alias("line_id"), "order_id", "akey", F.col("D").alias("quantity"), F.col("pool").alias("nk_line"),
        F.lit(None).cast("bigint").alias("pid"), F.col("pool").alias("comp"), "st", F.lit(True).alias("pooled"),
        "room",
    )
    together = F.lit("all")
    lines = lines.unionByName(pooled).join(prev_of.select("order_id", "line_order"), "order_id").withColumn("comp", together)
    decided = _simulate(lines, sim_lots.withColumn("comp", together), "last", as_of, rows).select("order_id", "refuse", "ok")
    st = (
        F.when(~F.col("st").isin("U", "W"), F.col("st"))
        .when(F.col("refuse"), "R")
        # An open order without rows here has nothing left in doubt.
        .when(F.col("ok") | (F.col("ok").isNull() & (F.col("st") == "U")), "A")
        # A retry after its order was delivered, or one that is not open yet.
        .otherwise(F.when(F.col("ok").isNull(), F.col("st")).otherwise("M"))
    )
    return settle(state.join(decided, "order_id", "left").select("order_id", "akey", "apos", st.alias("st"), "_h"))


def _served(state: DataFrame, prev_of: DataFrame) -> DataFrame:
    return state.where("st = 'A'").join(prev_of, "order_id").select("line_order", F.lit(True).alias("_served")).distinct()


def _release_retries(state: DataFrame, prev_of: DataFrame) -> DataFrame:
    """Waiting retries are moot ('M') once a request for the same lines was
    admitted, and undecided once the request before them was refused."""
    before = state.where("st = 'R'").select(F.col("order_id").alias("prev"), F.lit(True).alias("_refused"))
    nxt = state.join(prev_of, "order_id").join(before, "prev", "left").join(_served(state, prev_of), "line_order", "left")
    st = F.when(F.col("st") != "W", F.col("st")).when(F.col("_served"), "M").when(F.col("_refused"), "U").otherwise("W")
    return settle(nxt.select("order_id", "akey", "apos", st.alias("st"), "_h"))


def _refuse_retries(state: DataFrame, prev_of: DataFrame) -> DataFrame:
    """Retries where no receipt adds stock: moot ('M') if their order was delivered, else refused again."""
    nxt = state.join(prev_of, "order_id").join(_served(state, prev_of), "line_order", "left")
    st = F.when(F.col("st") != "W", F.col("st")).when(F.col("_served"), "M").otherwise("R")
    return settle(nxt.select("order_id", "akey", "apos", st.alias("st"), "_h"))


def shortfall_message(name, shortfall):
    """The refusal text of a delivery, naming the first short line."""
    return F.concat(
        F.lit("Insufficient non-expired inventory for "),
        F.coalesce(name, F.lit("null")),
        F.lit(". Shortfall: "),
        shortfall.cast("string"),
        F.lit(" units."),
    )


def lot_balances(batches: DataFrame, takes: DataFrame) -> DataFrame:
    """Per lot touched: quantity before, taken, after."""
    taken = takes.groupBy("batch_id").agg(F.sum("quantity").cast("bigint").alias("taken"))
    return (
        batches.select(F.col("id").alias("batch_id"), "medicine_id", F.col("quantity").alias("quantity_before"))
        .join(taken, "batch_id")
        .withColumn("quantity_after", (F.col("quantity_before") - F.col("taken")).cast("bigint"))
    )


def deduct(batches: DataFrame, takes: DataFrame) -> DataFrame:
    """The lot table with takes subtracted; emptied lots stay at 0."""
    taken = takes.groupBy(F.col("batch_id").alias("id")).agg(F.sum("quantity").alias("_t"))
    return batches.join(taken, "id", "left").select(
        *[
            (F.col("quantity") - F.coalesce("_t", F.lit(0))).cast("int").alias("quantity") if c == "quantity" else F.col(c)
            for c in batches.columns
        ]
    )


def delivery_pool_components(
    orders: DataFrame, items: DataFrame, medicines: DataFrame, batches: DataFrame, as_of: dt.date
) -> DataFrame:
    """Dispatched orders grouped into independent groups: two orders are in
    one group when a line of each may draw on a common lot.

    Orders and the products holding candidate lots form a bipartite graph
    (product nodes encoded as negative ids); its connected components are the
    groups, named by their smallest order id.
    """
    heads = dispatched_orders(orders).select(F.col("id").alias("order_id"))
    lines = items.join(heads, "order_id")
    stocked = eligible_lots(medicines, batches, as_of).select("medicine_id", "nk").distinct()
    by_name = lines.select("order_id", F.lower("medicine_name").alias("nk")).join(stocked, "nk")
    by_id = lines.select("order_id", "medicine_id").join(stocked.select("medicine_id"), "medicine_id")
    edges = (
        by_name.select("order_id", "medicine_id")
        .unionByName(by_id.select("order_id", "medicine_id"))
        .distinct()
        .select(F.col("order_id").alias("src"), (-F.col("medicine_id") - 1).alias("dst"))
    )
    labels = connected_components(edges)
    linked = labels.where(F.col("node") >= 0).select(F.col("node").alias("order_id"), "label")
    groups = linked.groupBy("label").agg(F.min("order_id").alias("group_id"), F.count(F.lit(1)).alias("group_size"))
    return (
        heads.join(linked, "order_id", "left")
        .join(groups, "label", "left")
        .select(
            "order_id",
            F.coalesce("group_id", "order_id").cast("bigint").alias("group_id"),
            F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
        )
    )


FEFO_CANDIDATES_SQL = """
WITH l AS (SELECT i.* FROM order_items i JOIN retail_orders o ON o.id = i.order_id WHERE upper(o.status) = 'DISPATCHED'),
lots AS (SELECT b.id AS batch_id, b.medicine_id, lower(m.name) AS nk, b.expiry_date, b.quantity
         FROM batches b JOIN medicines m ON m.id = b.medicine_id
         WHERE b.quantity > 0 AND b.expiry_date >= DATE '{as_of}'),
p AS (SELECT DISTINCT l.id AS line_id, lots.batch_id, lots.medicine_id, lots.expiry_date, lots.quantity
      FROM l JOIN lots ON lots.nk = lower(l.medicine_name) OR lots.medicine_id = l.medicine_id)
SELECT *, CAST(row_number() OVER (PARTITION BY line_id ORDER BY expiry_date, batch_id) AS INTEGER) AS rank FROM p
"""
