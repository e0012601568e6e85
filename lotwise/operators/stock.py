"""Stock valuation, expiry risk and stock-out forecasting.

Three notions of stock appear and are kept apart:

* available  - lots with ``expiry_date >= as_of`` (deliverable today),
* on hand    - every lot with positive quantity, expired ones included,
* orderable  - lots with ``expiry_date > as_of`` (see ``catalog``).

All aggregates are pre-aggregated per product before any join, so the
product dimension is joined once against a table no larger than itself.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.functions.core import (
    DEFAULT_DAILY_DEMAND,
    DEFAULT_LEAD_TIME_DAYS,
    NO_DEMAND_DAYS,
    days_to_expiry,
    lot_value,
    money_total,
    status_key,
)


def inventory_value(batches: DataFrame) -> DataFrame:
    """Cost value of all stock on hand, expired lots included."""
    return batches.where(F.col("quantity") > 0).agg(
        money_total(lot_value()).alias("total_inventory_value")
    )


def _risk_columns(as_of: dt.date) -> list:
    d = days_to_expiry(as_of)
    v = lot_value()
    return [
        money_total(F.when(d < 0, v)).alias("expired"),
        money_total(F.when(d.between(0, 30), v)).alias("exp30"),
        money_total(F.when(d.between(31, 60), v)).alias("exp60"),
        money_total(F.when(d.between(61, 90), v)).alias("exp90"),
    ]


def expiry_risk(batches: DataFrame, as_of: dt.date) -> DataFrame:
    """Cost value of in-stock lots expired, or expiring in 0-30, 31-60, 61-90 days."""
    return batches.where(F.col("quantity") > 0).agg(*_risk_columns(as_of))


def daily_sales(orders: DataFrame, as_of: dt.date) -> DataFrame:
    """Sum of stored header totals of orders created on ``as_of``, any status."""
    start = F.lit(as_of).cast("timestamp_ntz")
    end = F.lit(as_of + dt.timedelta(days=1)).cast("timestamp_ntz")
    return orders.where((F.col("created_at") >= start) & (F.col("created_at") < end)).agg(
        money_total(F.col("total_amount")).alias("today_sales")
    )


def pending_orders(orders: DataFrame) -> DataFrame:
    """Orders whose status is not DELIVERED; a null status is not counted."""
    return orders.agg(
        F.count_if(status_key(F.col("status")) != "DELIVERED").cast("bigint").alias("pending_orders")
    )


def _available_by_product(batches: DataFrame, as_of: dt.date) -> DataFrame:
    return (
        batches.where(F.col("expiry_date") >= F.lit(as_of).cast("date"))
        .groupBy("medicine_id")
        .agg(F.sum("quantity").cast("bigint").alias("_stock"))
    )


def available_stock(medicines: DataFrame, batches: DataFrame, as_of: dt.date) -> DataFrame:
    """Units per product in lots not yet expired; products without such lots give 0."""
    stock = _available_by_product(batches, as_of)
    return (
        medicines.select(F.col("id").alias("medicine_id"))
        .join(stock, "medicine_id", "left")
        .select("medicine_id", F.coalesce("_stock", F.lit(0)).cast("bigint").alias("available_stock"))
    )


def stockout_forecast(medicines: DataFrame, batches: DataFrame, as_of: dt.date) -> DataFrame:
    """Days until available stock runs out at stored demand, and whether that
    falls within the supplier lead time."""
    stock = _available_by_product(batches, as_of)
    demand = F.coalesce("average_daily_demand", F.lit(DEFAULT_DAILY_DEMAND))
    lead = F.coalesce("lead_time_days", F.lit(DEFAULT_LEAD_TIME_DAYS))
    base = medicines.select(
        F.col("id").alias("medicine_id"),
        demand.alias("average_daily_demand"),
        lead.alias("lead_time_days"),
    ).join(stock, "medicine_id", "left")
    available = F.coalesce("_stock", F.lit(0)).cast("bigint")
    days = F.when(
        F.col("average_daily_demand") > 0, available / F.col("average_daily_demand")
    ).otherwise(F.lit(NO_DEMAND_DAYS))
    return base.select(
        "medicine_id",
        available.alias("available_stock"),
        F.col("average_daily_demand").cast("int"),
        F.col("lead_time_days").cast("int"),
        days.cast("double").alias("days_to_stockout"),
    ).withColumn("is_critical", F.col("days_to_stockout") <= F.col("lead_time_days"))


def critical_stock_count(forecast: DataFrame) -> DataFrame:
    """Number of products marked critical by :func:`stockout_forecast`."""
    return forecast.agg(F.count_if("is_critical").cast("bigint").alias("critical_stock_count"))


def critical_products(forecast: DataFrame) -> DataFrame:
    """The products at risk of running out before a reorder can arrive."""
    return forecast.where("is_critical").select(
        "medicine_id", "available_stock", "days_to_stockout", "lead_time_days"
    )


def expiry_horizon(batches: DataFrame, as_of: dt.date) -> DataFrame:
    """Every lot on the five-way scale Expired / Critical / Medium / Watchlist / Healthy."""
    d = days_to_expiry(as_of)
    horizon = (
        F.when(d < 0, "Expired")
        .when(d <= 30, "Critical")
        .when(d <= 60, "Medium")
        .when(d <= 90, "Watchlist")
        .when(d.isNotNull(), "Healthy")
    )
    return batches.select(
        F.col("id").alias("batch_id"),
        "medicine_id",
        d.cast("int").alias("days_to_expiry"),
        horizon.alias("horizon"),
    )


def runout_indicator(medicines: DataFrame, batches: DataFrame) -> DataFrame:
    """The stock screen's run-out figure: days of all on-hand units (expired
    included) at stored demand, rounded to a tenth, compared with lead time."""
    on_hand = (
        batches.where(F.col("quantity") > 0)
        .groupBy("medicine_id")
        .agg(F.sum("quantity").cast("bigint").alias("_on_hand"))
    )
    base = (
        medicines.select(
            F.col("id").alias("medicine_id"),
            F.coalesce("average_daily_demand", F.lit(DEFAULT_DAILY_DEMAND)).alias("_demand"),
            F.coalesce("lead_time_days", F.lit(DEFAULT_LEAD_TIME_DAYS)).alias("_lead"),
        )
        .join(on_hand, "medicine_id", "left")
        .withColumn("on_hand", F.coalesce("_on_hand", F.lit(0)).cast("bigint"))
    )
    # on_hand / demand in double precision, rounded to tenths by the exact
    # binary value of that double, an exact tie rounding up. With x the
    # quotient and f = (10 * on_hand) div demand, the answer is f or f + 1, and
    # it is f + 1 exactly when 20x >= 2f + 1. 16x and 4x are exact scalings,
    # 16x - (2f + 1) is exact (its operands are within a factor of two) and a
    # correctly rounded sum has the sign of the exact sum, so the test is exact.
    tenths = F.expr(
        """
        CASE WHEN _demand > 0 THEN
          ((10 * on_hand) DIV _demand)
          + CASE WHEN (16 * (CAST(on_hand AS DOUBLE) / _demand)
                       - CAST(2 * ((10 * on_hand) DIV _demand) + 1 AS DOUBLE))
                      + 4 * (CAST(on_hand AS DOUBLE) / _demand) >= 0
                 THEN 1 ELSE 0 END
        END
        """
    )
    runout = (tenths.cast("decimal(12,0)") / F.lit(10)).cast("decimal(12,1)")
    return base.select(
        "medicine_id",
        "on_hand",
        runout.alias("runout_days"),
        F.coalesce(runout <= F.col("_lead"), F.lit(False)).alias("is_critical"),
    )


def dashboard_metrics(
    medicines: DataFrame, batches: DataFrame, orders: DataFrame, as_of: dt.date
) -> DataFrame:
    """The one-row KPI record.

    Lots are scanned once for inventory value and the four expiry windows,
    orders once for today's sales and pending count. The three one-row
    partial results are stacked and folded into one row, so no join is
    needed and the record exists even over empty tables.
    """
    lots = batches.where(F.col("quantity") > 0).agg(
        money_total(lot_value()).alias("total_inventory_value"), *_risk_columns(as_of)
    )
    start = F.lit(as_of).cast("timestamp_ntz")
    end = F.lit(as_of + dt.timedelta(days=1)).cast("timestamp_ntz")
    today = (F.col("created_at") >= start) & (F.col("created_at") < end)
    heads = orders.agg(
        money_total(F.when(today, F.col("total_amount"))).alias("today_sales"),
        F.count_if(status_key(F.col("status")) != "DELIVERED").cast("bigint").alias("pending_orders"),
    )
    critical = critical_stock_count(stockout_forecast(medicines, batches, as_of))
    stacked = lots.unionByName(heads, allowMissingColumns=True).unionByName(
        critical, allowMissingColumns=True
    )
    record = stacked.agg(
        money_total(F.col("total_inventory_value")).alias("total_inventory_value"),
        money_total(F.col("today_sales")).alias("today_sales"),
        F.coalesce(F.sum("pending_orders"), F.lit(0)).cast("bigint").alias("pending_orders"),
        F.coalesce(F.sum("critical_stock_count"), F.lit(0)).cast("bigint").alias("critical_stock_count"),
        money_total(F.col("expired")).alias("expired"),
        money_total(F.col("exp30")).alias("exp30"),
        money_total(F.col("exp60")).alias("exp60"),
        money_total(F.col("exp90")).alias("exp90"),
    )
    return record.select(
        "total_inventory_value",
        "today_sales",
        "pending_orders",
        "critical_stock_count",
        F.struct("expired", "exp30", "exp60", "exp90").alias("expiry_risk"),
    )


def expired_lot_flags(medicines: DataFrame, batches: DataFrame, as_of: dt.date) -> DataFrame:
    """The stock screen's expired flag per in-stock lot of an existing product:
    expiring on or before ``as_of`` (or with no expiry date) counts as expired."""
    lots = batches.where(F.col("quantity") > 0).join(
        medicines.select(F.col("id").alias("medicine_id")), "medicine_id", "left_semi"
    )
    flag = F.coalesce(F.col("expiry_date") <= F.lit(as_of).cast("date"), F.lit(True))
    return lots.select(F.col("id").alias("batch_id"), "medicine_id", "expiry_date", flag.alias("is_expired"))


def expiry_risk_by_category(medicines: DataFrame, batches: DataFrame, as_of: dt.date) -> DataFrame:
    """The four expiry-risk values per product category ('General' when null)."""
    products = medicines.select(
        F.col("id").alias("medicine_id"), F.coalesce("category", F.lit("General")).alias("category")
    )
    return (
        batches.where(F.col("quantity") > 0)
        .join(products, "medicine_id")
        .groupBy("category")
        .agg(*_risk_columns(as_of))
    )


def expiring_stock_by_month(batches: DataFrame, as_of: dt.date) -> DataFrame:
    """Unexpired in-stock units, cost value and lot count by month of expiry."""
    lots = batches.where((F.col("quantity") > 0) & (F.col("expiry_date") >= F.lit(as_of).cast("date")))
    return lots.groupBy(F.trunc("expiry_date", "month").alias("month")).agg(
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum(lot_value()).cast("decimal(38,2)").alias("cost_value"),
        F.count(F.lit(1)).cast("bigint").alias("lot_count"),
    )


def shared_name_pools(medicines: DataFrame, batches: DataFrame, as_of: dt.date) -> DataFrame:
    """Names (ignoring case) held by two or more products; such products share
    stock when a line is delivered by name."""
    stock = available_stock(medicines, batches, as_of)
    return (
        medicines.select(F.col("id").alias("medicine_id"), F.lower("name").alias("name_key"))
        .join(stock, "medicine_id")
        .groupBy("name_key")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("product_count"),
            F.sort_array(F.collect_list("medicine_id")).alias("medicine_ids"),
            F.sum("available_stock").cast("bigint").alias("available_stock"),
        )
        .where(F.col("product_count") >= 2)
    )


# Reference SQL (DuckDB dialect) stating what each operator returns, over
# views named after the tables; ``{as_of}`` is an ISO date. Tests compare the
# operators with these.

INVENTORY_VALUE_SQL = """
SELECT CAST(COALESCE(SUM(quantity * purchase_price), 0) AS DECIMAL(38,2)) AS total_inventory_value
FROM batches WHERE quantity > 0
"""

DAILY_SALES_SQL = """
SELECT CAST(COALESCE(SUM(total_amount), 0) AS DECIMAL(38,2)) AS today_sales
FROM retail_orders
WHERE created_at >= CAST(DATE '{as_of}' AS TIMESTAMP)
  AND created_at < CAST(DATE '{as_of}' + INTERVAL 1 DAY AS TIMESTAMP)
"""

PENDING_ORDERS_SQL = """
SELECT CAST(COUNT(*) FILTER (WHERE upper(trim(status)) <> 'DELIVERED') AS BIGINT) AS pending_orders
FROM retail_orders
"""

EXPIRY_RISK_SQL = """
WITH l AS (SELECT expiry_date - DATE '{as_of}' AS d, quantity * purchase_price AS v
           FROM batches WHERE quantity > 0)
SELECT CAST(COALESCE(SUM(v) FILTER (WHERE d < 0), 0) AS DECIMAL(38,2)) AS expired,
       CAST(COALESCE(SUM(v) FILTER (WHERE d BETWEEN 0 AND 30), 0) AS DECIMAL(38,2)) AS exp30,
       CAST(COALESCE(SUM(v) FILTER (WHERE d BETWEEN 31 AND 60), 0) AS DECIMAL(38,2)) AS exp60,
       CAST(COALESCE(SUM(v) FILTER (WHERE d BETWEEN 61 AND 90), 0) AS DECIMAL(38,2)) AS exp90
FROM l
"""

AVAILABLE_STOCK_SQL = """
SELECT m.id AS medicine_id,
       CAST(COALESCE((SELECT SUM(b.quantity) FROM batches b
                      WHERE b.medicine_id = m.id AND b.expiry_date >= DATE '{as_of}'), 0) AS BIGINT)
         AS available_stock
FROM medicines m
"""

STOCKOUT_FORECAST_SQL = """
WITH s AS (""" + AVAILABLE_STOCK_SQL + """),
f AS (
  SELECT m.id AS medicine_id, s.available_stock,
         CAST(COALESCE(m.average_daily_demand, 15) AS INTEGER) AS average_daily_demand,
         CAST(COALESCE(m.lead_time_days, 3) AS INTEGER) AS lead_time_days
  FROM medicines m JOIN s ON s.medicine_id = m.id)
SELECT medicine_id, available_stock, average_daily_demand, lead_time_days,
       CASE WHEN average_daily_demand > 0 THEN available_stock / average_daily_demand ELSE 999.0 END
         AS days_to_stockout,
       (CASE WHEN average_daily_demand > 0 THEN available_stock / average_daily_demand ELSE 999.0 END)
         <= lead_time_days AS is_critical
FROM f
"""

CRITICAL_STOCK_COUNT_SQL = """
SELECT CAST(COUNT(*) FILTER (WHERE is_critical) AS BIGINT) AS critical_stock_count
FROM (""" + STOCKOUT_FORECAST_SQL + """)
"""

EXPIRY_HORIZON_SQL = """
SELECT id AS batch_id, medicine_id, CAST(expiry_date - DATE '{as_of}' AS INTEGER) AS days_to_expiry,
       CASE WHEN expiry_date IS NULL THEN NULL
            WHEN expiry_date - DATE '{as_of}' < 0 THEN 'Expired'
            WHEN expiry_date - DATE '{as_of}' <= 30 THEN 'Critical'
            WHEN expiry_date - DATE '{as_of}' <= 60 THEN 'Medium'
            WHEN expiry_date - DATE '{as_of}' <= 90 THEN 'Watchlist'
            ELSE 'Healthy' END AS horizon
FROM batches
"""

RUNOUT_INDICATOR_SQL = """
WITH h AS (
  SELECT m.id AS medicine_id,
         CAST(COALESCE((SELECT SUM(quantity) FROM batches b WHERE b.medicine_id = m.id AND b.quantity > 0), 0)
              AS BIGINT) AS on_hand,
         COALESCE(m.average_daily_demand, 15) AS demand, COALESCE(m.lead_time_days, 3) AS lead
  FROM medicines m),
r AS (
  SELECT *, CASE WHEN demand > 0 THEN
      (10 * on_hand) // demand
      + CASE WHEN (16 * (on_hand::DOUBLE / demand) - (2 * ((10 * on_hand) // demand) + 1)::DOUBLE)
                  + 4 * (on_hand::DOUBLE / demand) >= 0 THEN 1 ELSE 0 END END AS tenths
  FROM h)
SELECT medicine_id, on_hand, CAST(tenths / 10.0 AS DECIMAL(12,1)) AS runout_days,
       COALESCE(CAST(tenths / 10.0 AS DECIMAL(12,1)) <= lead, false) AS is_critical
FROM r
"""

EXPIRED_LOT_FLAGS_SQL = """
SELECT b.id AS batch_id, b.medicine_id, b.expiry_date,
       COALESCE(b.expiry_date <= DATE '{as_of}', true) AS is_expired
FROM batches b WHERE b.quantity > 0 AND b.medicine_id IN (SELECT id FROM medicines)
"""

DASHBOARD_METRICS_SQL = """
SELECT (""" + INVENTORY_VALUE_SQL + """) AS total_inventory_value,
       (""" + DAILY_SALES_SQL + """) AS today_sales,
       (""" + PENDING_ORDERS_SQL + """) AS pending_orders,
       (""" + CRITICAL_STOCK_COUNT_SQL + """) AS critical_stock_count,
       (SELECT {{'expired': expired, 'exp30': exp30, 'exp60': exp60, 'exp90': exp90}}
        FROM (""" + EXPIRY_RISK_SQL + """)) AS expiry_risk
"""

EXPIRY_RISK_BY_CATEGORY_SQL = """
WITH l AS (SELECT COALESCE(m.category, 'General') AS category, b.expiry_date - DATE '{as_of}' AS d,
                  b.quantity * b.purchase_price AS v
           FROM batches b JOIN medicines m ON m.id = b.medicine_id WHERE b.quantity > 0)
SELECT category,
       CAST(COALESCE(SUM(v) FILTER (WHERE d < 0), 0) AS DECIMAL(38,2)) AS expired,
       CAST(COALESCE(SUM(v) FILTER (WHERE d BETWEEN 0 AND 30), 0) AS DECIMAL(38,2)) AS exp30,
       CAST(COALESCE(SUM(v) FILTER (WHERE d BETWEEN 31 AND 60), 0) AS DECIMAL(38,2)) AS exp60,
       CAST(COALESCE(SUM(v) FILTER (WHERE d BETWEEN 61 AND 90), 0) AS DECIMAL(38,2)) AS exp90
FROM l GROUP BY category
"""

EXPIRING_STOCK_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', expiry_date) AS DATE) AS month, CAST(SUM(quantity) AS BIGINT) AS units,
       CAST(SUM(quantity * purchase_price) AS DECIMAL(38,2)) AS cost_value, CAST(COUNT(*) AS BIGINT) AS lot_count
FROM batches WHERE quantity > 0 AND expiry_date >= DATE '{as_of}'
GROUP BY 1
"""

SHARED_NAME_POOLS_SQL = """
WITH s AS (""" + AVAILABLE_STOCK_SQL + """)
SELECT lower(m.name) AS name_key, CAST(COUNT(*) AS BIGINT) AS product_count,
       list_sort(list(m.id)) AS medicine_ids, CAST(SUM(s.available_stock) AS BIGINT) AS available_stock
FROM medicines m JOIN s ON s.medicine_id = m.id
GROUP BY 1 HAVING COUNT(*) >= 2
"""
