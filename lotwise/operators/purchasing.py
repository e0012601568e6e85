"""What to buy, and what was bought too much of."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwise.functions.core import DEFAULT_DAILY_DEMAND, DEFAULT_SUPPLIER, days_to_expiry, lit_date, money, money_total
from lotwise.operators.stock import STOCKOUT_FORECAST_SQL, stockout_forecast


def reorder_quantities(medicines: DataFrame, batches: DataFrame, as_of: dt.date) -> DataFrame:
    """Units that each critical product lacks to cover the demand over its lead time."""
    need = F.col("average_daily_demand").cast("bigint") * F.col("lead_time_days")
    missing = F.greatest(F.col("lead_time_demand") - F.col("available_stock"), F.lit(0).cast("bigint"))
    return (
        stockout_forecast(medicines, batches, as_of)
        .where("is_critical")
        .select("medicine_id", "available_stock", "average_daily_demand", "lead_time_days", need.alias("lead_time_demand"))
        .withColumn("reorder_units", missing)
    )


def draft_purchase_orders(medicines: DataFrame, batches: DataFrame, as_of: dt.date) -> DataFrame:
    """One order per supplier for all products to reorder, each from the supplier of its newest lot."""
    newest = batches.groupBy("medicine_id").agg(F.max_by(F.struct("supplier", "purchase_price"), "id").alias("_lot"))
    lines = (
        reorder_quantities(medicines, batches, as_of)
        .where("reorder_units > 0")
        .join(medicines.select(F.col("id").alias("medicine_id"), "sku"), "medicine_id")
        .join(newest, "medicine_id", "left")
        .select(
            F.coalesce("_lot.supplier", F.lit(DEFAULT_SUPPLIER)).alias("supplier"),
            "medicine_id",
            "sku",
            F.col("reorder_units").alias("units"),
            F.col("_lot.purchase_price").alias("unit_cost"),
        )
    )
    return lines.groupBy("supplier").agg(
        F.array_sort(F.collect_list(F.struct("medicine_id", "sku", "units", "unit_cost"))).alias("lines"),
        F.count(F.lit(1)).alias("line_count"),
        F.sum("units").alias("total_units"),
        money_total(F.col("units").cast("decimal(19,0)") * F.col("unit_cost")).alias("total_cost"),
    )


def projected_expiry_loss(medicines: DataFrame, batches: DataFrame, as_of: dt.date) -> DataFrame:
    """Units of each lot that expire unsold if every product sells its stored daily demand.

    Sales up to a day are the stock expiring by then, less the largest excess
    of such stock over demand up to any earlier expiry day. The windows run
    over a product's expiry days, not its lots, and over one day's lots.
    """
    lots = batches.where((F.col("quantity") > 0) & (F.col("expiry_date") >= lit_date(as_of))).select(
        F.col("id").alias("batch_id"), "medicine_id", "expiry_date", "quantity", "purchase_price"
    )
    demand = F.greatest(F.coalesce("average_daily_demand", F.lit(DEFAULT_DAILY_DEMAND)), F.lit(0)).cast("bigint")
    earlier_days = Window.partitionBy("medicine_id").orderBy("expiry_date")
    room = F.col("_demand") * (days_to_expiry(as_of) + 1)
    days = (
        lots.groupBy("medicine_id", "expiry_date")
        .agg(F.sum("quantity").alias("_units"))
        .join(medicines.select(F.col("id").alias("medicine_id"), demand.alias("_demand")), "medicine_id")
        .withColumn("_stocked", F.sum("_units").over(earlier_days))
        .withColumn("_excess", F.max(F.col("_stocked") - room).over(earlier_days))
        .withColumn("_sold", F.col("_stocked") - F.greatest("_excess", F.lit(0).cast("bigint")))
        .select(
            "medicine_id",
            "expiry_date",
            (F.col("_sold") - F.coalesce(F.lag("_sold").over(earlier_days), F.lit(0))).alias("_sold"),
        )
    )
    earlier_lots = Window.partitionBy("medicine_id", "expiry_date").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("_sold") - F.coalesce(F.sum("quantity").over(earlier_lots), F.lit(0))
    sold = F.greatest(F.least(left, F.col("quantity").cast("bigint")), F.lit(0).cast("bigint"))
    return (
        lots.join(days, ["medicine_id", "expiry_date"])
        .withColumn("unsold_units", F.col("quantity") - sold)
        .select(
            "batch_id",
            "medicine_id",
            "expiry_date",
            "quantity",
            "unsold_units",
            money(F.col("unsold_units").cast("decimal(19,0)") * F.col("purchase_price")).alias("unsold_value"),
        )
    )


REORDER_QUANTITIES_SQL = """
SELECT medicine_id, available_stock, average_daily_demand, lead_time_days,
       CAST(average_daily_demand AS BIGINT) * lead_time_days AS lead_time_demand,
       greatest(CAST(average_daily_demand AS BIGINT) * lead_time_days - available_stock, 0) AS reorder_units
FROM (""" + STOCKOUT_FORECAST_SQL + """) WHERE is_critical
"""

DRAFT_PURCHASE_ORDERS_SQL = """
WITH r AS (""" + REORDER_QUANTITIES_SQL + """),
n AS (SELECT * FROM batches QUALIFY row_number() OVER (PARTITION BY medicine_id ORDER BY id DESC) = 1),
l AS (SELECT COALESCE(n.supplier, 'Apex Pharma Labs') AS supplier, r.medicine_id, m.sku, r.reorder_units AS units,
             n.purchase_price AS unit_cost
      FROM r JOIN medicines m ON m.id = r.medicine_id LEFT JOIN n ON n.medicine_id = r.medicine_id
      WHERE r.reorder_units > 0)
SELECT supplier,
       list({{'medicine_id': medicine_id, 'sku': sku, 'units': units, 'unit_cost': unit_cost}} ORDER BY medicine_id) AS lines,
       CAST(COUNT(*) AS BIGINT) AS line_count, CAST(SUM(units) AS BIGINT) AS total_units,
       CAST(COALESCE(SUM(units * unit_cost), 0) AS DECIMAL(38,2)) AS total_cost
FROM l GROUP BY supplier
"""
