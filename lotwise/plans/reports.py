"""Jobs for the KPIs, stock screens, reporting tables and analytics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lotwise.operators import analytics, purchasing, reporting, stock
from lotwise.plans.defaults import AS_OF
from lotwise.sources.tables import scan_table


def _t(spark, data_dir, name):
    return scan_table(spark, data_dir, name)


def inventory_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return stock.inventory_value(_t(spark, data_dir, "batches"))


def daily_sales(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return stock.daily_sales(_t(spark, data_dir, "retail_orders"), as_of)


def pending_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return stock.pending_orders(_t(spark, data_dir, "retail_orders"))


def expiry_risk(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return stock.expiry_risk(_t(spark, data_dir, "batches"), as_of)


def available_stock(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return stock.available_stock(_t(spark, data_dir, "medicines"), _t(spark, data_dir, "batches"), as_of)


def stockout_forecast(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return stock.stockout_forecast(_t(spark, data_dir, "medicines"), _t(spark, data_dir, "batches"), as_of)


def critical_stock_count(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return stock.critical_stock_count(stockout_forecast(spark, data_dir, as_of))


def expiry_horizon(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return stock.expiry_horizon(_t(spark, data_dir, "batches"), as_of)


def runout_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    return stock.runout_indicator(_t(spark, data_dir, "medicines"), _t(spark, data_dir, "batches"))


def expired_lot_flags(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return stock.expired_lot_flags(_t(spark, data_dir, "medicines"), _t(spark, data_dir, "batches"), as_of)


def dashboard_metrics(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return stock.dashboard_metrics(
        _t(spark, data_dir, "medicines"),
        _t(spark, data_dir, "batches"),
        _t(spark, data_dir, "retail_orders"),
        as_of,
    )


def expiry_risk_by_category(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return stock.expiry_risk_by_category(
        _t(spark, data_dir, "medicines"), _t(spark, data_dir, "batches"), as_of
    )


def expiring_stock_by_month(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return stock.expiring_stock_by_month(_t(spark, data_dir, "batches"), as_of)


def shared_name_pools(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return stock.shared_name_pools(_t(spark, data_dir, "medicines"), _t(spark, data_dir, "batches"), as_of)


def reorder_quantities(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return purchasing.reorder_quantities(_t(spark, data_dir, "medicines"), _t(spark, data_dir, "batches"), as_of)


def draft_purchase_orders(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return purchasing.draft_purchase_orders(_t(spark, data_dir, "medicines"), _t(spark, data_dir, "batches"), as_of)


def projected_expiry_loss(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return purchasing.projected_expiry_loss(_t(spark, data_dir, "medicines"), _t(spark, data_dir, "batches"), as_of)


def _inventory(spark, data_dir, as_of):
    return reporting.inventory_lines(_t(spark, data_dir, "medicines"), _t(spark, data_dir, "batches"), as_of)


def _sales(spark, data_dir, with_retailer=False):
    return reporting.sales_lines(
        _t(spark, data_dir, "retail_orders"), _t(spark, data_dir, "order_items"), with_retailer
    )


def live_inventory(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return reporting.live_inventory(_t(spark, data_dir, "medicines"), _t(spark, data_dir, "batches"), as_of)


def orders_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.orders_log(_t(spark, data_dir, "retail_orders"))


def sales_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.sales_fact(_t(spark, data_dir, "retail_orders"), _t(spark, data_dir, "order_items"))


def revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.revenue(_sales(spark, data_dir))


def units_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.units_sold(_sales(spark, data_dir))


def capital_at_risk(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return reporting.capital_at_risk(_inventory(spark, data_dir, as_of))


def medicine_measures(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return reporting.medicine_measures(_sales(spark, data_dir), _inventory(spark, data_dir, as_of))


def revenue_by_month_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.revenue_by_month_status(_sales(spark, data_dir))


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.revenue_by_category(_sales(spark, data_dir), _t(spark, data_dir, "medicines"))


def top_retailers(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return reporting.top_retailers(_sales(spark, data_dir, with_retailer=True), k)


def capital_at_risk_by_supplier(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return reporting.capital_at_risk_by_supplier(_inventory(spark, data_dir, as_of))


def daily_sales_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.daily_sales_series(_t(spark, data_dir, "retail_orders"))


def order_total_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.order_total_mismatches(_t(spark, data_dir, "retail_orders"), _t(spark, data_dir, "order_items"))


def order_status_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.order_status_funnel(_t(spark, data_dir, "retail_orders"))


def observed_daily_demand(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return analytics.observed_daily_demand(
        _t(spark, data_dir, "medicines"), _t(spark, data_dir, "retail_orders"), _t(spark, data_dir, "order_items"), as_of
    )


def active_retailers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.active_retailers_by_month(_t(spark, data_dir, "retail_orders"))


def demand_forecast(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return analytics.demand_forecast(
        _t(spark, data_dir, "medicines"), _t(spark, data_dir, "retail_orders"), _t(spark, data_dir, "order_items"), as_of
    )
