"""How the jobs join and move tables that grow with the input."""

from pyspark.sql import functions as F

from lotwise.functions.steps import small_broadcasts
from lotwise.operators.receipts import receive_goods
from lotwise.plans.defaults import NOW
from lotwise.sources.tables import scan_tables


def _plan(df) -> str:
    return df._jdf.queryExecution().toString()


def test_tables_over_a_megabyte_are_not_broadcast(spark, scratch):
    spark.range(600_000).select("id", F.xxhash64("id").alias("h")).coalesce(1).write.parquet(f"{scratch}/t")
    table = spark.read.parquet(f"{scratch}/t")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in _plan(table.join(table.withColumnRenamed("h", "g"), "id"))
    with small_broadcasts(spark):
        assert "BroadcastHashJoin" not in _plan(table.join(table.withColumnRenamed("h", "g"), "id"))
    assert spark.conf.get("spark.sql.autoBroadcastJoinThreshold") == before


def test_receipts_are_matched_with_the_lot_table_once(spark, sf0001):
    t = scan_tables(spark, sf0001, "receipt_requests", "medicines", "batches")
    done = receive_goods(t["receipt_requests"], t["medicines"], t["batches"], NOW)
    assert not [f for f in done.lot_events.inputFiles() if "batches" in f or "medicines" in f]
