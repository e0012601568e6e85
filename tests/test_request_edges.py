"""Odd request bodies, made up for these tests, and tables that write jobs leave behind."""

import datetime as dt
import json

from pyspark.sql import functions as F

from lotwise.functions import core
from lotwise.sources import commands

SENT = dt.datetime(2026, 11, 1)


def _log(spark, bodies):
    rows = [(i, SENT, b if isinstance(b, str) else json.dumps(b)) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "seq long, sent_at timestamp, body string")


def _order(**item):
    return {"items": [{"medicineId": 1, "name": "n", "quantity": 1, "unitPrice": 2} | item]}


def test_numbers_are_rounded_once_and_the_last_of_repeated_keys_counts(spark):
    bodies = [{"mrp": "0.00499999999996", "quantity": "0.49999999999999"}, '{"quantity": 1, "quantity": 2}']
    found = commands.decode_receipt_requests(_log(spark, bodies)).orderBy("seq").collect()
    assert (float(found[0]["mrp"]), found[0]["quantity"]) == (0.0, 0)
    assert (found[1]["malformed"], found[1]["quantity"]) == (False, 2)


def test_numbers_with_exponents_are_rounded_once(spark):
    texts = ["4.9999999999999e-1", "5e-1", "49999999999999.9e-14", "1.5E3", "-4.99999999999999e-1", "1e30", "e5", " 2.5e0 ", "0.49999999999999"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    found = rows.select("i", core.round_half_up_int(core.read_decimal(F.col("t")))).collect()
    assert [v for _, v in sorted(found)] == [0, 1, 0, 1500, 0, None, None, 3, 0]
