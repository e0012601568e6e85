"""lotwise: Spark-native analytics for lot-tracked, perishable inventory.

The library turns the data work of a medicine distributor's stock and order
service into DataFrame jobs: stock valuation, expiry risk, stock-out
forecasts, goods receipt, order intake, the order state machine with
all-or-nothing first-expired-first-out (FEFO) delivery, integrity audits and
reporting tables kept current in batch or with Structured Streaming.

Layout:

* ``lotwise.sources``   typed scans, request-log decoding, JDBC extract, sinks
* ``lotwise.functions`` column expressions shared by the operators
* ``lotwise.operators`` DataFrame -> DataFrame operators, one module per area
* ``lotwise.plans``     jobs of ``(spark, data_dir)`` that read tables and run operators
* ``lotwise.streaming`` micro-batch jobs that apply request streams to snapshots
"""

__version__ = "0.1.0"
