"""Order-fulfilment and customer-experience analytics on Spark.

The package turns raw marketplace tables (orders, customer records, item lines,
payments, reviews, products, category names) into order-grain model tables and
builds sales, funnel, customer, delivery-delay, dashboard, data-quality and
statistical reports on top of them, all as lazy Spark DataFrame plans.

Layout:

* ``orderlens.sources``   - table schemas and readers for the raw tables
* ``orderlens.functions`` - column expressions shared by every report
* ``orderlens.operators`` - DataFrame -> DataFrame reports, grouped by theme
* ``orderlens.plans``     - per-report entry points over a table folder, batch
  jobs (load, model build, exports, validation, incremental merge)
* ``orderlens.streaming`` - Structured Streaming jobs over arriving raw rows
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
