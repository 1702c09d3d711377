"""Spark-native demand forecasting and inventory planning for an online shop.

The package turns raw order history, order API pages and supplier, stock and
market-trend files into daily demand, sales velocity, stock coverage, restock
and sourcing recommendations, per-SKU demand forecasts and buy lists.  Every
step is a DataFrame function that Spark plans, partitions and shuffles.

Layout:

* ``functions`` - column expressions that read dirty text (numbers, times, SKUs).
* ``sources``   - declared-schema readers for the raw tables, CSV folders and the
  paged order API, plus table sinks.
* ``operators`` - DataFrame -> DataFrame building blocks (demand, planning,
  features, models, order pages, ranking, row windows).
* ``plans``     - one function per report or job taking ``(spark, data_dir)``.
* ``streaming`` - Structured Streaming versions of the incremental reports.
"""

__version__ = "0.1.0"
