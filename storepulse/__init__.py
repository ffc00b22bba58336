"""storepulse: retail sales quality, KPI, exploration, forecasting and sliced measures on Spark.

Every job is a lazy DataFrame plan over the daily sales feed (``store_days``), the store master
(``outlets``), the forecast fact (``demand_forecasts``) and raw legacy CSV lines
(``landing_lines``). Sub-packages:

- ``sources``: declared schemas, table readers and the legacy CSV line parser.
- ``functions``: reusable ``Column`` builders (rounding, calendar, forecast metrics, status bands).
- ``operators``: the KPI, quality, exploration, feature, forecasting and measure operators.
- ``plans``: end-to-end jobs that read tables from a folder, run operators and write results.
- ``streaming``: the streaming upsert of the sales feed into the current store-day table.
"""

__version__ = "0.1.0"
