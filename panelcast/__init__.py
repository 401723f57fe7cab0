"""panelcast: demand forecasting over large panels of daily time series on Spark.

The package is a library of DataFrame operators (``panelcast.operators``), column
builders (``panelcast.functions``), table readers and writers (``panelcast.sources``),
ready-made jobs over a folder of tables (``panelcast.plans``) and streaming jobs
(``panelcast.streaming``).
"""

__version__ = "0.1.0"
