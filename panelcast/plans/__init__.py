"""Ready-made jobs over a folder of the six retail tables.

Every public job takes ``(spark, base_dir)`` — the folder holding
``daily_sales.parquet``, ``shops.parquet`` and the rest — and returns a DataFrame.
Jobs with a stated result carry a DuckDB SQL constant of the same result beside
them (``*_SQL``), written over views named like the tables, used to test them.
"""
