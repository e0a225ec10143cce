"""Job entry points, each a function of ``(spark, folder)`` that returns a DataFrame.

The folder contains the Parquet tables listed in :mod:`starload.queries.inputs` and is treated as
read-only. Jobs that write use a copy in scratch space, so any job can be tested on a snapshot
before it runs against a real warehouse. The ``*_sql`` modules provide equivalent DuckDB SQL
queries to verify the results independently.
"""
