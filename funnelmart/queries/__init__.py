"""Predefined queries. Each takes ``(spark, folder)`` and returns a DataFrame.

Reports and models either read stored tables from a warehouse or derive the same tables on the fly
from an extract's raw data. The queries in ``loading``, ``tables``, ``runs``, ``streams``
and ``steps`` take an extract: they run the production jobs in a new warehouse under
``spark.checkpoint.dir`` and return the data those jobs wrote.

A ``<NAME>_SQL`` constant next to a query holds the equivalent DuckDB SQL; the tests compare their results.
"""
