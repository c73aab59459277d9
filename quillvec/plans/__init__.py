"""Named queries over a directory of the standard tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Where the result can be expressed in SQL,
a DuckDB reference query is defined alongside it as its specification, and the tests check that they match.
"""
