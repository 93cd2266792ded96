"""Predefined queries over a directory of diabetes tables.

Every query takes ``(spark, sf_dir)``, where ``sf_dir`` contains one ``<table>.parquet`` per table.
Queries that run a full job write to a new workspace in the shared checkpoint directory and return
the output read back from it. Each ``x_sql`` module holds the DuckDB reference SQL that the tests
use to validate the results of module ``x``.
"""
