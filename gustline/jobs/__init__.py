"""Ready-to-run jobs: each reads the fleet tables from a folder and returns a DataFrame.

Every job takes ``(spark, tables_dir)`` plus keyword parameters with the
fleet's standard defaults. Where the result can be stated in plain SQL, the
module defines that SQL beside the job (``*_SQL`` constants, written for
DuckDB over views named after the tables) so tests can check the Spark plan
against an independent engine.
"""
