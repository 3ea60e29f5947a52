"""Jobs: packing runs and the reports that plan, audit and check them.

Every job has a function ``<name>_job(spark, tables_dir, ...)`` that reads the input tables
from ``tables_dir`` and returns a DataFrame; the functions it is built from take DataFrames
and can be used on any tables with the same columns.
"""
