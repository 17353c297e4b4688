"""Entry points that run each report and job on a dataset directory.

Each function takes a SparkSession and the directory, builds any tables it needs in a new working
directory, and returns the result as a DataFrame. The dataset itself is never modified.

The ``*_SQL`` constant next to a function is the equivalent DuckDB query (in the UTC time zone).
It documents the expected result, and the tests compare the function's output against it.
"""
