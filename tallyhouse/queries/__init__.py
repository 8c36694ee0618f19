"""Every job and report as a function of ``(spark, data_dir)`` over a directory of exported tables.

Use them for trial runs and as usage examples for the library. Jobs that write data run in a
temporary warehouse and return the output read back from it; the data directory is never modified.

Where a result can be expressed in plain SQL, a ``*_SQL`` constant next to the function holds the
equivalent DuckDB query, and the tests compare the two results.
"""
