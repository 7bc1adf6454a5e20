"""Ready-to-run jobs.

Each job takes ``(spark, data_dir, **parameters)``, reads the tables it needs
from ``data_dir`` with their declared schemas and returns a DataFrame.  Where
a job's result can be stated in plain SQL, a DuckDB statement over the same
tables sits beside it as ``<NAME>_SQL``; the tests compare the two.
"""
