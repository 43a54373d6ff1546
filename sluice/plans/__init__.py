"""Named jobs over the raw event tables.

Each job is a function ``(spark, base_dir) -> DataFrame`` that reads the
tables it needs from ``base_dir`` and composes operators.  Beside a job whose
result can be stated in plain SQL sits that SQL (an upper-case constant named
for what it computes), written for DuckDB over the same tables registered as
views under their table names; the test suite checks each job against it.
"""
