"""End-to-end reports.  Each public function takes ``(spark, tables_dir)``,
reads the tables it needs from that folder and returns a lazy DataFrame.

Constants ending in ``_SQL`` are reference SQL (DuckDB dialect) over the same
tables registered as views under their names; the test-suite compares each
report with its reference SQL.
"""
