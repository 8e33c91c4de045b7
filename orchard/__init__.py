"""orchard: user and sales analytics as composable Spark DataFrame jobs.

Sub-packages:

* ``functions``  column expressions (tokenising, money and field parsing)
* ``sources``    readers and writers for the user and sales inputs
* ``operators``  DataFrame -> DataFrame building blocks (frequencies, ranking,
                 quantiles, revenue aggregation, de-duplication)
* ``plans``      end-to-end reports, one function per report taking
                 ``(spark, tables_dir)``
* ``streaming``  Structured Streaming versions of the sales and user jobs
"""

__version__ = "0.1.0"
