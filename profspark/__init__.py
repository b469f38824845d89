"""Column profiling of large tables on Spark.

Entry points:

* ``profspark.plans.numeric``: ``numeric_summary``, ``distribution_shape`` and
  ``numeric_profile`` for the numeric columns of any DataFrame.
* ``profspark.operators.categorical``: code dictionaries, value counts, modes
  and code statistics for categorical columns.
* ``profspark.plans.generic.table_profile``: every column by its type.
* ``profspark.reports``: ready-made reports over a folder of specimen tables,
  also runnable as ``python -m profspark <report> <folder>``.
"""

__version__ = "0.1.0"
