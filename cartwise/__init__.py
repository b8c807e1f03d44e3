"""cartwise: household retail analytics on Spark.

Loads household purchase files (batch or stream), keeps a fact table of
purchase lines and two type-1 dimensions (households, products), and runs the
reports and models built on them: the paged explore listing, the weekly
engagement series, churn scoring and basket associations.

Layout:

* ``sources``   -- reading stored tables, landing files and update feeds; sinks.
* ``functions`` -- column expressions shared by the jobs (cleaning, parsing, labels).
* ``operators`` -- DataFrame-to-DataFrame building blocks.
* ``plans``     -- jobs that run the operators against a folder of tables.
* ``streaming`` -- Structured Streaming versions of the loading and reporting jobs.
"""

import sys

__all__ = ["__version__"]

__version__ = "0.1.0"


def _ship_code_with_tasks() -> None:
    """Send this package's functions to Python workers by value.

    The few steps that run Python inside tasks (workbook decoding, per-task
    co-occurrence counts, number formatting) then work on executors where the
    package is not installed.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_code_with_tasks()
