"""Batch jobs, with one package per data domain.

Each module exposes three kinds of entry point that share one implementation:

* transformations from DataFrames to DataFrames;
* queries ``(spark, data_dir)`` over a folder of Parquet tables, which return a DataFrame;
* commands ``run_*(spark, ...)`` that read raw files, write their output and return a report.
"""

from typing import Any

Report = dict[str, Any]
