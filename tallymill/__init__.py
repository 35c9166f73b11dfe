"""Batch, streaming, graph and machine-learning jobs on PySpark DataFrames.

``jobs`` and ``streaming`` contain the jobs, grouped by input dataset. They are built
on ``sources``, ``functions``, ``operators``, ``plans``, ``storage`` and ``sinks``.
"""

__version__ = "0.1.0"
