"""Shipping of Python code that runs inside Spark tasks.

Modules whose functions run on executors (Arrow-batched pandas functions)
register here so their functions are serialised by value; executors then
need only NumPy, pandas and PyArrow, not this package installed.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
