"""Shipping Python task code to executors."""

from __future__ import annotations

import sys


def ship_by_value(module_name: str) -> None:
    """Serialize a module's functions by value when they run inside Spark tasks.

    Python workers then need no installed copy of this package: the task
    functions travel with the job, as for code defined in a notebook.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])
