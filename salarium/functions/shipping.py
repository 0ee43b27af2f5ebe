"""Shipping Python helper code with Spark tasks.

The pandas UDFs of this package are pickled by value, so executors run them
without the package being installed on their machines.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

_shipped: set[str] = set()


def ship_with_tasks(module_name: str) -> None:
    """Pickle functions of ``module_name`` by value when tasks are serialised."""
    if module_name in _shipped:
        return
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
    _shipped.add(module_name)
