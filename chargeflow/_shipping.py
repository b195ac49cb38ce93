"""Functions that run in Python workers are shipped by value.

Modules registered here are serialised with the task instead of being imported
on the executors, so a cluster needs no installed copy of this package for the
few pandas steps.
"""

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    """Serialise the module's functions with the tasks that use them."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
