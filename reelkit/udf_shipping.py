"""Let Python workers run this package's vectorised helpers without installing it.

Modules that define pandas UDFs or grouped-map functions call
:func:`ship_by_value` on themselves: their functions are then serialised by
value, so executors need only PySpark, pandas and the standard library.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
