"""Objects that a Python worker keeps from one task to the next."""

from __future__ import annotations

import sys
import types

from pyspark import cloudpickle


def worker_cache(name: str) -> dict:
    """A dictionary that lives as long as the Python process.

    The code of this package travels with each task, so its own module-level variables
    start anew every time.
    """
    kept = sys.modules.setdefault("airtrace_worker_cache", types.ModuleType("airtrace_worker_cache"))
    return kept.__dict__.setdefault(name, {})


cloudpickle.register_pickle_by_value(sys.modules[__name__])
