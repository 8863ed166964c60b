"""Make the library's task-side functions available to Python workers.

Kernels for ``applyInPandas`` and ``mapInArrow`` live in library modules.  When
the workers cannot import the package (it is not installed on the executors),
registering those modules with cloudpickle ships their code by value with each
task instead of by reference.
"""

from __future__ import annotations

import importlib.util
import sys


def ship_by_value(module_name: str) -> None:
    """Pickle the package of ``module_name`` by value unless it is installed for workers.

    Registering the root package covers every module a kernel reaches, including
    module objects it refers to.
    """
    from pyspark import cloudpickle

    root = module_name.split(".")[0]
    spec = importlib.util.find_spec(root)
    installed = spec is not None and spec.origin is not None and "site-packages" in spec.origin
    if not installed:
        cloudpickle.register_pickle_by_value(sys.modules[root])
