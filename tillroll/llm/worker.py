"""Values that go to Python workers, and those that a worker keeps from one task to the next."""

from __future__ import annotations

import sys
from collections.abc import Callable, Hashable
from types import ModuleType
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import SparkSession

_HOME = "_tillroll_kept_values"


def kept(key: Hashable, make: Callable[[], Any]) -> Any:
    """``make()``, called once per process and ``key``.

    The values hang on a module entry of the process, not on this package, so
    they also outlive a task where the package itself came with the task.
    """
    values = sys.modules.setdefault(_HOME, ModuleType(_HOME)).__dict__
    if key not in values:
        values[key] = make()
    return values[key]


def sent(spark: SparkSession, value: Any) -> Callable[[], Any]:
    """A function that gives ``value`` on the workers, each of which fetches it once.

    Objects of this package come with their classes, which the workers may lack.
    """
    packed = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: cloudpickle.loads(packed.value)
