"""Helpers for broadcasting kernel objects to executors that may not have the library installed."""

from __future__ import annotations

import pickle
from typing import Any

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


def broadcast_with_code(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast an object together with its code. The caller must ensure its size is bounded."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


class _PickleByValue:
    """A wrapper that serializes with cloudpickle and unpickles as the wrapped object.

    Broadcasts use standard pickle, which would store only a reference to the object's class.
    """

    def __init__(self, value: Any):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)
