"""Run this library's Python helpers on executors that do not have the library installed."""

import sys
from collections.abc import Callable
from typing import TypeVar

from pyspark import cloudpickle

Function = TypeVar("Function", bound=Callable)


def runs_on_executors(function: Function) -> Function:
    """Pickle ``function`` by value instead of by reference. It may call helpers in its module and other decorated functions."""
    cloudpickle.register_pickle_by_value(sys.modules[function.__module__])
    return function
