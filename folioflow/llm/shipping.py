"""Objects that tasks use on executors without this package."""

from __future__ import annotations

import functools
import operator
import pickle

from pyspark import cloudpickle


class _Embedded:
    """Unpickles to whatever ``data`` holds."""

    def __init__(self, data: bytes):
        self.data = data

    def __reduce__(self):
        return pickle.loads, (self.data,)


class Shipped:
    """Base of classes whose instances are broadcast: a pickled instance brings its class along.

    ``arguments`` gives what the constructor needs to build an equal instance.
    """

    def arguments(self) -> tuple:
        return ()

    def __reduce__(self):
        rebuild = functools.partial(type(self), *self.arguments())
        return operator.call, (_Embedded(cloudpickle.dumps(rebuild)),)
