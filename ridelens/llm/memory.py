"""Keeping Python workers small between the steps of a job.

Spark keeps idle workers for later tasks, and what they hold then is missing elsewhere on the machine.
"""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterable, Iterator
from functools import wraps

import pyarrow as pa
from pyspark.sql import functions as F


def give_back_memory() -> None:
    """Returns what this worker has freed to the system, where its libraries can."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def tidy(step: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """`step` for `mapInArrow`, giving back memory when a task ends."""

    @wraps(step)
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from step(batches)
        finally:
            give_back_memory()

    return run


def tidy_udf(function: Callable[..., pa.Array], kind) -> Callable:
    """A column function that applies `function` to Arrow arrays and gives back memory when a task ends.

    `function` takes one array, or two if it has two parameters.
    """
    if function.__code__.co_argcount == 1:

        def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            try:
                yield from map(function, batches)
            finally:
                give_back_memory()

    else:

        def run(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
            try:
                for one, other in batches:
                    yield function(one, other)
            finally:
                give_back_memory()

    run.__annotations__ = {
        "batches": Iterator[pa.Array] if function.__code__.co_argcount == 1 else Iterator[tuple[pa.Array, pa.Array]],
        "return": Iterator[pa.Array],
    }
    return F.arrow_udf(run, kind)
