"""Memory of Python workers.

Spark keeps its Python workers for later tasks.  Without care a worker also
keeps the memory of its largest task, next to the workers of the stages that
follow.
"""

from __future__ import annotations

import ctypes
import functools
from collections.abc import Callable, Iterator

import pyarrow as pa

ArrowTask = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def frees_memory(task: ArrowTask) -> ArrowTask:
    """The same ``mapInArrow`` function, which hands unused memory back to the system when it ends."""

    @functools.wraps(task)
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from task(batches)
        finally:
            pa.default_memory_pool().release_unused()
            trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
            if trim:
                trim(0)

    return run
