"""Measuring the memory of code that runs inside a task."""

import tracemalloc
from collections.abc import Callable


def measure_peak_memory(work: Callable[[], object]) -> tuple:
    """What `work` returns, and the most that Python and numpy held for it at one time."""
    tracemalloc.start()
    try:
        return work(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
