"""Running independent Spark jobs side by side.

The three marts, the three warehouse tables and their checks are independent of each other. Jobs
submitted from separate driver threads run concurrently in one application, so short stages of one
job fill the executors while another job waits on its shuffle or its long tail.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

R = TypeVar("R")


def run_all(tasks: dict[str, Callable[[], R]], max_workers: int = 3) -> dict[str, R]:
    """Run each task in its own driver thread; return results by name, re-raising the first error."""
    if len(tasks) <= 1:
        return {name: fn() for name, fn in tasks.items()}
    session = SparkSession.getActiveSession()
    # Threads inherit the caller's local properties (job group, scheduler pool) and session tags.
    wrap = inheritable_thread_target(session) if session is not None else inheritable_thread_target
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = {name: pool.submit(wrap(fn)) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}
