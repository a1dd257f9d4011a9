"""Concurrent execution of independent Spark actions."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_MAX_CONCURRENT_STEPS = 8


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run ``steps`` in a thread pool and return their results in submission order.

    This lets one step use the cores left idle while another finishes its last tasks. All steps
    finish before the first failure is raised.
    """
    with ThreadPoolExecutor(max_workers=_MAX_CONCURRENT_STEPS) as pool:
        targets = (inheritable_thread_target(spark)(step) for step in steps)
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]
