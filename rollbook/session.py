"""SparkSession setup tuned for skewed account data, and a helper for running concurrent jobs."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # One shared account can make up a third of a table; splitting its skewed partition is worth
    # an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    # Iterative jobs reuse the same plans; the default cache size of 100 recompiles them every time.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    master: str | None = None, config: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("rollbook").config(
        map={**_DEFAULTS, **(config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(
    spark: SparkSession, tasks: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent tasks concurrently in driver threads and return results in input order."""
    with ThreadPoolExecutor() as pool:
        # Wrap each task separately so that threads do not share Spark local properties.
        wrapped_tasks = (inheritable_thread_target(spark)(task) for task in tasks)
        futures = [pool.submit(copy_context().run, task) for task in wrapped_tasks]
        return [future.result() for future in futures]
