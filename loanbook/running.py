"""Retry and concurrency helpers for running job steps."""

import logging
import time
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from loanbook.errors import InputError

logger = logging.getLogger(__name__)


def with_retries[T](
    name: str, step: Callable[[], T], retries: int, delay_seconds: float
) -> T:
    """Run an idempotent step with up to `retries` retries. `InputError` is not transient, so it is never retried."""
    for attempt in range(1, retries + 1):
        try:
            return step()
        except InputError:
            raise
        except Exception:
            logger.exception(
                "%s failed; retry %d of %d in %g s",
                name,
                attempt,
                retries,
                delay_seconds,
            )
            time.sleep(delay_seconds)
    return step()


def run_concurrently[K, T](
    spark: SparkSession, steps: Mapping[K, Callable[[], T]]
) -> dict[K, T]:
    """Run independent Spark jobs concurrently, so straggler tasks do not leave the cluster idle.

    Returns each step's result under its key. All steps finish before the first exception is raised,
    so they can be retried safely.
    """
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = {
            key: pool.submit(inheritable_thread_target(spark)(step))
            for key, step in steps.items()
        }
    return {key: future.result() for key, future in futures.items()}
