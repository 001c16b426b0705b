"""Run independent Spark actions concurrently."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SubmitFn = Callable[..., Future]


@contextmanager
def side_by_side(spark: SparkSession) -> Iterator[SubmitFn]:
    """Yield a function that submits an action and its arguments to a thread pool.

    Small actions spend most of their time planning and committing files, leaving the cluster idle.
    On exit, waits for all actions, including any they submitted, and raises the first failure.
    Actions inherit the caller's job group and are cancelled with it.
    """
    futures: list[Future] = []

    def submit(action: Callable, *args: object) -> Future:
        future = pool.submit(inheritable_thread_target(spark)(action), *args)
        futures.append(future)
        return future

    with ThreadPoolExecutor() as pool:
        yield submit
        for future in futures:
            future.result()
