"""Run the Spark jobs of small test cases concurrently, since each one alone would leave most cores idle."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target


@contextmanager
def started_cases(request, spark, run):
    """Submit `run(**params)` for each distinct parameter set of the selected tests that use this fixture.

    Yields a function that takes a test case's parameters and waits for its result.
    """
    pool, futures = ThreadPoolExecutor(4), {}
    for item in request.session.items:
        if item.module is request.module and request.fixturename in item.fixturenames:
            case_key = frozenset(item.callspec.params.items())
            if case_key not in futures:
                futures[case_key] = pool.submit(
                    inheritable_thread_target(spark)(run), **item.callspec.params
                )
    try:
        yield lambda **params: futures[frozenset(params.items())].result()
    finally:
        pool.shutdown(cancel_futures=True)
