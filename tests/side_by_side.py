"""Run parametrized test cases concurrently, since a single small Spark job leaves most cores idle."""

from __future__ import annotations

import functools
import inspect
import os
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest


def parametrize_jobs(job_names: Iterable[str]) -> Callable[[Callable], Callable]:
    """Parametrize a test by ``name`` and run the selected cases concurrently.

    The first case runs all selected cases in a thread pool, and each case reports its own result.
    All cases share the first case's fixtures, so each must create its own output directories.
    """

    def decorator(test_func: Callable) -> Callable:
        futures: dict[str, Future] = {}

        @functools.wraps(test_func)
        def wrapper(
            request: pytest.FixtureRequest, name: str, **fixtures: object
        ) -> None:
            if not futures:
                selected_names = [
                    item.callspec.params["name"]
                    for item in request.session.items
                    if item.function is wrapper
                ]
                with ThreadPoolExecutor(min(os.cpu_count(), 6)) as pool:
                    futures.update(
                        {
                            job_name: pool.submit(test_func, name=job_name, **fixtures)
                            for job_name in selected_names
                        }
                    )
            futures[name].result()

        request_param = inspect.Parameter("request", inspect.Parameter.KEYWORD_ONLY)
        wrapper.__signature__ = inspect.Signature(
            [*inspect.signature(test_func).parameters.values(), request_param]
        )
        return pytest.mark.parametrize("name", sorted(job_names))(wrapper)

    return decorator
