"""Helpers to run parametrised test cases concurrently. Small Spark jobs mostly wait, so this saves minutes."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest


def parametrize_names(*names: str) -> pytest.MarkDecorator:
    return pytest.mark.parametrize("name", names)


@contextmanager
def side_by_side(
    request: pytest.FixtureRequest, work: Callable[[str], object]
) -> Iterator[dict[str, Future]]:
    """Submit `work(name)` for every selected test that uses the requesting fixture and has a `name` parameter.

    Any other name is submitted lazily on first access.
    """

    class LazyFutures(dict):
        def __missing__(self, name: str) -> Future:
            return self.setdefault(name, executor.submit(work, name))

    dependent_tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    names = dict.fromkeys(
        item.callspec.params["name"]
        for item in dependent_tests
        if item.module is request.module
    )
    with ThreadPoolExecutor(5) as executor:
        yield LazyFutures({name: executor.submit(work, name) for name in names})
        executor.shutdown(cancel_futures=True)
