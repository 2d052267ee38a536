"""Run a module's test cases concurrently, since jobs on small tables spend most of their time waiting."""

from collections.abc import Callable, Hashable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest


def run_selected_cases(
    request: pytest.FixtureRequest, run_case: Callable
) -> Iterator[dict[Hashable, Future]]:
    """Submit ``run_case`` for each selected test with a ``case`` parameter and yield the futures by case.

    Use with ``yield from`` in a module-scoped fixture.
    """
    tests = (item for item in request.session.items if item.parent is request.node)
    cases = [
        test.callspec.params["case"] for test in tests if "case" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(run_case, case) for case in cases}
    pool.shutdown(cancel_futures=True)
