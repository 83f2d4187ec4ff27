"""Pytest plugin that runs a module's ``side_by_side`` tests concurrently in a thread pool.

Small queries are dominated by single-threaded planning, so this speeds up the suite severalfold.
Marked tests may use parametrization, ``tmp_path`` and module- or session-scoped fixtures.
"""

from __future__ import annotations

import inspect
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

_WORKERS = 6
_OUTCOME = pytest.StashKey[Future]()


@pytest.fixture(scope="module", autouse=True)
def start_marked_tests(request, tmp_path_factory):
    """Submit the module's selected, marked tests to the pool before pytest runs the first one."""

    def resolve_argument(item: pytest.Function, name: str):
        params = item.callspec.params if hasattr(item, "callspec") else {}
        if name in params:
            return params[name]
        if name == "tmp_path":
            return tmp_path_factory.mktemp("test")
        return request.getfixturevalue(name)

    kwargs_by_item = {
        item: {
            name: resolve_argument(item, name)
            for name in inspect.signature(item.obj).parameters
        }
        for item in request.session.items
        if item.module is request.module and item.get_closest_marker("side_by_side")
    }
    pool = ThreadPoolExecutor(_WORKERS)
    for item, kwargs in kwargs_by_item.items():
        item.stash[_OUTCOME] = pool.submit(item.obj, **kwargs)
    request.addfinalizer(lambda: pool.shutdown(cancel_futures=True))


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem: pytest.Function) -> bool | None:
    """Wait for the result of an already submitted test instead of running it again."""
    if _OUTCOME not in pyfuncitem.stash:
        return None
    pyfuncitem.stash[_OUTCOME].result()
    return True
