"""Running the jobs of many test cases side by side, since one small job leaves most cores idle."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pytest

MAX_WORKERS = 5


@contextmanager
def started(
    run: Callable[..., Any], cases: Iterable[tuple[Hashable, ...]]
) -> Iterator[Callable]:
    """Start ``run`` for each case, and give a function that waits for the result of one."""
    pool = ThreadPoolExecutor(MAX_WORKERS)
    try:
        calls = {case: pool.submit(run, *case) for case in cases}
        yield lambda *case: calls[case].result()
    finally:
        pool.shutdown(cancel_futures=True)


def get_selected_cases(request: pytest.FixtureRequest, *parameters: str) -> list[tuple]:
    """These parameters of every selected test that uses the requesting fixture."""
    return [
        tuple(item.callspec.params[name] for name in parameters)
        for item in request.session.items
        if item.module is request.module and request.fixturename in item.fixturenames
    ]
