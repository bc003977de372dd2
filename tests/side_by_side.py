"""Run the cases of a parametrized test concurrently, since a single case leaves most cores idle."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor


def run_cases_concurrently(
    request, test_func: Callable, run_case: Callable
) -> Iterator[dict[str, Future]]:
    """Submit `run_case` to a thread pool with the parameters of each selected case of `test_func`.

    Intended for use in a fixture. Yields a dict of futures keyed by test case name.
    """
    selected_cases = [
        item for item in request.session.items if item.function is test_func
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        item.name: pool.submit(run_case, **item.callspec.params)
        for item in selected_cases
    }
    pool.shutdown(cancel_futures=True)
