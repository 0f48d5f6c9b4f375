"""Run parametrized test cases concurrently, since one small query leaves most cores idle."""

from concurrent.futures import ThreadPoolExecutor


def submit_selected_cases(request, check_fn):
    """Submit ``check_fn`` for each selected case that uses the calling module-scoped fixture.

    Yield a dict of futures keyed by pytest node ID.
    """
    cases = [
        item
        for item in request.session.items
        if item.module is request.module and request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    yield {case.nodeid: pool.submit(check_fn, **case.callspec.params) for case in cases}
    pool.shutdown(cancel_futures=True)
