"""Run a streaming query with automatic restarts until the process receives a shutdown signal."""

import logging
import signal
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

RETRY_DELAY_SECONDS = 2.0

logger = logging.getLogger(__name__)


def run_with_restarts(
    start_query: Callable[[], StreamingQuery],
    stop_event: threading.Event,
    retry_delay_seconds: float = RETRY_DELAY_SECONDS,
) -> int:
    """Run the query until it terminates or ``stop_event`` is set, and return the failure count.

    A failed query restarts from its checkpoint, so no data is lost or duplicated. Errors raised by
    ``start_query`` itself are setup errors that a retry would not fix, so they propagate.
    """
    failure_count = 0
    while not stop_event.is_set():
        query = start_query()
        try:
            while not stop_event.is_set() and not query.awaitTermination(1):
                pass
            break
        except StreamingQueryException:
            failure_count += 1
            logger.exception(
                "the stream failed; restarting in %s seconds", retry_delay_seconds
            )
            stop_event.wait(retry_delay_seconds)
        finally:
            query.stop()
    return failure_count


@contextmanager
def stop_on_signals() -> Iterator[threading.Event]:
    """Yield an event that is set on SIGINT or SIGTERM. Must be used from the main thread."""
    stop_event = threading.Event()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_event.set())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield stop_event
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)
