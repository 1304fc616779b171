"""Retry handling for job stages."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Retry:
    """Retry policy with a retry limit and a fixed delay. Stages must be idempotent."""

    retries: int
    delay_seconds: float = 0.0

    def run(self, name: str, stage: Callable[[], None]) -> None:
        """Run a stage, re-raising its last exception once retries are exhausted."""
        for retries_left in range(self.retries, -1, -1):
            start_time = time.monotonic()
            try:
                stage()
            except Exception as error:
                if not retries_left:
                    raise
                log.warning("%s failed and will be tried again: %s", name, error)
                time.sleep(self.delay_seconds)
            else:
                log.info("%s took %.1f s", name, time.monotonic() - start_time)
                return


RETRY_ONCE = Retry(1)
RETRY_TWICE = Retry(2)
