"""Retrying requests to web services from inside a task."""

from __future__ import annotations

import random
import time
from collections.abc import Callable
from dataclasses import dataclass
from http import HTTPStatus
from http.client import HTTPException
from typing import BinaryIO, TypeVar
from urllib.error import HTTPError, URLError

Opener = Callable[..., BinaryIO]
_Result = TypeVar("_Result")
_RETRYABLE_STATUSES = (HTTPStatus.REQUEST_TIMEOUT, HTTPStatus.TOO_MANY_REQUESTS)


@dataclass(frozen=True)
class RetryPolicy:
    """Repeats a request after passing faults: lost connections, rate limits and server errors.

    Pauses double, and vary at random so that tasks which failed together do not return together.
    """

    attempts: int = 4
    first_pause_s: float = 1.0
    longest_pause_s: float = 60.0

    def run(self, request: Callable[[], _Result]) -> _Result:
        """The result of the first attempt that works. A lasting or final fault is raised."""
        for attempt in range(self.attempts - 1):
            try:
                return request()
            except (OSError, HTTPException) as fault:
                if not _is_transient_error(fault):
                    raise
                backoff = self.first_pause_s * 2**attempt * random.uniform(0.5, 1.0)
                time.sleep(
                    min(max(backoff, _retry_after_seconds(fault)), self.longest_pause_s)
                )
        return request()


def _is_transient_error(fault: Exception) -> bool:
    if isinstance(fault, HTTPError):
        return (
            fault.code in _RETRYABLE_STATUSES
            or fault.code >= HTTPStatus.INTERNAL_SERVER_ERROR
        )
    cause = fault.reason if isinstance(fault, URLError) else fault
    return not isinstance(cause, (FileNotFoundError, PermissionError))


def _retry_after_seconds(fault: Exception) -> int:
    asked = fault.headers.get("Retry-After", "") if isinstance(fault, HTTPError) else ""
    return int(asked) if asked.isdecimal() else 0
