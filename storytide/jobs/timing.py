"""Timing the steps of a run."""

from __future__ import annotations

import time
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta

from storytide.functions.dates import utc_now


class StepTimer:
    """Measures the duration of named steps and the total elapsed time since creation."""

    def __init__(self) -> None:
        self.seconds: dict[str, float] = {}
        self._start = utc_now()
        self._clock_start = time.monotonic()

    @contextmanager
    def step(self, name: str) -> Iterator[None]:
        step_start = time.monotonic()
        yield
        self.seconds[name] = time.monotonic() - step_start

    def elapsed(self) -> float:
        return time.monotonic() - self._clock_start

    def log_fields(self) -> dict[str, datetime | float]:
        """Return the start time, the end time (now) and each completed step's duration in seconds."""
        end_time = self._start + timedelta(seconds=self.elapsed())
        return dict(self.seconds, run_time_start=self._start, run_time_end=end_time)
