"""Keyed state per city and topic: share counts and the currently open alert episode.

Days are counted from the Unix epoch. Within a day the baseline is fixed and share counts only
increase, so a day becomes an alert day as soon as it crosses the threshold and is never retracted.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql.streaming.state import GroupState

from storytide.operators.alerts import MIN_OBSERVED, SIGNIFICANCE_LEVEL, WINDOW_DAYS

DAY_MILLISECONDS = 86_400_000

STATE_SCHEMA = """
first_day int, day int, earlier long, yesterday long, today long,
opened int, alert_days int, peak_day int, peak_observed long, peak_expected double
"""
EVENT_SCHEMA = """
topic string, event string,
opened_date int, alert_days int, peak_date int, peak_observed long, peak_expected double
"""


@dataclass
class TrendState:
    """Share counts for ``day``, the previous day and all earlier days. Updates yield events."""

    first_day: int
    day: int
    earlier: int = 0
    yesterday: int = 0
    today: int = 0
    opened: int = 0
    alert_days: int = 0
    peak_day: int = 0
    peak_observed: int = 0
    peak_expected: float = 0.0

    def add(self, day: int, share_count: int) -> Iterator[tuple]:
        """Add shares for a day. Late shares count from now on, without revising past results."""
        yield from self.advance(day)
        if day == self.day:
            self.today += share_count
        elif day == self.day - 1:
            self.yesterday += share_count
        else:
            self.earlier += share_count
        yield from self._judge()

    def advance(self, day: int) -> Iterator[tuple]:
        """Advance the state to ``day``, finalizing all earlier days."""
        while self.day < day and (self.alert_days or self.yesterday or self.today):
            if self.alert_days and self.opened + self.alert_days == self.day:
                yield self._event("closed")
                self.alert_days = self.peak_observed = 0
            self.earlier, self.yesterday, self.today = (
                self.earlier + self.yesterday,
                self.today,
                0,
            )
            self.day += 1
            yield from self._judge()
        self.day = max(self.day, day)

    @property
    def restless(self) -> bool:
        """Whether a timeout is needed, as the day's end may emit an event without new shares."""
        return self.alert_days > 0 or self.today >= MIN_OBSERVED

    def _judge(self) -> Iterator[tuple]:
        observed = self.yesterday + self.today
        baseline_days = self.day - 1 - self.first_day
        if observed < MIN_OBSERVED or baseline_days < 1:
            return
        expected = WINDOW_DAYS * self.earlier / baseline_days
        if not is_significant(observed, expected):
            return
        previous_event = self._event("grew") if self.alert_days else None
        self.opened = self.opened if previous_event else self.day
        self.alert_days = self.day - self.opened + 1
        if observed > self.peak_observed:
            self.peak_day, self.peak_observed, self.peak_expected = (
                self.day,
                observed,
                expected,
            )
        if (
            event := self._event("grew" if previous_event else "opened")
        ) != previous_event:
            yield event

    def _event(self, event_type: str) -> tuple:
        peak = (self.peak_day, self.peak_observed, self.peak_expected)
        return (event_type, self.opened, self.alert_days, *peak)


def is_significant(observed: int, expected: float) -> bool:
    """Return whether the Poisson tail P(X >= ``observed``) is below ``SIGNIFICANCE_LEVEL``."""
    if not 0 < expected < observed:
        return expected < observed
    pmf = math.exp(observed * math.log(expected) - expected - math.lgamma(observed + 1))
    p_value = 0.0
    while p_value + pmf > p_value:
        observed += 1
        p_value = p_value + pmf
        pmf = pmf * expected / observed
    return p_value < SIGNIFICANCE_LEVEL


def follow_trend(
    key: tuple, arrivals: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Update a key's state from daily counts or a timeout, and set an end-of-day timeout if needed.

    Spark converts each column separately for every key, so the key and the counts are each passed
    as a single JSON string.
    """
    if None in key:
        return
    trend, events = TrendState(*state.get) if state.exists else None, []
    if state.hasTimedOut:
        events += trend.advance(round(state.getCurrentWatermarkMs() / DAY_MILLISECONDS))
    else:
        rows = [
            list(json.loads(payload).values())
            for pdf in arrivals
            for payload in pdf["counts"]
        ]
        for last_day, days, share_counts, first_day in sorted(rows):
            trend = trend or TrendState(first_day, first_day)
            trend.first_day = min(trend.first_day, first_day)
            for day, count in zip(days, share_counts):
                events += trend.add(day, count)
            events += trend.advance(last_day)
    state.update(tuple(vars(trend).values()))
    if trend.restless:
        state.setTimeoutTimestamp(trend.day * DAY_MILLISECONDS + DAY_MILLISECONDS // 2)
    if events:
        column_names = [field.split()[0] for field in EVENT_SCHEMA.split(",")]
        yield pd.DataFrame([(*key, *event) for event in events], columns=column_names)
