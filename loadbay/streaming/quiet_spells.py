"""Keyed state and timers that detect when a shipment has been inactive for too long.

Times are epoch microseconds. Each shipment's scans are sessionized into activity spans with no gap
above the threshold, so its state stays small regardless of scan volume. Merging spans is
order-independent and idempotent, so late and duplicate scans need no special handling.
"""

import sys
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

from pyspark import cloudpickle
from pyspark.sql import Row
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Output schema of `InactivityProcessor`; `event` is 'due', 'resumed' or 'withdrawn'.
EVENT_SCHEMA = "tc_shipment_id string, quiet_since long, resumed_at long, reason string, event string"

_Event = Row("tc_shipment_id", "quiet_since", "resumed_at", "reason", "event")
_SPANS_TYPE = "array<struct<first: long, last: long>>"
_STATE_SCHEMA = f"version long, since long, reason string, busy {_SPANS_TYPE}, reported {_SPANS_TYPE}, alarm long"

Span = tuple[int, int | None]


class _WatchState(NamedTuple):
    version: int = 0
    since: int | None = None
    reason: str | None = None
    busy: Iterable[Span] = ()
    reported: Iterable[Span] = ()
    alarm: int | None = None


def merge_spans(spans: Iterable[Span], max_gap: int) -> list[Span]:
    """Sort the spans and merge those separated by at most `max_gap`."""
    merged: list[Span] = []
    for start, end in sorted(map(tuple, spans)):
        if merged and start - merged[-1][1] <= max_gap:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


class InactivityProcessor(StatefulProcessor):
    """Report each gap in activity once it exceeds `max_gap`, using the watermark as the clock.

    A signal with a `version` marks the shipment as watched for `reason` starting at `first`, or as
    no longer watched if `reason` is null. Any other signal is a scan span from `first` to `last`.
    """

    def __init__(self, max_gap: int):
        self._pause = max_gap

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._handle, self._state = handle, handle.getValueState("watch", _STATE_SCHEMA)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        state, spans = self._watch(), set()
        for signal in rows:
            if signal.version is None:
                spans.add((signal.first, signal.last))
            elif signal.version >= state.version:
                state = _WatchState(
                    signal.version, signal.first, signal.reason, *state[3:]
                )
        state = state._replace(busy=merge_spans([*state.busy, *spans], self._pause))
        return self._review(key[0], state, timerValues.getCurrentWatermarkInMs())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        return self._review(
            key[0], self._watch(), timerValues.getCurrentWatermarkInMs()
        )

    def _watch(self) -> _WatchState:
        return _WatchState(*self._state.get() or ())

    def _review(
        self, shipment_id: str, state: _WatchState, watermark_ms: int
    ) -> Iterator[Row]:
        """Emit the differences between due and already reported gaps, and set the next timer."""
        if state.version and state.reason is None:
            self._move_alarm(state.alarm, None)
            self._state.clear()
            return iter(())
        if not state.version:
            self._state.update(tuple(state))
            return iter(())

        # Anything before the shipment's last refresh is final and is evicted from the state.
        since = state.since
        recent_spans = [
            (max(first, since), last) for first, last in state.busy if last > since
        ]
        reported_gaps = {start: end for start, end in state.reported if start >= since}
        active_spans = merge_spans([(since, since), *recent_spans], self._pause)
        gaps = [
            (last, first)
            for (_, last), (first, _) in pairwise([*active_spans, (None, None)])
        ]

        watermark_micros = watermark_ms * 1000
        due_gaps = {
            start: None if end is None or end > watermark_micros else end
            for start, end in gaps
            if start + self._pause < watermark_micros
        }
        trigger_times = [start + self._pause + 1 for start, _ in gaps] + [
            end for _, end in gaps[:-1]
        ]
        next_timer_ms = min(
            (-(-ts // 1000) for ts in trigger_times if ts > watermark_micros),
            default=None,
        )
        self._move_alarm(state.alarm, next_timer_ms)
        self._state.update(
            (*state[:3], active_spans, list(due_gaps.items()), next_timer_ms)
        )

        events = [
            (start, None, "withdrawn")
            for start in reported_gaps.keys() - due_gaps.keys()
        ]
        for start, end in due_gaps.items() - reported_gaps.items():
            events.append((start, end, "resumed" if start in reported_gaps else "due"))
        return (
            _Event(shipment_id, start, end, state.reason, event)
            for start, end, event in events
        )

    def _move_alarm(self, old_timer_ms: int | None, new_timer_ms: int | None) -> None:
        if old_timer_ms not in (None, new_timer_ms):
            self._handle.deleteTimer(old_timer_ms)
        if new_timer_ms not in (None, old_timer_ms):
            self._handle.registerTimer(new_timer_ms)
