"""Progress and final status reporting for load test producers."""

import heapq
import logging
from collections.abc import Iterator
from typing import NamedTuple

REPORT_INTERVAL_MESSAGES = 1_000
COUNTED, WRAPPED = "counted", "wrapped"
COMPLETED = "completed"
INTERRUPTED = "interrupted"
FAILED = "failed"

_MESSAGE_TEMPLATES = {
    COUNTED: "Producer %d has sent %d messages so far.",
    WRAPPED: "Producer %d is back at the first record after %d messages.",
    COMPLETED: "Producer %d has sent %d messages.",
    INTERRUPTED: "Producer %d was interrupted after sending %d messages.",
    FAILED: "Producer %d has failed after %d confirmed messages.",
}

log = logging.getLogger(__name__)


class ProgressEvent(NamedTuple):
    """A producer event and the cumulative number of messages sent when it occurred."""

    producer_no: int
    event: str
    sent: int


def log_report(report: ProgressEvent) -> None:
    """Log a progress event."""
    log.info(_MESSAGE_TEMPLATES[report.event], report.producer_no, report.sent)


def get_crossed_milestones(
    previous_count: int, sent_count: int, record_count: int
) -> Iterator[tuple[int, str]]:
    """Return the (count, event) milestones crossed since `previous_count`, in order."""
    next_report = (
        previous_count // REPORT_INTERVAL_MESSAGES + 1
    ) * REPORT_INTERVAL_MESSAGES
    next_wrap = max(1, -(-previous_count // record_count)) * record_count
    count_events = (
        (count, COUNTED)
        for count in range(next_report, sent_count + 1, REPORT_INTERVAL_MESSAGES)
    )
    return heapq.merge(
        count_events,
        ((count, WRAPPED) for count in range(next_wrap, sent_count, record_count)),
    )
