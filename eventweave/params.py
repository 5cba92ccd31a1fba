"""Parameters of the correlation flow."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class FlowParams:
    """Settings shared by the correlation, document and session jobs.

    start_name: step name that marks the start of a process, compared ignoring case.
    window_ms: the join window; a non-start event matches every start of its process
        whose time is at most this far away, in either direction.
    index_prefix: daily index names are this prefix directly followed by yyyy-MM-dd.
    session_gap_ms: a session ends where a process is quiet for longer than this.
    watermark_delay_ms: how late an event may arrive on a stream and still be joined.
    """

    start_name: str = "PROCESS_START"
    window_ms: int = 40 * 60 * 1000
    index_prefix: str = "aggregated-info"
    session_gap_ms: int = 40 * 60 * 1000
    watermark_delay_ms: int = 40 * 60 * 1000

    @property
    def watermark_delay(self) -> str:
        return f"{self.watermark_delay_ms} milliseconds"


DEFAULT = FlowParams()
