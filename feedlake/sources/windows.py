"""Processing windows: half-open UTC intervals ``[start, end)`` named by a spec.

Specs:

* ``hour-N``: ends at ``now`` floored to the hour and starts N hours earlier;
* ``day-N``: ends at midnight UTC of ``now``'s day and starts N days earlier;
* an ISO 8601 instant (no zone means UTC): starts there and ends at ``now``,
  unrounded;
* anything else raises ``ValueError``.

``now`` is always an argument, so that runs are repeatable.
"""

from __future__ import annotations

import re
from datetime import datetime, timedelta, timezone

_RELATIVE = re.compile(r"^(hour|day)-(\d+)$")


def to_utc(instant) -> datetime:
    """A timezone-aware UTC datetime from a datetime or ISO text (no zone means UTC)."""
    if isinstance(instant, str):
        text = instant.strip()
        if text.endswith(("Z", "z")):
            text = text[:-1] + "+00:00"
        instant = datetime.fromisoformat(text)
    if not isinstance(instant, datetime):
        raise ValueError(f"not an instant: {instant!r}")
    if instant.tzinfo is None:
        return instant.replace(tzinfo=timezone.utc)
    return instant.astimezone(timezone.utc)


def resolve_window(since: str, now) -> tuple[datetime, datetime]:
    """Return ``(start, end)`` for a window spec relative to ``now``."""
    now = to_utc(now)
    match = _RELATIVE.match(since.strip()) if isinstance(since, str) else None
    if match:
        unit, n = match.group(1), int(match.group(2))
        if unit == "hour":
            end = now.replace(minute=0, second=0, microsecond=0)
            return end - timedelta(hours=n), end
        end = now.replace(hour=0, minute=0, second=0, microsecond=0)
        return end - timedelta(days=n), end
    try:
        start = to_utc(since)
    except (TypeError, ValueError) as exc:
        raise ValueError(f"unknown window spec {since!r}") from exc
    return start, now


def days_overlapping(start: datetime, end: datetime) -> list[str]:
    """Every UTC date whose day overlaps ``[start, end)``."""
    out = []
    d = start.replace(hour=0, minute=0, second=0, microsecond=0)
    while d < end:
        out.append(d.strftime("%Y-%m-%d"))
        d += timedelta(days=1)
    return out
