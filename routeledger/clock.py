"""The default clock for jobs that are not given an explicit `as_of`."""

from __future__ import annotations

from datetime import date, datetime, time

_pinned: date | None = None


def freeze_date(day: date | None) -> None:
    """Freeze this process's clock at the start of `day` to reproduce that day's runs. Pass None to unfreeze it."""
    global _pinned
    _pinned = day


def now() -> datetime:
    return datetime.combine(_pinned, time()) if _pinned else datetime.now()


def today() -> date:
    return now().date()
