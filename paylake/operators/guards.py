"""Argument checks done on the driver before any plan is built."""

from __future__ import annotations


def check_year(year) -> int:
    """A year must be an integer 0..9999 (booleans are refused)."""
    if isinstance(year, bool) or not isinstance(year, int) or not 0 <= year <= 9999:
        raise ValueError("year must be an integer from 0 to 9999")
    return year


def check_limit(limit, low: int = 1, high: int | None = 100) -> int:
    """A row limit must be an integer of at least low and, unless high is None, at most high."""
    if isinstance(limit, bool) or not isinstance(limit, int) or limit < low or high is not None and limit > high:
        raise ValueError(f"limit must be an integer from {low}" + (f" to {high}" if high is not None else ""))
    return limit


def clamp(n, low: int, high: int) -> int:
    """Clamp a requested count into [low, high]."""
    if isinstance(n, bool) or not isinstance(n, int):
        raise ValueError("count must be an integer")
    return max(low, min(high, n))


def check_text(text, name: str = "text", max_length: int | None = None) -> str:
    """Search text must be non-blank and, where a length is given, no longer."""
    if not isinstance(text, str) or not text.strip():
        raise ValueError(f"{name} must be non-blank text")
    if max_length is not None and len(text) > max_length:
        raise ValueError(f"{name} must be at most {max_length} characters")
    return text
