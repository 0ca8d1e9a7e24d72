"""Splitting texts into words, alike in every operator."""

from __future__ import annotations


def words(text: str | None) -> list[bytes]:
    """UTF-8 words between blanks (space, tab, line feed, vertical tab, form feed, return); null has none."""
    return text.encode().split() if text else []
