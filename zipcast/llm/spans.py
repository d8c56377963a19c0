"""Character spans found in texts, and their digests."""

from __future__ import annotations

import hashlib

Span = tuple[str, int, int]  # kind, start, end (code points, end exclusive)


def joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def lowered(text: str) -> str:
    """Lower case with every character at its old position."""
    low = text.lower()
    return low if len(low) == len(text) else "".join(c if len(c.lower()) > 1 else c.lower() for c in text)
