"""Text columns in pieces that fit a task's memory."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

CHARS_AT_ONCE = 1 << 21


def text_batches(texts: Iterable[str | None], chars: int = CHARS_AT_ONCE) -> Iterator[list[str]]:
    """Texts, null as empty, in lists of bounded total length; a longer text is alone."""
    batch, size = [], 0
    for text in texts:
        text = text or ""
        if batch and size + len(text) > chars:
            yield batch
            batch, size = [], 0
        batch.append(text)
        size += len(text)
    if batch:
        yield batch
