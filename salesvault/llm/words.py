"""Reading very long texts in pieces, so that memory per task stays bounded."""

from __future__ import annotations

import re
from collections.abc import Iterator

# Bytes of text whose words are held at a time.
PIECE_BYTES = 1 << 20

_SPACE = re.compile(rb"[\x20\x09-\x0d]")


def word_runs(data: bytes, n: int, piece: int = PIECE_BYTES) -> Iterator[list[bytes]]:
    """Lists of white-space separated words that hold every run of ``n`` words exactly once.

    Neighbouring lists share ``n - 1`` words.  A text of fewer than ``n``
    words gives one shorter list, a text without words none.
    """
    at, kept, seen = 0, [], False
    while at < len(data):
        found = _SPACE.search(data, min(at + piece, len(data)))
        end = found.start() if found else len(data)
        words = kept + data[at:end].split()
        at = end
        if len(words) >= n:
            yield words
            seen = True
            words = words[len(words) - n + 1 :]
        kept = words
    if kept and not seen:
        yield kept
