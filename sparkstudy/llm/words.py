"""Words of texts as runs of letters, taken from UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text whose words are taken together, unless one text has more.
TOGETHER = 1_000_000
#: Lower-cases A-Z and turns every other ASCII byte but a-z into a space. All bytes of other scripts stay.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def letter_runs(text: bytes) -> list[bytes]:
    """The runs of letters in a UTF-8 text, in order, with A-Z lower-cased.

    Every character outside ASCII counts as a letter."""
    return text.translate(_LETTERS).split()


def letter_runs_of(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, pa.Array]]:
    """The runs of letters in many UTF-8 texts, about ``TOGETHER`` bytes at a time.

    Gives how many texts were read, the position of each run's text among them, and the runs."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
    at = before = 0
    while at < len(texts):
        count = max(1, int(np.searchsorted(ends, before + TOGETHER, side="right")) - at)
        joined = b" ".join(texts.slice(at, count).to_pylist()).translate(_LETTERS)
        letter = np.frombuffer(joined, np.uint8) != 32
        edges = np.flatnonzero(np.diff(letter, prepend=False, append=False))
        starts = edges[::2]
        offsets = np.zeros(len(starts) + 1, np.int64)
        np.cumsum(edges[1::2] - starts, out=offsets[1:])
        runs = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(joined.translate(None, b" "))])
        found = np.diff(np.searchsorted(starts, ends[at:at + count] - before), prepend=0)
        yield count, np.repeat(np.arange(count), found), runs
        at += count
        before = int(ends[at - 1])


def distinct(numbers: np.ndarray) -> np.ndarray:
    """The distinct numbers, none below zero, sorted."""
    numbers = np.sort(numbers)
    return numbers[np.diff(numbers, prepend=-1) > 0]
