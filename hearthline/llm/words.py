"""Hashing the words and characters of many texts at once with numpy."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

#: Characters handled at once; working memory is about 60 bytes for each.
CHUNK_CHARS = 300_000
_SPACE = np.isin(np.arange(128), [32, *range(9, 14)])
_NO_LETTER = np.array([not chr(c).isalnum() for c in range(128)])
_ODD = np.uint64(0x9E3779B97F4A7C15)
#: Powers of an odd number weigh the characters of a word by place.
_POWERS = np.multiply.accumulate(np.full(4096, np.uint64(0xD6E8FEB86659FD93)))


def chunks(texts: Sequence[str | None], chars: int = CHUNK_CHARS) -> Iterator[list[str]]:
    """Consecutive texts of about `chars` characters together (a longer text stands alone); null counts as empty."""
    part: list[str] = []
    size = 0
    for text in texts:
        text = text or ""
        if part and size + len(text) > chars:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text)
    if part:
        yield part


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit numbers."""
    x = (x ^ (x >> np.uint64(32))) * _ODD
    return x ^ (x >> np.uint64(29))


def characters(texts: list[str], letters_only: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts, 0 for separators, a separator after each text; where each text begins.

    Separators are ASCII white space, or all ASCII characters but letters and digits.
    """
    codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    gap = (_NO_LETTER if letters_only else _SPACE)[np.minimum(codes, 127)] & (codes < 128)
    starts = np.cumsum([0, *(len(t) + 1 for t in texts)])[:-1]
    return np.where(gap, np.uint32(0), codes), starts


def words(codes: np.ndarray, starts: np.ndarray, *stems: int) -> tuple[list[np.ndarray], np.ndarray]:
    """64-bit hashes of each word, then of its stems of so many letters; the number of words of each text."""
    filled = codes != 0
    at = np.flatnonzero(filled)
    if not len(at):
        return [np.empty(0, np.uint64)] * (1 + len(stems)), np.zeros(len(starts), np.int64)
    begins = np.flatnonzero(np.diff(at, prepend=-2) > 1)
    place = np.arange(len(at)) - np.repeat(begins, np.diff(begins, append=len(at)))
    parts = codes[at].astype(np.uint64) * _POWERS[place & (len(_POWERS) - 1)]
    hashes = [mix(np.add.reduceat(parts, begins))]
    hashes += [mix(np.add.reduceat(parts * (place < letters), begins)) for letters in stems]
    return hashes, np.diff(np.searchsorted(at[begins], np.append(starts, len(codes))))


def joined(*parts: np.ndarray) -> np.ndarray:
    """One hash for each row of hashes, depending on their order."""
    out = np.zeros(len(parts[0]), np.uint64)
    for part in parts:
        out = mix(out * np.uint64(3) + part)
    return out


def sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums over consecutive runs of the given lengths, 0 for empty runs."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.float64)])
    ends = np.cumsum(counts)
    return total[ends] - total[ends - counts]
