"""Repeated strings in a collection, from merged Burrows-Wheeler transforms.

Texts are read in letters of several bytes, from every byte on.  The
suffixes of each shard are sorted on their own, which gives the shard's
transform: the letter before each suffix.  The transforms are then merged by
refining how the shards interleave: one pass over the letters before the
suffixes, kept in their present order, orders all suffixes by one letter more.
No suffix of one shard is ever compared with one of another.
"""

from __future__ import annotations

import numpy as np

#: Letters of the strings looked for.
DEPTH = 4
#: Suffixes of a shard.
SHARD = 1 << 16

ODD = np.uint64(0x9E3779B97F4A7C15)


def mixed(code: np.ndarray) -> np.ndarray:
    code = code * ODD
    return code ^ (code >> np.uint64(29))


def codes(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the ``length`` bytes that start at each byte of ``data``."""
    power, size = mixed(data.astype(np.uint64) + np.uint64(1)), 1
    out, done = None, 0
    while True:
        if length & size:
            rest = power[done : done + len(data) - done - size + 1]
            out = rest if out is None else mixed(out[: len(rest)] * ODD + rest)
            done += size
        if done == length:
            return out
        power, size = mixed(power[:-size] * ODD + power[size:]), size * 2


def in_order(key: np.ndarray) -> np.ndarray:
    """A stable order of numbers from 0 to 2^31; sorting them with their places is much faster than argsort."""
    return np.sort((key.astype(np.int64) << 32) | np.arange(len(key))) & 0xFFFFFFFF


class Shard:
    """The suffixes of some texts in order of their first letters, with the letter before each."""

    def __init__(self, letter: np.ndarray, size: int, use: np.ndarray, start: int):
        """``letter``, of ``size`` bytes, is 0 where none starts; ``use`` marks the suffixes that count."""
        suffix = np.flatnonzero(use)
        padded = np.r_[letter, np.zeros(size * DEPTH, letter.dtype)]
        # Nothing follows a place without letter, whatever lies behind it.
        keys = [letter[suffix]]
        for step in range(1, DEPTH):
            keys.append(np.where(keys[-1] > 0, padded[suffix + step * size], 0))
        order = in_order(keys.pop())
        while keys:
            order = order[in_order(keys.pop()[order])]
        self.ended = int((letter[suffix] == 0).sum())
        suffix = suffix[order]
        self.before = np.where(suffix >= size, letter[suffix - size], 0)
        self.suffix = suffix + start


def merge(shards: list[Shard]) -> tuple[np.ndarray, np.ndarray]:
    """All suffixes in order, and the number of the interval of equal first ``DEPTH`` letters each is in."""
    before = np.concatenate([s.before for s in shards])
    source = np.repeat(np.arange(len(shards), dtype=np.uint16), [len(s.before) for s in shards])
    ended = np.repeat(np.arange(len(shards), dtype=np.uint16), [s.ended for s in shards])
    interval = np.zeros(len(source), np.int64)
    row = np.empty(len(source), np.int64)
    place = np.arange(len(source))
    for _ in range(DEPTH):
        # The next row of each shard in turn: read the letters before the suffixes in their present order.
        row[np.argsort(source, kind="stable")] = place
        letter = before[row]
        led = np.flatnonzero(letter)
        led = led[in_order(letter[led])]
        letter, behind = letter[led], interval[led]
        source = np.r_[ended, source[led]]
        new = np.ones(len(led), np.int64)
        new[1:] = (letter[1:] != letter[:-1]) | (behind[1:] != behind[:-1])
        interval = np.r_[np.zeros(len(ended), np.int64), np.cumsum(new)]
    row[np.argsort(source, kind="stable")] = place
    return np.concatenate([s.suffix for s in shards])[row], interval


def repeated_starts(texts: list[bytes], weights: np.ndarray, string: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where strings of ``string`` bytes, a multiple of ``DEPTH``, start that occur more than once in the texts.

    A text counts as often as its weight.  Returns, for the texts joined by one
    byte each, whether a repeated string starts at each byte, a hash of the
    string that starts there, and how often the string occurs (0 where none starts).
    """
    size = string // DEPTH
    data = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8)
    sizes = np.array([len(t) + 1 for t in texts])
    ends = np.cumsum(sizes)
    left = np.repeat(ends - 1, sizes) - np.arange(len(data))
    hashes = np.zeros(len(data), np.uint64)
    hashes[: len(data) - size + 1] = codes(data, size)
    whole = np.flatnonzero(left >= size)
    weight = np.repeat(weights, sizes)
    # Letters are numbered from 1; one that occurs once is in no repeated string and ends its text.
    _, number = np.unique(hashes[whole], return_inverse=True)
    often = np.bincount(number, weights=weight[whole])[number] > 1
    letter = np.zeros(len(data), np.int64)
    letter[whole[often]] = number[often] + 1
    use = letter > 0
    use[size:] |= letter[:-size] > 0

    shards, at = [], 0
    while at < len(data):
        end = int(ends[min(np.searchsorted(ends, at + SHARD), len(ends) - 1)])
        shards.append(Shard(letter[at:end], size, use[at:end], at))
        at = end
    suffix, interval = merge(shards)
    whole = left[suffix] >= string
    for step in range(DEPTH):
        whole &= letter[np.minimum(suffix + step * size, len(data) - 1)] > 0
    suffix, interval = suffix[whole], interval[whole]
    count = np.zeros(len(data), np.int64)
    if len(suffix):
        count[suffix] = np.bincount(interval, weights=weight[suffix])[interval]
    starts = np.flatnonzero((left >= string) & (count == 0))
    count[starts] = weight[starts]
    code = hashes.copy()
    for step in range(1, DEPTH):
        code[: len(data) - step * size] = mixed(code[: len(data) - step * size] * ODD + hashes[step * size :])
    return count > 1, code, count
