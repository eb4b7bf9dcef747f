"""Sorting the suffixes of many short pieces of text by induction, with their common prefixes.

Only suffixes that start a rising run after a falling one are compared. All others follow by induction:
when a suffix is taken in order, the one that starts a character earlier goes to the end of the queue of
its first character, and the common prefix it has with the one before it there is one longer than the
shortest met in between. A first scan in ascending order places the suffixes that are greater than
their successors, a second in descending order the rest. Queues and texts beyond ``MEMORY`` bytes wait
in an anonymous scratch file of the task, so a shard may be far larger than memory.

Only common prefixes up to ``DEPTH`` bytes matter here, so the starting suffixes are ordered by that many
bytes at once, where a full suffix array would name them and recurse.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np

DEPTH = 50
BLOCK = 1 << 16
MEMORY = 128 << 20
PAD = 255  # no byte of a UTF-8 text
ITEM = np.dtype([("at", "<i8"), ("lcp", "i1")])


def changes(*columns: np.ndarray) -> np.ndarray:
    """Where any of the columns differs from its value before, the first place included."""
    return np.append(True, np.any([c[1:] != c[:-1] for c in columns], axis=0))[:len(columns[0])]


def room(count: int) -> np.ndarray:
    """A byte array, on disk if it is large; the file has no name and goes with its last use."""
    if count <= MEMORY:
        return np.empty(count, np.uint8)
    with tempfile.TemporaryFile() as scratch:
        return np.memmap(scratch, np.uint8, "w+", shape=count)


class Queue:
    """Blocks of items in order of arrival. What exceeds the common budget of a sorter is written to its file."""

    def __init__(self, scratch: Scratch):
        self.scratch, self.blocks = scratch, []

    def put(self, items: np.ndarray) -> None:
        self.blocks.append(self.scratch.keep(items))

    def take(self, backwards: bool = False) -> Iterator[np.ndarray]:
        """The items that have arrived by now; later ones wait for the next call."""
        blocks, self.blocks = self.blocks, []
        for block in reversed(blocks) if backwards else blocks:
            yield self.scratch.fetch(block)


class Scratch:
    def __init__(self):
        self.used, self.file = 0, None

    def keep(self, items: np.ndarray) -> np.ndarray | tuple[int, int]:
        if self.used + items.nbytes <= MEMORY:
            self.used += items.nbytes
            return items
        self.file = self.file or tempfile.TemporaryFile()
        start = self.file.seek(0, 2)
        self.file.write(items.tobytes())
        return start, items.nbytes

    def fetch(self, block: np.ndarray | tuple[int, int]) -> np.ndarray:
        if isinstance(block, tuple):
            self.file.seek(block[0])
            return np.frombuffer(self.file.read(block[1]), ITEM)
        self.used -= block.nbytes
        return block


def joined(blocks: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """Small blocks put together up to about ``BLOCK`` items, large ones cut."""
    waiting, count = [], 0
    for block in blocks:
        waiting.append(block)
        count += len(block)
        if count >= BLOCK:
            together = np.concatenate(waiting)
            yield from (together[i:i + BLOCK] for i in range(0, count, BLOCK))
            waiting, count = [], 0
    if waiting:
        yield np.concatenate(waiting)


def least_between(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The least of values[low..high] for each pair of bounds, both included."""
    levels, span = [values], 1
    while 2 * span <= len(values):
        last = levels[-1]
        levels.append(np.append(np.minimum(last[:-span], last[span:]), last[len(last) - span:]))
        span *= 2
    table = np.stack(levels)
    level = np.log2(high - low + 1).astype(np.int64)
    return np.minimum(table[level, low], table[level, high - (1 << level) + 1])


class Sorter:
    """Sorts the suffixes of ``texts``, rows of ``width`` bytes that end in at least ``DEPTH`` pad bytes."""

    def __init__(self, texts: np.ndarray, width: int, needed: np.ndarray):
        """``needed`` is the number of suffixes wanted at the start of each row, at least 1."""
        self.texts, self.width = texts, width
        self.rising = room(len(texts))
        self.starts, self.ends = [], []
        for first in range(0, len(needed), BLOCK):
            self.classify(first, needed[first:first + BLOCK])

    def classify(self, first: int, needed: np.ndarray) -> None:
        """Mark the suffixes that are less than their successors, and note where induction starts."""
        rows = self.texts[first * self.width:(first + len(needed)) * self.width].reshape(-1, self.width)
        columns = np.ascontiguousarray(rows.T)
        rising = np.ones_like(columns, bool)
        for i in range(self.width - 2, -1, -1):
            rising[i] = (columns[i] < columns[i + 1]) | ((columns[i] == columns[i + 1]) & rising[i + 1])
        self.rising[first * self.width:(first + len(needed)) * self.width] = rising.T.ravel()
        start = rising & (columns != PAD)
        start[1:] &= ~rising[:-1]
        start[0] = False
        place = np.arange(self.width)[:, None]
        beyond = start & (place >= needed)
        last = np.where(beyond.any(axis=0), beyond.argmax(axis=0), self.width)
        column, row = np.nonzero(start & (place <= last))
        self.starts.append((first + row) * self.width + column)
        open_rows = np.flatnonzero(last == self.width)
        self.ends.append((first + open_rows) * self.width + (columns[:, open_rows] != PAD).sum(axis=0))

    def common(self, a: int, b: int) -> int:
        """Equal bytes at two places, up to ``DEPTH``."""
        differ = np.flatnonzero(self.texts[a:a + DEPTH] != self.texts[b:b + DEPTH])
        return int(differ[0]) if len(differ) else DEPTH

    def ordered_starts(self) -> np.ndarray:
        """The suffixes that induction starts from, in order."""
        at = np.concatenate(self.starts)
        eight = np.ndarray((len(self.texts) - 7,), ">u8", self.texts, 0, (1,))
        out = np.zeros(len(at), ITEM)
        equal = np.arange(len(at)) > 0  # to the suffix before, as far as compared
        for offset in (*range(0, DEPTH - 8, 8), DEPTH - 8):
            tied = np.flatnonzero(equal | np.append(equal[1:], False))
            part = at[tied]
            word = eight[part + offset].astype(np.uint64)
            order = np.argsort(word)
            if offset:  # by word within what was equal so far
                rank = np.empty(len(word), np.uint64)
                rank[order] = np.cumsum(changes(word[order]))
                order = np.argsort((np.cumsum(~equal)[tied].astype(np.uint64) << np.uint64(32)) | rank)
            at[tied], word = part[order], word[order]
            pair = np.flatnonzero(equal[tied])
            differ = word[pair] ^ word[pair - 1]
            same = sum((differ < np.uint64(1 << bits)).astype(np.int8) for bits in range(8, 64, 8)) + (differ == 0)
            out["lcp"][tied[pair]] = offset + same
            equal[tied[pair]] = differ == 0
        out["at"] = at
        return out

    def scan(self, characters: Iterator[int], rising: bool, given) -> Iterator[tuple[int, bool, np.ndarray]]:
        """Take all suffixes character by character; yields (character, whether induced, items in order).

        ``given(character)`` are blocks of items that follow the induced ones of their first character."""
        scratch = Scratch()
        queues = {c: Queue(scratch) for c in range(256)}
        self.since = np.full(256, -1, np.int16)  # shortest common prefix since the last item of each queue
        for c in characters:
            last = None
            while queues[c].blocks:
                for items in joined(queues[c].take()):
                    self.induce(items, rising, queues)
                    last = int(items["at"][-1])
                    yield c, True, items
            for items in given(c):
                items = items.copy()
                if last is not None:
                    items["lcp"][0] = self.common(last, int(items["at"][0]))
                self.induce(items, rising, queues)
                last = int(items["at"][-1])
                yield c, False, items

    def induce(self, items: np.ndarray, rising: bool, queues: dict[int, Queue]) -> None:
        lcp, before = items["lcp"].astype(np.int16), items["at"] - 1
        chosen = np.flatnonzero((items["at"] % self.width > 0) & (self.rising[before] == rising))
        character = self.texts[before[chosen]]
        order = np.argsort(character, kind="stable")
        chosen, character = chosen[order], character[order]
        heads = np.flatnonzero(changes(character))
        rest = np.minimum(self.since, lcp.min())
        if len(chosen):
            low = np.concatenate([[0], chosen[:-1] + 1])
            low[heads] = 0
            shared = least_between(lcp, low, chosen)
            shared[heads] = np.minimum(shared[heads], self.since[character[heads]])
            out = np.empty(len(chosen), ITEM)
            out["at"], out["lcp"] = before[chosen], np.minimum(shared + 1, DEPTH)
            tails = np.append(heads[1:], len(chosen))
            for a, b in zip(heads, tails, strict=True):
                queues[int(character[a])].put(out[a:b])
            ends = chosen[tails - 1] + 1
            after = np.minimum.accumulate(lcp[::-1])[::-1]
            rest[character[heads]] = np.where(ends < len(lcp), after[np.minimum(ends, len(lcp) - 1)], DEPTH)
        self.since = rest

    def descending(self) -> Iterator[tuple[int, np.ndarray]]:
        """(first character, items) with all wanted suffixes in descending order; ``lcp`` is the prefix shared with the item before."""
        starts = self.ordered_starts()
        edges = np.searchsorted(self.texts[starts["at"]], np.arange(257))
        scratch = Scratch()
        falling = {c: Queue(scratch) for c in range(256)}
        for c, induced, items in self.scan(iter(range(256)), False, lambda c: (
                starts[i:min(i + BLOCK, edges[c + 1])] for i in range(edges[c], edges[c + 1], BLOCK))):
            if induced:
                falling[c].put(items)

        def backwards(c: int) -> Iterator[np.ndarray]:
            if c == PAD:
                ends = np.zeros(sum(map(len, self.ends)), ITEM)
                ends["at"], ends["lcp"] = np.concatenate(self.ends), DEPTH
                yield from (ends[i:i + BLOCK] for i in range(0, len(ends), BLOCK))
            for items in falling[c].take(backwards=True):
                turned = items[::-1].copy()
                turned["lcp"][1:] = items["lcp"][:0:-1]
                turned["lcp"][0] = 0  # what precedes it is looked up
                yield turned

        for c, _, items in self.scan(iter(range(255, -1, -1)), True, backwards):
            yield c, items
