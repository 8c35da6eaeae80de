"""Removing byte strings that occur elsewhere in the corpus, with enhanced suffix arrays.

The runs that share an anchor (see `repeats`) are sorted by what follows the anchor, which
makes a suffix array of the places that matter, with the common prefix lengths of its
neighbours. A stack scan over these lengths visits the intervals of the common-prefix tree from
the longest prefix down. In each interval the members are kept in order of what stands to
the left of the anchor. Where left extensions agree for long enough, prefix and extension
make a repeat, for every member of the interval and not only for neighbours in the array.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.llm.memory import tidy_udf
from ridelens.llm.repeats import Run, Windows, covered, repeated_windows

REPEAT_BYTES = 200
WINDOWS = Windows(REPEAT_BYTES, 80, words=False)


def common_prefix(a: bytes, b: bytes) -> int:
    """Length of the longest common prefix."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


def repeated_in_runs(runs: Sequence[Run], length: int = REPEAT_BYTES) -> Iterator[tuple[int, int, int]]:
    """Windows of `length` bytes that occur in two of the runs, as (run, first, last)."""
    after = [piece[anchor:] for piece, anchor, _ in runs]
    before = [piece[:anchor][::-1] for piece, anchor, _ in runs]
    suffixes = sorted(range(len(runs)), key=after.__getitem__)
    by_left = sorted(range(len(runs)), key=before.__getitem__)
    rank = {run: place for place, run in enumerate(by_left)}
    longest_left = max(map(len, before))

    def join(one: list[int], other: list[int], depth: int) -> Iterator[tuple[int, int, int]]:
        """Moves the members of `one` into `other`; both follow their anchors with `depth` equal bytes."""
        for place in one:
            insort(other, place)
        if depth + longest_left < length:
            return
        for place in one:
            at = bisect_left(other, place)
            for near in other[max(0, at - 1) : at] + other[at + 1 : at + 2]:
                left = common_prefix(before[by_left[place]], before[by_left[near]])
                if left + depth >= length:
                    for run in (by_left[place], by_left[near]):
                        _, anchor, windows = runs[run]
                        first, last = max(0, anchor - left), min(windows - 1, anchor + depth - length)
                        if first <= last:
                            yield run, first, last

    # Open intervals: members in left order, and the prefix length shared with the interval below.
    stack: list[tuple[list[int], int]] = []
    for at, run in enumerate([*suffixes, None]):
        depth = common_prefix(after[suffixes[at - 1]], after[run]) if at and run is not None else -1
        while len(stack) > 1 and stack[-1][1] >= depth:
            (members, shared), (below, deeper) = stack.pop(), stack.pop()
            small, large = sorted((members, below), key=len)
            yield from join(small, large, shared)
            stack.append((large, deeper))
        if run is not None:
            stack.append(([rank[run]], depth))


def _cut(text: str | None, spans: list | None) -> tuple[int, int, int, bytes]:
    """Bytes of a text, how many of them repeats cover, in how many stretches, and the others."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    if not spans:
        return len(raw), 0, 0, raw
    gone = covered(spans, REPEAT_BYTES, len(raw))
    left = np.frombuffer(raw, np.uint8)[~gone].tobytes()
    return len(raw), len(raw) - len(left), int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1])), left


def remove_repeated_bytes(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """`docs` with n_bytes, n_removed, n_spans and `kept`, the bytes outside repeats.

    Removes each byte of the UTF-8 text covered by a 200-byte string that also starts anywhere
    else in the corpus, the same document included. Strings are judged on the input, not on
    what is left. `n_spans` counts maximal removed stretches. `kept` is binary, as a repeat may begin
    inside a character. Null and empty texts have no bytes. Columns of those names that
    `docs` already has are replaced.
    """
    names = ["n_bytes", "n_removed", "n_spans", "kept"]

    def kept(texts: pa.Array, repeats: pa.Array) -> pa.Array:
        rows = [_cut(t.as_py(), spans.as_py()) for t, spans in zip(texts, repeats)]
        types = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
        columns = zip(*rows) if rows else [[]] * 4
        return pa.StructArray.from_arrays([pa.array(c, x) for c, x in zip(columns, types)], names)

    found = repeated_windows(docs, WINDOWS, repeated_in_runs, key, text).withColumn(
        "__kept", tidy_udf(kept, "struct<n_bytes:long,n_removed:long,n_spans:long,kept:binary>")(F.col(text), F.col("__repeats"))
    )
    return found.withColumns({c: F.col("__kept")[c] for c in names}).drop("__kept", "__repeats")


def cut_repeated_text(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """`docs` with repeats cut out of `text`, down to whole characters. Null texts become empty."""

    def whole_characters(texts: pa.Array, repeats: pa.Array) -> pa.Array:
        return pa.array((_cut(t.as_py(), spans.as_py())[3].decode("utf-8", "ignore") for t, spans in zip(texts, repeats)), pa.string())

    found = repeated_windows(docs, WINDOWS, repeated_in_runs, key, text)
    return found.withColumn(text, tidy_udf(whole_characters, "string")(F.col(text), F.col("__repeats"))).select(docs.columns)
