"""Cutting texts where a tokenizer's result cannot change.

A single space between two visible characters always begins a new pre-token, so a
text is the sum of its space-separated chunks. Natural text repeats its chunks, so
each worker remembers the result of those it has seen.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from typing import Any

_TWO_SPACES = re.compile(r"\s\s")
_BOUNDARY = re.compile(r"(?<=\S)(?= \S)")


def chunks_of(text: str) -> list[str]:
    """`text` cut before each single space that stands between visible characters.

    Joined together the chunks give back the text.
    """
    if not text:
        return []
    if text[0].isspace() or text[-1].isspace() or _TWO_SPACES.search(text):
        return _BOUNDARY.split(text)
    head, *rest = text.split(" ")
    return [head, *[" " + part for part in rest]]


class ChunkMemory(dict):
    """Results by chunk; a chunk that is not known yet is computed when it is asked for.

    When it is full, the half seen last is dropped: common chunks turn up early.
    """

    def __init__(self, compute: Callable[[str], Any], most: int):
        super().__init__()
        self._compute = compute
        self._most = most

    def __missing__(self, chunk: str) -> Any:
        if len(self) >= self._most:
            for late in list(self)[self._most // 2 :]:
                del self[late]
        result = self[chunk] = self._compute(chunk)
        return result

    def of(self, chunks: Iterable[str]) -> Iterator:
        """The result of each chunk, in order."""
        return map(self.__getitem__, chunks)
