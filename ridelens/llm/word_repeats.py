"""Removing passages of words that occur elsewhere in the corpus, with suffix automata.

The runs that share an anchor (see `repeats`) are one shard of the reference. Its suffix
automaton holds each distinct stretch once. Runs are streamed through it for their matching
statistics: the longest stretch that ends at each word and has been read before. Where that
reaches the window length, the window occurs again, and so does the one it was first read from.
Automata stay where their shard's runs are: a reference that grows with the corpus has no
size bound, so it is not broadcast.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.llm.memory import tidy_udf
from ridelens.llm.repeats import Run, Windows, covered, repeated_windows
from ridelens.llm.rolling import WORD_PATTERN

PASSAGE_WORDS = 35
_WORD = re.compile(WORD_PATTERN)


class SuffixAutomaton:
    """All substrings of the sequences read so far, with the place where each was read first."""

    def __init__(self):
        self.next: list[dict] = [{}]
        self.link = [-1]
        self.length = [0]
        self.place: list = [None]

    def _copy(self, state: int, symbol, parent: int) -> int:
        """Splits off the part of `state` that is reached from `parent`."""
        copy = self._new(self.length[parent] + 1, self.place[state], dict(self.next[state]), self.link[state])
        self.link[state] = copy
        while parent >= 0 and self.next[parent].get(symbol) == state:
            self.next[parent][symbol] = copy
            parent = self.link[parent]
        return copy

    def _new(self, length: int, place, moves: dict, link: int) -> int:
        self.next.append(moves)
        self.link.append(link)
        self.length.append(length)
        self.place.append(place)
        return len(self.link) - 1

    def extend(self, last: int, symbol, place) -> int:
        """Reads one more symbol after state `last`; a sequence starts at state 0."""
        known = self.next[last].get(symbol)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._copy(known, symbol, last)
        state = self._new(self.length[last] + 1, place, {}, 0)
        while last >= 0 and symbol not in self.next[last]:
            self.next[last][symbol] = state
            last = self.link[last]
        if last >= 0:
            known = self.next[last][symbol]
            self.link[state] = known if self.length[known] == self.length[last] + 1 else self._copy(known, symbol, last)
        return state

    def matches(self, symbols: Sequence) -> Iterator[tuple[int, int]]:
        """For each symbol, the state and length of the longest known stretch that ends there."""
        state = length = 0
        for symbol in symbols:
            while state and symbol not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if symbol in self.next[state]:
                state, length = self.next[state][symbol], length + 1
            yield state, length


def repeated_in_runs(runs: Sequence[Run], length: int = PASSAGE_WORDS) -> Iterator[tuple[int, int, int]]:
    """Windows of `length` words that occur in two of the runs, as (run, first, last)."""
    automaton = SuffixAutomaton()
    for number, (piece, _, windows) in enumerate(runs):
        words = _WORD.findall(piece.decode("utf-8", "surrogatepass"))
        known = 0
        for end, (state, matched) in enumerate(automaton.matches(words)):
            if matched >= length:
                known += 1
                owner, place = automaton.place[state]
                yield number, end + 1 - length, end + 1 - length
                yield owner, place + 1 - length, place + 1 - length
        if known < windows:
            last = 0
            for end, word in enumerate(words):
                last = automaton.extend(last, word, (number, end))


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """`docs` with n_words, n_removed and `kept_text`: its words outside repeated passages.

    Removes each word covered by 35 words in a row that also start anywhere else in the corpus,
    the same document included. Passages are judged on the input, not on what is left. Kept
    words are joined by one space. Null and empty texts have no words. Columns of those
    names that `docs` already has are replaced.
    """
    windows = Windows(PASSAGE_WORDS, 14, words=True)

    def kept(texts: pa.Array, repeats: pa.Array) -> pa.Array:
        rows = []
        for t, spans in zip(texts, repeats):
            words = _WORD.findall(t.as_py() or "")
            gone = covered(spans.as_py(), PASSAGE_WORDS, len(words))
            left = [w for w, g in zip(words, gone.tolist()) if not g] if gone.any() else words
            rows.append((len(words), len(words) - len(left), " ".join(left)))
        names = ["n_words", "n_removed", "kept_text"]
        columns = zip(*rows) if rows else [[]] * 3
        return pa.StructArray.from_arrays([pa.array(c, x) for c, x in zip(columns, (pa.int64(), pa.int64(), pa.string()))], names)

    found = repeated_windows(docs, windows, repeated_in_runs, key, text).withColumn(
        "__kept", tidy_udf(kept, "struct<n_words:long,n_removed:long,kept_text:string>")(F.col(text), F.col("__repeats"))
    )
    return found.withColumns({c: F.col("__kept")[c] for c in ("n_words", "n_removed", "kept_text")}).drop("__kept", "__repeats")
