"""Stretches of words that repeat with a fixed period, found by recompression.

The words of some documents become the first level of a run-length grammar. Each further
level alternately replaces blocks of one symbol and pairs of neighbouring symbols by new
symbols, until one is left. What is merged depends only on the symbols themselves, so equal
stretches are parsed alike but for their edges. Two places are therefore compared by climbing
the levels while the symbols there agree and descending where they first differ, in a number of
steps that follows the height of the grammar and not the length of what they share.

A run of period p with at least `copies` periods holds `copies` neighbouring points of the
grid 0, p, 2p, ... with one word on all of them. Such points are the candidates; summed
over all periods the grids have about n log n points. The grammar extends each candidate exactly to both sides.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.llm.rolling import blocks_of_texts, join_texts, mix, word_hashes

#: Characters of text parsed into one grammar; a longer document has one of its own.
BLOCK_CHARS = 1_000_000
#: Candidates extended at once.
CANDIDATES = 50_000


class RunLengthGrammar:
    """Levels of the parse of a sequence whose first and last symbols occur nowhere else in it.

    Symbols are 64-bit hashes of what they stand for.
    """

    def __init__(self, symbols: np.ndarray):
        self.levels = [symbols]
        #: For each level but the last: whether blocks or pairs are merged, where each symbol of the
        #: next level begins, and which one each symbol belongs to.
        self.merges: list[tuple[bool, np.ndarray, np.ndarray]] = []
        turn = 0
        while len(self.levels[-1]) > 1:
            turn += 1
            self._merge_blocks()
            self._merge_pairs(turn)

    def _add(self, blocks: bool, begins: np.ndarray, symbols: np.ndarray) -> None:
        below = len(self.levels[-1])
        heads = np.zeros(below, np.int32)
        heads[begins[1:]] = 1
        self.merges.append((blocks, np.append(begins, below).astype(np.int32), np.cumsum(heads, dtype=np.int32)))
        self.levels.append(symbols)

    def _merge_blocks(self) -> None:
        symbols = self.levels[-1]
        begins = np.flatnonzero(np.concatenate(([True], symbols[1:] != symbols[:-1])))
        if len(begins) < len(symbols):
            sizes = np.diff(np.append(begins, len(symbols))).astype(np.uint64)
            names = symbols[begins]
            self._add(True, begins, np.where(sizes > 1, mix(names + mix(sizes)), names))

    def _merge_pairs(self, turn: int) -> None:
        """Merges each symbol of one half of the alphabet with a neighbour on its right from the other half."""
        symbols = self.levels[-1]
        left = (mix(symbols ^ np.uint64(turn)) & np.uint64(1)).astype(bool)
        merged = left[:-1] & ~left[1:]
        if merged.any():
            begins = np.flatnonzero(np.concatenate(([True], ~merged)))
            pairs = np.append(merged, False)[begins]
            names = symbols[begins]
            names[pairs] = mix(names[pairs] * np.uint64(3) + mix(symbols[begins[pairs] + 1]))
            self._add(False, begins, names)

    def common_length(self, a: np.ndarray, b: np.ndarray, back: bool = False) -> np.ndarray:
        """How many symbols agree from places `a` and `b` on, or up to them with `back`.

        No place may be compared with itself.
        """
        step, enter, leave = (-1, 1, 0) if back else (1, 0, 1)
        start, which = a, np.arange(len(a))
        stopped = []
        for symbols, (_, begins, owner) in zip(self.levels, self.merges):
            same = symbols[a] == symbols[b]
            stopped.append([(which[~same], a[~same], b[~same])])
            which, a, b = which[same], a[same], b[same]
            if not len(which):
                break
            entry = lambda x: begins[owner[x] + enter] - enter
            rest = lambda x: np.abs(begins[owner[x] + leave] - leave - x) + 1
            # Places inside a symbol of the next level first read the rest of it.
            inside = (a != entry(a)) | (b != entry(b))
            move = step * np.where(inside, np.minimum(rest(a), rest(b)), 0)
            a, b = a + move, b + move
            apart = (a != entry(a)) | (b != entry(b))
            stopped[-1].append((which[apart], a[apart], b[apart]))
            which, a, b = which[~apart], owner[a[~apart]], owner[b[~apart]]
        which, a, b = (np.zeros(0, np.int64) for _ in range(3))
        for level in range(len(stopped) - 1, -1, -1):
            if len(which):
                blocks, begins, owner = self.merges[level]
                a, b = begins[a + enter] - enter, begins[b + enter] - enter
                # Symbols that differ share at most one symbol, or the shorter block, on the level below.
                shared = np.minimum(*(np.abs(begins[owner[x] + leave] - leave - x) + 1 for x in (a, b))) if blocks else 1
                move = step * np.where(self.levels[level][a] == self.levels[level][b], shared, 0)
                a, b = a + move, b + move
            which, a, b = (np.concatenate(parts) for parts in zip((which, a, b), *stopped[level]))
        out = np.zeros(len(start), np.int64)
        out[which] = np.abs(a - start[which])
        return out


def _candidates(symbols: np.ndarray, longest: int, copies: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods where `copies` neighbouring points of a period's grid hold one word, by period."""
    held, size = [], 0
    for period in range(1, longest // copies + 1):
        grid = symbols[::period]
        same = grid[1:] == grid[:-1]
        if same.any():
            for _ in range(copies - 2):
                same = same[1:] & same[:-1]
            places = np.flatnonzero(same) * period
            held.append((places, np.full(len(places), period)))
            size += len(places)
        if size >= CANDIDATES:
            yield tuple(map(np.concatenate, zip(*held)))
            held, size = [], 0
    if held:
        yield tuple(map(np.concatenate, zip(*held)))


def find_runs(symbols: np.ndarray, longest: int, least_length: int, copies: int) -> np.ndarray:
    """Start, end and smallest period of each maximal run, sorted by start and period.

    `symbols` begins and ends with symbols that occur once, and no run is longer than `longest`.
    """
    grammar = RunLengthGrammar(symbols)
    found = np.zeros((0, 3), np.int64)
    # The run found last at each place, from 1, so that a long run is not extended anew from all its points.
    seen = np.zeros(len(symbols), np.int32)
    for all_places, all_periods in _candidates(symbols, longest, copies):
        for begin in range(0, len(all_places), CANDIDATES):
            places, periods = all_places[begin : begin + CANDIDATES], all_periods[begin : begin + CANDIDATES]
            if len(found):
                runs = found[seen[places] - 1]
                new = (seen[places] == 0) | (periods % runs[:, 2] != 0) | (places + (copies - 1) * periods >= runs[:, 1])
                places, periods = places[new], periods[new]
            starts = places - grammar.common_length(places - 1, places + periods - 1, back=True)
            ends = places + periods + grammar.common_length(places, places + periods)
            runs = np.stack((starts, ends, periods), axis=1)[ends - starts >= np.maximum(least_length, copies * periods)]
            # A stretch's smallest period divides its others, and was a candidate too.
            runs = np.concatenate((found, runs))
            _, first = np.unique(runs[:, :2], axis=0, return_index=True)
            first = np.sort(first)
            for number in first[first >= len(found)]:
                seen[runs[number, 0] : runs[number, 1]] = np.searchsorted(first, number) + 1
            found = runs[first]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def periodic_runs(texts: Sequence[str | None], least_length: int = 6, copies: int = 4) -> Iterator[tuple[list[tuple[int, int, int]], str]]:
    """For each text its runs as (start, length, period), and its words without the repetitions."""
    for block in blocks_of_texts(texts, BLOCK_CHARS):
        data, begin = join_texts(texts[block])
        words, places, _ = word_hashes(data)
        edges = np.searchsorted(places, begin)
        # Marks between the texts, each found once, keep runs inside them.
        marks = mix(np.arange(len(edges), dtype=np.uint64) ^ np.uint64(0x5DEECE66D))
        runs = find_runs(np.insert(words, edges, marks), int(np.diff(edges).max()), least_length, copies)
        bounds = np.searchsorted(runs[:, 0], edges + np.arange(len(edges)))
        for i, text in enumerate(texts[block]):
            mine = runs[bounds[i] : bounds[i + 1]] - [edges[i] + i + 1, edges[i] + i + 1, 0]
            kept = (text or "").encode("utf-8", "surrogatepass").split()
            if len(mine):
                gone = np.zeros(len(kept) + 1, np.int64)
                np.add.at(gone, mine[:, 0] + mine[:, 2], 1)
                np.add.at(gone, mine[:, 1], -1)
                kept = [w for w, g in zip(kept, np.cumsum(gone).tolist()) if not g]
            yield [(s, e - s, p) for s, e, p in mine.tolist()], b" ".join(kept).decode("utf-8", "surrogatepass")


def collapse_periodic_runs(docs: DataFrame, text: str = "text", least_length: int = 6, copies: int = 4) -> DataFrame:
    """`docs` with `runs` and `collapsed_text`.

    `runs` lists the maximal stretches of words with a smallest period p that are at least
    `least_length` words and `copies` (2 or more) times p long, as structs of start (word number,
    from 0), length and period, by start and then period. `collapsed_text` has the words outside
    runs and the first period of each run, joined by one space. Null and empty texts have no words.
    Rows are judged one by one, so repeated rows are no different from others. Columns of those
    names that `docs` already has are replaced.
    """
    run_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    @F.arrow_udf("struct<runs:array<struct<start:long,length:long,period:long>>,collapsed_text:string>")
    def collapsed(texts: pa.Array) -> pa.Array:
        runs, left = [], []
        for begin in range(0, len(texts), 256):
            for found, kept in periodic_runs(texts.slice(begin, 256).to_pylist(), least_length, copies):
                runs.append([{"start": s, "length": n, "period": p} for s, n, p in found])
                left.append(kept)
        return pa.StructArray.from_arrays([pa.array(runs, run_type), pa.array(left, pa.string())], ["runs", "collapsed_text"])

    out = docs.withColumn("__runs", collapsed(F.col(text)))
    return out.withColumns({c: F.col("__runs")[c] for c in ("runs", "collapsed_text")}).drop("__runs")


def strongest_run(runs: Column) -> Column:
    """The run with the most periods, the first of those with equally many; null if there is none."""
    more = lambda run, best: run.length * best.period > best.length * run.period
    return F.aggregate(runs, F.get(runs, F.lit(0)), lambda best, run: F.when(more(run, best), run).otherwise(best))


def periodic_run_digests(docs: DataFrame) -> DataFrame:
    """For each document the number of runs, its strongest run, and digests of all runs and of the words left.

    `docs` has `doc_id` and `text`. Without runs, the columns of the strongest one are null.
    """
    found = collapse_periodic_runs(docs.select("doc_id", "text")).withColumn("best", strongest_run(F.col("runs")))
    line = lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n"))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.call_function("div", F.col("best.length") * 1000, F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed_text", 256).alias("collapsed_sha256"),
    )
