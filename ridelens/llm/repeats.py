"""Finding every fixed-length window of text that occurs more than once in a corpus.

Units are words or bytes; a window is `length` of them in a row within one document.
Comparing all windows would move the corpus many times over, so windows are handled in runs:

1. The smallest-hash gram of a window is its anchor. Neighbouring windows mostly share
   one, which makes a run. Equal windows have equal anchors, wherever they stand. Where a text
   repeats itself with a short period, its equal runs are put together at once.
2. Anchor grams are counted over the corpus. Windows whose anchor occurs once are unique. Runs
   with equal texts are repeated as a whole.
3. One run of each different text is compared with those that share its anchor, mostly at the edges of
   repeated passages. A matcher gets these runs and says which windows occur again.

Many near copies of one document give an anchor many different runs. These are split by where the
anchor stands in a window: windows that hold it at about the same place agree on all
units around it but a few, and equal windows hold it at the same place. So each part is grouped by
more units than the anchor, and what is left different in a group gets fewer with the number of parts.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelens.llm.memory import tidy
from ridelens.llm.rolling import PrefixHash, blocks_of_texts, byte_codes, join_texts, mix, sliding_anchors, small_batches, word_hashes

#: Different runs of one anchor for each part that they are split into.
RUNS_PER_PART = 5_000
#: Units hashed at once; longer documents are taken in overlapping parts.
_PART = 1 << 19
_ROW = ["id", "digest"]
_MARKED = re.compile(b"\1+")

#: A run as a matcher sees it: its text, where its anchor begins, and its number of windows.
Run = tuple[bytes, int, int]
#: Gets the runs of one anchor; yields (run, first window, last window) for windows that occur again.
Matcher = Callable[[Sequence[Run]], Iterable[tuple[int, int, int]]]


@dataclass(frozen=True)
class Windows:
    """Windows of `length` words or bytes, anchored on grams of `gram` units."""

    length: int
    gram: int
    words: bool

    def units(self, data: np.ndarray) -> tuple[PrefixHash, np.ndarray, np.ndarray]:
        """Hashes of the units of some text, and where each starts and ends."""
        if self.words:
            hashes, starts, ends = word_hashes(data)
            return PrefixHash(hashes), starts, ends
        places = np.arange(len(data) + 1)
        return PrefixHash(byte_codes(data)), places[:-1], places[1:]

    def runs(self, texts: Sequence[str | None]) -> Iterator[tuple[np.ndarray, ...]]:
        """Owner, key, content hash, first and last window of each run of the texts' windows."""
        data, begin = join_texts(texts)
        prefix, starts, _ = self.units(data)
        edges = np.searchsorted(starts, begin)
        # A text ends before the line feed that was put after it; as a byte that would be a unit.
        ends = edges[1:] - (0 if self.words else 1)
        total = len(starts)
        grams = prefix.windows(self.gram)
        for at in range(0, max(0, total - self.length + 1), _PART):
            upto = min(total - self.length + 1, at + _PART)
            anchors = sliding_anchors(grams[at : upto + self.length - self.gram], self.length - self.gram + 1) + at
            places = np.arange(at, upto)
            owners = np.searchsorted(edges, places, side="right") - 1
            inside = places + self.length <= ends[owners]
            new = np.ones(len(places), bool)
            new[1:] = (anchors[1:] != anchors[:-1]) | (owners[1:] != owners[:-1])
            first = np.flatnonzero(new & inside)
            # Windows stop fitting at most once per text, at its end, so a run is cut only there.
            last = np.minimum(np.append(np.flatnonzero(new)[1:], len(places))[np.cumsum(new)[first] - 1] - 1 + at, ends[owners[first]] - self.length)
            first += at
            content = prefix.slices(first, last + self.length)
            owner = owners[first - at]
            yield owner, grams[anchors[first - at]], content, first - edges[owner], last - edges[owner]


def _merged(owner, key, content, first, last) -> tuple[np.ndarray, ...]:
    """The same runs with `times`: of neighbours with one text the first stands for all of them.

    The windows of the others become one more row with a key of its own; they are known to be repeated.
    """
    begins = np.ones(len(key), bool)
    begins[1:] = (key[1:] != key[:-1]) | (content[1:] != content[:-1]) | (owner[1:] != owner[:-1])
    heads = np.flatnonzero(begins)
    times = np.diff(np.append(heads, len(key)))
    more = heads[times > 1]
    tails = more + times[times > 1] - 1
    own = mix(key[more] + mix(first[more].astype(np.uint64) + mix(owner[more].astype(np.uint64) + content[more])))
    rows = [(owner[heads], owner[more]), (key[heads], own), (content[heads], own), (times, np.full(len(more), 2)), (first[heads], first[more]), (last[heads], last[tails])]
    return tuple(map(np.concatenate, rows))


def _find_runs(windows: Windows):
    @tidy
    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            ids, digests = (batch.column(c).to_numpy() for c in (0, 1))
            texts = batch.column(2).to_pylist()
            for block in blocks_of_texts(texts, _PART):
                for found in windows.runs(texts[block]):
                    owner, key, content, times, first, last = _merged(*found)
                    owner = owner + block.start
                    yield pa.RecordBatch.from_arrays(
                        [
                            *(pa.array(x) for x in (ids[owner], digests[owner], key.view(np.int64), content.view(np.int64))),
                            *(pa.array(x.astype(np.int32)) for x in (times, first, last)),
                        ],
                        ["id", "digest", "key", "content", "times", "first", "last"],
                    )

    return find


_CUT = "id long, digest int, key long, first int, count int, anchor int, piece binary"
_CUT_TYPES = [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.binary()]
_CUT_NAMES = ["id", "digest", "key", "first", "count", "anchor", "piece"]


def _batch(rows: list[tuple], types: list, names: list[str]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def _cut_runs(windows: Windows):
    """From texts with their open runs, the text of each run, in the parts that its anchor needs."""
    free = windows.length - windows.gram

    def parts_of(run: dict, prefix: PrefixHash, anchor: int) -> Iterator[tuple[int, int, int]]:
        """Key, first and last window of each part; `anchor` is the place of the run's anchor."""
        parts = min(free + 1, -(-run["contents"] // RUNS_PER_PART))
        for part in range(parts):
            # Windows of this part have between `low` and `high` units before the anchor.
            low, high = -(-part * (free + 1) // parts), -(-(part + 1) * (free + 1) // parts) - 1
            first, last = max(run["first"], anchor - high), min(run["last"], anchor - low)
            if first <= last:
                shared = prefix.slices(np.array([anchor - low]), np.array([anchor + windows.length - high]))
                yield int(mix(shared + np.uint64(part)).view(np.int64)[0]), first, last

    @tidy
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 32):
            rows = []
            for row_id, digest, text, runs in zip(*(batch.column(c).to_pylist() for c in ("id", "digest", "__text", "runs"))):
                data, _ = join_texts([text])
                prefix, starts, ends = windows.units(data)
                grams = prefix.windows(windows.gram).view(np.int64)
                raw = data.tobytes()
                for run in runs:
                    if run["key"] is not None:
                        anchor = run["first"] + int(np.argmax(grams[run["first"] : run["last"] + windows.length] == run["key"]))
                        whole = [(run["key"], run["first"], run["last"])] if run["contents"] <= RUNS_PER_PART else parts_of(run, prefix, anchor)
                        for key, first, last in whole:
                            rows.append((row_id, digest, key, first, last - first + 1, anchor - first, raw[starts[first] : ends[last + windows.length - 1]]))
            yield _batch(rows, _CUT_TYPES, _CUT_NAMES)

    return cut


def _match_runs(matcher: Matcher):
    """Repeated windows, from the rows of `_cut_runs` sorted by key and piece."""
    types = [pa.int64(), pa.int32(), pa.int32(), pa.int32()]

    def matched(rows: list[tuple]) -> Iterator[tuple]:
        again = [bytearray(row[4]) for row in rows]
        for i, first, last in matcher([(piece, anchor, count) for *_, count, anchor, piece in rows]) if len(rows) > 1 else ():
            again[i][first : last + 1] = b"\1" * (last + 1 - first)
        for row, marks in zip(rows, again):
            for span in _MARKED.finditer(marks):
                yield row[0], row[1], row[3] + span.start(), row[3] + span.end() - 1

    @tidy
    def match(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = lambda row: (row[0], row[1], row[3], row[3] + row[4] - 1)
        held: list[tuple] = []
        for batch in small_batches(batches, 2_000):
            found: list[tuple] = []
            for row in zip(*(batch.column(c).to_pylist() for c in _CUT_NAMES)):
                if held and held[0][2] != row[2]:
                    found += matched(held)
                    held = []
                # Equal pieces follow one another. Both are repeated, and one is enough to compare others with.
                if held and held[-1][6] == row[6]:
                    found += [whole(held[-1]), whole(row)]
                else:
                    held.append(row)
            yield _batch(found, types, [*_ROW, "first", "last"])
        if held:
            yield _batch(list(matched(held)), types, [*_ROW, "first", "last"])

    return match


def repeated_windows(docs: DataFrame, windows: Windows, matcher: Matcher, key: str = "doc_id", text: str = "text") -> DataFrame:
    """`docs` with `__repeats`: the windows that occur elsewhere in the corpus, as (first, last) in units.

    `__repeats` is null where there are none. A repeated row makes all its windows repeated.
    Ids may repeat or be null: an id and a digest of the text tell rows apart.
    """
    rows = docs.select(
        F.coalesce(F.col(key).cast("long"), F.lit(0)).alias("id"), F.hash(text).alias("digest"), F.col(text).alias("__text"), F.struct(*[c for c in docs.columns if c != text]).alias("row")
    )
    runs = rows.select(*_ROW, "__text").mapInArrow(_find_runs(windows), "id long, digest int, key long, content long, times int, first int, last int")
    anchors = runs.groupBy("key").agg(F.sum("times").alias("runs")).filter("runs > 1").select("key")
    # Rows stay where the join by anchor puts them while they are counted.
    alike = Window.partitionBy("key", "content")
    found = runs.join(anchors, "key").withColumns({"copies": F.sum("times").over(alike), "place": F.row_number().over(alike.orderBy(*_ROW, "first"))})
    found = found.withColumn("contents", F.sum((F.col("place") == 1).cast("int")).over(Window.partitionBy("key")).cast("int"))
    compared = (F.col("contents") > 1) & (F.col("place") == 1)
    run = F.struct("first", "last", F.when(compared, F.col("key")).alias("key"), "contents", (F.col("copies") > 1).alias("repeated"))
    by_row = found.filter(compared | (F.col("copies") > 1)).groupBy(*_ROW).agg(F.collect_list(run).alias("runs"))
    # Both joins read the same columns of texts and runs, so that Spark finds and moves them once.
    unsettled = rows.join(by_row, _ROW).filter(F.exists("runs", lambda r: r.key.isNotNull()))
    pieces = unsettled.mapInArrow(_cut_runs(windows), _CUT).repartition("key").sortWithinPartitions("key", "piece")
    compared = pieces.mapInArrow(_match_runs(matcher), "id long, digest int, first int, last int")
    compared = compared.groupBy(*_ROW).agg(F.collect_list(F.struct("first", "last")).alias("compared"))
    settled = F.transform(F.filter("runs", lambda r: r.repeated), lambda r: F.struct(r["first"].alias("first"), r["last"].alias("last")))
    spans = by_row.join(compared, _ROW, "left").select(*_ROW, F.concat(settled, F.coalesce("compared", F.array())).alias("repeats"))
    joined = rows.join(spans, _ROW, "left")
    return joined.select(*[F.col("__text").alias(text) if c == text else F.col("row")[c].alias(c) for c in docs.columns], F.col("repeats").alias("__repeats"))


def covered(spans: Sequence[dict] | None, length: int, units: int) -> np.ndarray:
    """Mask of the units that the windows of some spans cover."""
    edges = np.zeros(units + 1, np.int64)
    if spans:
        np.add.at(edges, [s["first"] for s in spans], 1)
        np.add.at(edges, [s["last"] + length for s in spans], -1)
    return np.cumsum(edges[:-1]) > 0
