"""Groups of near-duplicate documents by similarity sketches, banding and exact verification.

A document is the set of its five-word shingles. Sketches of these sets (see
`similarity_sketch`) are cut into bands; documents that agree in a whole band are candidates.
Candidates are confirmed on their full sets, in two steps that avoid all pairs of a large
group:

1. Every document is compared with one other, the smallest of the first documents of its
   buckets. That joins most groups.
2. Buckets that still hold several groups are searched in full, but only across groups
   and in blocks of bounded size. Sketches rule out pairs that are clearly too different, and
   the full sets of the others are compared on the spot, so that only links leave a block.

With 50 bands of 5 bins a link of the least similarity shares no bucket in about one of a
million cases.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.llm.components import connected_components
from ridelens.llm.memory import tidy, tidy_udf
from ridelens.llm.rolling import PrefixHash, blocks_of_texts, join_texts, mix, small_batches, word_hashes
from ridelens.llm.similarity_sketch import band_keys, similarity_sketches
from ridelens.operators.lookup import fits_broadcast
from ridelens.sources.storage import work_root

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
BANDS, BAND_ROWS = 50, 5
#: Bins of a sketch: those of the bands, and more that only serve to estimate a similarity.
BINS = 400
#: Sketch agreement below which a pair is taken as too different: almost five standard deviations less than
#: that of the least similarity, so that this loses fewer pairs than the bands do.
LEAST_AGREEMENT = 0.645
#: Characters of text pairs that are compared at once.
PAIR_CHARS = 1_000_000
#: Members of a bucket, and shingles of them, that are compared at once.
BLOCK = 1024
BLOCK_SHINGLES = 1_000_000


def shingle_sets(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, sorted by text, and the text of each.

    ASCII letters compare without case. A text with fewer words than a shingle has one
    element, its whole word sequence; a text without words has none.
    """
    data, begin = join_texts(texts)
    words, starts, _ = word_hashes(data, lower=True)
    first = np.searchsorted(starts, begin)
    prefix = PrefixHash(words)
    shingles = prefix.windows(SHINGLE_WORDS)
    owners = np.repeat(np.arange(len(texts)), np.diff(first))
    whole = owners[: len(shingles)] == owners[SHINGLE_WORDS - 1 :][: len(shingles)]
    short = np.flatnonzero((np.diff(first) > 0) & (np.diff(first) < SHINGLE_WORDS))
    elements = np.concatenate((shingles[whole], prefix.slices(first[short], first[short + 1])))
    owners = np.concatenate((owners[: len(shingles)][whole], short))
    order = np.lexsort((elements, owners))
    elements, owners = elements[order], owners[order]
    new = np.ones(len(elements), bool)
    new[1:] = (elements[1:] != elements[:-1]) | (owners[1:] != owners[:-1])
    return elements[new], owners[new]


@tidy
def _sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        ids, texts = batch.column(0), batch.column(1).to_pylist()
        for block in blocks_of_texts(texts, 1_000_000):
            elements, owners = shingle_sets(texts[block])
            count = block.stop - block.start
            sizes = np.bincount(owners, minlength=count)
            filled = np.flatnonzero(sizes)
            sketches = similarity_sketches(elements, np.searchsorted(filled, owners), len(filled), BINS)
            bands = np.full(count, None, object)
            codes = np.full(count, None, object)
            for row, keys, sketch in zip(filled, band_keys(sketches[:, : BANDS * BAND_ROWS], BAND_ROWS).view(np.int64), sketches):
                bands[row], codes[row] = keys, (sketch & np.uint64(255)).astype(np.uint8).tobytes()
            sums = []
            for salt in (1, 2):
                total = np.zeros(count, np.uint64)
                if len(filled):
                    total[filled] = np.add.reduceat(mix(elements ^ np.uint64(salt)), np.searchsorted(owners, filled))
                sums.append(pa.array(total.view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [ids.slice(block.start, count), pa.array(sizes), *sums, pa.array(bands, pa.list_(pa.int64())), pa.array(codes, pa.binary())],
                ["id", "n_shingles", "sum_1", "sum_2", "bands", "codes"],
            )


def _pair_blocks(left: pa.Array, right: pa.Array) -> Iterator[list[tuple[str, str]]]:
    """The pairs of texts, in lists that hold about `PAIR_CHARS` characters each; a longer pair stands alone."""
    held, size = [], 0
    for begin in range(0, len(left), 64):
        for pair in zip(left.slice(begin, 64).to_pylist(), right.slice(begin, 64).to_pylist()):
            if held and size + len(pair[0]) + len(pair[1]) > PAIR_CHARS:
                yield held
                held, size = [], 0
            held.append(pair)
            size += len(pair[0]) + len(pair[1])
    if held:
        yield held


def _similar(left: pa.Array, right: pa.Array) -> pa.Array:
    """Whether two texts' full shingle sets are similar enough."""
    out = []
    for part in _pair_blocks(left, right):
        elements, owners = shingle_sets([t for pair in part for t in pair])
        edges = np.searchsorted(owners, np.arange(2 * len(part) + 1))
        sets = [elements[a:b] for a, b in zip(edges, edges[1:])]
        for a, b in zip(sets[::2], sets[1::2]):
            common = len(np.intersect1d(a, b, assume_unique=True))
            out.append(common > 0 and 100 * common >= SIMILARITY_PERCENT * (len(a) + len(b) - common))
    return pa.array(out, pa.bool_())


def _confirm(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough. `texts` has `id` and `text`."""
    pairs = pairs.checkpoint()
    ids = pairs.select(F.col("a").alias("id")).union(pairs.select(F.col("b").alias("id"))).distinct()
    needed = texts.join(F.broadcast(ids) if fits_broadcast(ids) else ids, "id", "left_semi").dropDuplicates(["id"]).checkpoint()
    both = pairs.join(needed.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
    both = both.join(needed.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
    return both.filter(tidy_udf(_similar, "boolean")("text_a", "text_b")).select("a", "b")


def _links_across(rows: list[tuple]) -> pa.RecordBatch:
    """Links between different groups of a block pair, no more than it takes to join these groups.

    A pair is only compared in the first bucket it shares. The keys of all bands tell which one that
    is; codes can agree by chance in a band whose buckets differ.
    """
    band, _, low, high = rows[0][:4]
    blocks, ids, groups = (np.array([r[k] for r in rows]) for k in (4, 5, 6))
    codes = np.frombuffer(b"".join(r[7] for r in rows), np.uint8).reshape(len(rows), BINS)
    keys = np.stack([r[8] for r in rows])
    edges = np.cumsum([0, *(len(r[9]) for r in rows)])
    sizes = np.diff(edges)
    # Numbered shingles, so that a table of flags tells which ones a document has.
    numbers = np.unique(np.concatenate([r[9] for r in rows]), return_inverse=True)[1]
    sets = [numbers[a:b] for a, b in zip(edges, edges[1:])]
    mine = np.zeros(len(numbers), bool)
    found = []
    for i in range(len(rows)) if low == high else np.flatnonzero(blocks == low):
        others = np.flatnonzero((groups != groups[i]) & ((ids > ids[i]) if low == high else (blocks == high)))
        others = others[(codes[others] == codes[i]).mean(axis=1) >= LEAST_AGREEMENT]
        others = others[(keys[others] == keys[i]).argmax(axis=1) == band]
        if not len(others):
            continue
        mine[sets[i]] = True
        common = np.array([np.count_nonzero(mine[sets[j]]) for j in others])
        mine[sets[i]] = False
        for j in others[100 * common >= SIMILARITY_PERCENT * (sizes[i] + sizes[others] - common)]:
            if groups[j] != groups[i]:
                found.append((ids[i], ids[j]))
                groups[groups == groups[j]] = groups[i]
    left, right = zip(*found) if found else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(left, pa.int64()), pa.array(right, pa.int64())], ["a", "b"])


@tidy
def _across_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between different groups of a bucket, from rows sorted by bucket and block pair."""
    columns = ["band", "bucket", "low", "high", "block", "id", "component", "codes"]
    held: list[tuple] = []
    for batch in small_batches(batches):
        keys = batch.column("bands").flatten().to_numpy().reshape(-1, BANDS)
        elements, owners = shingle_sets(batch.column("text").to_pylist())
        sets = np.split(elements, np.searchsorted(owners, np.arange(1, len(batch))))
        for row in zip(*(batch.column(c).to_pylist() for c in columns), keys, sets):
            if held and held[0][:4] != row[:4]:
                yield _links_across(held)
                held = []
            held.append(row)
    if held:
        yield _links_across(held)


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Near-duplicate group of each document: `key`, n_shingles, component_id, kept.

    Documents are linked if their shingle sets have a Jaccard similarity of 0.75 or more.
    `component_id` is the smallest id reachable over links, and `kept` marks the document that has
    it. Documents without words are linked with nothing. Rows that repeat an id are taken
    as one document, and rows without an id are left out.
    """
    work_root(docs.sparkSession)
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).filter("id IS NOT NULL")
    schema = "id long, n_shingles long, sum_1 long, sum_2 long, bands array<long>, codes binary"
    sketched = texts.mapInArrow(_sketch, schema).checkpoint()

    # Documents with the same set are one; only the first of them is compared with others.
    alike = sketched.filter("n_shingles > 0").groupBy("n_shingles", "sum_1", "sum_2").agg(F.min("id").alias("first"))
    same = sketched.join(alike, ["n_shingles", "sum_1", "sum_2"]).select("id", "first")
    firsts = alike.select(F.col("first").alias("id")).distinct()
    members = sketched.join(firsts, "id", "left_semi").select("id", "n_shingles", F.posexplode("bands").alias("band", "bucket"))

    heads = members.groupBy("band", "bucket").agg(F.min("id").alias("a"), F.max("id").alias("last")).filter("a <> last")
    shared = members.join(heads, ["band", "bucket"]).select("band", "bucket", "id", "n_shingles", "a").checkpoint()
    near = _confirm(shared.filter("id <> a").groupBy(F.col("id").alias("b")).agg(F.min("a").alias("a")), texts).checkpoint()
    groups = connected_components(near)

    component = F.coalesce("component", "id").alias("component")
    placed = shared.join(groups, shared.id == groups.node, "left").select("band", "bucket", "id", "n_shingles", component)
    size = F.greatest(F.count("*") / BLOCK, F.sum("n_shingles") / BLOCK_SHINGLES).alias("size")
    mixed = placed.groupBy("band", "bucket").agg(F.min("component").alias("least"), F.max("component").alias("most"), size)
    blocks = F.ceil("size").cast("int")
    mixed = mixed.filter("least <> most").select("band", "bucket", blocks.alias("blocks"))
    # Each pair of blocks of a bucket meets once; a bucket of usual size is a single block.
    split = placed.join(mixed, ["band", "bucket"]).withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    split = split.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    split = split.select("band", "bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "id", "component")
    meeting = ["band", "bucket", "low", "high"]
    split = split.checkpoint()
    ids = split.select("id").distinct()
    ids = F.broadcast(ids) if fits_broadcast(ids) else ids
    # A repeated id has one text and one sketch, whichever they are.
    needed = sketched.select("id", "codes", "bands").join(ids, "id", "left_semi").dropDuplicates(["id"])
    needed = needed.join(texts.join(ids, "id", "left_semi").dropDuplicates(["id"]), "id")
    split = split.join(needed, "id").repartition(*meeting).sortWithinPartitions(*meeting)
    further = split.mapInArrow(_across_groups, "a long, b long")

    links = near.union(further).union(same.select(F.col("first").alias("a"), F.col("id").alias("b")))
    groups = connected_components(links)
    rows = sketched.select("id", "n_shingles").join(groups, sketched.id == groups.node, "left")
    component = F.coalesce("component", "id")
    return rows.select(F.col("id").alias(key), "n_shingles", component.alias("component_id"), (component == F.col("id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """`docs` without the near duplicates of a document that stays.

    Of the rows that repeat an id only the one with the longest text stays. Rows without an id
    are compared like others; those with the same text count as one document.
    """
    # Ids made from a text lie above usual ones, so of two copies the one with an id of its own stays.
    made = F.shiftrightunsigned(F.xxhash64(text), 2) + F.lit(1 << 62)
    known = docs.withColumn("__id", F.coalesce(F.col(key).cast("long"), made))
    rows = near_duplicate_groups(known, "__id", text).groupBy("__id").agg(F.bool_and("kept").alias("kept"), F.count("*").alias("rows"))
    found = rows.filter("NOT kept OR rows > 1").withColumnRenamed("__id", "__found").checkpoint()

    def small(ids: DataFrame) -> DataFrame:
        return F.broadcast(ids) if fits_broadcast(ids) else ids

    single = known.join(small(found), F.col("__id") == F.col("__found"), "left_anti").select(docs.columns)
    repeated = found.filter("kept")
    if repeated.isEmpty():
        return single
    whole = F.struct(*docs.columns)
    order = F.struct(-F.coalesce(F.length(text), F.lit(0)), F.xxhash64(F.to_json(whole)))
    again = known.join(small(repeated), F.col("__id") == F.col("__found"), "left_semi")
    return single.union(again.groupBy("__id").agg(F.min_by(whole, order).alias("row")).select("row.*"))
