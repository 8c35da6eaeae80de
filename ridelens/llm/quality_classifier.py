"""Quality scores learned from labelled documents, with a kernel machine in closed form.

Each document is described by a few statistics of its text. Random Fourier features turn
them into a vector whose inner products approximate a Gaussian kernel, so that ridge
regression on these vectors bends with the data like a kernel machine and still has a
closed form. Its normal equations are sums over documents: every partition adds up its own,
and only these sums are combined. Isotonic regression on documents that the weights were not
fitted on turns the raw scores into probabilities.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from ridelens.llm.rolling import PrefixHash, blocks_of_texts, join_texts, mix, word_hashes
from ridelens.sources.storage import work_root

#: Kinds of bytes that are counted; what is left are control characters and rarer signs.
_KINDS = (string.ascii_uppercase, string.ascii_lowercase, string.digits, " ", "\n", ".", ",", "!?;:", "#*$%&<>", "|", "-_/\\=+~^@", "'\"()[]{}")
_KIND = np.zeros(256, np.uint8)
for _number, _characters in enumerate(_KINDS, 1):
    _KIND[list(_characters.encode())] = _number
_LEAD, _INNER = len(_KINDS) + 1, len(_KINDS) + 2
_KIND[0x80:0xC0], _KIND[0xC0:] = _INNER, _LEAD
N_KINDS = len(_KINDS) + 3
N_STATISTICS = 2 * N_KINDS + 7


def _distinct(keys: np.ndarray, owners: np.ndarray, texts: int) -> np.ndarray:
    """Number of different keys of each text."""
    _, first = np.unique(mix(keys + mix(owners.astype(np.uint64))), return_index=True)
    return np.bincount(owners[first], minlength=texts)


def _statistics(texts: Sequence[str | None]) -> np.ndarray:
    data, begin = join_texts(texts)
    count = len(texts)
    owners = np.repeat(np.arange(count), np.diff(begin))
    kinds = _KIND[data]
    sizes = np.maximum(np.diff(begin) - 1, 1)[:, None]
    bytes_of = np.bincount(owners * N_KINDS + kinds, minlength=count * N_KINDS).reshape(count, N_KINDS).astype(float)
    bytes_of[:, _KIND[10]] -= 1  # the line feed that follows each text
    words, starts, ends = word_hashes(data)
    owner = owners[starts]
    n_words = np.bincount(owner, minlength=count)
    some = np.maximum(n_words, 1)[:, None]
    last = np.bincount(owner * N_KINDS + kinds[ends - 1], minlength=count * N_KINDS).reshape(count, N_KINDS)
    lengths = ends - starts
    mean = np.bincount(owner, lengths, count) / some[:, 0]
    spread = np.sqrt(np.maximum(np.bincount(owner, lengths.astype(float) ** 2, count) / some[:, 0] - mean**2, 0))
    pairs = PrefixHash(words).windows(2)
    inside = owner[: len(pairs)] == owner[1:][: len(pairs)]
    lines = [[line for line in (t or "").split("\n") if line] for t in texts]
    others = np.stack(
        [
            np.log1p(n_words),
            np.log1p(mean),
            np.log1p(spread),
            _distinct(words, owner, count) / some[:, 0],
            _distinct(pairs[inside], owner[: len(pairs)][inside], count) / some[:, 0],
            np.array([len(set(x)) / max(len(x), 1) for x in lines]),
            np.log1p(np.array([len(x) for x in lines]) / some[:, 0]),
        ],
        axis=1,
    )
    # Roots spread out the small shares, where most kinds lie.
    return np.concatenate((np.sqrt(bytes_of / sizes), np.sqrt(last / some), others), axis=1)


def document_statistics(texts: Sequence[str | None]) -> np.ndarray:
    """What a text looks like, as one row of numbers for each: shares of kinds of characters, in all and at
    the ends of words, lengths, and shares of different words, word pairs and lines.

    A null or empty text has only zeros.
    """
    parts = [_statistics(texts[block]) for block in blocks_of_texts(texts, 1_000_000)]
    return np.concatenate([np.zeros((0, N_STATISTICS)), *parts])


@F.arrow_udf(ArrayType(DoubleType()))
def _statistics_of(texts: pa.Array) -> pa.Array:
    parts = [document_statistics(texts.slice(begin, 256).to_pylist()) for begin in range(0, len(texts), 256)]
    return pa.array([row for part in parts for row in part], pa.list_(pa.float64()))


@dataclass(frozen=True)
class FourierFeatures:
    """Random features whose inner products approximate a Gaussian kernel on standardised statistics."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(cls, mean: np.ndarray, spread: np.ndarray, features: int, width: float, seed: int) -> FourierFeatures:
        random = np.random.default_rng(seed)
        # Statistics that hardly vary would only add noise.
        scale = np.where(spread > 1e-6, 1 / np.maximum(spread, 1e-6), 0.0)
        return cls(mean, scale, random.normal(size=(len(mean), features)) / width, random.uniform(0, 2 * np.pi, features))

    def of(self, statistics: np.ndarray) -> np.ndarray:
        """A row of features for each row of statistics; the first one is constant."""
        # Far-off values say no more than distant ones.
        near = np.clip((statistics - self.mean) * self.scale, -8, 8)
        waves = np.cos(near @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.concatenate((np.ones((len(waves), 1)), waves), axis=1)


@dataclass(frozen=True)
class QualityModel:
    features: FourierFeatures
    weights: np.ndarray
    #: Raw scores and the probabilities that belong to them, both ascending.
    bounds: np.ndarray
    chances: np.ndarray

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return self.features.of(statistics) @ self.weights

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(self.raw(statistics), self.bounds, self.chances), 0.0, 1.0)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, N_STATISTICS)


def _normal_equations(features: FourierFeatures):
    """One row for each partition: the sums that its documents add to the normal equations."""

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(features.phases) + 1
        total = np.zeros((size, size + 1))
        for batch in batches:
            rows = features.of(_matrix(batch.column(0)))
            target = batch.column(1).to_numpy(zero_copy_only=False).astype(float)
            total += rows.T @ np.concatenate((rows, target[:, None]), axis=1)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

    return add_up


def learn_quality(
    docs: DataFrame,
    labels: DataFrame,
    features: int = 400,
    width: float = 8.0,
    ridge: float = 1e-4,
    most_labels: int = 200_000,
    seed: int = 1,
) -> QualityModel:
    """Learn to tell good documents (label 1) from poor ones (label 0).

    `docs` has `doc_id` and `text`, `labels` has `doc_id` and `quality`; other labels than 0 and 1 are
    left out. If there are more than about `most_labels`, a sample of that size is used, chosen by a hash of
    the id, so that what is broadcast stays bounded. A fifth of the sample calibrates the scores and the rest fits
    the weights. `width` is the kernel's width in standard deviations; `ridge` is per document.
    Without labels every document gets 0.5.
    """
    work_root(docs.sparkSession)
    labels = labels.filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", F.col("quality").cast("int").alias("label"))
    share = min(1.0, most_labels / max(labels.count(), 1))
    sample = labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003).dropDuplicates(["doc_id"])
    known = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    known = known.select(_statistics_of("text").alias("statistics"), "label", (F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(5)) == 0).alias("calibrates")).checkpoint()

    columns = [F.col("statistics")[i] for i in range(N_STATISTICS)]
    counted = known.agg(F.avg("label"), *[F.avg(c) for c in columns], *[F.stddev_pop(c) for c in columns]).first()
    if counted[0] is None:
        nothing = FourierFeatures.draw(np.zeros(N_STATISTICS), np.zeros(N_STATISTICS), 1, width, seed)
        return QualityModel(nothing, np.zeros(2), np.array([0.0]), np.array([0.5]))
    mean, spread = np.array(counted[1 : N_STATISTICS + 1]), np.array(counted[N_STATISTICS + 1 :])
    drawn = FourierFeatures.draw(mean, spread, features, width, seed)

    # The sample is bounded, and so are its partitions and what they send.
    fitted = known.filter("NOT calibrates").select("statistics", "label").repartition(8)
    total = np.zeros((features + 1, features + 2))
    for row in fitted.mapInArrow(_normal_equations(drawn), "sums binary").toLocalIterator():
        total += np.frombuffer(row["sums"]).reshape(total.shape)
    penalty = ridge * max(total[0, 0], 1.0) * np.eye(features + 1)
    penalty[0, 0] = 1e-9
    weights = np.linalg.solve(total[:, :-1] + penalty, total[:, -1])
    model = QualityModel(drawn, weights, np.array([0.0]), np.array([counted[0]]))

    @F.arrow_udf("double")
    def raw(statistics: pa.Array) -> pa.Array:
        return pa.array(model.raw(_matrix(statistics)), pa.float64())

    scored = known.filter("calibrates").select(raw("statistics").alias("features"), F.col("label").cast("double").alias("label"))
    if scored.isEmpty():
        return model
    steps = IsotonicRegression().fit(scored)
    return QualityModel(drawn, weights, steps.boundaries.toArray(), steps.predictions.toArray())


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """`docs` with `quality_score`, the probability that the document is good.

    Null and empty texts are scored as texts without characters. A column of that name that `docs`
    already has is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        parts = [shared.value.scores(document_statistics(texts.slice(begin, 256).to_pylist())) for begin in range(0, len(texts), 256)]
        return pa.array(np.concatenate([np.zeros(0), *parts]), pa.float64())

    return docs.withColumn("quality_score", scored(F.col(text)))
