"""Quality rules on documents, tightened by what the rest of their host looks like.

Each document is measured and held against plain rules: too short, repeating itself,
symbol litter, shouting, duplicate lines. Failures are then summed by host. A host's
failure rate is shrunk towards that of all documents with a beta prior estimated from
the hosts themselves, so that a host with few documents is not judged by them alone.
The more often a host fails compared with all documents, the stricter are the limits for its
documents. A document well within the limits is kept wherever it comes from.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ridelens.llm.memory import tidy_udf
from ridelens.llm.rolling import PrefixHash, blocks_of_texts, join_texts, mix, word_hashes
from ridelens.operators.lookup import fits_broadcast
from ridelens.sources.storage import work_root

SYMBOLS = "#*$%&|<>"
_SPACES = "\t\n\x0b\x0c\r "
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_letters")
MEASURE_TYPE = StructType([StructField(m, LongType()) for m in MEASURES])


@dataclass(frozen=True)
class Limits:
    """Largest shares that a document may reach, in percent, and its least number of words.

    Upper case counts among ASCII letters, duplicate lines among lines that have a word.
    """

    min_words: int = 50
    repeat_words: int = 50
    symbols_per_word: int = 20
    duplicate_lines: int = 50
    upper_case: int = 50


def _table(characters: str) -> np.ndarray:
    table = np.zeros(256, np.uint8)
    table[list(characters.encode())] = 1
    return table


_COUNTED = {
    "n_symbols": _table(SYMBOLS),
    "n_upper": _table(string.ascii_uppercase),
    "n_letters": _table(string.ascii_letters),
}


def _repeated_words(hashes: np.ndarray, owners: np.ndarray, texts: int) -> np.ndarray:
    """For each text, how many words stand in a run of three words that it holds twice or more."""
    if len(hashes) < 4:
        return np.zeros(texts, np.int64)
    runs = PrefixHash(hashes).windows(3)
    inside = np.flatnonzero(owners[2:] == owners[:-2])
    keys = mix(runs[inside] + mix(owners[inside].astype(np.uint64)))
    _, which, times = np.unique(keys, return_inverse=True, return_counts=True)
    again = inside[times[which] > 1]
    covered = np.zeros(len(hashes), bool)
    for step in range(3):
        covered[again + step] = True
    return np.bincount(owners[covered], minlength=texts)


def measure(texts: Sequence[str | None]) -> dict[str, np.ndarray]:
    """The measures of some texts; all 0 for a null or empty one."""
    data, begin = join_texts(texts)
    hashes, starts, ends = word_hashes(data)
    owners = np.searchsorted(begin, starts, side="right") - 1
    inner = (data & 0xC0) != 0x80
    points = np.concatenate(([0], np.cumsum(inner)))
    found = {m: np.add.reduceat(t[data], begin[:-1], dtype=np.int64) for m, t in _COUNTED.items()}
    found["n_words"] = np.bincount(owners, minlength=len(texts))
    found["word_chars"] = np.bincount(owners, points[ends] - points[starts], len(texts)).astype(np.int64)
    found["n_repeat_words"] = _repeated_words(hashes, owners, len(texts))
    lines = [[line for line in (t or "").split("\n") if line.strip(_SPACES)] for t in texts]
    found["n_lines"] = np.array([len(x) for x in lines])
    found["n_dup_lines"] = np.array([len(x) - len(set(x)) for x in lines])
    return found


def _measures(texts: pa.Array) -> pa.Array:
    parts = []
    for begin in range(0, len(texts), 256):
        values = texts.slice(begin, 256).to_pylist()
        parts += [measure(values[block]) for block in blocks_of_texts(values, 1_000_000)]
    columns = [np.concatenate([p[m] for p in parts]) if parts else [] for m in MEASURES]
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], list(MEASURES))


def _share_above(part: str, whole: str, percent: float | Column) -> Column:
    return F.col(part) * 100 > F.col(whole) * percent


def _breaks(limits: Limits, scale: float | Column = 1.0) -> Column:
    """Whether a document breaks one of the rules on litter, shouting or duplicate lines, with all limits times `scale`."""
    return (
        _share_above("n_symbols", "n_words", scale * limits.symbols_per_word)
        | _share_above("n_dup_lines", "n_lines", scale * limits.duplicate_lines)
        | _share_above("n_upper", "n_letters", scale * limits.upper_case)
    )


def host_rates(measured: DataFrame, host: str) -> DataFrame:
    """Documents, failures and shrunken `failure_rate` of each host, and the `mean_rate` of all documents.

    `measured` has a boolean column `failed`. The beta prior has the rate of all documents as its mean, and
    the hosts' variance beyond what chance gives hosts of their sizes. Hosts that differ by no more
    than chance all get the mean. Hosts are summed on the map side, so a host
    with a large share of all documents costs no more than another.
    """
    work_root(measured.sparkSession)
    hosts = measured.groupBy(F.col(host).alias("host")).agg(
        F.count("*").alias("n_docs"), F.count_if("failed").alias("n_failed")
    ).checkpoint()
    n, failed = F.col("n_docs").cast("double"), F.col("n_failed").cast("double")
    sums = hosts.agg(F.sum(n), F.sum(failed), F.sum(n * n), F.sum(failed * failed / n), F.count("*")).first()
    docs, failures, squares, rated, count = (x or 0.0 for x in sums)
    mean = failures / docs if docs else 0.0
    # Squared distances from the mean, in units of one document's variance: `count - 1` by chance alone.
    apart = (rated - docs * mean**2) / (mean * (1 - mean)) if 0 < mean < 1 else 0.0
    surplus, most = apart - (count - 1), docs - squares / max(docs, 1.0) - (count - 1)
    if surplus > 0 and most > 0:
        # The share of the variance that lies between hosts is 1 / (1 + strength) in a beta prior.
        strength = max(most / surplus - 1, 1.0)
        rate = (F.col("n_failed") + F.lit(mean * strength)) / (F.col("n_docs") + F.lit(strength))
    else:
        rate = F.lit(mean)
    return hosts.withColumns({"failure_rate": rate, "mean_rate": F.lit(mean)})


def judge_documents(
    docs: DataFrame, host: str = "source", text: str = "text", limits: Limits = Limits(), least_scale: float = 0.5
) -> DataFrame:
    """`docs` with the measures, `base_failed`, `limit_scale`, `strict_host` and `kept`.

    `base_failed`: fewer than `limits.min_words` words, or more than
    `limits.repeat_words` percent of them repeated. `limit_scale`: what the other limits are multiplied by
    for the document's host. It is 1 for hosts that fail no more often than documents do in general, 1/2 for those that
    fail twice as often, and so on down to `least_scale`. `strict_host`: it is below 1.
    Null and empty texts have no words and fail. Documents without a host are
    judged as one host. Columns of those names that `docs` already has are replaced.
    """
    added = (*MEASURES, "base_failed", "limit_scale", "strict_host", "kept")
    row = docs.drop(*added).withColumn("__m", tidy_udf(_measures, MEASURE_TYPE)(F.col(text)))
    row = row.withColumns({m: F.col("__m")[m] for m in MEASURES}).drop("__m")
    row = row.withColumn(
        "base_failed",
        (F.col("n_words") < limits.min_words) | _share_above("n_repeat_words", "n_words", limits.repeat_words),
    )
    rates = host_rates(row.select(host, (F.col("base_failed") | _breaks(limits)).alias("failed")), host)
    scale = F.greatest(F.col("mean_rate") / F.col("failure_rate"), F.lit(least_scale))
    strict = rates.filter("failure_rate > mean_rate").select(F.col("host").alias("__host"), scale.alias("limit_scale"))
    if fits_broadcast(strict):
        strict = F.broadcast(strict)
    row = row.join(strict, F.col(host).eqNullSafe(F.col("__host")), "left").drop("__host")
    row = row.withColumn("limit_scale", F.coalesce("limit_scale", F.lit(1.0))).withColumn("strict_host", F.col("limit_scale") < 1)
    return row.withColumn("kept", ~F.col("base_failed") & ~_breaks(limits, F.col("limit_scale")))
