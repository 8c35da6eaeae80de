"""Periodic runs against a plain search, on small texts made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from fractions import Fraction

import numpy as np
import pytest

from ridelens.llm import periodic_runs
from ridelens.llm.periodic_runs import RunLengthGrammar, collapse_periodic_runs, periodic_run_digests
from ridelens.llm.rolling import mix

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_runs(words: list[str], least: int = 6, copies: int = 4) -> list[tuple[int, int, int]]:
    """All maximal runs, by trying each start and period."""
    found = {}
    for period in range(1, len(words) // copies + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(least, copies * period):
                found.setdefault((start, end), period)
            start = max(start + 1, end - period + 1)
    return sorted((s, e - s, p) for (s, e), p in found.items())


def made_up_texts() -> list[str | None]:
    rng = random.Random(11)
    texts: list[str | None] = [None, "", " \n\t ", "a", "a a a a a", "a a a a a a", "a b " * 3, "a b " * 4, "é\x1cb\n" * 9, "x" * 50, "a " * 3000]
    for size in (8, 40, 200, 700):
        for letters in ("ab", "abc", "abcdefghijkl"):
            words = [rng.choice(letters) for _ in range(size)]
            for _ in range(3):
                at, period = rng.randrange(size), rng.randint(1, 1 + size // 8)
                piece = words[at : at + period]
                words[at:at] = piece * rng.randint(3, 6) + piece[: rng.randrange(period)]
            texts.append(rng.choice((" ", "\n", "  ")).join(words))
    # A period that itself holds a run.
    texts.append(" ".join((["a"] * 7 + ["b", "c"]) * 5))
    return texts


@pytest.mark.parametrize("back", [False, True])
def test_common_lengths_equal_a_plain_comparison(back):
    rng = np.random.default_rng(4)
    base = rng.integers(0, 3, 400)
    letters = np.concatenate(([100], base, base[50:300], np.zeros(60, int), base[:100], np.zeros(45, int), [101]))
    a, b = rng.integers(1, len(letters) - 1, (2, 4000))
    a, b = a[a != b], b[a != b]
    got = RunLengthGrammar(mix(letters.astype(np.uint64))).common_length(a, b, back)
    step = -1 if back else 1
    for x, y, length in zip(a.tolist(), b.tolist(), got.tolist()):
        want = 0
        while letters[x] == letters[y]:
            x, y, want = x + step, y + step, want + 1
            if not (0 <= x < len(letters) and 0 <= y < len(letters)):
                break
        assert length == want


@pytest.mark.parametrize("at_once", [50_000, 7])
def test_runs_equal_a_plain_search(monkeypatch, at_once):
    monkeypatch.setattr(periodic_runs, "CANDIDATES", at_once)
    texts = made_up_texts()[: None if at_once > 7 else -8]
    for text, (runs, left) in zip(texts, periodic_runs.periodic_runs(texts), strict=True):
        words = WORD.findall(text or "")
        want = plain_runs(words)
        gone = {i for s, n, p in want for i in range(s + p, s + n)}
        assert runs == want
        assert left == " ".join(w for i, w in enumerate(words) if i not in gone)
    for text, (runs, _) in zip(texts, periodic_runs.periodic_runs(texts, least_length=2, copies=2)):
        assert runs == plain_runs(WORD.findall(text or ""), 2, 2)


def test_digests_state_the_runs(spark):
    texts = made_up_texts()
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(3, texts[-1], None), (None, texts[-1], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = periodic_run_digests(docs).collect()
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert len(got) == len(rows)
    for (doc_id, text, _), row in zip(rows, got):
        runs = plain_runs(WORD.findall(text or ""))
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=None)
        assert (row.doc_id, row.n_runs) == (doc_id, len(runs))
        assert (row.start, row.length, row.period, row.exponent_milli) == ((*best, 1000 * best[1] // best[2]) if best else (None,) * 4)
        assert row.runs_sha256 == sha("".join(f"{s},{n},{p}\n" for s, n, p in runs))
    assert collapse_periodic_runs(docs).columns == ["doc_id", "text", "runs", "collapsed_text"]
    assert periodic_run_digests(docs.limit(0)).count() == 0
