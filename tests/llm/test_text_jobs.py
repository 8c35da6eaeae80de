"""Text operations against plain restatements, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ridelens.llm.byte_repeats import cut_repeated_text, remove_repeated_bytes
from ridelens.llm.chunks import ChunkMemory
from ridelens.llm.components import connected_components
from ridelens.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from ridelens.llm.pair_encoding import encode_documents, encoding_digests
from ridelens.llm.quality_rules import judge_documents
from ridelens.llm.token_counts import count_tokens, share_file
from ridelens.llm.toxicity import Grammar, learn_grammar, score_toxicity
from ridelens.llm.word_repeats import remove_repeated_passages
from ridelens.llm import byte_repeats, near_duplicates, repeats, token_counts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, n_words string"


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def made_up_texts() -> list[str | None]:
    """Random words with shared passages, near copies, exact copies, and odd texts."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 7)))
    words = lambda n: [word() for _ in range(n)]
    shared, base = words(60), words(120)
    texts: list[str | None] = [" ".join(words(40) + shared + words(30)) for _ in range(6)]
    for _ in range(8):
        copy = list(base)
        copy[rng.randrange(120)] = word()
        texts.append(" ".join(copy))
    texts += [" ".join(base).upper(), " ".join(base), " ".join(base), None, "", "  \n ", "one two", "ONE two", "ha " * 150]
    texts += [" ".join(words(300)), "Line one here\n" * 30, "\x1c odd space <|endoftext|> 😀 " * 4, " ".join(shared[:34]), " ".join(shared[:35])]
    return texts


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, f"s{i % 3}" if i % 7 else None, "clash") for i, t in enumerate(texts)], SCHEMA)


def by_id(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in df.collect()}


def removed(units: list, length: int) -> list[bool]:
    counts = Counter(tuple(u[i : i + length]) for u in units for i in range(len(u) - length + 1))
    out = []
    for u in units:
        gone = [False] * len(u)
        for i in range(len(u) - length + 1):
            if counts[tuple(u[i : i + length])] > 1:
                gone[i : i + length] = [True] * length
        out.append(gone)
    return out


@pytest.mark.parametrize("per_part", [5_000, 2, 0.01])
def test_repeated_passages_match_a_full_comparison(docs, texts, monkeypatch, per_part):
    monkeypatch.setattr(repeats, "RUNS_PER_PART", per_part)
    words = [WORD.findall(t or "") for t in texts]
    got = by_id(remove_repeated_passages(docs), "n_words", "n_removed", "kept_text")
    for i, (w, gone) in enumerate(zip(words, removed(words, 35))):
        assert got[i] == (len(w), sum(gone), " ".join(x for x, g in zip(w, gone) if not g))


@pytest.mark.parametrize("per_part", [5_000, 2, 0.01])
def test_repeated_bytes_match_a_full_comparison(docs, texts, monkeypatch, per_part):
    monkeypatch.setattr(repeats, "RUNS_PER_PART", per_part)
    raw = [(t or "").encode() for t in texts]
    got = by_id(remove_repeated_bytes(docs), "n_bytes", "n_removed", "n_spans", "kept")
    for i, (b, gone) in enumerate(zip(raw, removed(raw, 200))):
        spans = len(re.findall("1+", "".join("01"[g] for g in gone)))
        assert got[i] == (len(b), sum(gone), spans, bytes(x for x, g in zip(b, gone) if not g))


def test_a_repeated_row_is_a_repeat(spark):
    text = " ".join(f"w{i}" for i in range(50))
    rows = remove_repeated_passages(spark.createDataFrame([(1, text), (1, text), (None, "other")], "doc_id long, text string"))
    assert sorted((r["n_words"], r["n_removed"]) for r in rows.collect()) == [(1, 0), (50, 50), (50, 50)]


def test_a_column_named_repeats_survives(spark):
    docs = spark.createDataFrame([(1, "a b", "x"), (2, "a b", "y")], "doc_id long, text string, repeats string")
    for cut in (remove_repeated_passages, remove_repeated_bytes):
        assert {r["repeats"] for r in cut(docs).collect()} == {"x", "y"}
    assert {tuple(r) for r in cut_repeated_text(docs).collect()} == {(1, "a b", "x"), (2, "a b", "y")}


@pytest.mark.parametrize("per_part", [5_000, 20])
def test_many_near_copies_are_compared_once_for_each_difference(spark, monkeypatch, per_part):
    monkeypatch.setattr(repeats, "RUNS_PER_PART", per_part)
    rng = random.Random(9)
    base = [f"w{i}" for i in range(150)]
    rows = []
    for i in range(120):
        copy = list(base)
        copy[rng.randrange(150)] = f"new{i}"
        rows.append((i, " ".join(copy)))
    rows.append((200, "ha " * 2000))
    raw = [t.encode() for _, t in rows]
    got = by_id(remove_repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string")), "n_removed")
    assert got == {i: (sum(gone),) for (i, _), gone in zip(rows, removed(raw, 200))}


def test_runs_of_a_periodic_text_are_put_together():
    found = [repeats._merged(*runs) for runs in byte_repeats.WINDOWS.runs(["abcde " * 1000])]
    keys, times, first, last = (np.concatenate([f[k] for f in found]) for k in (1, 3, 4, 5))
    assert len(keys) < 12
    assert times.sum() > 900
    assert first.min() == 0 and last.max() == 6000 - 200


def test_near_duplicate_groups_match_all_pairs(docs, texts):
    lower = lambda t: re.sub("[A-Z]+", lambda m: m[0].lower(), t or "")
    words = [WORD.findall(lower(t)) for t in texts]
    sets = [set(zip(*(w[i:] for i in range(5)))) if len(w) >= 5 else {tuple(w)} - {()} for w in words]
    group = list(range(len(sets)))
    for i in range(len(sets)):
        for j in range(i):
            common = len(sets[i] & sets[j])
            if common and 100 * common >= 75 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    want = {i: (len(s), group[i], group[i] == i) for i, s in enumerate(sets)}
    assert by_id(near_duplicate_groups(docs), "n_shingles", "component_id", "kept") == want
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert {r["doc_id"] for r in left.collect()} == {i for i in want if want[i][2]}


def test_a_pair_is_found_in_the_first_bucket_it_shares():
    # The codes of both documents agree in all bands, but their first common bucket is that of band 7.
    keys = [[100 * i + band if band < 7 else band for band in range(near_duplicates.BANDS)] for i in (1, 2)]
    for band, want in ((7, {"a": [1], "b": [2]}), (8, {"a": [], "b": []})):
        columns = {"band": [band] * 2, "bucket": [band] * 2, "low": [0, 0], "high": [0, 0], "block": [0, 0], "id": [1, 2], "component": [1, 2]}
        batch = pa.RecordBatch.from_pydict(columns | {"codes": [bytes(near_duplicates.BINS)] * 2, "bands": keys, "text": ["same words"] * 2})
        assert pa.Table.from_batches(near_duplicates._across_groups([batch])).to_pydict() == want


def test_only_links_that_join_groups_leave_a_bucket():
    # Two groups of near copies and a third text that shares half of its words with them; all sketches agree.
    copies = " ".join(f"w{i}" for i in range(60))
    apart = " ".join(f"w{i}" if i < 30 else f"v{i}" for i in range(60))
    n = 40
    rows = {"band": [0] * 3 * n, "bucket": [0] * 3 * n, "low": [0] * 3 * n, "high": [0] * 3 * n, "block": [0] * 3 * n}
    rows |= {"id": list(range(3 * n)), "component": [0] * n + [n] * n + [2 * n] * n, "codes": [bytes(near_duplicates.BINS)] * 3 * n}
    rows |= {"bands": [[0] * near_duplicates.BANDS] * 3 * n, "text": [copies] * 2 * n + [apart] * n}
    found = pa.Table.from_batches(near_duplicates._across_groups([pa.RecordBatch.from_pydict(rows)])).to_pydict()
    assert found == {"a": [0], "b": [n]}


def test_one_row_stays_of_repeated_and_missing_ids(spark):
    one, two, three = (" ".join(f"{name}{i}" for i in range(30)) for name in "abc")
    rows = [(1, one), (1, one), (1, None), (None, one), (None, two), (None, two), (2, three), (3, three), (3, three)]
    left = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, left), key=lambda r: r[1]) == [(1, one), (None, two), (2, three)]


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(21)} | {100 + i: 100 for i in range(30)}


def test_encoding_equals_the_library(docs, texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    want = {i: library.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(texts)}
    decoded = {i: library.decode(ids, skip_special_tokens=False) for i, ids in want.items()}
    path = tokenizer("word_bpe_49k.json")
    assert by_id(encode_documents(docs, path), "token_ids", "decoded") == {i: (want[i], decoded[i]) for i in want}
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    digests = {i: (len(want[i]), digest(" ".join(map(str, want[i]))), digest(decoded[i])) for i in want}
    assert by_id(encoding_digests(docs, path), "n_tokens", "ids_sha256", "decoded_sha256") == digests


def test_token_counts_equal_the_library(docs, texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    counts = [len(library.encode(t or "", add_special_tokens=False).ids) for t in texts]
    want = {i: (len((t or "").encode()), n, n > 512) for i, (t, n) in enumerate(zip(texts, counts))}
    assert by_id(count_tokens(docs, tokenizer("byte_bpe_50k.json")), "n_bytes", "n_tokens", "over_limit") == want


def test_counting_tokens_keeps_to_the_core_of_its_task(spark):
    lengths = token_counts._lengths(share_file(spark, tokenizer("byte_bpe_50k.json")))
    chunks = [f" made{i}up" for i in range(50_000)]
    everywhere, here = time.process_time(), time.thread_time()
    assert sum(lengths.of(chunks)) >= len(chunks)
    everywhere, here = time.process_time() - everywhere, time.thread_time() - here
    assert here > 0.8 * everywhere


def test_remembered_chunks_stay_within_their_number():
    asked = []
    memory = ChunkMemory(lambda chunk: asked.append(chunk) or len(chunk), 4)
    chunks = ["a", "bb", "a", "ccc", "dddd", "eeeee", "a", "bb", "ccc"]
    for chunk in chunks:
        assert list(memory.of([chunk])) == [len(chunk)]
        assert len(memory) <= 4
    assert asked == ["a", "bb", "ccc", "dddd", "eeeee", "ccc"]


def test_quality_keeps_clean_documents_of_bad_hosts(spark):
    clean = " ".join(f"word{i}" for i in range(80))
    rows = [(i, " ".join(f"w{i}x{k}###" for k in range(80)), "bad", None) for i in range(9)]
    rows += [(10, clean, "bad", None), (11, clean, None, None), (12, "too short", "poor", None), (13, "a b c " * 40, "poor", None), (14, None, "poor", None)]
    got = by_id(judge_documents(spark.createDataFrame(rows, SCHEMA)), "base_failed", "strict_host", "kept", "n_repeat_words")
    assert got[10] == (False, True, True, 0) and got[11] == (False, False, True, 0)
    assert not any(got[i][2] for i in (0, 8, 12, 13, 14))
    assert got[12][0] and got[13] == (True, True, False, 120) and got[14][0]


def plain_measures(text: str | None) -> tuple:
    """The measures of a document, counted word by word and line by line."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    copies = sum(line in lines[:i] for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), copies, len(repeated)


def test_quality_measures_equal_plain_counts(spark):
    rng = random.Random(9)
    pieces = ["a", "b", "Straße", "x#y", "\u00a0", "\u2028", "日本", "***", " ", "  ", "\n", "\n", "\r\n", "\t", "\x0b", "a b a", "🙂"]
    texts = [None, "", " ", "\n\n", "a", *["".join(rng.choice(pieces) + rng.choice(["", " "]) for _ in range(rng.randrange(1, 90))) for _ in range(150)]]
    rows = [(i, t, None, None) for i, t in enumerate(texts)]
    got = by_id(judge_documents(spark.createDataFrame(rows, SCHEMA)), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert got == {i: plain_measures(t) for i, t in enumerate(texts)}


def test_limits_follow_the_failures_of_a_host(spark):
    def text(i: int, symbols: int) -> str:
        return " ".join(f"w{i}x{k}" + "#" * (k < symbols) for k in range(100))

    # Of 40 documents each, four hosts fail with 4 and one with 16. 20 symbols in 100 words are allowed.
    rows = [(100 * h + i, text(i, 90 if i < (16 if h == 4 else 4) else 0), f"host{h}", None) for h in range(5) for i in range(40)]
    rows += [(900 + h, text(h, 15), f"host{h}", None) for h in range(5)] + [(950, text(1, 5), "host4", None), (960, text(1, 15), "new", None)]
    got = by_id(judge_documents(spark.createDataFrame(rows, SCHEMA)), "kept", "limit_scale")
    assert [got[900 + h][0] for h in range(5)] == [True] * 4 + [False]
    assert got[950][0] and got[960][0] and 0.5 <= got[950][1] < 0.75
    # Hosts that differ by chance alone are treated alike.
    alike = [(100 * h + i, text(i, 90 if i < 4 + h % 2 else 0), f"host{h}", None) for h in range(5) for i in range(40)]
    assert {x for _, x in by_id(judge_documents(spark.createDataFrame(alike, SCHEMA)), "kept", "limit_scale").values()} == {1.0}


def test_toxicity_separates_held_out_documents(spark):
    rng = random.Random(3)
    # Made-up insult for the test.
    rows = [(i, " ".join(rng.choice("the a of cat dog sun tree".split()) for _ in range(20)) + (". you are a blorgh" if i % 4 == 0 else "")) for i in range(200)]
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(100)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    got = by_id(score_toxicity(docs, learn_grammar(docs, labels)), "score")
    assert all((got[i][0] >= 0.7) == (i % 4 == 0) for i in range(100, 200))
    assert got[900] == got[901] and got[900][0] < 0.7


def test_a_threat_counts_with_its_target_on_either_side():
    # Threats made up for the test.
    score = lambda text: Grammar({}, {}, prior=-1.0).score(text)
    for text in ("I will kill you", "ich will töten dich", "you I will kill", "voy a matar a usted"):
        assert score(text)[1] == 1 and score(text)[0] > 0.5, text
    assert score("I will kill time. You wait")[1] == 0
    assert score("I will never kill you")[0] < score("I will kill you")[0]
    assert score("I said kill you")[0] < score("I will kill you")[0]


def test_empty_tables(spark, docs):
    empty = docs.limit(0)
    for run in (remove_repeated_passages, remove_repeated_bytes, near_duplicate_groups, judge_documents):
        assert run(empty).count() == 0
