"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

Merging pairs in rank order gives each prefix of a word exactly one last token. So
the encoding needs no merging: an automaton over the vocabulary reports the tokens that
end at each place, and the one that is compatible with the last token of the prefix
before it is stored. Following these back from the end of the word gives the ids.

Two neighbouring tokens are compatible if no merge would have joined them, or parts of
them, before both were complete.

The definition file must hold a byte-pair model with lower-casing, white-space removal
and word-end marks, in the format of the `tokenizers` library.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.llm.chunks import ChunkMemory, chunks_of
from ridelens.llm.memory import give_back_memory
from ridelens.llm.token_counts import share_file

#: Stands for the word-end mark inside the automaton; no byte is written with this character.
_END = "\n"
_NEVER = 1 << 60
#: Chunks that each Python worker remembers: about 220 MB.
REMEMBERED_CHUNKS = 1_000_000


def printable_bytes() -> dict[int, str]:
    """The visible character that byte-level vocabularies write for each byte.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from code point 256 on.
    """
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class PairEncoder:
    """Encodes texts to ids and tokens exactly as the definition's merges do."""

    def __init__(self, definition: dict):
        import ahocorasick
        import regex

        model = definition["model"]
        mark = model["end_of_word_suffix"]
        self.names = {i: t for t, i in model["vocab"].items()}
        self._special = {t["content"]: t["id"] for t in definition["added_tokens"]}
        self.names.update({i: t for t, i in self._special.items()})
        self._digits = {i: str(i) for i in self.names}
        inner = lambda token: token[: -len(mark)] + _END if token.endswith(mark) else token
        self._ids = {inner(t): i for t, i in model["vocab"].items()}
        #: Rank of the merge that joins two tokens; the parts and the birth rank of each merged token.
        self._rank: dict[tuple[str, str], int] = {}
        self._parts: dict[str, tuple[str, str]] = {}
        self._born: dict[str, int] = {}
        for rank, (left, right) in enumerate(model["merges"]):
            left, right = inner(left), inner(right)
            self._rank[left, right] = rank
            self._parts.setdefault(left + right, (left, right))
            self._born.setdefault(left + right, rank)
        self._matches = ahocorasick.Automaton()
        for token in self._ids:
            if token in self._born or len(token.removesuffix(_END)) == 1:
                self._matches.add_word(token, token)
        self._matches.make_automaton()
        self._compatible: dict[tuple[str, str], bool] = {}
        self._bytes = printable_bytes()
        self._split = regex.compile(definition["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self._specials = regex.compile("(" + "|".join(map(regex.escape, self._special)) + ")")

    def _fits(self, left: str, right: str) -> bool:
        """Whether `left` and `right` stay apart when their characters are merged in rank order."""
        key = left, right
        known = self._compatible.get(key)
        if known is None:
            known = self._compatible[key] = self._stay_apart(left, right)
            if len(self._compatible) > 1_000_000:
                self._compatible.clear()
        return known

    def _stay_apart(self, left: str, right: str) -> bool:
        # Go back in time from the finished tokens: the one merged last is split first. At each
        # step the two parts that touch existed together until the earlier of their own merges.
        left_until = right_until = _NEVER
        while True:
            rank = self._rank.get((left, right), _NEVER)
            if rank < left_until and rank <= right_until and rank < _NEVER:
                return False
            born_left, born_right = self._born.get(left, -1), self._born.get(right, -1)
            if born_left < 0 and born_right < 0:
                return True
            if born_left > born_right:
                left_until, left = born_left, self._parts[left][1]
            else:
                right_until, right = born_right, self._parts[right][0]

    def encode_word(self, word: str) -> list[str]:
        """Tokens of one pre-token, written in the vocabulary's characters."""
        marked = word + _END
        if marked in self._ids and marked in self._born:
            return [marked]
        size = len(marked)
        last: list[str | None] = [None] * (size + 1)
        last[size - 1] = ""  # the last character and the mark are one symbol, so no token ends between them
        for at, token in self._matches.iter(marked):
            if last[at + 1] is None:
                before = at + 1 - len(token)
                if before == 0 or (last[before] and self._fits(last[before], token)):
                    last[at + 1] = token
        tokens, at = [], size
        while at:
            token = last[at]
            if token is None:
                raise ValueError(f"the vocabulary cannot write {word!r}")
            tokens.append(token)
            at -= len(token)
        return tokens[::-1]

    def encode(self, text: str) -> list[int]:
        """Ids of a text; the names of special tokens inside it count as those tokens."""
        ids: list[int] = []
        for part in self._specials.split(text) if self._special else (text,):
            if part in self._special:
                ids.append(self._special[part])
                continue
            plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            for word in self._split.findall(plain):
                written = "".join(map(self._bytes.__getitem__, word.encode("utf-8")))
                ids.extend(map(self._ids.__getitem__, self.encode_word(written)))
        return ids

    def write(self, ids: Iterable[int]) -> str:
        """The ids in decimal, joined by spaces."""
        return " ".join(map(self._digits.__getitem__, ids))

    def decode(self, ids: Iterable[int]) -> str:
        """The tokens' names joined by spaces, as the library decodes without a decoder."""
        return " ".join(map(self.names.__getitem__, ids))


@lru_cache(maxsize=2)
def _encoder(definition_name: str, remembered: int) -> tuple[PairEncoder, ChunkMemory]:
    with open(SparkFiles.get(definition_name), encoding="utf-8") as file:
        encoder = PairEncoder(json.load(file))
    give_back_memory()

    return encoder, ChunkMemory(lambda chunk: tuple(encoder.encode(chunk)), remembered)


def _ids_of(memory: ChunkMemory, texts: pa.Array) -> Iterator[list[int]]:
    for text in texts:
        yield list(chain.from_iterable(memory.of(chunks_of(text.as_py() or ""))))


def encode_documents(docs: DataFrame, definition_path: str, text: str = "text", remembered: int = REMEMBERED_CHUNKS) -> DataFrame:
    """`docs` with `token_ids` and the text they decode to, `decoded`.

    A null or empty text has no ids and decodes to an empty text. Each task remembers
    up to `remembered` chunks; fewer take less memory and more time. Columns of those
    names that `docs` already has are replaced.
    """
    name = share_file(docs.sparkSession, definition_path)
    kind = pa.struct([("token_ids", pa.list_(pa.int32())), ("decoded", pa.string())])

    def encode_some(encoder: PairEncoder, memory: ChunkMemory, texts: pa.Array) -> pa.Array:
        ids = list(_ids_of(memory, texts))
        return pa.StructArray.from_arrays([pa.array(ids, pa.list_(pa.int32())), pa.array(map(encoder.decode, ids), pa.string())], fields=list(kind))

    @F.arrow_udf("struct<token_ids:array<int>,decoded:string>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, memory = _encoder(name, remembered)
        try:
            for texts in batches:
                # Results leave the worker in small parts, as ids and decoded text take more room than the texts.
                for begin in range(0, len(texts), 256):
                    yield encode_some(encoder, memory, texts.slice(begin, 256))
        finally:
            # Spark keeps idle workers, and stages that follow need the memory.
            del encoder, memory
            _encoder.cache_clear()
            give_back_memory()

    out = docs.withColumn("__encoded", encoded(F.col(text)))
    return out.withColumns({c: F.col("__encoded")[c] for c in ("token_ids", "decoded")}).drop("__encoded")


def encoding_digests(docs: DataFrame, definition_path: str, text: str = "text") -> DataFrame:
    """`docs` with the number of tokens and SHA-256 digests of the ids and of the decoded text.

    The same encoding as `encode_documents`, for checks that need not move the ids.
    """
    name = share_file(docs.sparkSession, definition_path)

    @F.arrow_udf("struct<n_tokens:long,ids_sha256:string,decoded_sha256:string>")
    def digests(texts: pa.Array) -> pa.Array:
        digest = lambda value: hashlib.sha256(value.encode()).hexdigest()
        encoder, memory = _encoder(name, REMEMBERED_CHUNKS)
        rows = [(len(ids), digest(encoder.write(ids)), digest(encoder.decode(ids))) for ids in _ids_of(memory, texts)]
        counts, of_ids, of_text = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_text, pa.string())],
            ["n_tokens", "ids_sha256", "decoded_sha256"],
        )

    out = docs.withColumn("__digests", digests(F.col(text)))
    names = ("n_tokens", "ids_sha256", "decoded_sha256")
    return out.withColumns({c: F.col("__digests")[c] for c in names}).drop("__digests")
