"""Token counts of documents, without keeping the tokens.

Texts are split at safe boundaries (see `chunks`), and a text's count is the sum over
its chunks. The tokenizer only sees chunks that are new to the worker.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.llm.chunks import ChunkMemory, chunks_of

#: Chunks that each Python worker remembers: about 170 MB.
REMEMBERED_CHUNKS = 1_000_000


def share_file(spark, path: str) -> str:
    """Ship a small file to every executor; returns the name tasks find it under."""
    name = path.rstrip("/").rsplit("/", 1)[-1]
    spark.sparkContext.addFile(path)
    return name


@lru_cache(maxsize=2)
def _lengths(tokenizer_name: str) -> ChunkMemory:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(SparkFiles.get(tokenizer_name))
    tokenizer.no_truncation()
    tokenizer.no_padding()

    # One chunk at a time: the library's batches start threads of their own, and a task has one core.
    return ChunkMemory(lambda chunk: len(tokenizer.encode(chunk, add_special_tokens=False)), REMEMBERED_CHUNKS)


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 512, text: str = "text") -> DataFrame:
    """`docs` with `n_bytes` (UTF-8), `n_tokens` and `over_limit` (more than `limit` tokens).

    `tokenizer_path` names a tokenizer definition file of the `tokenizers` library.
    No begin, end or padding tokens are added. A null or empty text has 0 tokens.
    Columns of those three names that `docs` already has are replaced.
    """
    name = share_file(docs.sparkSession, tokenizer_path)

    @F.arrow_udf("long")
    def token_count(texts: pa.Array) -> pa.Array:
        lengths = _lengths(name)
        return pa.array([sum(lengths.of(chunks_of(t.as_py() or ""))) for t in texts], pa.int64())

    return (
        docs.withColumn("n_bytes", F.coalesce(F.octet_length(text), F.lit(0)).cast("long"))
        .withColumn("n_tokens", token_count(F.col(text)))
        .withColumn("over_limit", F.col("n_tokens") > limit)
    )
