"""How widely hashes are spread over a corpus, counted by Spark in packed form.

Texts are dealt into chunks. Each chunk sends its distinct hashes, packed by bucket, to
the task of that bucket, which counts in how many chunks each hash occurs and answers
every chunk in the order of its question. A hash that fills the corpus costs one entry a
chunk, so no bucket grows hot, and a row is never made for each hash unless there are
more buckets than hashes in a chunk.

The bucket is taken from a second hash, so two different windows are confused only if
both their 64-bit hash and their bucket agree.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Column that holds the chunk of a text, and the text bytes a chunk holds on average.
CHUNK = "_chunk_of_texts"
CHUNK_BYTES = 4 << 20
#: Text bytes whose distinct hashes one bucket counts on average.
BUCKET_BYTES = 12 << 20

Hashes = Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]


def deal_chunks(docs: DataFrame, text: str, key: str) -> tuple[DataFrame, int]:
    """Add the chunk of each row, by a hash of key and text; also the number of buckets.

    Chunks and buckets grow in number with the bytes of text, not in size.
    """
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    least = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = max(least, size // CHUNK_BYTES + 1)
    chunk = F.pmod(F.xxhash64(F.col(key).cast("string"), text), F.lit(chunks))
    return docs.withColumn(CHUNK, chunk), max(least, size // BUCKET_BYTES + 1)


class Question(NamedTuple):
    """The distinct hashes of a chunk in the order in which they are asked about."""

    hash: np.ndarray
    cut: np.ndarray  # where each bucket's hashes begin, and the end
    place: np.ndarray  # for each given hash, its index in hash
    times: np.ndarray  # how often each distinct hash was given


def question(hashes: np.ndarray, check: np.ndarray, buckets: int) -> Question:
    value, index, inverse, times = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
    bucket = (check[index] % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    rank = np.empty(len(order), dtype=np.int64)
    rank[order] = np.arange(len(order))
    cut = np.searchsorted(bucket[order], np.arange(buckets + 1))
    return Question(value[order], cut, rank[inverse], times[order])


def packed(values: np.ndarray, cut: np.ndarray) -> pa.Array:
    """Slices of an array as binary values."""
    where = pa.py_buffer((cut * values.itemsize).astype(np.int32))
    return pa.Array.from_buffers(pa.binary(), len(cut) - 1, [None, where, pa.py_buffer(np.ascontiguousarray(values))])


def count_chunks(chunked: DataFrame, hashes: Hashes, buckets: int) -> DataFrame:
    """Per chunk and bucket, one byte for each hash asked about: the bit length of the
    number of chunks that hold it (1: only this one). Buckets with only ones are left out.
    """

    def ask(table: pa.Table) -> pa.Table:
        asked = question(*hashes(table), buckets)
        full = np.flatnonzero(np.diff(asked.cut))
        chunk = pa.repeat(table[CHUNK][0], len(full))
        cut = np.append(asked.cut[full], asked.cut[-1])
        return pa.table([chunk, pa.array(full.astype(np.int32)), packed(asked.hash, cut)], [CHUNK, "bucket", "hashes"])

    def answer(table: pa.Table) -> pa.Table:
        asked = table["hashes"].combine_chunks()
        if isinstance(asked, pa.ChunkedArray):
            asked = pa.concat_arrays(asked.chunks)
        _, where, data = asked.buffers()
        cut = np.frombuffer(where, dtype=np.int32)[asked.offset : asked.offset + len(asked) + 1] // 8
        _, inverse, chunks = np.unique(np.frombuffer(data, dtype=np.uint64)[cut[0] : cut[-1]], return_inverse=True, return_counts=True)
        spread = np.frexp(chunks.astype(np.float64))[1].astype(np.uint8)[inverse]
        cut = cut - cut[0]
        wide = np.maximum.reduceat(spread, cut[:-1]) > 1
        return pa.table([table[CHUNK], table["bucket"], packed(spread, cut)], [CHUNK, "bucket", "spread"]).filter(pa.array(wide))

    asked = chunked.groupBy(CHUNK).applyInArrow(ask, f"{CHUNK} long, bucket int, hashes binary")
    return asked.groupBy("bucket").applyInArrow(answer, f"{CHUNK} long, bucket int, spread binary")


def spread_of(asked: Question, answers: pa.Table) -> np.ndarray:
    """For each distinct hash of a question, the bit length of the number of chunks."""
    spread = np.ones(len(asked.hash), dtype=np.uint8)
    for bucket, found in zip(answers["bucket"].to_pylist(), answers["spread"].to_pylist()):
        spread[asked.cut[bucket] : asked.cut[bucket + 1]] = np.frombuffer(found, dtype=np.uint8)
    return spread
