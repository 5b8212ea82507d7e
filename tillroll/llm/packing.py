"""Packing of tokenised documents into sequences of fixed length, by minimum bin slack."""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.byte_pairs import PATTERN
from tillroll.plans.workspace import Workspace

#: Pieces of one length that one task numbers, on average.
NUMBERED = 200_000


@lru_cache(maxsize=2)
def library_encoder(file: bytes):
    """A tiktoken encoder with the vocabulary and special strings of a ``tokenizers`` file
    for byte-level pairs; both libraries give the same ids, this one several times faster."""
    import tiktoken

    settings = json.loads(file)
    special = {x["content"]: x["id"] for x in settings["added_tokens"]}
    # The vocabulary writes bytes that are no printable Latin-1 sign as characters from 256 on.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    ranks = {bytes(letters[c] for c in token): i for token, i in settings["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("from-file", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


def document_pieces(docs: DataFrame, file: bytes, capacity: int, end: int, text: str, key: str) -> DataFrame:
    """Tokenise every document, end it with the token end, and cut it into pieces."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(file)
        for batch in batches:
            row, piece, start, length, crc = [], [], [], [], []
            for i, value in enumerate(batch[text]):
                ids = np.append(encoder.encode_to_numpy(value.as_py() or "", allowed_special="all"), end).astype("<u4")
                at = 0
                for k in range(-(-len(ids) // capacity)):
                    stop = len(ids) - (-(-len(ids) // capacity) - k - 1) * capacity
                    row.append(i)
                    piece.append(k)
                    start.append(at)
                    length.append(stop - at)
                    crc.append(zlib.crc32(ids[at:stop]))
                    at = stop
            columns = [batch[key].take(pa.array(row, pa.int32())), pa.array(piece, pa.int32()), *(pa.array(x, pa.int64()) for x in (start, length, crc))]
            yield pa.RecordBatch.from_arrays(columns, [key, "piece", "start", "length", "ids_crc32"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(cut, f"{key} {kind}, piece int, start long, length long, ids_crc32 long")


def fullest(counts: np.ndarray, capacity: int) -> list[tuple[int, int]]:
    """The longest piece left and the pieces that leave least slack beside it, as
    (length, times), by subset sums kept as bits of one integer for each length."""
    longest = int(np.flatnonzero(counts)[-1])
    room = capacity - longest
    lengths = [int(x) for x in np.flatnonzero(counts[: room + 1])[::-1]]
    mask, reach = (1 << (room + 1)) - 1, [1]
    for length in lengths:
        now = reach[-1]
        left = min(int(counts[length]) - (length == longest), room // length)
        step = 1
        while left > 0:
            take = min(step, left)
            now |= (now << (take * length)) & mask
            left -= take
            step *= 2
        reach.append(now)
        if now >> room & 1:
            break
    total = reach[-1].bit_length() - 1
    chosen = {longest: 1}
    for length, before in zip(reversed(lengths[: len(reach) - 1]), reversed(reach[:-1])):
        while not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + 1
            total -= length
    return sorted(chosen.items(), reverse=True)


def plan_sequences(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Rows (length, first, times, sequence, offset): the pieces of a length numbered from
    first on go, times of them to each sequence from sequence on, to the given offset.

    The fullest combination is repeated as long as its pieces last, so the work depends on
    the number of different lengths, not on the number of pieces.
    """
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in counts.items():
        left[length] = n
    used, plan, sequence = np.zeros_like(left), [], 0
    while left.any():
        combination = fullest(left, capacity)
        repeats = min(int(left[length]) // times for length, times in combination)
        offset = 0
        for length, times in combination:
            plan.append((length, used[length], times, sequence, offset))
            used[length] += times * repeats
            left[length] -= times * repeats
            offset += times * length
        sequence += repeats
    return np.array(sorted(plan), dtype=np.int64).reshape(-1, 5)


def pack_documents(docs: DataFrame, file: bytes, capacity: int = 1024, end: int = 2, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Pack all documents into as few sequences of at most capacity tokens as it can.

    A document is its tokens by the ``tokenizers`` file and the token end. One longer than
    capacity is cut into full pieces, of which the first may be shorter. Sequences are
    filled one combination of lengths after the other (``plan_sequences``); only the count
    of each length leaves the executors.

    Returns one row a piece: key, piece (from 0), start (its document's tokens before it),
    length, ids_crc32 (of the ids as little-endian unsigned 32-bit integers), sequence_id
    and offset. A null text is empty and still has its end token. Repeated rows are packed
    as often as they occur.
    """
    work = Workspace(docs.sparkSession, "packing")
    pieces = work.save(document_pieces(docs, file, capacity, end, text, key), "pieces")
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    plan = plan_sequences(counts, capacity)

    # Pieces of a length are numbered in parts, so that a common length is no single task.
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), sum(counts.values()) // NUMBERED + 1)
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64(key, "piece", "ids_crc32"), F.lit(parts)))
    sizes = dealt.groupBy("length", "part").count()
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base"))
    within = Window.partitionBy("length", "part").orderBy(key, "piece", "ids_crc32")
    numbered = dealt.withColumn("place", F.row_number().over(within) - 1).join(sizes, ["length", "part"])
    numbered = numbered.select(key, "piece", "start", "length", "ids_crc32", (F.col("base") + F.col("place")).alias("number"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Lengths and numbers as one ascending value, to find a piece's row of the plan.
        span = int(plan[:, 1].max(initial=0)) + max(counts.values(), default=0) + 1
        starts = plan[:, 0] * span + plan[:, 1]
        for batch in batches:
            length, number = (batch[name].to_numpy() for name in ("length", "number"))
            _, first, times, sequence, offset = plan[np.searchsorted(starts, length * span + number, side="right") - 1].T
            repeat, inside = np.divmod(number - first, times)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sequence + repeat), pa.array(offset + inside * length)], [*batch.schema.names[:-1], "sequence_id", "offset"])

    kind = docs.schema[key].dataType.simpleString()
    return numbered.mapInArrow(place, f"{key} {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
