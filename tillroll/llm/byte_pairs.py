"""Byte-level byte-pair encoding with a segment tree of pair ranks, and its decoding."""

from __future__ import annotations

import base64
from array import array
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Cuts a text into the pieces that are encoded separately.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters that are cut into pieces before their new pieces are merged together.
GROUP_CHARS = 1 << 19
#: Encoded pieces that a task remembers.
MEMORY = 400_000
#: Positions of all trees that are built at once.
POSITIONS = 1 << 16
#: Fewer pieces than this, such as very long words, are merged one by one.
FEW = 32
NO_PAIR = np.iinfo(np.int64).max


class BytePairs:
    """Encoder and decoder for a file of base64 tokens and their ranks."""

    def __init__(self, file: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file.splitlines())}
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.byte = np.array([ranks[bytes([i])] for i in range(256)], dtype=np.int64)
        self.size = max(self.tokens) + 1
        pairs = sorted(
            (ranks[token[:i]] * self.size + ranks[token[i:]], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        )
        self.pair, self.rank = (np.array(x, dtype=np.int64) for x in zip(*pairs))
        self.pieces = regex.compile(PATTERN).findall
        self.known: dict[str, bytes] = {}

    def ranks_of(self, left: np.ndarray, right: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
        """rank * size + position of each pair that merges, so that the least is the
        leftmost of the lowest rank."""
        pair = left * self.size + right
        found = np.minimum(np.searchsorted(self.pair, pair), len(self.pair) - 1)
        return np.where(self.pair[found] == pair, self.rank[found] * size + at, NO_PAIR)

    def merge(self, pieces: list[bytes], size: int) -> np.ndarray:
        """Tokens of pieces of at most size bytes, side by side; -1 where none is left.

        Each row has a tree whose leaves are the pairs that begin at its bytes and whose
        nodes hold their minimum. A merge takes the root and updates three leaves: the
        merged pair's, its right neighbour's and its left neighbour's.
        """
        rows = np.arange(len(pieces))
        length = np.fromiter(map(len, pieces), np.int64, len(pieces))
        inside = np.arange(size) < length[:, None]
        token = np.full((len(pieces), size + 1), -1, dtype=np.int64)
        token[:, :-1][inside] = self.byte[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
        after = np.tile(np.arange(1, size + 2), (len(pieces), 1))
        before = np.tile(np.arange(-1, size + 1), (len(pieces), 1))
        tree = np.full((len(pieces), 2 * size), NO_PAIR)
        both = token[:, 1:] >= 0
        row, at = np.nonzero(both)
        tree[row, size + at] = self.ranks_of(token[row, at], token[row, at + 1], at, size)
        node = size
        while node > 1:
            tree[:, node // 2 : node] = np.minimum(tree[:, node : 2 * node : 2], tree[:, node + 1 : 2 * node : 2])
            node //= 2

        def put(row: np.ndarray, at: np.ndarray, value: np.ndarray | int) -> None:
            node = at + size
            tree[row, node] = value
            for _ in range(size.bit_length() - 1):
                node = node >> 1
                tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])

        while True:
            least = tree[rows, 1]
            live = least != NO_PAIR
            rows, least = rows[live], least[live]
            if not len(rows):
                return token[:, :-1]
            merged, at = np.divmod(least, size)
            right = after[rows, at]
            follow = after[rows, right]
            token[rows, at] = merged
            token[rows, right] = -1
            after[rows, at] = follow
            before[rows, np.minimum(follow, size)] = at
            put(rows, right, NO_PAIR)
            follow = np.minimum(follow, size)
            put(rows, at, np.where(token[rows, follow] >= 0, self.ranks_of(merged, token[rows, follow], at, size), NO_PAIR))
            left = before[rows, at]
            has = left >= 0
            put(rows[has], left[has], self.ranks_of(token[rows[has], left[has]], merged[has], left[has], size))

    def merge_one(self, piece: bytes, size: int) -> np.ndarray:
        """Tokens of one piece of at most size bytes, by the same tree in plain integers."""
        pairs, ranks, tokens = memoryview(self.pair), memoryview(self.rank), self.size
        none = int(NO_PAIR)
        first = self.byte[np.frombuffer(piece, dtype=np.uint8)]
        leaves = np.full(2 * size, NO_PAIR)
        leaves[size : size + len(piece) - 1] = self.ranks_of(first[:-1], first[1:], np.arange(len(piece) - 1), size)
        node = size
        while node > 1:
            leaves[node // 2 : node] = np.minimum(leaves[node : 2 * node : 2], leaves[node + 1 : 2 * node : 2])
            node //= 2
        tree, token = array("q", leaves.tobytes()), array("q", first.tobytes())
        after, before = array("q", range(1, len(piece) + 1)), array("q", range(-1, len(piece) - 1))

        def put(at: int, left: int, right: int) -> None:
            """Set a leaf to its pair's rank, and the nodes above it as far as they change."""
            value = none
            if right >= 0:
                pair = left * tokens + right
                found = bisect_left(pairs, pair)
                if found < len(pairs) and pairs[found] == pair:
                    value = ranks[found] * size + at
            node = at + size
            while node and tree[node] != value:
                tree[node] = value
                other = tree[node ^ 1]
                node >>= 1
                if other < value:
                    value = other

        while tree[1] != none:
            merged, at = divmod(tree[1], size)
            right = after[at]
            follow = after[right]
            token[at], token[right], after[at] = merged, -1, follow
            put(right, 0, -1)
            if follow < len(token):
                before[follow] = at
            put(at, merged, token[follow] if follow < len(token) else -1)
            if before[at] >= 0:
                put(before[at], token[before[at]], merged)
        left = np.frombuffer(token, dtype=np.int64)
        return left[left >= 0]

    def learn(self, pieces: list[str]) -> None:
        """Encode pieces and remember their tokens as little-endian 32-bit integers."""
        coded = sorted(((piece.encode(), piece) for piece in pieces), key=lambda x: len(x[0]))
        start = 0
        while start < len(coded):
            size = max(2, 1 << (len(coded[start][0]) - 1).bit_length())
            end = start
            while end < len(coded) and end - start < max(1, POSITIONS // size) and len(coded[end][0]) <= size:
                end += 1
            if end - start < FEW:
                self.known.update((piece, self.merge_one(code, size).astype("<u4").tobytes()) for code, piece in coded[start:end])
                start = end
                continue
            token = self.merge([x[0] for x in coded[start:end]], size)
            left = token >= 0
            flat = token[left].astype("<u4").tobytes()
            ends = (np.cumsum(left.sum(axis=1)) * 4).tolist()
            self.known.update(zip((x[1] for x in coded[start:end]), map(lambda a, b: flat[a:b], [0, *ends], ends)))
            start = end

    def encode(self, texts: list[str]) -> list[bytes]:
        """The tokens of each text, as little-endian 32-bit integers."""
        if len(self.known) > MEMORY:
            self.known = {}
        pieces = [self.pieces(text) for text in texts]
        self.learn(list({x for found in pieces for x in found if x not in self.known}))
        return [b"".join(map(self.known.__getitem__, found)) for found in pieces]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


@lru_cache(maxsize=2)
def byte_pairs(file: bytes) -> BytePairs:
    return BytePairs(file)


def text_groups(texts: pa.Array, most: int) -> Iterator[list[str]]:
    """Consecutive texts of about most characters together; nulls are empty."""
    group, size = [], 0
    for value in texts:
        group.append(value.as_py() or "")
        size += len(group[-1])
        if size > most:
            yield group
            group, size = [], 0
    yield group


def _map_column(df: DataFrame, source: str, target: str, function) -> DataFrame:
    """Add a binary column computed from another for each batch of rows."""
    df = df.drop(target)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(function(batch[source]), pa.binary())], [*batch.schema.names, target])

    return df.mapInArrow(add, T.StructType([*df.schema.fields, T.StructField(target, T.BinaryType())]))


def encode_texts(docs: DataFrame, file: bytes, text: str = "text") -> DataFrame:
    """Add token_ids, the text's tokens as little-endian unsigned 32-bit integers.

    file: lines of a base64 token and its rank. Strings that look like special tokens are
    ordinary text. A null text is encoded as an empty one. An existing column token_ids
    is replaced.
    """
    return _map_column(docs, text, "token_ids", lambda texts: [ids for group in text_groups(texts, GROUP_CHARS) for ids in byte_pairs(file).encode(group)])


def decode_tokens(tokens: DataFrame, file: bytes) -> DataFrame:
    """Add decoded, the bytes that token_ids stand for; null where token_ids is null."""
    return _map_column(tokens, "token_ids", "decoded", lambda ids: [None if x is None else byte_pairs(file).decode(x) for x in ids.to_pylist()])


def encoding_report(docs: DataFrame, file: bytes) -> DataFrame:
    """Tokens of every document, with digests of their ids and of what they decode to."""
    decoded = decode_tokens(encode_texts(docs.select("doc_id", "text"), file).drop("text"), file)
    return decoded.select(
        "doc_id",
        F.floor(F.octet_length("token_ids") / 4).alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
