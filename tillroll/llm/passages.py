"""Removal of passages that occur more than once in a corpus."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm import tally
from tillroll.llm.words import Words, split_words, windows

SPAN = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))


def _without(words: Words, doc: int, spans: list[tuple[int, int]]) -> bytes:
    """A text without the words of its spans; what separates kept words stays."""
    low, high = int(words.offsets[doc]), int(words.offsets[doc + 1])
    first, last = int(words.first[doc]), int(words.first[doc + 1])
    kept, at = [], low
    for start, end in spans:
        kept.append(words.data[at : words.start[first + start]].tobytes())
        at = int(words.start[first + end]) if first + end < last else high
    return b"".join([*kept, words.data[at:high].tobytes()])


def remove_repeated_passages(docs: DataFrame, width: int = 35, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Cut from every text the words covered by a window of width words that also starts
    anywhere else in the corpus, in the same text included.

    Every window of the corpus gets a Rabin-Karp hash; Spark counts the hashes
    (``tally.count_chunks``), and overlapping repeated windows merge into maximal spans.
    Windows are judged on the input, so every copy of a passage goes.

    Returns the input's columns with the text cut, n_words and n_removed (long) and
    removed, the spans cut, in words from 0, end exclusive. These names replace columns
    of the same name. A null text stays null and has no words; a text shorter than a
    window is kept whole; repeated rows count as copies of each other. Two different
    windows are taken for the same only if a 64-bit hash and a bucket both agree.
    """
    added = ["n_words", "n_removed", "removed"]
    docs = docs.drop(*added)
    chunked, buckets = tally.deal_chunks(docs, text, key)
    schema = T.StructType([*chunked.schema.fields, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()), T.StructField("removed", SPAN)])

    def hashes(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        found = windows(split_words(table[text]), width)
        return found.hash, found.check

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        words = split_words(table[text])
        found = windows(words, width)
        asked = tally.question(found.hash, found.check, buckets)
        again = ((asked.times > 1) | (tally.spread_of(asked, answers) > 1))[asked.place]
        change = np.zeros(len(words.hash) + 1, dtype=np.int64)
        np.add.at(change, found.at[again], 1)
        np.add.at(change, found.at[again] + width, -1)
        covered = np.cumsum(change[:-1]) > 0
        opens, closes = covered.copy(), covered.copy()
        opens[1:] &= ~covered[:-1]
        closes[:-1] &= ~covered[1:]
        edges = words.first[:-1][np.diff(words.first) > 0]
        opens[edges] = covered[edges]
        closes[edges[1:] - 1] = covered[edges[1:] - 1]
        opens, closes = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        doc = np.searchsorted(words.first, opens, side="right") - 1
        spans: list[list[tuple[int, int]]] = [[] for _ in range(len(table))]
        for d, start, end in zip(doc.tolist(), (opens - words.first[doc]).tolist(), (closes - words.first[doc]).tolist()):
            spans[d].append((start, end))
        texts = table[text].to_pylist()
        for d in set(doc.tolist()):
            texts[d] = _without(words, d, spans[d]).decode()
        total = np.concatenate([[0], np.cumsum(covered)])
        columns = {name: table[name] for name in table.column_names} | {text: pa.array(texts, pa.string())}
        return pa.table(
            columns
            | {
                "n_words": pa.array(np.diff(words.first)),
                "n_removed": pa.array(np.diff(total[words.first])),
                "removed": pa.array([[{"start": a, "end": b} for a, b in s] for s in spans], pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
            }
        )

    answers = tally.count_chunks(chunked, hashes, buckets)
    return chunked.groupBy(tally.CHUNK).cogroup(answers.groupBy(tally.CHUNK)).applyInArrow(cut, schema).drop(tally.CHUNK)


def repeated_passage_report(docs: DataFrame, width: int = 35) -> DataFrame:
    """Per document the words found and removed, and a digest of the kept words."""
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return remove_repeated_passages(docs.select("doc_id", "text"), width).select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))
