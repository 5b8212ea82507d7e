"""Exact token counts without merging the words that are tokens themselves."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Words whose counts a task remembers besides the whole tokens.
MEMORY = 400_000


class TokenCounter(dict):
    """Tokens per word, for a tokenizer of lower-cased words with an end-of-word suffix.

    Holds 1 for every vocabulary string that the tokenizer itself encodes as one token;
    other words are merged by the tokenizer when they first occur.
    """

    def __init__(self, file: bytes):
        from tokenizers import Tokenizer

        settings = json.loads(file)
        suffix = settings["model"]["end_of_word_suffix"]
        pattern = settings["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.tokenizer = Tokenizer.from_str(file.decode())
        self.words = regex.compile(pattern).findall
        self.special = re.compile("|".join(re.escape(x["content"]) for x in settings["added_tokens"]))
        ends = [i for token, i in settings["model"]["vocab"].items() if token.endswith(suffix)]
        from tokenizers.decoders import ByteLevel

        decoder = ByteLevel()
        strings = [decoder.decode([self.tokenizer.id_to_token(i).removesuffix(suffix)]) for i in ends]
        coded = self.tokenizer.encode_batch(strings, add_special_tokens=False)
        super().__init__((s, 1) for s, i, c in zip(strings, ends, coded) if c.ids == [i] and self.words(s) == [s])
        self.whole = len(self)

    def __missing__(self, word: str) -> int:
        if len(self) > self.whole + MEMORY:
            for old in list(self)[self.whole :]:
                del self[old]
        self[word] = n = len(self.tokenizer.encode(word, add_special_tokens=False).ids)
        return n

    def normal(self, text: str) -> str:
        """The tokenizer's normal form; white space is left, as it only separates words."""
        return text.lower() if PLAIN(text) else self.tokenizer.normalizer.normalize_str(text)

    def count(self, text: str) -> int:
        parts = self.special.split(text)
        return len(parts) - 1 + sum(sum(map(self.__getitem__, self.words(self.normal(part)))) for part in parts)


#: Texts of Latin letters and common signs, which need no composing.
PLAIN = re.compile(r"[\x00-ɏ]*\Z").match


@lru_cache(maxsize=2)
def token_counter(file: bytes) -> TokenCounter:
    return TokenCounter(file)


def count_tokens(docs: DataFrame, file: bytes, text: str = "text") -> DataFrame:
    """Add n_tokens, the length of the text's encoding without added begin or end tokens.

    file: contents of a ``tokenizers`` JSON file that lower-cases texts, cuts them by a
    pattern and marks word ends. Its special strings count as one token each, as the
    library reads them. A null or blank text has no tokens. An existing column n_tokens
    is replaced.
    """
    docs = docs.drop("n_tokens")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(file)
        for batch in batches:
            counts = [counter.count(value.as_py() or "") for value in batch[text]]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(counts, pa.int64())], [*batch.schema.names, "n_tokens"])

    return docs.mapInArrow(add, T.StructType([*docs.schema.fields, T.StructField("n_tokens", T.LongType())]))


def token_count_report(docs: DataFrame, file: bytes, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more tokens than limit."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    return count_tokens(docs.select("doc_id", "text"), file).select("doc_id", size, "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
