"""Near-copies of documents by the Jaccard similarity of their word shingles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.frames import spread_join
from tillroll.llm import tally
from tillroll.llm.components import connected_components
from tillroll.llm.words import WINDOW_BASE, mix, powers, split_words, windows
from tillroll.plans.workspace import Workspace

#: Token orders whose prefixes two documents must share.
ORDERS = 3
#: Documents that one task compares with each other.
BLOCK = 1024


def _shingles(table: pa.Table, text: str, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, second hash and row of each shingle of a table of texts, repeats included."""
    words = split_words(table[text], lower=True)
    found = windows(words, width)
    row = np.searchsorted(words.first, found.at, side="right") - 1
    parts = [(found.hash, found.check, row)]
    count = np.diff(words.first)
    for n in range(1, width):
        short = np.flatnonzero(count == n)
        each = words.hash[words.first[short][:, None] + np.arange(n)]
        whole = mix((each * powers(WINDOW_BASE, n)[0][:n]).sum(axis=1, dtype=np.uint64) + np.uint64(n))
        parts.append((whole, mix(whole), short))
    return tuple(np.concatenate(x) for x in zip(*parts))


def _slices(values: np.ndarray, sizes: np.ndarray, kind: pa.DataType) -> pa.Array:
    """A list array of consecutive slices."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), pa.array(values.view(np.int64), kind))


def shingle_sets(docs: DataFrame, width: int, percent: int, text: str, key: str) -> DataFrame:
    """Per document n_shingles and set_key, a hash of its set (null if empty). One document
    of each distinct set and chunk also has its sorted tokens and, for each order, the
    prefix tokens it shares with any other document, unless an order leaves none.

    A set of n tokens can reach the similarity only with sets that hold one of its first
    n - ceil(percent * n / 100) + 1 tokens, in whatever order all sets are read. Every
    order here puts tokens of few chunks first, and breaks ties by a hash of its own.
    """
    chunked, buckets = tally.deal_chunks(docs.select(key, text), text, key)

    def hashes(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return _shingles(table, text, width)[:2]

    def sets(table: pa.Table, answers: pa.Table) -> pa.Table:
        found, check, row = _shingles(table, text, width)
        asked = tally.question(found, check, buckets)
        pair = np.unique(row * len(asked.hash) + asked.place) if len(found) else np.zeros(0, np.int64)
        row, token = np.divmod(pair, max(len(asked.hash), 1))
        size = np.bincount(row, minlength=len(table))
        first = np.concatenate([[0], np.cumsum(size)])
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(asked.hash[token] ^ np.uint64(0x5851F42D4C957F2D)))])
        set_key = mix(total[first[1:]] - total[first[:-1]] + size.astype(np.uint64)).view(np.int64)
        _, one = np.unique(set_key, return_index=True)
        chosen = np.zeros(len(table), dtype=bool)
        chosen[one] = True
        chosen &= size > 0
        inside = chosen[row]
        row, token = row[inside], token[inside]
        spread = tally.spread_of(asked, answers)
        # The documents of this chunk that hold each token, one for each distinct set.
        shared = (spread > 1) | (np.bincount(token, minlength=len(asked.hash)) > 1)
        rarity = np.where(shared, spread.astype(np.int64) + 1, 0)
        length = size - (percent * size + 99) // 100 + 1
        start = np.concatenate([[0], np.cumsum(np.where(chosen, size, 0))])
        prefixes = []
        for turn in range(ORDERS):
            tie = mix(asked.hash + np.uint64(turn + 1))
            rank = np.empty(len(tie), dtype=np.int64)
            rank[np.lexsort((tie, rarity))] = np.arange(len(tie))
            order = np.lexsort((rank[token], row))
            place = np.arange(len(order)) - start[row[order]]
            order = order[(place < length[row[order]]) & shared[token[order]]]
            prefixes.append((row[order], asked.hash[token[order]]))
        for prefix, _ in prefixes:
            chosen &= np.bincount(prefix, minlength=len(table)) > 0
        none = pa.array(~chosen)
        columns = {key: table[key], "n_shingles": pa.array(size.astype(np.int64)), "set_key": pa.array(set_key, mask=size == 0)}
        for name, (owner, value) in zip(["tokens", *(f"prefix{turn}" for turn in range(ORDERS))], [(row, asked.hash[token]), *prefixes]):
            inside = chosen[owner]
            lists = _slices(value[inside], np.bincount(owner[inside], minlength=len(table)), pa.int64())
            columns[name] = pa.ListArray.from_arrays(lists.offsets, lists.values, mask=none)
        return pa.table(columns)

    kind = docs.schema[key].dataType.simpleString()
    lists = ", ".join(f"{name} array<long>" for name in ["tokens", *(f"prefix{turn}" for turn in range(ORDERS))])
    answers = tally.count_chunks(chunked, hashes, buckets)
    return chunked.groupBy(tally.CHUNK).cogroup(answers.groupBy(tally.CHUNK)).applyInArrow(sets, f"{key} {kind}, n_shingles long, set_key long, {lists}")


def _lists(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Values of a column of lists, joined, and the row of each."""
    column = column.combine_chunks()
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks)
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    return column.flatten().to_numpy(zero_copy_only=False), np.repeat(np.arange(len(column)), sizes)


def link_block(table: pa.Table, percent: int) -> pa.Table:
    """Compare the sets of one group and hang each on the smallest set it is linked with,
    directly or over others.

    Pairs come from sides a and b of a split group, or from the whole group. Only pairs
    that share a prefix token in every order are compared.
    """
    key = table["set_key"].to_numpy()
    side = table["side"].to_numpy()
    whole = len(np.unique(side)) < 2
    size = table["n_shingles"].to_numpy()
    indexes = []
    for name in ["tokens", *(f"prefix{turn}" for turn in range(ORDERS))]:
        value, row = _lists(table[name])
        _, token = np.unique(value, return_inverse=True)
        indexes.append((token, np.searchsorted(row, np.arange(len(table) + 1)), np.zeros(token.max() + 1, dtype=np.int32)))
    label = np.arange(len(table))
    queries = np.arange(len(table)) if whole else np.flatnonzero(side == 0)
    other = np.ones(len(table), dtype=bool) if whole else side != 0
    for i in queries:
        rest = np.flatnonzero(other & (label != label[i]))
        if whole:
            rest = rest[rest > i]
        for token, cut, mark in indexes[1:]:
            if not len(rest):
                break
            mark[token[cut[i] : cut[i + 1]]] = 1
            rest = rest[np.add.reduceat(mark[token], cut[:-1])[rest] > 0]
            mark[token[cut[i] : cut[i + 1]]] = 0
        if len(rest):
            token, cut, mark = indexes[0]
            mark[token[cut[i] : cut[i + 1]]] = 1
            common = np.add.reduceat(mark[token], cut[:-1])[rest].astype(np.int64)
            mark[token[cut[i] : cut[i + 1]]] = 0
            linked = rest[100 * common >= percent * (size[i] + size[rest] - common)]
            if len(linked):
                groups = np.unique(label[np.append(linked, i)])
                label[np.isin(label, groups)] = groups[0]
    moved = label != np.arange(len(table))
    return pa.table({"u": pa.array(key[moved]), "v": pa.array(key[label[moved]])})


def settled_sets(met: DataFrame, full: DataFrame, percent: int, work: Workspace) -> DataFrame:
    """Compare the smallest set of each group of more than ``BLOCK`` sets with all others:
    links (u, v) within the group of host."""
    sizes = met.groupBy("host").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")).filter("blocks > 1")
    rest = met.join(sizes, "host").filter("set_key != host").select("host", "set_key", F.pmod(F.xxhash64("set_key"), "blocks").alias("block"), F.lit(1).alias("side"))
    blocks = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block")
    first = sizes.select("host", F.col("host").alias("set_key"), blocks, F.lit(0).alias("side"))

    def compare(table: pa.Table) -> pa.Table:
        links = link_block(table, percent)
        return links.append_column("host", pa.repeat(table["host"][0], len(links)))

    dealt = rest.union(first).join(full, "set_key")
    return work.save(dealt.groupBy("host", "block").applyInArrow(compare, "u long, v long, host long"), "settled")


def link_near_copies(docs: DataFrame, width: int = 5, percent: int = 80, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Group documents that are linked, directly or over others, by similar shingle sets.

    A document's set holds its distinct runs of width words, A-Z read as a-z; with fewer
    words, the whole sequence is its one shingle. Two documents are linked when their
    sets' intersection is at least percent hundredths of the union. Candidates must share
    prefix tokens under several global token orders at once; what passes all of these
    filters is compared exactly.

    Returns key, n_shingles and component_id, the smallest key reachable over links, for
    every row. A null or blank text has no shingle and is linked with nothing. Equal sets
    are compared once. In groups of more than ``BLOCK`` sets, all are compared with the
    smallest one first, and what is left in pairs of blocks.
    Rows that repeat a key are judged by their own text. Null keys count as largest, and a
    group of none but null keys has a null component_id.
    """
    work = Workspace(docs.sparkSession, "near-copies")
    sets = work.save(shingle_sets(docs, width, percent, text, key), "sets")
    full = sets.filter("tokens is not null").drop(key).dropDuplicates(["set_key"])

    # Sets that share a prefix token meet at the smallest set that holds it.
    tokens = full.select("set_key", F.explode("prefix0").alias("token"))
    hosts = tokens.groupBy("token").agg(F.min("set_key").alias("host"), F.count("*").alias("n")).filter("n > 1").drop("n")
    met = work.save(tokens.join(hosts, "token").select("host", "set_key").distinct(), "meetings")
    # Sets that are linked with the smallest one of a large group need no comparison with
    # each other, only with those that are not.
    settled = settled_sets(met, full, percent, work)
    inside = settled.select("host", F.col("u").alias("set_key")).union(settled.select("host", "v")).distinct().withColumn("open", F.lit(0))
    known = met.join(inside, ["host", "set_key"], "left").fillna(1, ["open"])
    count = lambda state: F.ceil(F.count_if(F.col("open") == state) / BLOCK)
    blocks = known.groupBy("host").agg(count(1).alias("open_blocks"), count(0).alias("settled_blocks"))
    place = lambda n: F.pmod(F.xxhash64("set_key", F.lit(1)), F.greatest(F.col(n), F.lit(1)))
    own = F.when(F.col("open") == 1, place("open_blocks")).otherwise(F.col("open_blocks") + place("settled_blocks"))
    partners = F.col("open_blocks") + F.when(F.col("open") == 1, F.col("settled_blocks")).otherwise(0)
    dealt = known.join(blocks, "host").filter("open_blocks > 0").select("host", "set_key", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), partners - 1)).alias("with"))
    pairs = dealt.select("host", "set_key", F.least("own", "with").alias("a"), F.greatest("own", "with").alias("b"), (F.col("own") > F.col("with")).cast("int").alias("side"))
    links = pairs.join(full, "set_key").groupBy("host", "a", "b").applyInArrow(lambda table: link_block(table, percent), "u long, v long")
    links = links.union(settled.select("u", "v"))
    components = connected_components(links, work)

    rows = sets.select(key, "n_shingles", "set_key")
    blank = rows.filter("set_key is null").select(key, "n_shingles", F.col(key).alias("component_id"))
    rows = rows.filter("set_key is not null").join(components.withColumnRenamed("node", "set_key"), "set_key", "left")
    rows = rows.select(key, "n_shingles", F.coalesce("component", "set_key").alias("root"))
    named = rows.groupBy("root").agg(F.min(key).alias("component_id"))
    return spread_join(rows, named, "root").select(key, "n_shingles", "component_id").union(blank)


def near_copy_report(docs: DataFrame) -> DataFrame:
    """Near-copies by four-word shingles at a similarity of 0.85."""
    return link_near_copies(docs.select("doc_id", "text"), width=4, percent=85)
