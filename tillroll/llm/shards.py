"""Sharding of a corpus into key ranges of nearly equal bytes by histogram sort."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.plans.workspace import Workspace

#: Bits of the sort key, and bits by which each round narrows a boundary down.
KEY_BITS = 63
ROUND_BITS = 9


def find_splitters(keyed: DataFrame, ranges: int, tolerance: float) -> list[int]:
    """Boundaries that cut the rows (order, size) into ranges of nearly equal bytes.

    Every round counts the exact bytes below candidate boundaries: it divides the cell
    around each open boundary into 2**ROUND_BITS cells and adds up the sizes in each.
    A boundary is settled when the bytes below it miss their aim by at most tolerance of
    a range, or when its cell holds a single row or key. Only these sums reach the driver, at
    most 2**ROUND_BITS for each boundary.
    """
    total = keyed.agg(F.sum("size")).first()[0] or 0
    share = total / ranges
    splitters: dict[int, int] = {}
    # First key of each cell with open boundaries: bytes below it, and these boundaries.
    cells = {0: (0, list(range(1, ranges)))} if total else {}
    shift = KEY_BITS
    while cells:
        inside = keyed
        if shift < KEY_BITS:
            inside = keyed.filter(F.shiftright("order", shift).isin([first >> shift for first in cells]))
        width, shift = 1 << shift, max(0, shift - ROUND_BITS)
        sums = inside.groupBy(F.shiftright("order", shift).alias("cell")).agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).collect()
        found = sorted((row["cell"] << shift, row["bytes"], row["n"]) for row in sums)
        narrowed: dict[int, tuple[int, list[int]]] = {}
        for first, (below, wanted) in cells.items():
            for key, size, n in found:
                if not first <= key < first + width:
                    continue
                while wanted and below + size >= wanted[0] * share:
                    miss, past = wanted[0] * share - below, below + size - wanted[0] * share
                    if min(miss, past) <= tolerance * share or shift == 0 or n == 1:
                        splitters[wanted[0]] = key if miss <= past else key + (1 << shift)
                    else:
                        narrowed.setdefault(key, (below, []))[1].append(wanted[0])
                    wanted = wanted[1:]
                below += size
        cells = narrowed
    return [splitters[n] for n in sorted(splitters)]


def shard_by_bytes(docs: DataFrame, shards: int, text: str = "text", key: str = "doc_id", blocks: int = 8, tolerance: float = 0.01) -> DataFrame:
    """Deal all rows into shards of nearly equal bytes and number them within each.

    Rows are ordered by a hash of their text and then of their key, so equal texts lie
    side by side and a text with very many copies can still be cut. Each shard is made of
    blocks key ranges that are sorted and numbered in parallel, after one exchange.

    Returns key, size (bytes of text plus 8), text_crc32, shard and slot (from 0, without
    gaps). A null text has no bytes. Rows that repeat both key and text stay together.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    order = F.shiftleft(F.shiftrightunsigned(F.xxhash64(body), 33), 32).bitwiseOR(F.shiftrightunsigned(F.xxhash64(F.col(key).cast("string"), body), 32))
    rows = docs.select(key, (F.octet_length(body) + 8).cast("long").alias("size"), F.crc32(body).alias("text_crc32"), order.alias("order"))
    rows = Workspace(docs.sparkSession, "shards").save(rows, "keys")
    splitters = find_splitters(rows.select("order", "size"), shards * blocks, tolerance)
    # The range of a key by halving the list of splitters.
    block = F.lit(0)
    if splitters:
        block = _place(splitters, 0, len(splitters))
    dealt = rows.withColumn("block", block)
    counts = dealt.groupBy("block").count().withColumn("shard", F.floor(F.col("block") / blocks).cast("int"))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("block", "shard", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base"))
    within = Window.partitionBy("block").orderBy("order", key)
    numbered = dealt.withColumn("place", F.row_number().over(within) - 1)
    return numbered.join(F.broadcast(bases), "block").select(key, "size", "text_crc32", "shard", (F.col("base") + F.col("place")).alias("slot"))


def _place(splitters: list[int], low: int, high: int):
    """How many of the splitters a key has reached, as nested comparisons."""
    if low == high:
        return F.lit(low)
    middle = (low + high) // 2
    return F.when(F.col("order") < splitters[middle], _place(splitters, low, middle)).otherwise(_place(splitters, middle + 1, high))


def shard_report(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Shard and slot of every document, under the law that shards are near equal in bytes."""
    dealt = shard_by_bytes(docs.select("doc_id", "text"), shards)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
