"""SimHash fingerprints of texts, and groups of fingerprints that differ in few bits."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.frames import join_dimension, spread_join
from tillroll.llm.components import connected_components
from tillroll.plans.workspace import Workspace

BITS = 64
#: Words of a term.
WIDTH = 5
WHITE = r"[\x20\x09-\x0D]+"
#: Two counters of 32 bits share a long: bit s of a hash adds to the lower one of sum s,
#: bit s + 32 to the upper one.
LANES = (1 << 32) | 1
HALF = BITS // 2

#: Blocks into which the fingerprints of the first tables are cut, and those of the finer
#: tables that take over buckets with more than ``CROWD`` fingerprints.
BLOCKS, FINE_BLOCKS = 6, 16
CROWD = 4096


def add_fingerprints(texts: DataFrame, text: str = "text") -> DataFrame:
    """Replace the text by its fingerprint and n_terms, the number of its terms.

    Terms are the runs of five words, or all words where there are fewer. A term votes on
    each bit by its hash as often as it occurs; a bit is set where more than half of the
    votes are for it. Texts without a word have n_terms 0 and fingerprint 0. The other
    columns must tell the rows apart.
    """
    keys = [c for c in texts.columns if c != text]
    words = texts.select(*keys, F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), WHITE), "").alias("_words"))
    n = F.size("_words")
    places = F.when(n >= WIDTH, F.sequence(F.lit(0), n - WIDTH)).when(n > 0, F.array(F.lit(0)))
    placed = words.select(*keys, "_words", F.explode_outer(places).alias("_at"))
    term = F.when(F.col("_at").isNotNull(), F.xxhash64(*[F.get("_words", F.col("_at") + k) for k in range(WIDTH)]))
    votes = placed.select(*keys, term.alias("_term"))
    sums = [F.sum(F.shiftrightunsigned("_term", s).bitwiseAND(F.lit(LANES))).alias(f"_votes{s}") for s in range(HALF)]
    counted = votes.groupBy(*keys).agg(F.count("_term").alias("n_terms"), *sums)
    fingerprint = F.lit(0).cast("long")
    for s in range(HALF):
        both = F.coalesce(F.col(f"_votes{s}"), F.lit(0))
        for bit, count in ((s, both.bitwiseAND(F.lit((1 << 32) - 1))), (s + HALF, F.shiftrightunsigned(both, 32))):
            fingerprint = fingerprint.bitwiseOR(F.shiftleft((2 * count > F.col("n_terms")).cast("long"), bit))
    return counted.select(*keys, "n_terms", fingerprint.alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """The share of bits in which two fingerprints agree."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / F.lit(float(BITS))


def _block_tables(prints: DataFrame, blocks: int, radius: int) -> DataFrame:
    """Enter each fingerprint in one table for every choice of radius blocks, under what is
    left of it without them. Fingerprints that differ in at most radius bits share the
    entry of some table."""
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    whole = (1 << BITS) - 1
    masks = []
    for free in combinations(range(blocks), radius):
        mask = whole & ~sum((1 << edges[i + 1]) - (1 << edges[i]) for i in free)
        masks.append(mask - (1 << BITS) if mask >> (BITS - 1) else mask)
    entry = F.posexplode(F.transform(F.lit(masks), lambda mask: mask.bitwiseAND(F.col("fingerprint"))))
    return prints.select("fingerprint", entry.alias("table", "entry"))


def _close_pairs(entries: DataFrame, radius: int) -> DataFrame:
    other = entries.withColumnRenamed("fingerprint", "v")
    near = (F.col("fingerprint") < F.col("v")) & (F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("v"))) <= radius)
    return entries.join(other, ["table", "entry"]).filter(near).select(F.col("fingerprint").alias("u"), "v").distinct()


def close_fingerprints(prints: DataFrame, radius: int, work: Workspace) -> DataFrame:
    """All pairs (u, v) of different fingerprints that differ in at most radius bits.

    Buckets of more than ``CROWD`` fingerprints are not compared pair by pair; their
    fingerprints go to finer tables. There a bucket leaves radius blocks of 4 bits open,
    so for the usual radius of 3 it cannot hold more than 4096 different ones.
    """
    entries = _block_tables(work.save(prints.select("fingerprint").distinct(), "fingerprints"), BLOCKS, radius)
    crowded = work.save(entries.groupBy("table", "entry").count().filter(F.col("count") > CROWD).drop("count"), "crowded")
    few = join_dimension(entries, crowded, ["table", "entry"], "left_anti")
    many = join_dimension(entries, crowded, ["table", "entry"], "left_semi").select("fingerprint").distinct()
    return _close_pairs(few, radius).union(_close_pairs(_block_tables(many, FINE_BLOCKS, radius), radius))


def group_fingerprints(rows: DataFrame, radius: int = 3, key: str = "doc_id") -> DataFrame:
    """Add near_id, the smallest key reachable over fingerprints at most radius bits apart.

    rows: key, n_terms, fingerprint and any others. Rows without a term are linked with
    nothing. Equal fingerprints are compared once.
    """
    work = Workspace(rows.sparkSession, "near-fingerprints")
    others = [F.col(c) for c in rows.columns if c != "near_id"]
    rows = rows.select(F.struct(*others).alias("row"), F.col(key).alias("key"), "n_terms", "fingerprint")
    known = rows.filter("n_terms > 0").select("row", "key", "fingerprint")
    components = connected_components(close_fingerprints(known, radius, work), work).withColumnRenamed("node", "fingerprint")
    least = known.groupBy("fingerprint").agg(F.min("key").alias("near_id")).join(components, "fingerprint", "left")
    least = work.save(least.withColumn("component", F.coalesce("component", "fingerprint")), "members")
    named = least.groupBy("component").agg(F.min("near_id").alias("near_id"))
    groups = spread_join(least.select("fingerprint", "component"), named, "component").select("fingerprint", "near_id")
    linked = spread_join(known, groups, "fingerprint").select("row.*", "near_id")
    return linked.union(rows.filter("n_terms = 0").select("row.*", F.col("key").alias("near_id")))


def _in_a_ring(rows: DataFrame, key: str, work: Workspace) -> DataFrame:
    """Add next_row, the _row that follows in ascending order of key and _row; the first
    one follows the last. Key ranges are ordered side by side and joined at their ends."""
    ranged = work.save(rows.repartitionByRange(key, "_row").withColumn("range", F.spark_partition_id()), "order")
    order = [F.col(key), F.col("_row")]
    first = ranged.groupBy("range").agg(F.min(F.struct(F.col(key).isNotNull(), *order))["_row"].alias("first"))
    ends = Window.orderBy("range")  # one row for each range
    around = F.first("first").over(ends.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    first = first.select("range", F.coalesce(F.lead("first").over(ends), around).alias("after"))
    following = F.lead("_row").over(Window.partitionBy("range").orderBy(*order))
    return ranged.withColumn("next_row", following).join(F.broadcast(first), "range").withColumn("next_row", F.coalesce("next_row", "after")).drop("range", "after")


def fingerprint_report(docs: DataFrame, radius: int = 3) -> DataFrame:
    """Fingerprints of all documents, and how far they survive an edit of each text.

    The edited text has its last quarter replaced by the start of the next document in
    order of doc_id. near_edited and near_next are the likeness of a document's fingerprint
    to those of its edited text and of the next document; near_id is the smallest doc_id
    reachable over fingerprints at most radius bits apart. A null text counts as empty.
    Rows that repeat doc_id and text count as one document and return as often as they
    occur; a single document is its own next one.
    """
    work = Workspace(docs.sparkSession, "fingerprints")
    body = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", body.alias("text"), F.xxhash64(F.col("doc_id").cast("string"), body).alias("_row"))
    sizes = rows.groupBy("doc_id", "_row", F.char_length("text").cast("long").alias("n_chars")).agg(F.count("*").alias("copies"))
    ring = work.save(_in_a_ring(sizes, "doc_id", work).withColumn("cut", F.floor(F.col("n_chars") / 4).cast("int")), "ring")
    texts = rows.groupBy("_row").agg(F.any_value("text").alias("text"))

    asked = ring.select(F.col("next_row").alias("_row"), F.col("_row").alias("owner"), "cut")
    heads = texts.join(asked, "_row").select(F.col("owner").alias("_row"), "cut", F.expr("substring(text, 1, cut)").alias("head"))
    edited = F.concat(F.expr("substring(text, 1, char_length(text) - cut)"), "head")
    both = texts.join(heads, "_row").select("_row", "text", edited.alias("edited"))
    each = F.inline(F.array(F.struct(F.lit(None).cast("binary").alias("sha"), F.col("text")), F.struct(F.unhex(F.sha2("edited", 256)).alias("sha"), F.col("edited").alias("text"))))
    prints = work.save(add_fingerprints(both.select("_row", each)), "fingerprints")

    own = prints.filter("sha is null").select("_row", "n_terms", "fingerprint")
    changed = prints.filter("sha is not null").select("_row", F.lower(F.hex("sha")).alias("edited_sha256"), F.col("fingerprint").alias("edited"))
    after = own.select(F.col("_row").alias("next_row"), F.col("fingerprint").alias("next"))
    found = ring.join(own, "_row").join(changed, "_row").join(after, "next_row")
    found = group_fingerprints(work.save(found, "documents"), radius)
    text_of = lambda name: F.lower(F.lpad(F.hex(name), BITS // 4, "0"))
    return found.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        text_of("fingerprint").alias("fingerprint"),
        text_of("edited").alias("edited_fingerprint"),
        likeness(F.col("fingerprint"), F.col("edited")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next")).alias("near_next"),
        "near_id",
    )
