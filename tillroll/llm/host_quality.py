"""Quality rules for documents, with verdicts on the hosts they come from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.plans.workspace import Workspace

WHITE = r"[\x20\x09-\x0D]+"
#: Words of a window whose repetition within a text counts.
WINDOW = 5

#: What a document breaks, besides the rules that reject it by itself.
RULES = {
    "few_words": "n_words < 30",
    "repetition": "100 * n_repeat_words > 10 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
}
BASE_RULE = "n_words < 10 or 100 * n_repeat_words > 20 * n_words"


MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]


def text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_lines (with a word), n_dup_lines (equal to an
    earlier one) and n_repeat_words (in windows of five words found more than once).

    Word windows are compared by 64-bit hashes within their own text. A null text has 0
    of each.
    """
    docs = docs.drop(*MEASURES)
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.select(
        *docs.columns,
        F.array_remove(F.split(body, WHITE), "").alias("_words"),
        lines.alias("_lines"),
        F.regexp_count(body, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
    )
    at = F.sequence(F.lit(0), F.size("_words") - WINDOW)
    hashes = F.transform(at, lambda i: F.xxhash64(*[F.get("_words", i + k) for k in range(WINDOW)]))
    hashed = split.select(
        *docs.columns,
        "n_symbols",
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size("_words") > WINDOW, hashes).alias("_hashes"),
    )
    placed = F.sort_array(F.transform("_hashes", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    again = F.size(F.array_distinct("_hashes")) < F.size("_hashes")
    placed = hashed.select(*[c for c in hashed.columns if c != "_hashes"], F.when(again, placed).alias("_placed"))
    equal = lambda x, i: F.coalesce(F.get("_placed", i)["hash"] == x["hash"], F.lit(False))
    repeated = F.filter("_placed", lambda x, i: equal(x, i - 1) | equal(x, i + 1))
    starts = F.sort_array(F.transform(repeated, lambda x: x["at"]))
    covered = F.aggregate(
        starts,
        F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("words")),
        lambda done, i: F.struct(i.alias("last"), (done["words"] + F.least(F.lit(WINDOW), i - done["last"])).alias("words")),
        lambda done: done["words"],
    )
    return placed.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("_placed")


def judge_hosts(broken: DataFrame, host: str, spread: float = 1.0) -> DataFrame:
    """Per host rate, the share of its documents that break a rule, shrunk towards that of
    all documents, and host_failed.

    A beta prior is fitted to the hosts: its mean is the share over all documents, its
    variance that of the hosts' rates, weighted by size, less what chance adds. A host
    fails if its rate, less two standard deviations of what its documents leave open, is
    still more than spread standard deviations of the prior above the mean. So one bad page
    cannot condemn a small host, and hosts that differ only by chance all pass.
    """
    hosts = broken.groupBy(host).agg(F.count("*").alias("n"), F.count_if("broken").alias("bad"))
    squares = F.sum(F.pow("n", F.lit(2))).alias("squares")
    total = hosts.agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"), F.count("*").alias("hosts"), squares).first()
    n, others = total["n"] or 1, total["hosts"] - 1
    mean = (total["bad"] or 0) / n
    apart = hosts.agg(F.sum(F.col("n") * F.pow(F.col("bad") / F.col("n") - mean, F.lit(2)))).first()[0] or 0.0
    between = (apart - others * mean * (1 - mean)) / max(n - (total["squares"] or 0) / n - others, 1)
    between = min(max(between, 1e-9), mean * (1 - mean) / 2 + 1e-9)
    weight = max(mean * (1 - mean) / between - 1, 1.0)
    rate = (F.col("bad") + mean * weight) / (F.col("n") + weight)
    low = rate - 2 * F.sqrt(rate * (1 - rate) / (F.col("n") + weight + 1))
    return hosts.select(host, rate.alias("rate"), (low > mean + spread * between**0.5).alias("host_failed"))


def filter_by_host(docs: DataFrame, host: str, text: str = "text") -> DataFrame:
    """Measure documents, judge their hosts and decide which documents to keep.

    A document with under ten words, or over a fifth of its words in repeated windows,
    fails by itself. On a host that fails, documents that break any of ``RULES`` go too;
    clean documents stay wherever they come from. Returns the columns other than text with
    the measures, base_failed, host_failed and kept. Null hosts are judged as one host.
    """
    others = [c for c in docs.columns if c not in (text, *MEASURES, "base_failed", "host_failed", "kept")]
    packed = docs.select(F.struct(*others).alias("row"), F.col(host).alias("host"), F.col(text).alias("text"))
    measured = Workspace(docs.sparkSession, "host-quality").save(text_measures(packed).drop("text"), "measures")
    measured = measured.withColumn("broken", F.expr(" or ".join(f"({rule})" for rule in RULES.values())))
    hosts = judge_hosts(measured, "host").select(F.col("host").alias("named"), "host_failed")
    judged = measured.join(hosts, F.col("host").eqNullSafe(F.col("named")), "left").withColumn("base_failed", F.expr(BASE_RULE))
    kept = ~F.col("base_failed") & ~(F.col("host_failed") & F.col("broken"))
    return judged.select("row.*", *MEASURES, "base_failed", "host_failed", kept.alias("kept"))


def quality_report(docs: DataFrame) -> DataFrame:
    """Measures and verdict of every document, with its source as host."""
    judged = filter_by_host(docs.select("doc_id", "source", "text"), "source")
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host_failed")
