"""Credentials in texts, told apart from copied examples by how many owners hold them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.plans.workspace import Workspace

#: Kinds of secrets in the order of the report: pattern, group that holds the value, least
#: length of the value. Runs that are too short hold no longer match, so the patterns of
#: access, hex and opaque ask for the length; a short value of assign uses up its text.
KINDS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
    "opaque": (r"[A-Za-z0-9+/_-]{20,}", 0, 20),
}
#: Kinds that are secrets by their form. An opaque run is one only by who holds it, and
#: counts only if it looks drawn at random: it has these three sorts of characters, and
#: the sort changes at no fewer than a quarter of its places, other than after a capital
#: that begins a word. In words, names and paths it rarely does, in random keys at more
#: than four places in ten.
BY_FORM = ("assign", "access", "hex")
OPAQUE_HAS = ("[a-z]", "[A-Z]", "[0-9]")
CHANGES = "(?<=[a-z])(?=[A-Z0-9])|(?<=[A-Z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])"

SPANS = "array<struct<start:int,rank:int,end:int,digest:string>>"


def _spans(text: Column, kind: str) -> Column:
    """All spans of a kind in code points, with a digest of the value.

    Spark's functions return matches without their places; these follow from the lengths
    of the matches and of what lies between them.
    """
    pattern, group, least = KINDS[kind]
    whole = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.length)
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    steps = F.slice(F.arrays_zip(gaps, whole, value).cast("array<struct<gap:int,size:int,value:string>>"), 1, F.size(whole))

    def follow(found: Column, step: Column) -> Column:
        start = found["at"] + step["gap"]
        end = start + step["size"]
        fits = F.length(step["value"]) >= least
        if kind == "opaque":
            for sort in OPAQUE_HAS:
                fits &= step["value"].rlike(sort)
            fits &= 4 * F.regexp_count(step["value"], F.lit(CHANGES)) >= F.length(step["value"])
        span = F.struct(start.alias("start"), F.lit(list(KINDS).index(kind)).alias("rank"), end.alias("end"), F.sha2(step["value"], 256).alias("digest"))
        spans = F.when(fits, F.concat(found["spans"], F.array(span))).otherwise(found["spans"]).cast(SPANS)
        return F.struct(end.alias("at"), spans.alias("spans"))

    none = F.array().cast(SPANS)
    found = F.aggregate(steps, F.struct(F.lit(0).alias("at"), none.alias("spans")), follow)["spans"]
    return F.when(text.rlike(pattern), found).otherwise(none)


def secret_candidates(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add candidates, every span that may be a secret; an older column of this name goes.
    A null text has none."""
    return docs.withColumn("candidates", F.concat(*[_spans(F.col(text), kind) for kind in KINDS]))


def judge_by_owners(found: DataFrame, owner: str, repository: str, most_owners: int = 2, most_repositories: int = 100) -> DataFrame:
    """Turn candidates into secrets by how many owners and repositories hold each value.

    Values travel as digests. One held by more than most_owners owners, or in more than
    most_repositories repositories, is a widely copied example; any other looks live. Secrets by form stay in either case and are marked;
    opaque runs stay only if they look live and cover no span of the other kinds.

    Returns the other columns with secrets, in place of an older column of that name: start, rank (of the kind), end, live, owners
    and repositories, by start and kind. A null owner or repository counts as one of its own.
    """
    work = Workspace(found.sparkSession, "secrets")
    others = F.struct(*[F.col(c) for c in found.columns if c not in ("candidates", "secrets")])
    named = [others.alias("row"), F.col(owner).alias("owner"), F.col(repository).alias("repository"), "candidates"]
    rows = work.save(found.select(*named).withColumn("_row", F.monotonically_increasing_id()), "candidates")
    kind = "array<struct<start:int,rank:int,end:int,live:boolean,owners:long,repositories:long>>"
    spans = rows.filter(F.size("candidates") > 0).select("_row", "owner", "repository", F.inline("candidates"))
    held = spans.select("digest", "owner", "repository").distinct().groupBy("digest", "owner").count()
    spread = held.groupBy("digest").agg(F.count("*").alias("owners"), F.sum("count").alias("repositories"))
    judged = spans.join(spread, "digest").withColumn("live", (F.col("owners") <= most_owners) & (F.col("repositories") <= most_repositories))
    judged = judged.filter(F.col("live") | (F.col("rank") < len(BY_FORM)))
    each = judged.groupBy("_row").agg(F.sort_array(F.collect_list(F.struct("start", "rank", "end", "live", "owners", "repositories"))).cast(kind).alias("all"))
    form = F.filter("all", lambda s: s["rank"] < len(BY_FORM))
    each = each.select("_row", "all", form.alias("form")).select(
        "_row",
        F.filter("all", lambda s: (s["rank"] < len(BY_FORM)) | ~F.exists("form", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))).alias("secrets"),
    )
    some = rows.filter(F.size("candidates") > 0).join(each, "_row", "left").withColumn("secrets", F.coalesce("secrets", F.array().cast(kind)))
    none = rows.filter(F.size("candidates") == 0).withColumn("secrets", F.array().cast(kind))
    return some.unionByName(none).select("row.*", "secrets")


def mask_secrets(docs: DataFrame, owner: str, repository: str, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """The documents with every secret's span replaced by a mask; other text, null included,
    is untouched. Other columns may have any name."""
    packed = docs.select(F.struct("*").alias("document"), F.col(text).alias("text"), F.col(owner).alias("owner"), F.col(repository).alias("repository"))
    judged = judge_by_owners(secret_candidates(packed), "owner", "repository")
    source = F.col("text")

    def step(done: Column, span: Column) -> Column:
        # A span that begins inside the one before adds only what lies beyond it.
        fresh = span["start"] >= done["at"]
        between = F.when(fresh, F.concat(F.substring(source, done["at"] + 1, span["start"] - done["at"]), F.lit(mask))).otherwise("")
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.concat(done["text"], between).alias("text"))

    def rest(done: Column) -> Column:
        return F.concat(done["text"], F.substring(source, done["at"] + 1, F.length(source)))

    masked = F.aggregate("secrets", F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), step, rest)
    clean = F.when(F.size("secrets") > 0, masked).otherwise(source)
    return judged.select(*[clean.alias(c) if c == text else F.col("document")[c].alias(c) for c in docs.columns])


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document the number of secrets of each form, a digest of their places, and all
    spans including owner-specific opaque runs; each document is a repository of its source."""
    found = secret_candidates(docs.select("doc_id", "source", "text")).drop("text")
    names = F.array(*map(F.lit, KINDS))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["rank"]), s["start"].cast("string"), s["end"].cast("string"))), ",")

    form = F.filter("secrets", lambda s: s["rank"] < len(BY_FORM))
    counts = [F.size(F.array_remove(F.transform(form, lambda s: s["rank"] == F.lit(i)), False)).cast("long").alias(f"n_{kind}") for i, kind in enumerate(BY_FORM)]
    live = F.size(F.filter("secrets", lambda s: s["live"])).cast("long").alias("n_live")
    return judge_by_owners(found, "source", "doc_id").select("doc_id", *counts, F.sha2(listed(form), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"), live)
