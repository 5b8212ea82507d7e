"""Fingerprints of made-up texts against plain Python, and their groups against all pairs."""

import hashlib
import random
import re

import pytest

from tillroll.functions.frames import spread_join
from tillroll.llm import fingerprints
from tillroll.plans.workspace import Workspace

DOCS = "doc_id long, text string, near_id int"


def made_up_texts(n: int) -> list[tuple]:
    # Made-up texts for the test, with copies, edits, odd spaces, no words and signs beyond 16 bits.
    rng = random.Random(4)
    words = [f"w{i}" for i in range(300)] + ["é", "😀x", "漢字"]
    texts = [" ".join(rng.choices(words, k=rng.choice([1, 3, 5, 40, 200]))) for _ in range(n - 9)]
    texts += [texts[0], texts[0], texts[3] + " end", None, "", " \n\t", "one", "a\x0bb c  d", "x " * 3000]
    rng.shuffle(texts)
    return [(i * 7 - 20, text, 1) for i, text in enumerate(texts)]


def apart(a: str, b: str) -> int:
    return (int(a, 16) ^ int(b, 16)).bit_count()


@pytest.fixture(scope="module")
def report(spark):
    rows = made_up_texts(120)
    return rows, {r.doc_id: r for r in fingerprints.fingerprint_report(spark.createDataFrame(rows, DOCS).repartition(7)).collect()}


def test_edited_texts_and_likeness(report):
    rows, got = report
    assert set(got) == {i for i, *_ in rows}
    for (i, text, _), (after, other, _) in zip(rows, rows[1:] + rows[:1]):
        text, other, r = text or "", other or "", got[i]
        cut = len(text) // 4
        edited = text[: len(text) - cut] + other[:cut]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert r.near_edited == 1 - apart(r.fingerprint, r.edited_fingerprint) / 64
        assert r.near_next == 1 - apart(r.fingerprint, got[after].fingerprint) / 64


def test_votes_of_terms(spark):
    texts = ["a b c d e f", "a b c", "b c d e f", "a b c d e a b c d e", ""]
    got = {r.text_id: r for r in fingerprints.add_fingerprints(spark.createDataFrame(list(enumerate(texts)), "text_id long, text string")).collect()}
    for i, text in enumerate(texts):
        words = text.split()
        runs = [words[k : k + 5] for k in range(len(words) - 4)] or ([words] if words else [])
        hashes = [spark.sql("select xxhash64(" + ",".join(f"'{w}'" for w in run) + ")").first()[0] for run in runs]
        wanted = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
        assert (got[i].n_terms, got[i].fingerprint % (1 << 64)) == (len(hashes), wanted)


def test_groups_of_documents(report):
    rows, got = report
    group = {i: i for i in got}
    for _ in got:
        for i, text, _ in rows:
            for j, other, _ in rows:
                if re.search(r"[^ \t-\r]", text or "") and re.search(r"[^ \t-\r]", other or "") and apart(got[i].fingerprint, got[j].fingerprint) <= 3:
                    group[i] = min(group[i], group[j])
        if all(got[i].near_id == group[i] for i in got):
            break
    assert {i: got[i].near_id for i in got} == group
    assert len(set(group.values())) < len(group)


@pytest.mark.parametrize("crowd", [5, 4096])
def test_close_pairs_in_crowded_buckets(spark, monkeypatch, crowd):
    monkeypatch.setattr(fingerprints, "CROWD", crowd)
    rng = random.Random(crowd)
    prints = [rng.getrandbits(64) for _ in range(40)]
    for _ in range(260):
        prints.append(rng.choice(prints[:3]) ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4))))
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    found = fingerprints.close_fingerprints(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), 3, Workspace(spark, "test")).collect()
    wanted = {(a, b) for a in set(signed) for b in set(signed) if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 3}
    assert set(map(tuple, found)) == wanted and len(wanted) > 500


def test_repeated_rows_and_small_tables(spark):
    same = spark.createDataFrame([(1, "a b", 0), (1, "a b", 0), (None, None, 0), (1, "c", 0)], DOCS)
    got = sorted((r.doc_id or 0, r.n_chars) for r in fingerprints.fingerprint_report(same).collect())
    assert got == [(0, 0), (1, 1), (1, 3), (1, 3)]
    (only,) = fingerprints.fingerprint_report(spark.createDataFrame([(5, "abcd efgh", 0)], DOCS)).collect()
    assert (only.near_next, only.near_id) == (1.0, 5)
    assert fingerprints.fingerprint_report(spark.createDataFrame([], DOCS)).count() == 0


def test_spread_join_keeps_every_row(spark):
    rows = spark.createDataFrame([(1, i) for i in range(300)] + [(2, 0), (2, 0), (3, 1)], "k int, v int")
    names = spark.createDataFrame([(1, "a"), (2, "b")], "k int, name string")
    assert spread_join(rows, names, "k").groupBy("k", "name").count().orderBy("k").collect() == [(1, "a", 300), (2, "b", 2)]
    assert spread_join(rows, names, "k", "left").filter("name is null").count() == 1
