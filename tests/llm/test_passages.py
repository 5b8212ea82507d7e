"""Repeated passages and near-copies against brute-force versions on small invented texts."""

import hashlib
import random
import re
from collections import Counter

from tillroll.llm.near_copies import link_near_copies
from tillroll.llm.passages import remove_repeated_passages, repeated_passage_report

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def texts_with_copies(seed: int, n: int = 120) -> list[tuple]:
    """Made-up texts with copies, near-copies, shared passages and odd rows."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeéßñ") for _ in range(rng.randint(1, 6)))
    passage = " ".join(word() for _ in range(30))
    rows: list[tuple] = []
    for i in range(n):
        kind = rng.random()
        if rows and kind < 0.2:
            text = rng.choice(rows)[1]
        elif rows and kind < 0.45:
            words = (rng.choice(rows)[1] or "x").split(" ")
            for _ in range(rng.randint(1, 3)):
                words[rng.randrange(len(words))] = word()
            text = " ".join(words)
        else:
            text = rng.choice([" ", "\n", "\t "]).join(word() for _ in range(rng.randint(1, 120)))
            if kind > 0.8:
                text = f"{text} {passage}\n{word()} {passage.upper() if kind > 0.95 else passage}"
        rows.append((i, text))
    odd = [None, "", " \n\t ", "one", "One", "one two", "a b c", "same " * 60, "\x00 nul \x1f sep", "x" * 5000]
    return rows + [(n + i, text) for i, text in enumerate(odd)] + [rows[3], (None, rows[5][1]), (None, None)]


def test_repeated_passages_match_brute_force(spark):
    rows, width = texts_with_copies(1), 8
    words = [WORD.findall(t or "") for _, t in rows]
    starts = Counter(tuple(w[i : i + width]) for w in words for i in range(len(w) - width + 1))
    expected = []
    for (i, _), w in zip(rows, words):
        gone = {k for j in range(len(w) - width + 1) if starts[tuple(w[j : j + width])] > 1 for k in range(j, j + width)}
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        expected.append((i, len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    got = repeated_passage_report(spark.createDataFrame(rows, "doc_id long, text string"), width)
    assert Counter(map(tuple, got.collect())) == Counter(expected)
    assert sum(e[2] for e in expected) > 0


def test_cut_texts_keep_other_columns_and_layout(spark):
    shared = "p1 p2 p3 p4"
    rows = [(1, f"a\nb {shared}  c", "kept"), (2, f"{shared}\nd e", None), (3, "a\nb  c", "kept")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, N_WORDS string")
    got = {r.doc_id: r for r in remove_repeated_passages(docs, 4).collect()}
    assert got[1].text == "a\nb c" and got[2].text == "d e" and got[3].text == "a\nb  c"
    assert [tuple(s) for s in got[1].removed] == [(2, 6)] and got[1].n_words == 7


def test_passages_of_an_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def brute_components(rows, width, percent):
    sets = []
    for _, text in rows:
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if w else set())
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and label[i] != label[j]:
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    keys = {}
    for (i, _), c in zip(rows, label):
        keys.setdefault(c, []).append(i)
    least = {c: min((k for k in ks if k is not None), default=None) for c, ks in keys.items()}
    return Counter((i, len(s), least[c]) for (i, _), s, c in zip(rows, sets, label))


def test_near_copies_match_brute_force(spark):
    rows = texts_with_copies(2)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for width, percent in ((4, 85), (2, 60)):
        got = Counter(map(tuple, link_near_copies(docs, width, percent).collect()))
        assert got == brute_components(rows, width, percent)


def test_large_groups_are_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr("tillroll.llm.near_copies.BLOCK", 7)
    rng = random.Random(5)
    base = [f"w{i}" for i in range(60)]
    rows = []
    for i in range(60):
        words = list(base)
        for _ in range(rng.randint(0, 2)):
            words[rng.randrange(60)] = f"e{rng.random()}"
        rows.append((i, " ".join(words)))
    got = Counter(map(tuple, link_near_copies(spark.createDataFrame(rows, "doc_id long, text string"), 3, 85).collect()))
    assert got == brute_components(rows, 3, 85)


def test_near_copies_of_an_empty_table(spark):
    assert link_near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_thousands_of_near_copies_in_one_group(spark):
    # Made-up texts for the test: each differs from the first in one word, so most are
    # linked only through it, whichever of them has the smallest set.
    words = [f"w{i}" for i in range(60)]
    texts = [words] + [words[: i % 58 + 1] + [f"x{i}"] + words[i % 58 + 2 :] for i in range(2500)]
    rows = [(9000 - i, " ".join(text)) for i, text in enumerate(texts)] + [(1, " ".join(words[:30]) + " z" * 30)]
    got = link_near_copies(spark.createDataFrame(rows, "doc_id long, text string"), 4, 85).groupBy("component_id").count().collect()
    assert sorted(map(tuple, got)) == [(1, 1), (6500, 2501)]
