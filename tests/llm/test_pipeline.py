"""The stages of the corpus pipeline on a few made-up documents; the credential is invented."""

import os
import random

import pytest

pipeline = pytest.importorskip("corpus_pipeline")


def test_stages_drop_and_cut_what_they_should(spark, tmp_path):
    rng = random.Random(1)
    text = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(n))
    passage, one = text(70), text(90)
    rows = [(i, text(80), "en", "s", 1) for i in range(20)]
    rows += [(30, one, "en", "s", 1), (31, f"{one} more", "en", "t", 1), (32, f"{text(60)} {passage}", "fr", "s", 1), (33, f"{passage} {text(60)}", "fr", "s", 1)]
    rows += [(40, None, None, None, None), (41, "12 34", "en", "s", 5), (42, f"{text(20)} password = Qx81mmZ4", "en", "s", 1), rows[0], (None, text(50), None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    seen = {}
    for name, stage in pipeline.STAGES:
        docs.write.parquet(str(tmp_path / name))
        docs = stage(spark, spark.read.parquet(str(tmp_path / name)), "")
        seen[name] = docs.collect()
    by_id = lambda name: {r.doc_id: r for r in seen[name]}
    assert not {40, 41} & set(by_id("known_language")) and len(seen["known_language"]) == len(rows) - 2
    left = sorted((r.doc_id is None, r.doc_id) for r in seen["one_of_near_copies"])
    assert left == [(False, i) for i in [*range(20), 30, 32, 33, 42]] + [(True, None)]
    cut = by_id("without_repeated_passages")
    assert passage not in cut[32].text and passage not in cut[33].text and cut[30].text == one and cut[32].n_chars == len(cut[32].text)
    assert by_id("without_secrets")[42].text.endswith("[secret]") and len(seen["without_secrets"]) == len(seen["one_of_near_copies"])
    assert {r.doc_id for r in seen["packed"]} == set(by_id("without_secrets"))


def test_noise_is_in_no_known_language(spark):
    """The noise is made up: random hex digits, rows of numbers and random letters."""
    rng = random.Random(2)
    draw = lambda letters, n: "".join(rng.choice(letters) for _ in range(n))
    noise = [draw("0123456789abcdef", 600) for _ in range(10)] + [f"x {draw('0123456789 ', 900)}" for _ in range(10)] + [draw("abcdefghijklmnopqrstuvwxyz  ", 700) for _ in range(10)]
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet")).select("doc_id", "text", "lang")
    made = spark.createDataFrame([(-1 - i, text, None) for i, text in enumerate(noise)], docs.schema)
    left = [r.doc_id for r in pipeline.known_language(spark, docs.union(made), "").select("doc_id").collect()]
    assert sum(i < 0 for i in left) == 0 and len(left) >= 0.998 * docs.count()


def test_near_copies_go_row_by_row(spark):
    rng = random.Random(3)
    one, two, three, four = (" ".join(str(rng.random())[2:8] for _ in range(60)) for _ in range(4))
    rows = [(1, one), (2, f"{one} more"), (2, two), (3, f"{two} more"), (None, three), (None, three), (None, f"{three} more"), (None, four), (5, four), (None, one)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = pipeline.one_of_near_copies(spark, docs, "")
    found = [tuple(r) for r in left.collect()]
    assert left.columns == docs.columns and len(found) == 4
    assert {(1, one), (2, two), (5, four)} < set(found) and sum(i is None and text.startswith(three) for i, text in found) == 1
