"""Per-document operators against brute-force versions; all texts and credentials are made up."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from tillroll.llm import byte_pairs, credentials, host_quality, languages, packing, shards, token_counts
from tillroll.llm.vocabularies import tokenizer_file

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_words string"
FORMS = [
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 24),
]


def odd_texts(n: int = 250, seed: int = 4) -> list[tuple]:
    """Invented rows of odd texts: nulls, blanks, repeats, false and real-looking secrets."""
    rng = random.Random(seed)
    parts = ["the", "a" * 30, "é", "ß🙂", "\n", "\n\n", "  ", "\t", "\x0b", "<|endoftext|>", "#*$", "12", "it's", "x,y", "中文", "\x1c", "\xa0"]
    parts += ["token=short", "secret: token :abcdefgh", "API_KEY='abc.def=123'", "passwd", "password = hunter2", "Token:", "AKIA" + "Q7" * 9, "AKIAAKIA", "0f" * 13, "deadbeef", "Zk9" * 8]
    rows = []
    for i in range(n):
        text = rng.choice(["", " ", "\n"]).join(rng.choice(parts) for _ in range(rng.randint(0, 40)))
        if i % 5 == 0:
            text = "the same line of words here\n" * rng.randint(1, 4) + text
        rows.append((i, text, rng.choice(["en", "fr", None]), f"s{rng.randint(0, 3)}", "x"))
    return rows + [(n, None, "en", None, None), (None, "one two", None, "s1", None), (None, None, None, None, None), rows[0], rows[0], (n + 1, "long " * 30000, "en", "s1", None)]


def sha(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def test_secret_spans_match_brute_force(spark):
    rows = odd_texts()
    expected = []
    for i, text, *_ in rows:
        spans = [(m.start(), k, m.end()) for k, (_, p, g, least) in enumerate(FORMS) for m in p.finditer(text or "") if len(m[g]) >= least]
        counts = Counter(k for _, k, _ in spans)
        expected.append((i, counts[0], counts[1], counts[2], sha(",".join(f"{FORMS[k][0]}:{a}:{b}" for a, k, b in sorted(spans)))))
    got = credentials.secret_report(spark.createDataFrame(rows, SCHEMA)).collect()
    assert Counter((r.doc_id, r.n_assign, r.n_access, r.n_hex, r.base_sha256) for r in got) == Counter(expected)
    assert all(sum(e[k] for e in expected) for k in (1, 2, 3))


def test_opaque_strings_count_only_where_few_own_them(spark):
    copied, own = "Example0Key1Example2Key3", "Live9Key8Live7Key6Live5"
    rows = [(i, f"run with {copied} é", None, f"s{i}", None) for i in range(5)] + [(9, f"é {own} end", None, "s1", None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    spans = {r.doc_id: r.spans for r in credentials.secret_report(docs).collect()}
    assert spans[9] == f"opaque:2:{2 + len(own)}" and all(spans[i] == "" for i in range(5))
    masked = {r.doc_id: r.text for r in credentials.mask_secrets(docs, "source", "doc_id").collect()}
    assert masked[9] == "é [secret] end" and masked[0] == rows[0][1]


def test_ordinary_text_is_no_secret(spark):
    # Made-up names and paths, and made-up keys drawn at random.
    plain = ["org/wiki/Battle_of_Waterloo_1815", "src/components/UserProfileV2/index", "Order-Number-2019-Final-Report", "ThisIsALongClassName2Factory"]
    rng = random.Random(6)
    keys = ["".join(rng.choices("ABCDEFGHabcdefgh0123456789", k=32)) for _ in range(30)]
    rows = [(i, f"see {x} there", None, f"s{i}", None) for i, x in enumerate(plain + keys)]
    masked = {r.doc_id: r.text for r in credentials.mask_secrets(spark.createDataFrame(rows, SCHEMA), "source", "doc_id").collect()}
    assert [masked[i] for i in range(len(plain))] == [r[1] for r in rows[: len(plain)]]
    assert all(masked[i] == "see [secret] there" for i in range(len(plain), len(rows)))


def test_repositories_decide_and_column_names_do_not(spark):
    key = "Zk9Qw8Er7Ty6Ui5Op4As3"
    docs = spark.createDataFrame([(i, key, i, 1, 2, "x") for i in range(5)], "doc_id long, text string, secrets int, _row int, row int, candidates string")
    found = credentials.secret_candidates(docs)
    live = lambda most: {len(r.secrets) for r in credentials.judge_by_owners(found, "row", "doc_id", most_repositories=most).collect()}
    assert (live(5), live(4)) == ({1}, {0})
    masked = credentials.mask_secrets(docs, "row", "doc_id")
    assert masked.columns == docs.columns and masked.first()[1:] == ("[secret]", *masked.first()[2:])
    assert credentials.mask_secrets(docs.limit(0), "row", "doc_id").count() == 0


def test_masking_covers_overlapping_secrets_once(spark):
    rows = [(1, f'a token = "{"0f" * 20}" z', None, "s", None), (2, None, None, "s", None), (3, "clean", None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    masked = credentials.mask_secrets(docs, "source", "doc_id")
    assert masked.columns == docs.columns
    assert {r.doc_id: r.text for r in masked.collect()} == {1: 'a [secret]" z', 2: None, 3: "clean"}


def measures(text: str | None) -> tuple:
    words = WORD.findall(text or "")
    starts = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    again = {k for i in range(len(words) - 4) if starts[tuple(words[i : i + 5])] > 1 for k in range(i, i + 5)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again)


def test_quality_measures_match_brute_force(spark):
    rows = odd_texts()
    got = host_quality.quality_report(spark.createDataFrame(rows, SCHEMA)).collect()
    expected = []
    for i, text, *_ in rows:
        m = measures(text)
        expected.append((i, *m, m[0] < 10 or 100 * m[4] > 20 * m[0]))
    assert Counter(tuple(r)[:7] for r in got) == Counter(expected)
    assert not any(r.kept and r.base_failed for r in got) and any(r.kept for r in got)


def test_clean_documents_of_a_failing_host_stay(spark):
    clean = " ".join(f"word{i}" for i in range(60))
    rows = [(i, "# $ % & | < > " + " ".join(f"w{i}{k}" for k in range(12)), None, "bad", None) for i in range(40)]
    rows += [(100, clean, None, "bad", None)] + [(200 + i, f"{clean} {i}", None, "good", None) for i in range(40)]
    got = {r.doc_id: r for r in host_quality.quality_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got[0].host_failed and not got[0].base_failed and not got[0].kept
    assert got[100].kept and got[200].kept and not got[200].host_failed


def test_host_rates_are_shrunk_by_the_fitted_prior(spark):
    # Made-up hosts for the test: 60 of one page each, 20 large alike ones and a much worse one.
    rng = random.Random(9)
    hosts = {f"one{i}": [i == 0] for i in range(60)} | {f"large{i}": [rng.random() < 0.1 for _ in range(200)] for i in range(20)} | {"worse": [k % 3 == 0 for k in range(150)]}
    table = spark.createDataFrame([(h, b) for h, pages in hosts.items() for b in pages], "host string, broken boolean")
    got = {r.host: r for r in host_quality.judge_hosts(table, "host").collect()}
    n = sum(map(len, hosts.values()))
    mean = sum(map(sum, hosts.values())) / n
    apart = sum(len(p) * (sum(p) / len(p) - mean) ** 2 for p in hosts.values()) - (len(hosts) - 1) * mean * (1 - mean)
    between = apart / (n - sum(len(p) ** 2 for p in hosts.values()) / n - len(hosts) + 1)
    weight = max(mean * (1 - mean) / min(max(between, 1e-9), mean * (1 - mean) / 2 + 1e-9) - 1, 1)
    for host, pages in hosts.items():
        assert abs(got[host].rate - (sum(pages) + mean * weight) / (len(pages) + weight)) < 1e-9
    assert {h for h, r in got.items() if r.host_failed} == {"worse"}


def test_quality_keeps_columns_of_any_name(spark):
    docs = spark.createDataFrame([("a b", "h", 1, 2, 3, 4, 5)], "text string, source string, host_failed int, _words int, _hashes int, row int, broken int")
    got = host_quality.filter_by_host(docs, "source").first()
    assert (got["_words"], got["_hashes"], got["row"], got["broken"], got["host_failed"], got["kept"]) == (2, 3, 4, 5, False, False)


def test_shards_are_even_and_slots_have_no_gaps(spark):
    rows = odd_texts(600)[:-1] + [(10_000 + i, "a copy " * 40, None, None, None) for i in range(400)]
    got = shards.shard_report(spark.createDataFrame(rows, SCHEMA), 8).collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in got) == Counter((i, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t, *_ in rows)
    size, slots = Counter(), defaultdict(list)
    for r in got:
        size[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert set(size) == set(range(8))
    largest = max(r.size for r in got)
    assert max(size.values()) - min(size.values()) <= 2 * largest + 0.02 * sum(size.values()) / 8
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_token_counts_match_the_library(spark):
    from tokenizers import Tokenizer

    rows, file = odd_texts(), tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_str(file.decode())
    expected = []
    for i, text, *_ in rows:
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        expected.append((i, len((text or "").encode()), n, n > 50))
    assert Counter(map(tuple, token_counts.token_count_report(spark.createDataFrame(rows, SCHEMA), file, 50).collect())) == Counter(expected)


def test_very_long_words_match_the_library():
    import numpy as np
    import tiktoken

    encoder = byte_pairs.BytePairs(tokenizer_file("byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks={t: r for r, t in encoder.tokens.items()}, special_tokens={})
    rng = random.Random(6)
    words = ["".join(rng.choices(letters, k=n)) for letters in ("thein", "a", "=-", "éß中") for n in (1, 2, 33, 20_000)]
    for word in words:
        assert encoder.encode([word]) == [np.array(library.encode_ordinary(word), dtype="<u4").tobytes()]


def test_encodings_match_the_library_and_decode_to_the_text(spark):
    import numpy as np
    import tiktoken

    rows, file = odd_texts(), tokenizer_file("byte_bpe_50k.tiktoken")
    ranks = {token: rank for rank, token in byte_pairs.BytePairs(file).tokens.items()}
    library = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    expected = []
    for i, text, *_ in rows:
        ids = np.array(library.encode_ordinary(text or ""), dtype="<u4")
        expected.append((i, len(ids), sha(ids.tobytes()), sha(text or "")))
    assert Counter(map(tuple, byte_pairs.encoding_report(spark.createDataFrame(rows, SCHEMA), file).collect())) == Counter(expected)


def test_packing_holds_every_token_once(spark):
    from tokenizers import Tokenizer

    rows, file, capacity = odd_texts(), tokenizer_file("byte_bpe_50k.json"), 64
    library = Tokenizer.from_str(file.decode())
    got = packing.pack_documents(spark.createDataFrame(rows, SCHEMA), file, capacity).collect()
    expected = []
    for i, text, *_ in rows:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
        for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
            expected.append((i, k, a, b - a, zlib.crc32(b"".join(x.to_bytes(4, "little") for x in ids[a:b]))))
    assert Counter(tuple(r)[:5] for r in got) == Counter(expected)
    places = defaultdict(list)
    for r in got:
        places[r.sequence_id].append((r.offset, r.length))
    for pieces in places.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= capacity
    assert len(places) <= 1.02 * sum(r.length for r in got) / capacity + 1


@pytest.mark.parametrize("capacity", [7, 30])
def test_fullest_combination_leaves_least_slack(capacity):
    import itertools

    import numpy as np

    rng = random.Random(capacity)
    for _ in range(60):
        items = [rng.randint(1, capacity) for _ in range(rng.randint(1, 9))]
        best = max(s for n in range(len(items)) for c in itertools.combinations(sorted(items)[:-1], n) if (s := sum(c) + max(items)) <= capacity)
        chosen = packing.fullest(np.bincount(items, minlength=capacity + 1), capacity)
        assert sum(a * b for a, b in chosen) == best and not Counter(dict(chosen)) - Counter(items)


def test_languages_are_told_apart_on_held_out_documents(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    got = languages.language_report(docs).join(docs.select("doc_id", "lang"), "doc_id").collect()
    held = [r for r in got if r.held_out and r.lang_pred != "und"]
    assert len(held) > 250 and sum(r.lang == r.lang_pred for r in held) >= 0.97 * len(held)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) and 0 <= r.score <= 1 for r in got)


def test_texts_without_letters_have_no_language(spark):
    rows = [(0, "the cat", "en", None, None), (2, "le chat", "fr", None, None), (3, None, "en", None, None), (4, "12 +", "en", None, None), (None, "", None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = {r.doc_id: (r.lang_pred, r.score) for r in languages.language_report(docs).collect()}
    assert got[3] == got[4] == got[None] == ("und", 0.0) and got[0][0] in ("en", "fr")
    assert languages.language_report(docs.filter("doc_id = 3")).collect()[0].lang_pred == "und"


@pytest.mark.parametrize("text", ["\U0001E900\U0001E922", "\U00010330", "\U0001D400", "\U00020000", "\U00030000"])
def test_letters_of_every_plane_count(text):
    assert languages.ngram_counts(text) is not None and languages.ngram_counts("\U0001F642 1") is None


def test_copies_do_not_crowd_out_training_texts(spark, monkeypatch):
    seen, fit = [], languages.fit_ftrl
    monkeypatch.setattr(languages, "fit_ftrl", lambda examples, classes: seen.extend(examples) or fit(examples, classes))
    rows = [(f"le chat {'x' * i}", "fr") for i in range(100)] + [("le chien", "fr")] * 2000 + [(f"the cat {'y' * i}", "en") for i in range(100)]
    languages.train_language_model(spark.createDataFrame(rows, "text string, lang string"), sample=50)
    counts = Counter(label for *_, label in seen)
    assert min(counts[0], counts[1]) >= 25


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    for report in (credentials.secret_report, host_quality.quality_report, shards.shard_report, languages.language_report):
        assert report(none).count() == 0
    assert token_counts.token_count_report(none, tokenizer_file("word_bpe_49k.json")).count() == 0
    assert byte_pairs.encoding_report(none, tokenizer_file("byte_bpe_50k.tiktoken")).count() == 0
    assert packing.pack_documents(none, tokenizer_file("byte_bpe_50k.json")).count() == 0
