"""Corpus operators on small rows made up for these tests, against plain Python versions."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from lotwise.llm import archives, decontaminate, fingerprints, language, language_model, licenses, mixing, sharding, similar_sets
from lotwise.llm.recurrent import HIDDEN, Trainer, initial, log_likelihood
from lotwise.llm.shingles import shingle_hashes, word_hashes
from lotwise.llm.token_counts import END, PieceCounter, count_pieces

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, item string, size int, w string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SPACED = re.compile(r"[^\x20\x09-\x0D]+")
ALNUM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ITEM = "one two three four five six seven eight nine ten eleven twelve"


def _texts():
    """Invented texts with copies, near copies, notices, passages and odd cases."""
    draw = random.Random(5)
    vocabulary = ["".join(draw.choices("abcdeéghilmnorst", k=draw.randint(1, 7))) for _ in range(400)]
    texts = [" ".join(draw.choices(vocabulary, k=draw.randint(1, 120))) for _ in range(60)]
    long = " ".join(draw.choices(vocabulary, k=3000))
    near = [" ".join(w if i != k * 7 else "changed" for i, w in enumerate(texts[0].split() * 3)) for k in range(6)]
    notices = ["This is under the MIT License, or the\tmit license.", "GNU General Public License", "cc cc by by"]
    passages = [f"x y {ITEM.upper()} z", "one two three four five six seven eight nine ten", "Tiny, item! here", "ten nine eight"]
    return texts + texts[:5] + near + [long, long + " end", None, "", " \n\t", "Ä", "...", "K"] + notices + passages


@pytest.fixture(scope="module")
def rows():
    sources = ["a", "b", None, "ß", "a", "a"]
    out = [(i, t, "en" if i % 3 else "fr", sources[i % 6], len(t or ""), "x", 3, "w") for i, t in enumerate(_texts())]
    return out


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def folder(docs, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    docs.write.parquet(f"{path}/documents.parquet")
    return path


def test_mix_meets_targets_and_repeats_whole_documents(spark, folder, rows):
    found = {r["doc_id"]: r for r in mixing.mixed_sizes(spark, folder).collect()}
    assert len(found) == len(rows)
    size, taken = Counter(), Counter()
    for i, text, _, source, *_ in rows:
        n = len(SPACED.findall(text or ""))
        assert found[i]["size"] == n and found[i]["taken"] % max(n, 1) == 0 and found[i]["taken"] <= 3 * n
        size[source] += n
        taken[source] += found[i]["taken"]
    weights = dict(zip(["a", "b", "ß", None], [5, 2, 1, 5]))
    level = 0.0
    for _ in range(10):
        full = {s for s in size if 3 * size[s] <= level * weights[s]}
        level = (sum(size.values()) - sum(3 * size[s] for s in full)) / sum(weights[s] for s in size if s not in full)
    longest = max(r["size"] for r in found.values())
    for r in found.values():
        assert r["source_size"] == size[r["source"]]
        assert r["target"] == pytest.approx(min(3 * size[r["source"]], level * weights[r["source"]]))
        assert abs(taken[r["source"]] - r["target"]) <= longest
    again = {r["doc_id"]: r["taken"] for r in mixing.mixed_sizes(spark, folder).collect()}
    assert again == {i: r["taken"] for i, r in found.items()}


def test_mixed_documents_keep_their_columns(docs, none):
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns and mixed.exceptAll(mixed.join(docs.select("doc_id"), "doc_id", "left_semi").select(*docs.columns)).isEmpty()
    assert mixing.mix_documents(none).isEmpty()


def test_shards_are_even_and_gapless(spark, rows, docs, none, folder):
    found = sharding.shard_table(spark, folder).collect()
    assert sorted(r["doc_id"] for r in found) == [r[0] for r in rows]
    texts = {r[0]: (r[1] or "").encode() for r in rows}
    slots = defaultdict(list)
    for r in found:
        assert r["size"] == len(texts[r["doc_id"]]) + 8 and r["text_crc32"] == zlib.crc32(texts[r["doc_id"]])
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) <= set(range(24))
    many = docs.where("doc_id < 60").crossJoin(spark.range(20).withColumnRenamed("id", "k")).selectExpr("doc_id * 20 + k as doc_id", "concat(text, k) as text")
    sizes = sharding.shard_documents(many, 4).groupBy("shard").agg({"text": "count"}).collect()
    assert len(sizes) == 4 and sum(r[1] for r in sizes) == 1200 and min(r[1] for r in sizes) > 200
    assert sharding.shard_documents(none, 4).isEmpty()


def test_benchmark_hits_equal_a_plain_scan(spark, rows, docs, none):
    items = [(1, ITEM), (2, "tiny item"), (3, None), (4, "..."), (10, "two three four five six seven eight nine ten eleven")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r["doc_id"]: r for r in decontaminate.benchmark_hits(docs, benchmark).collect()}
    for i, text, *_ in rows:
        w, hit, seen = ALNUM.findall((text or "").translate(LOWER)), set(), set()
        for item, passage in items:
            p = ALNUM.findall((passage or "").translate(LOWER))
            n = min(10, len(p))
            runs = {tuple(p[k : k + n]) for k in range(len(p) - n + 1)} if n else set()
            for k in range(len(w) - n + 1):
                if tuple(w[k : k + n]) in runs:
                    hit |= set(range(k, k + n))
                    seen.add(str(item))
        assert (found[i]["n_words"], found[i]["n_hit"], found[i]["items"]) == (len(w), len(hit), sorted(seen)), text
    clean = decontaminate.clean_documents(docs, benchmark)
    assert clean.columns == docs.columns and clean.count() == sum(r["n_hit"] == 0 for r in found.values())
    assert decontaminate.clean_documents(docs, benchmark.limit(0)).count() == len(rows)
    assert decontaminate.clean_documents(none, benchmark).isEmpty()


def test_licence_places_equal_a_plain_scan(spark, folder, rows):
    found = {r["doc_id"]: r for r in licenses.license_labels(spark, folder).collect()}
    for i, text, *_ in rows:
        w = ALNUM.findall((text or "").translate(LOWER))
        places = [(k, label) for label, _, key in licenses.BASE for k in range(len(w)) if w[k : k + len(key.split())] == key.split()]
        r = found[i]
        assert (r["n_words"], r["n_base"]) == (len(w), len(places))
        assert r["first_word"] == min((k for k, _ in places), default=None) and r["last_word"] == max((k for k, _ in places), default=None)
        assert r["base_labels"] == ",".join(sorted({x for _, x in places})) and 0 <= r["score"] <= 1


def test_fingerprints_follow_the_text(docs, rows, none):
    found = {r["doc_id"]: r for r in fingerprints.edited_fingerprints(docs).collect()}
    for k, (i, text, *_) in enumerate(rows):
        text, after = text or "", rows[(k + 1) % len(rows)][1] or ""
        edited = text[: len(text) - len(text) // 4] + after[: len(text) // 4]
        assert (found[i]["n_chars"], found[i]["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert found[i]["near_edited"] == 1 or edited != text
    assert found[0]["fingerprint"] == found[60]["fingerprint"] != found[1]["fingerprint"]
    assert fingerprints.edited_fingerprints(none).isEmpty()


def _groups(rows, size, percent):
    sets = {}
    for i, text, *_ in rows:
        w = SPACED.findall((text or "").translate(LOWER))
        sets[i] = {tuple(w[k : k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_any_lexicon_term_changes_a_fingerprint(spark):
    draw = random.Random(10)
    vocabulary = [f"t{i}" for i in range(3000)]
    texts = [" ".join(draw.sample(vocabulary, 60)) for _ in range(400)]
    long = draw.sample(vocabulary, 1500)
    edits = [" ".join("other" if i == k else w for i, w in enumerate(long)) for k in range(0, 1500, 50)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, " ".join(long), *edits])], "doc_id long, text string")
    found = fingerprints.with_fingerprint(docs.where("doc_id >= 400"), "text", fingerprints.lexicon(docs.where("doc_id < 400")), "f")
    assert found.select(fingerprints.as_text(F.col("f"))).distinct().count() == 1 + len(edits)


@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80)])
def test_similar_documents_equal_all_pairs(docs, rows, size, percent):
    found = similar_sets.similar_documents(docs, size, percent).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == _groups(rows, size, percent)


def test_one_of_each_group_stays(docs, rows, none):
    kept = similar_sets.one_of_each_group(docs.unionByName(docs))
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.select("doc_id").collect()) == sorted({g for _, g in _groups(rows, 5, 80).values()})
    assert similar_sets.one_of_each_group(none).isEmpty()


def test_groups_hold_where_busy_sets_are_sent(spark, monkeypatch):
    monkeypatch.setattr(similar_sets, "PAIRS_OF_SENT", 1)
    monkeypatch.setattr(similar_sets, "MOST_SENT_SHINGLES", 2000)
    draw = random.Random(12)
    base = [[f"w{draw.randrange(5000)}" for _ in range(n)] for n in (300, 300, 900)]
    texts = [" ".join("new" if i in (k, 3 * k) else w for i, w in enumerate(words)) for words in base for k in range(40)]
    rows = [(i, text) for i, text in enumerate(texts + texts[:3] + ["alone"])]
    found = similar_sets.similar_documents(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), 3, 90).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == _groups(rows, 3, 90)


def test_different_texts_stay_whatever_their_ids(spark, rows):
    texts = [rows[k][1] for k in range(4)]
    near = texts[0] + " " + texts[1]
    given = [(None, texts[2]), (None, texts[3]), (None, texts[3]), (7, texts[0]), (7, texts[1]), (8, texts[1]), (7, near), (None, near)]
    given += [(None, ""), (None, ""), (9, None), (9, "")]
    kept = similar_sets.one_of_each_group(spark.createDataFrame(given, "doc_id long, text string")).collect()
    expected = [(None, texts[2]), (None, texts[3]), (7, texts[0]), (7, texts[1]), (7, near), (None, ""), (None, ""), (9, None), (9, "")]
    assert Counter(map(tuple, kept)) == Counter(expected)


def test_shingle_hashes_are_of_distinct_runs():
    assert len(shingle_hashes("a b c a b c", 3)) == 3 and len(shingle_hashes("a b", 3)) == 1 and not len(shingle_hashes(" ", 3))
    assert (word_hashes("Ab aB") == word_hashes("x ab")[1]).all() and word_hashes("é")[0] != word_hashes("É")[0]


def test_piece_counts_equal_greedy_matching(docs, none):
    draw = random.Random(1)
    for _ in range(300):
        pieces = {bytes(draw.choices(b"abc", k=draw.randint(1, 5))) for _ in range(8)} | {b"a", b"b\xff", bytes([END])}
        counter = PieceCounter(pieces)
        for _ in range(10):
            word, at, n = bytes(draw.choices(b"abc", k=draw.randint(0, 12))) + bytes([END]), 0, 0
            while at < len(word):
                step = next((k for k in range(len(word), at, -1) if word[at:k] in pieces), None)
                if step is None:
                    n = 1
                    break
                at, n = step, n + 1
            assert counter.count(word) == n
    letters = [bytes([b]) for b in range(255)] + [bytes([END])]
    found = {r["doc_id"]: r for r in count_pieces(docs, letters).collect()}
    for r in docs.select("doc_id", "text").collect():
        w = (r["text"] or "").lower().split()
        assert (found[r["doc_id"]]["n_words"], found[r["doc_id"]]["n_pieces"]) == (len(w), sum(len(x.encode()) + 1 for x in w))
    assert count_pieces(none, letters).isEmpty()


def test_language_comes_from_the_text_and_odd_texts_are_rejected(spark, none):
    draw = random.Random(2)
    said = {"en": "the with that is and thing of water".split(), "de": "der und nicht ein zug schön das für".split()}
    rows = [(i, " ".join(draw.choices(said[x], k=30)), x if i % 10 else "en", f"http://h{i % 3}.example.{x}/", 0, "", 0, "") for i, x in enumerate(["en", "de"] * 100)]
    rows += [(900, None, "en", None, 0, "", 0, ""), (901, "12 34 !", "de", "a", 0, "", 0, "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = {r["doc_id"]: r["identified"] for r in language.identify(docs, docs.text, docs.lang, docs.source).collect()}
    assert all(found[i]["language"] == ["en", "de"][i % 2] and found[i]["accepted"] for i in range(200))
    assert not found[900]["accepted"] and found[901]["language"] is None
    assert language.identified_documents(docs).columns == docs.columns and language.identified_documents(none).isEmpty()
    page = spark.createDataFrame([("<!doctype html><HTML class=x lang='De-AT'>",), ("<p lang=fr>",), (None,)], "html string")
    assert [r[0] for r in page.select(language.markup_language(page.html)).collect()] == ["de", None, None]


def test_rare_languages_are_learned_and_typing_errors_are_not(spark):
    draw = random.Random(3)
    said = {"en": "the with that is and thing of water".split(), "el": "και το της να είναι νερό που με".split()}
    langs = ["en"] * 12_000 + ["el"] * 6
    rows = [(i, " ".join(draw.choices(said[x], k=30)), x, None) for i, x in enumerate(langs)]
    rows[5] = (5, rows[5][1], "em", None)
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = language.identify(docs, docs.text, docs.lang, docs.source).where("doc_id = 5 or doc_id >= 12000").collect()
    assert {r["doc_id"]: (r["identified"]["language"], r["identified"]["accepted"]) for r in found} == {5: ("en", True)} | {
        i: ("el", True) for i in range(12_000, 12_006)
    }


def test_arc_files_become_warc_and_come_back(spark, scratch):
    body = b"<p>" + b"same " * 40
    http = b"HTTP/1.1 200 OK\r\nX: 1\r\n\r\n"

    def record(url, content, middle=b""):
        return b"%s 192.0.2.1 20260102030405 text/html %s%d\n%s\n" % (url, middle, len(content), content)

    one = b"filedesc://a.arc 0.0.0.0 20260102030405 text/plain 10\n1 0 x\nURL\n\n"
    two = b"filedesc://b.arc 0.0.0.0 20260102030405 text/plain 200 - - 0 b.arc 10\n2 0 x\nURL\n\n"
    files = [
        ("a", one + record(b"http://a/", http + body) + record(b"http://b/", b"") + b"damaged\n"),
        ("b", two + record(b"http://c/", http + body, b"200 - - 9 b.arc ") + record(b"dns:x", b"\r\n\r\nraw\r\n\r\n\xff", b"200 - - 9 b.arc ")),
    ]
    records = archives.arc_records(spark.createDataFrame(files, "path string, content binary"))
    archives.write_warc(archives.to_warc(records, records.url), f"{scratch}/warc")
    found = {r["url"]: r for r in archives.read_warc(spark, f"{scratch}/warc").collect()}
    digest = hashlib.sha256(body).hexdigest()
    assert (found["http://a/"]["type"], found["http://a/"]["payload"], found["http://a/"]["date"]) == ("response", body, "2026-01-02T03:04:05Z")
    again = found["http://c/"]
    assert (again["type"], again["refers_to"], again["payload_digest"]) == ("revisit", found["http://a/"]["record_id"], digest)
    assert again["payload_bytes"] == len(body) and found["http://b/"]["payload"] == b""
    assert found["dns:x"]["payload"] == b"\r\n\r\nraw\r\n\r\n\xff" and found[None]["type"] == "warcinfo"


def test_arc_headers_may_hold_spaces_and_damage_costs_only_its_record():
    # Archives made up for this test; the damage is deliberate.
    for version, middle in ((1, b""), (2, b"200 - http://x/y z 9 b.arc ")):
        opening = b"filedesc://a.arc 0.0.0.0 20260102030405 text/plain %s10\n%d 0 x\nURL\n\n" % (b"200 - - 0 a.arc " * (version - 1), version)

        def record(url, mime, content, middle=middle):
            return b"%s 192.0.2.1 20260102030405 %s %s%d\n%s\n" % (url, mime, middle, len(content), content)

        damaged = b"http://lost/ 192.0.2.1 2026\nits text\nnote: 5\n"
        data = opening + record(b"http://a/b c", b"text/html; charset=x", b"one\ntwo") + damaged + record(b"http://d/", b"text/html", b"three")
        found = list(archives.parse_arc(data + b"http://cut/ 192.0.2.1 20260102030405 text/html 99\nfour"))
        assert [(r["kind"], r["url"], r["mime"], r["payload"]) for r in found[1:]] == [
            ("response", "http://a/b c", "text/html; charset=x", b"one\ntwo"),
            ("metadata", "filedesc://a.arc", "application/warc-fields", b"skipped-bytes: %d\r\n" % len(damaged)),
            ("response", "http://d/", "text/html", b"three"),
            ("metadata", "filedesc://a.arc", "application/warc-fields", b"skipped-bytes: 54\r\n"),
        ]


def test_gradients_and_carried_state():
    draw, classes = np.random.default_rng(0), 7
    weights = initial(classes, np.log(np.ones(classes) / classes)).astype(float)
    weights += draw.normal(0, 0.3, weights.shape)
    trainer, state = Trainer(weights, classes), np.zeros((HIDDEN, 3))
    window = draw.integers(0, classes + 1, (6, 3)), draw.integers(0, classes, (6, 3)), draw.random((6, 3)) < 0.8, state
    gradient = trainer.gradient(*window)[2]
    for i in draw.integers(0, len(weights), 20):
        trainer.weights[i] += 1e-4
        above = trainer.gradient(*window)[1]
        trainer.weights[i] -= 2e-4
        below = trainer.gradient(*window)[1]
        trainer.weights[i] += 1e-4
        assert (above - below) / 2e-4 == pytest.approx(gradient[i], abs=1e-6)
    tokens, lengths = draw.integers(0, classes, 9000), np.array([10, 8000, 1, 989])
    together, at = log_likelihood(weights, classes, tokens, lengths), 0
    for n, expected in zip(lengths, together):
        assert log_likelihood(weights, classes, tokens[at : at + n], np.array([n]))[0] == pytest.approx(expected)
        at += n


def test_gradients_within_classes():
    draw, class_of = np.random.default_rng(1), np.array([0, 1, 1, 1, 2, 2])
    weights = initial(3, np.zeros(3), np.zeros(6)).astype(float)
    weights += draw.normal(0, 0.3, weights.shape)
    trainer = Trainer(weights, 3, class_of)
    window = draw.integers(0, 7, (6, 3)), draw.integers(0, 6, (6, 3)), draw.random((6, 3)) < 0.8, np.zeros((HIDDEN, 3))
    gradient = trainer.gradient(*window)[2]
    for i in [*draw.integers(0, len(weights), 20), *range(len(weights) - 20, len(weights))]:
        trainer.weights[i] += 1e-4
        above = trainer.gradient(*window)[1]
        trainer.weights[i] -= 2e-4
        below = trainer.gradient(*window)[1]
        trainer.weights[i] += 1e-4
        assert (above - below) / 2e-4 == pytest.approx(gradient[i], abs=1e-6)
    every = sum(np.exp(log_likelihood(weights, 3, np.array([a, b]), np.array([2]), class_of)[0]) for a in range(6) for b in range(6))
    assert every == pytest.approx(1)


def test_held_out_texts_score_by_their_words_order(spark):
    # Sixty equally frequent words of one ending, each mostly followed by the next.
    draw, names = random.Random(4), [f"{a}{b}ing" for a in "bcdfgh" for b in "aeiouklmnp"]
    texts = []
    for _ in range(1500):
        at = draw.randrange(60)
        texts.append([names[at := (at + 1) % 60 if draw.random() < 0.9 else draw.randrange(60)] for _ in range(60)])
    rows = [(i, " ".join(t), i >= 1400) for i, t in enumerate(texts)]
    rows += [(i + 1000, " ".join(draw.sample(t, len(t))), True) for i, t in enumerate(texts) if i >= 1400]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held boolean").coalesce(2)
    found = {r["doc_id"]: r for r in language_model.score_texts(docs, docs.held).where("held_out").collect()}
    ordered, mixed = [found[i] for i in range(1400, 1500)], [found[i] for i in range(2400, 2500)]
    assert sum(r["score"] for r in ordered) > 0.9 * sum(r["base_score"] for r in ordered)
    assert all(a["score"] > b["score"] for a, b in zip(ordered, mixed))


def test_scores_count_exactly_and_beat_word_frequencies(spark, folder, rows):
    found = {r["doc_id"]: r for r in language_model.document_scores(spark, folder).collect()}
    tokens = {i: [*SPACED.findall((t or "").translate(LOWER)), None] for i, t, *_ in rows}
    held = {i for i in tokens if zlib.crc32(str(i).encode()) % 10 == 0}
    count = Counter(w for i, t in tokens.items() if i not in held for w in t)
    total = sum(count.values())
    for i, t in tokens.items():
        r = found[i]
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (i in held, len(t), sum(w in count for w in t), total)
        assert r["base_score"] == pytest.approx(sum(math.log10((count[w] + 0.1) / (total + 0.1 * (len(count) + 1))) for w in t))
        assert r["score"] < 0


def test_licence_word_frequencies_count_every_document(spark):
    docs = spark.createDataFrame([(1, "MIT License"), (2, "a version of the public"), (3, None)], "doc_id long, text string")
    present = {r.doc_id: set(r.present or ()) for r in licenses.license_words(docs).collect()}
    assert present == {1: {"mit", "license"}, 2: {"a", "version", "of", "the", "public"}, 3: set()}
