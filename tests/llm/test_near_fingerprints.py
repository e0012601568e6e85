"""SimHash groups, exact clusters and fill-in-the-middle examples against plain versions, on rows made up for these tests."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from lotwise.llm import centroids, fill_in_middle, near_fingerprints

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
DOCS = "doc_id long, text string, bits string, n int, turn string, label string"


def _documents(spark, texts):
    rows = [(i, t, "x", 1, "y", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def _texts():
    draw = random.Random(8)
    vocabulary = ["".join(draw.choices("abcdeéfgHIJklmnß", k=draw.randint(1, 8))) for _ in range(300)]
    long = [draw.choice(vocabulary) for _ in range(4000)]
    near = [" ".join("other" if i == 40 * k + 9 else w for i, w in enumerate(long)) for k in range(12)]
    texts = [" ".join(draw.choices(vocabulary, k=draw.randint(1, 60))) for _ in range(80)]
    return texts + near + texts[:4] + ["", None, " \n\t ", "one", "One two", "one\ttwo\n", "one  two three", "Ä Ö"]


def _simhash(text, size):
    words = SPACED.findall((text or "").translate(LOWER))
    runs = [" ".join(words[i : i + size]) for i in range(len(words) - size + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(values, distance):
    """The smallest index reachable from each, by comparing all pairs."""
    label = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i, x in enumerate(values):
            for j, y in enumerate(values):
                if (x ^ y).bit_count() <= distance and label[j] < label[i]:
                    label[i], changed = label[j], True
    return label


def test_fingerprints_and_groups_equal_all_pairs(spark):
    texts = _texts()
    found = {r["doc_id"]: r for r in near_fingerprints.near_documents(_documents(spark, texts), size=3).collect()}
    prints = [_simhash(t, 3) for t in texts]
    assert [found[i]["fingerprint"] for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [found[i]["component_id"] for i in range(len(texts))] == _components(prints, 2)
    assert near_fingerprints.near_documents(_documents(spark, [])).collect() == []


def test_repeated_and_missing_ids_keep_their_groups(spark):
    rows = [(None, "a b c d", "", 0, "", ""), (5, "a b c d", "", 0, "", ""), (5, "a b c d", "", 0, "", ""), (None, "w x y z", "", 0, "", "")]
    found = near_fingerprints.near_documents(spark.createDataFrame(rows, DOCS), size=3).collect()
    assert Counter((r["doc_id"], r["component_id"]) for r in found) == {(None, 5): 1, (5, 5): 2, (None, None): 1}


@pytest.mark.parametrize("distance", [1, 2])
def test_upper_levels_lose_no_pair(spark, monkeypatch, distance):
    monkeypatch.setattr(near_fingerprints, "LEAF", 2)
    monkeypatch.setattr(near_fingerprints, "FAN", 2)
    draw = random.Random(distance)
    # Few bits vary, so that single blocks hold many entries.
    values = {sum(draw.randrange(2) << b for b in (0, 1, 2, 3, 30, 31, 60, 61, 62, 63)) for _ in range(150)}
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    found = near_fingerprints.near_pairs(spark.createDataFrame([(v,) for v in signed], "bits long"), distance).collect()
    expected = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= distance}
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


VECTORS = "vec_id long, embedding array<float>, label int, cluster string, v int"


def _vectors():
    random_numbers = np.random.default_rng(2)
    centres = random_numbers.normal(0, 1, (6, 64))
    rows = [(i, (centres[i % 6] + random_numbers.normal(0, 0.3, 64)).astype(np.float32).tolist()) for i in range(300)]
    rows += [(300 + i, rows[0][1]) for i in range(40)]
    odd = [None, [], [0.5] * 63, [0.5] * 65, [0.5] * 63 + [None], [float("nan")] * 64, [float("inf")] * 64, [1e30] * 64]
    return rows + [(400 + i, v) for i, v in enumerate(odd)]


def _clusters(rows):
    kept = {i: [math.floor(1024 * x) for x in v] for i, v in rows if v and len(v) == 64 and all(x is not None and abs(x) < 1e9 for x in v)}
    order = sorted(kept, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())
    points = [kept[i] for i in order[:8]]

    def near(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, p)), c) for c, p in enumerate(points))

    for _ in range(10):
        of = {i: near(v)[1] for i, v in kept.items()}
        for c in set(of.values()):
            own = [kept[i] for i in kept if of[i] == c]
            points[c] = [sum(column) // len(own) for column in zip(*own)]
    return {i: near(v) for i, v in kept.items()}, points


def test_clusters_equal_a_plain_version(spark):
    rows = _vectors()
    vectors = spark.createDataFrame([(i, v, 1, "x", 0) for i, v in rows], VECTORS).repartition(4)
    found = {r["vec_id"]: r for r in centroids.cluster_vectors(vectors).collect()}
    expected, points = _clusters(rows)
    assert {i: (r["distance"], r["cluster"]) for i, r in found.items()} == expected
    total = Counter()
    for distance, c in expected.values():
        total[c] += distance
    for r in found.values():
        assert r["cluster_inertia"] == total[r["cluster"]] and r["inertia"] == sum(total.values())
        assert r["centroid_sha256"] == hashlib.sha256(",".join(map(str, points[r["cluster"]])).encode()).hexdigest()


def test_few_or_no_vectors(spark):
    one = spark.createDataFrame([(None, [0.25] * 64, 1, "x", 0), (2, [0.25] * 64, 1, "x", 0)], VECTORS)
    assert [(r["cluster"], r["distance"]) for r in centroids.cluster_vectors(one).collect()] == [(0, 0), (0, 0)]
    assert centroids.cluster_vectors(one.limit(0)).collect() == []


def test_pivot_bounds_never_change_the_nearest():
    random_numbers = np.random.default_rng(5)
    vectors = random_numbers.integers(-3, 4, (500, 64))
    points = np.concatenate([vectors[:6], vectors[:2]])
    pivots = centroids.choose_pivots(vectors[:30])
    label, best = centroids.nearest(vectors, centroids._distances(vectors, pivots), points, pivots)
    exact = ((vectors[:, None] - points[None]) ** 2).sum(axis=2)
    assert (label == exact.argmin(axis=1)).all() and (best == exact.min(axis=1)).all()


def _example(i, text):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{i}".encode()).hexdigest()
    h = [int(digest[k : k + 8], 16) for k in range(0, 32, 8)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")):
        return len(lines), "plain", None, None, text
    a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    p, m, s = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if h[3] % 100 < 50:
        return len(lines), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(lines), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_examples_equal_a_plain_version_and_read_back(spark, monkeypatch):
    draw = random.Random(6)
    passages = ["".join(draw.choices("abé ß\n😀\r x", k=draw.randint(1, 900))) for _ in range(30)]
    texts = ["".join(draw.choices(passages, k=draw.randint(1, 12))) for _ in range(150)]
    texts += [None, "", "\n", "\n\n", "no end", "end\n", "a" * 200_000 + "\n" + "b" * 70_000, "x\n" * 300_000, "keep <S> this\n", "a\n<P", "M>\n"]
    texts += [f"{'z' * k}<M>{passages[0]}" for k in range(500, 530)]
    docs = _documents(spark, texts)
    found = fill_in_middle.fill_in_middle(docs)
    rows = found.withColumn("back", fill_in_middle.restored(found["output"], found["form"])).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert tuple(r)[1:6] == _example(r["doc_id"], texts[r["doc_id"]])
        assert r["back"] == (texts[r["doc_id"]] or "")
    assert fill_in_middle.fill_in_middle(docs.limit(0)).collect() == []


def test_shared_passages_share_chunks():
    draw = random.Random(9)
    shared = "".join(draw.choices("abcdefgh \n", k=20_000))
    chunks = []
    for i in range(2):
        data = ("".join(draw.choices("klmnop", k=3_000 + i)) + shared).encode()
        ends = fill_in_middle.chunk_ends(data)
        assert ends[-1] == len(data) and ends == sorted(set(ends))
        chunks.append({data[a:b] for a, b in zip([0, *ends], ends)})
    common = sum(map(len, chunks[0] & chunks[1]))
    assert common > 15_000


def test_markers_across_chunk_ends_are_seen(monkeypatch):
    monkeypatch.setattr(fill_in_middle, "chunk_ends", lambda data: sorted({*range(1, len(data)), len(data)}))
    table = fill_in_middle.ChunkTable(fill_in_middle.MARKERS)
    assert fill_in_middle.Lines(b"ab<P>c\n", table).marked and not fill_in_middle.Lines(b"ab<P c\n>", table).marked
