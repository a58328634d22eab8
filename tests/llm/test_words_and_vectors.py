"""Periodic runs, spelling variants and nearest neighbours against plain Python, odd rows included."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rankpulse.llm import neighbours, queries, spelling, word_runs

DOCS = "doc_id long, text string, runs string, word int, n int"  # three columns clash with results


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1, 2) for i, t in enumerate(texts)], DOCS)


def plain_runs(words):
    """(start, length, period) of all runs, period by period."""
    found = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i < len(words) - q:
            start = i
            while i < len(words) - q and words[i] == words[i + q]:
                i += 1
            length = i - start + q
            inner = any(a <= start and start + length <= a + b and q % p == 0 for a, b, p in found)
            if i > start and length >= max(6, 4 * q) and not inner:
                found.append((start, length, q))
            i = max(i, start + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def repetitive(rng):
    words = []
    for _ in range(rng.randrange(1, 7)):
        unit = [rng.choice("ab") if rng.random() < 0.5 else f"w{rng.randrange(40)}" for _ in range(rng.randrange(1, 30))]
        words += (unit * rng.randrange(1, 8))[:-rng.randrange(1, len(unit) + 1)]
    return rng.choice([" ", "\n", " \t "]).join(words)


def test_runs_match_a_plain_search(spark):
    rng = random.Random(5)
    texts = [None, "", " \n ", "a", "a " * 5, "a " * 6, "é b c " * 4, "x " * 3000, *(repetitive(rng) for _ in range(150))]
    rows = {r["doc_id"]: r for r in word_runs.find_runs(documents(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = re.findall("[^\x20\x09-\x0D]+", text or "")
        expected = plain_runs(words)
        assert [tuple(r) for r in rows[i]["runs"]] == expected and rows[i]["n_words"] == len(words)
        gone = {j for start, length, period in expected for j in range(start + period, start + length)}
        assert rows[i]["collapsed"] == " ".join(w for j, w in enumerate(words) if j not in gone)


def test_long_periods_are_found_with_small_blocks():
    """Texts longer than the largest transform: blocks stop growing, and reach further ahead."""
    rng = random.Random(6)
    for _ in range(40):
        words = repetitive(rng).split()
        numbers = {w: i + 1 for i, w in enumerate(dict.fromkeys(words))}
        joined = np.array([10_000, *(numbers[w] for w in words), 10_001])
        runs = word_runs.runs_of(joined, np.array([len(words)]), largest_block=4)
        assert sorted((s - 1, n, q) for s, n, q in runs.tolist()) == sorted(plain_runs(words))


def test_run_digests_name_the_strongest_run(spark):
    row = queries.run_digests(documents(spark, ["q a b a b a b a b x c c c c c c c y d d d d d d d", None])).orderBy("doc_id").collect()
    assert [row[0][c] for c in ("n_runs", "start", "length", "period", "exponent_milli")] == [3, 10, 7, 1, 7000]
    assert row[0]["collapsed_sha256"] == queries_sha("q a b x c y d") and row[0]["runs_sha256"] == queries_sha("1,8,2\n10,7,1\n18,7,1\n")
    assert row[1]["n_runs"] == 0 and row[1]["start"] is None and row[1]["runs_sha256"] == queries_sha("")


def queries_sha(text):
    import hashlib

    return hashlib.sha256(text.encode()).hexdigest()


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_spelling_variants_match_all_pairs(spark):
    rng = random.Random(7)
    words = [None, "", "Straße straße STRASSE", "ÿÿÿÿÿ ÿÿÿÿ", "don't 12345 中文"]
    base = ["lantern", "Harbour", "élégante", "aaaaaa", "abababab"]
    for i in range(400):
        word = rng.choice(base)
        for _ in range(rng.choice([0, 0, 1, 1, 2, 3])):  # slips of the pen, made up for the test
            at = rng.randrange(len(word))
            word = rng.choice([word[:at] + word[at + 1:], word[:at] + rng.choice("aeb") + word[at:], word[:at] + "e" + word[at + 1:]])
        words.append(" ".join([word] * rng.choice([1, 3, 3, 7, 20])))
    long = "x" * 150
    words += [f"{long} " * 9, f"{long}x " * 4, f"{long[1:]}y " * 3]
    counts = Counter(w for t in words for w in re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    known = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in known if one_edit(w, v)] for w in known}
    best = {w: min(v, key=lambda x: (-known[x], x), default=None) for w, v in near.items()}
    form = {w: b if b and known[b] >= 2 * known[w] else None for w, b in best.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    found = {r["word"]: r for r in spelling.spelling_variants(documents(spark, words)).collect()}
    assert found.keys() == known.keys() and any(form.values())
    for w, r in found.items():
        assert (r["n"], r["n_near"], r["form"], r["form_n"], r["root"]) == (known[w], len(near[w]), form[w], known.get(form[w]), root(w))


def test_chains_of_forms_end_at_their_root(spark):
    links = [(f"w{i}", f"w{i + 1}") for i in range(21)]
    roots = spelling.last_forms(spark.createDataFrame(links, "word string, form string")).collect()
    assert sorted(roots) == sorted((a, "w21") for a, _ in links)


def test_more_words_need_more_symbols():
    assert spelling.choose_symbols({8: 1_000}) < spelling.choose_symbols({8: 100_000_000}) <= 32
    assert spelling.choose_symbols({}) == 2


VECTORS = "vec_id long, embedding array<float>, list int, score string"  # two columns clash with working names


def plain_neighbours(rows, k=10):
    good = [(i, np.array(v, np.float32).astype(float)) for i, v in rows
            if i is not None and v and None not in v and np.isfinite(v).all() and any(v) and len(v) == 8]
    out = {}
    for i, v in good:
        if i % 10 == 0:
            out[i] = sorted((float(np.sqrt(((v - w) ** 2).sum())), j) for j, w in good if j != i)[:k]
    return out


def test_neighbours_of_few_vectors_are_exact(spark):
    rng = np.random.default_rng(8)
    rows = [(i, rng.normal(size=8).round(1).tolist()) for i in range(60)]
    rows += [(i, [0.5] * 8) for i in range(100, 145)]  # more copies than anyone asks for
    rows += [(200, None), (210, [0.0] * 8), (220, [1.0] * 7 + [None]), (230, [float("nan")] * 8), (240, [1.0, float("inf")] + [0.0] * 6),
             (250, [1.0] * 3), (None, [1.0] * 8), rows[0], (260, [])]
    df = spark.createDataFrame([(i, v, 1, "x") for i, v in rows], VECTORS)
    found = {}
    for r in neighbours.nearest_neighbours(df, F.col("vec_id") % 10 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["score"], r["vec_id"]))
    expected = plain_neighbours(list(dict.fromkeys((i, tuple(v) if v is not None else None) for i, v in rows)))
    assert found.keys() == expected.keys()
    for i, near in found.items():
        assert [j for _, j in near] == [j for _, j in expected[i]]
        assert np.allclose([s for s, _ in near], [s for s, _ in expected[i]], rtol=1e-14)


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0])], [(0, None)]])
def test_neighbours_of_nothing(spark, rows):
    df = spark.createDataFrame([(i, v, 1, "x") for i, v in rows], VECTORS)
    assert neighbours.nearest_neighbours(df, F.col("vec_id") % 10 == 0).collect() == []


def test_recall_over_many_lists(spark):
    rng = np.random.default_rng(9)
    centres = rng.normal(size=(40, 16))
    data = (centres[rng.integers(40, size=9_000)] + 0.4 * rng.normal(size=(9_000, 16))).astype(np.float32)
    df = spark.createDataFrame([(i, v) for i, v in enumerate(data.tolist())], "vec_id long, embedding array<float>")
    found = neighbours.nearest_neighbours(df, F.col("vec_id") % 100 == 0).groupBy("query_id").agg(F.collect_set("vec_id")).collect()
    hits = 0
    for query, near in found:
        distance = ((data - data[query]) ** 2).sum(1)
        distance[query] = np.inf
        hits += len(set(np.argsort(distance)[:10].tolist()) & set(near))
    assert len(found) == 90 and hits >= 0.95 * 900
