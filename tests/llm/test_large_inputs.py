"""Many languages, long texts full of near-secrets, and repeated ids."""

import random
import time

import pytest

from rankpulse.llm import language_id, quality, secrets, simhash


def invented_language(i):
    """Forty words from eight letters of a private stretch of the Unicode table, made up for the test."""
    rng = random.Random(i)
    return ["".join(chr(0x4E00 + 8 * i + rng.randrange(8)) for _ in range(rng.randrange(2, 6))) for _ in range(40)]


def test_all_of_250_languages_are_learned(spark):
    rng, rows = random.Random(1), []
    for i in range(250):
        words = invented_language(i)
        rows += [(4 * i + j, " ".join(rng.choice(words) for _ in range(150)), f"l{i:03d}") for j in range(4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(8)
    found = language_id.identify_language(docs, docs.where("doc_id % 4 < 2")).collect()
    assert {r["doc_id"]: r["lang_pred"] for r in found} == {i: lang for i, _, lang in rows}
    references = quality.language_references(docs)
    assert sum(len(r.languages) for r in references) == 250
    assert quality.judge_quality(docs, references).where("NOT kept AND NOT base_failed").count() == 0
    few = quality.language_references(docs.where("lang < 'l200'"))
    assert quality.judge_quality(docs.where("lang >= 'l200'"), few).where("word_distance < 0.9").count() == 0


@pytest.mark.parametrize("keyword", ["sk-", "sk-a1 ", "password", "token=", "api_key = ", "AKIA", "deadbeef", "ghp_", "npm_", "eyJ", "eyJaaaaaaaa.", "hf_", "sg.",
                                     "-----BEGIN PRIVATE KEY-----", "-----BEGIN ", "xoxb-", "glpat-", "pypi-", "github_pat_", "asia", "secret "])
def test_secret_scans_take_linear_time(keyword):
    # None of these is a real credential.
    text, keywords = keyword * (1_000_000 // len(keyword)), secrets.automaton()
    secrets.find_secrets(text[:1000], keywords)
    start = time.process_time()
    secrets.find_secrets(text, keywords)
    assert time.process_time() - start < 3  # about half a second; a quadratic search takes minutes


def test_keys_need_a_digit():
    keywords = secrets.automaton()
    key = "sk-" + "abcdefgh" * 5  # made up for the test
    assert secrets.find_secrets(f"{key} x", keywords) == [] and secrets.find_secrets(f"x {key}7", keywords) == [("service_key", 2, 46)]


def test_texts_that_share_an_id_are_kept_apart(spark):
    a, b = (" ".join(f"{c}{i}" for i in range(60)) for c in "ab")
    docs = spark.createDataFrame([(1, a), (5, a), (5, b), (5, b), (None, b), (7, a + " x")], "doc_id long, text string")
    kept = sorted((r["doc_id"], r["text"]) for r in simhash.keep_one_each(docs).where("doc_id IS NOT NULL").collect())
    assert [x for x in kept if x[0] != 7] == [(1, a), (5, b)]
