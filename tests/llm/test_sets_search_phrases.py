"""Set joins, ranked search and collocations against brute force, on made-up texts with odd ones among them."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from martflow.llm import collocations, contamination, set_join, term_search

ODD = [None, "", " \t\n", "One", "one two", "ONE two", "É é É é É", "a.b!c", "x" * 5000, "\x1c odd\x1cwords \x1c"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(60)] + ["the", "of", "É", "x.", "y,"] * 6
    made = [" ".join(rng.choices(words, k=rng.choice([3, 20, 150, 400]))) for _ in range(60)]
    for base in made[:12]:  # near copies at all distances around the limit, and exact ones
        for changes in (0, 1, 2, 3, 4, 6):
            copy = base.split()
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = "changed"
            made.append(" ".join(copy))
    return list(enumerate(ODD + made + made[:3]))


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_groups_are_those_of_all_pairs(spark, texts):
    sets = {}
    for ident, text in texts:
        words = _lower(text).encode().split()
        sets[ident] = set(zip(words, words[1:], words[2:])) if len(words) > 2 else {tuple(words)} if words else set()
    root = {i: i for i in sets}
    for _ in range(3 * len(sets)):
        before = dict(root)
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and root[a] != root[b] and \
                        100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                    low, high = sorted((root[a], root[b]))
                    root = {i: low if r == high else r for i, r in root.items()}
        if root == before:
            break
    found = set_join.similar_sets(spark.createDataFrame(texts, "doc_id long, text string"))
    assert {tuple(r) for r in found.collect()} == {(i, len(sets[i]), root[i]) for i in sets}


def test_search_ranks_as_one_by_one(spark, texts, monkeypatch):
    monkeypatch.setattr(term_search, "BLOCK_CHARACTERS", 5000)
    queries = [("a", texts[12][1]), ("b", "The w1 w1 ONE É"), ("c", None), (None, "two"), ("d", "absent")]
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    documents = {i: Counter(pattern.findall(_lower(t))) for i, t in texts}
    count, total = sum(map(bool, documents.values())), sum(sum(d.values()) for d in documents.values())
    expected = set()
    for name, query in queries:
        scores = Counter()
        for term in pattern.findall(_lower(query)):
            holders = [i for i, d in documents.items() if term in d]
            weight = math.floor(1000 * math.log((2 * count + 2) / (2 * len(holders) + 1)))
            for i in holders:
                size, times = sum(documents[i].values()), documents[i][term]
                scores[i] += weight * (10**9 * times // (1000 * times + 12 * (75 + 25 * size * count // total)))
        best = sorted((-s, i) for i, s in scores.items() if s > 0)[:5]
        expected |= {(name, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    found = term_search.best_documents(spark.createDataFrame(texts, "doc_id long, text string"),
                                       spark.createDataFrame(queries, "item_id string, text string"), top=5)
    assert {tuple(r) for r in found.collect()} == expected


def test_phrases_are_counted_exactly(spark, texts, monkeypatch):
    """Small blocks and filters, so that these are cut and merged in several steps."""
    for name, value in (("BLOCK_WORDS", 500), ("SHARD_RUNS", 200), ("FAN_BITS", 2), ("MERGED", 4)):
        monkeypatch.setattr(collocations, name, value)
    rows = [(None if i % 3 == 0 else "en", t) for i, t in texts]
    counts, words = defaultdict(Counter), Counter()
    for language, text in rows:
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", _lower(text)):
            run = re.findall(r"[^ \t]+", piece)
            words[language or "und"] += len(run)
            for size in (1, 2, 3):
                counts[language or "und"].update(tuple(run[i:i + size]) for i in range(len(run) - size + 1))
    expected = set()
    for language, all_runs in counts.items():
        often = {p: a for p, a in all_runs.items() if len(p) > 1 and a >= 4}
        covered = {q for p, a in often.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= 50 * often[q]}
        ranked = []
        for phrase in often.keys() - covered:
            a = often[phrase]
            score, cut = min((10**6 * a * a // (all_runs[phrase[:k]] * all_runs[phrase[k:]]), k) for k in range(1, len(phrase)))
            ranked.append((-score, -a, " ".join(phrase).encode(), all_runs[phrase[:cut]], all_runs[phrase[cut:]]))
        expected |= {(language, rank, p.decode(), -a, left, right, words[language], -s)
                     for rank, (s, a, p, left, right) in enumerate(sorted(ranked)[:30], 1)}
    found = collocations.collocations(spark.createDataFrame(rows, "lang string, text string"), least_count=4, top=30)
    assert {tuple(r) for r in found.collect()} == expected != set()


def test_empty_tables_give_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, lang string, text string, item_id string, size int, query int")
    assert set_join.similar_sets(none).count() == 0
    assert term_search.best_documents(none, none).count() == 0
    assert collocations.collocations(none).count() == 0


def test_repeated_words_are_scanned_in_linear_time():
    passages = contamination.Passages([("1", "a " * 20_000), ("2", "a " * 13), ("3", "a a b")])
    found = passages.scan(["A " * 20_000 + "b"])[0]
    assert found["items"] == ["1", "2", "3"] and found["spans"] == [{"first": 0, "last": 20_000}]
