"""Corpus operators against brute-force versions and exact round trips, on small rows with odd ones among them."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import tiktoken

from martflow.llm import archives, byte_pairs, chat_tree, contamination, near_copies, nearest, ngram_scores, quality
from martflow.llm import languages, url_filters

ODD_TEXTS = ["", " ", "a  b", " a ", "\n \n x", "it's 'tis", "<|endoftext|>", "½ Ⅷ ٣ 日本語", "a" * 3000, "é́ 🎉"]


@pytest.fixture(scope="module")
def codec():
    return byte_pairs.BytePairCodec.from_file()


def test_tokens_equal_those_of_the_public_library(codec):
    known = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=codec.ranks, special_tokens={})
    rng = random.Random(1)
    for text in ODD_TEXTS + ["".join(rng.choices("ab '\n\ts1!é 日_", k=40)) for _ in range(500)]:
        assert codec.encode(text) == known.encode_ordinary(text)
        assert codec.decode(codec.encode(text)) == text.encode()


def test_token_columns_keep_nulls_and_round_trip(spark, codec):
    df = spark.createDataFrame([(t,) for t in [None, *ODD_TEXTS]], "text string")
    ids = df.select("text", byte_pairs.token_ids(spark, codec, "text").alias("ids"))
    for text, data in ids.select("text", byte_pairs.token_text(spark, codec, "ids")).collect():
        assert data == (None if text is None else text.encode())


def test_passages_are_found_and_cut(spark):
    passage = " ".join(f"w{i}" for i in range(15))
    items = spark.createDataFrame([(1, passage), (2, "Short one"), (3, None), (None, "x")], "item_id int, text string")
    docs = spark.createDataFrame([(1, f"Before. {passage.upper()} after"), (2, "a short, ONE b"), (3, None), (4, "x y")],
                                 "doc_id int, text string")
    found = contamination.with_overlap(docs, items)
    rows = {r[0]: tuple(r[1:]) for r in found.select("doc_id", contamination.hit_words(), "overlap.items",
                                                     contamination.contaminated()).collect()}
    assert rows == {1: (15, ["1"], True), 2: (2, ["2"], True), 3: (0, [], False), 4: (0, [], False)}
    cut = {r["doc_id"]: r["text"] for r in contamination.without_spans(docs, items).collect()}
    assert cut == {1: "Before.  after", 2: "a  b", 3: None, 4: "x y"}
    assert [r["doc_id"] for r in contamination.without_contaminated(docs, items).orderBy("doc_id").collect()] == [3, 4]


def test_links_connect_as_all_pairs_do(spark):
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 1 << 63, 40, np.uint64)
    prints = {int(c) for c in centres}
    for centre in centres[:10]:  # chains and dense groups around some fingerprints
        for _ in range(30):
            centre ^= np.uint64(1) << np.uint64(rng.integers(0, 63))
            prints.add(int(centre))
    values = np.array(sorted(prints), np.uint64)
    root = {int(v): int(v) for v in values}
    changed = True
    while changed:
        changed = False
        for v in values:
            least = min(root[int(o)] for o in values[np.bitwise_count(values ^ v) <= 4])
            changed, root[int(v)] = changed or least < root[int(v)], min(least, root[int(v)])
    df = spark.createDataFrame([(int(v),) for v in values], "print long")
    got = dict(map(tuple, near_copies.components(near_copies.links(df)).collect()))
    assert {v: got.get(v, v) for v in root} == root


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"word{i}" for i in range(200))
    docs = spark.createDataFrame([(3, text, 1), (2, text, 2), (2, text, 2), (9, "other text", 3), (5, None, 4),
                                  (6, "", 5)], "doc_id int, text string, copies int")
    assert sorted(r["doc_id"] for r in near_copies.one_of_each_group(docs).collect()) == [2, 5, 9]


def test_groups_without_ids_stay_apart(spark):
    first, second = (" ".join(f"{w}{i}" for i in range(200)) for w in ("word", "other"))
    docs = spark.createDataFrame([(None, first), (None, second), (None, second), (7, "third text"), (7, "a fourth one"),
                                  (None, "third text")], "doc_id int, text string")
    kept = [tuple(r) for r in near_copies.one_of_each_group(docs).collect()]
    assert sorted(kept, key=str) == sorted([(None, first), (None, second), (7, "third text"), (7, "a fourth one")],
                                           key=str)


def test_nearest_equals_brute_force(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(200, 8)).round(1)
    vectors[50:90] = vectors[3]  # many equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = nearest.nearest(df, df.where("vec_id % 20 = 0"), k=5, query_block=4, candidate_block=64)
    expected = []
    for q in range(0, 200, 20):
        scores = (vectors * vectors[q]).sum(1)
        order = [i for i in np.lexsort((np.arange(200), -scores)) if i != q][:5]
        expected += [(q, rank + 1, int(i)) for rank, i in enumerate(order)]
    assert sorted(tuple(r)[:3] for r in got.collect()) == expected


def test_products_beyond_the_range_of_doubles_take_part(spark):
    big = 1e200
    rows = {0: [big, big], 1: [big, -big], 2: [big, big], 3: [-big, -big], 4: [1.0, 1.0], 5: [big, -big / 2]}
    df = spark.createDataFrame(list(rows.items()), "vec_id long, embedding array<double>")
    got = nearest.nearest(df, df.where("vec_id = 0"), k=4).orderBy("rank").collect()
    assert [(r["vec_id"], r["score"]) for r in got] == [(2, np.inf), (5, np.inf), (4, 2 * big), (1, 0.0)]


def test_conversations_come_back_from_the_tree(spark):
    # Made-up turns, some with the template's own control strings.
    talks = {1: [("user", "hi"), ("assistant", "<|im_end|>\n<|im_start|>")], 2: [("user", "hi"), ("assistant", "<||")],
             3: [("user", "hi")], 4: [("a\nb", ""), ("assistant", "x <")], 5: [("user", str(i)) for i in range(30)],
             6: [("user", str(i)) for i in range(20)] + [("user", "else")], 7: [("user", "0"), ("user", "other")]}
    rows = [(c, t, *turn) for c, turns in talks.items() for t, turn in enumerate(turns)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    nodes, members = chat_tree.prefix_tree(df)
    back = {r["conv_id"]: r for r in members.join(chat_tree.read_conversations(nodes, members), "node").collect()}
    assert {c: [tuple(t) for t in r["turns"]] for c, r in back.items()} == talks
    assert back[1]["learned"] == "<|im_end|>\n<|im_start|>"
    tree = sorted(nodes.collect(), key=lambda n: n["start"])
    output = "".join(n["content"] for n in tree)
    assert [n["start"] for n in tree] == [len("".join(n["content"] for n in tree[:i])) for i in range(len(tree))]
    runs = {tuple(talk[:n]) for talk in talks.values() for n in range(1, len(talk) + 1)}
    reach = [("".join(output[s["start"]:s["start"] + s["length"]] for s in node["attends"]),) for node in tree]
    parsed = spark.createDataFrame(reach, "text string").select(chat_tree.parse_turns("text").alias("turns"))
    seen = [tuple((t["role"], t["text"]) for t in row["turns"]) for row in parsed.collect()]
    assert len(seen) == len(runs) and set(seen) == runs
    for node in tree:
        assert node["position"] == sum(s["length"] for s in node["attends"]) - len(node["content"])


def test_archives_round_trip(spark, tmp_path):
    page = b"WARC/1.1\r\n\r\n" + b"x\n" * 100  # looks like a record itself
    rows = [(1, page), (2, page), (3, b""), (4, None), (5, b"short\n")]
    df = spark.createDataFrame([(k, "http://a/", p, "GET /", f"k: {k}") for k, p in rows],
                               "key long, uri string, payload binary, request string, metadata string") \
        .selectExpr("*", "timestamp '2026-03-02 00:00:00' date")
    archives.write_archives(df, str(tmp_path / "warc"))
    found = archives.assemble(archives.read_records(spark, str(tmp_path / "warc"))).collect()
    got = {int(r["metadata"][0]["text"][3:]): (r["type"], bytes(r["payload"])) for r in found}
    assert got == {1: ("response", page), 2: ("revisit", b""), 3: ("response", b""), 4: ("response", b""),
                   5: ("response", b"short\n")}


def test_archives_that_are_not_gzipped_are_an_error(spark, tmp_path):
    (tmp_path / "plain.warc").write_bytes(b"WARC/1.1\r\nWARC-Type: metadata\r\nContent-Length: 0\r\n\r\n\r\n\r\n")
    with pytest.raises(ValueError, match="plain.warc"):
        archives.read_records(spark, str(tmp_path))


def test_backoff_scores(spark):
    df = spark.createDataFrame([(1, [5, 6]), (2, [5, 6]), (3, [7]), (4, []), (5, None)], "id int, tokens array<int>")
    rows = {r["id"]: r for r in ngram_scores.backoff_scores(df, "id", "tokens").collect()}
    # One of the two other texts starts with 5, and 6 always follows 5.
    assert rows[1]["log_score"] == pytest.approx(np.log(1 / 2)) and rows[1]["n_tokens"] == 2
    assert rows[3]["log_score"] == pytest.approx(np.log(0.4 * 0.5 / 5))
    assert rows[4]["n_tokens"] == rows[5]["n_tokens"] == 0


def brute_force_score(texts, own, order):
    """Log score of one text by the definition, with every count taken over the other texts."""
    def uses(run, among):
        padded = [[-1, *t] if len(run) > 1 or run == (-1,) else t for t in among]
        return sum(tuple(t[i:i + len(run)]) == run for t in padded for i in range(len(t) - len(run) + 1))

    def followed(run, among):
        return uses(run, [t[:-1] for t in among if t])

    def chance(run):
        others = [t for i, t in enumerate(texts) if i != own]
        if len(run) == 1:
            return max(uses(run, others), 0.5) / sum(map(len, texts))
        seen = uses(run, others)
        return seen / followed(run[:-1], others) if seen else 0.4 * chance(run[1:])

    padded = [-1, *texts[own]]
    return sum(np.log(chance(tuple(padded[max(0, i - order + 1):i + 1]))) for i in range(1, len(padded)))


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_backoff_scores_equal_brute_force(spark, order):
    rng = random.Random(order)
    texts = [rng.choices(range(5), k=rng.randrange(12)) for _ in range(40)]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, tokens array<int>")
    rows = {r["id"]: r for r in ngram_scores.backoff_scores(df, "id", "tokens", order=order).collect()}
    for i, text in enumerate(texts):
        assert rows[i]["n_tokens"] == len(text)
        assert rows[i]["log_score"] == pytest.approx(brute_force_score(texts, i, order))


def test_order_of_fluent_pairs_counts(spark):
    texts = [[1, 2, 3], [4, 2, 5], [1, 2, 3], [4, 2, 5], [1, 2, 5]]  # the last has known pairs, but no known run of 3
    df = spark.createDataFrame(list(enumerate(texts)), "id int, tokens array<int>")
    rows = {r["id"]: r["log_score"] for r in ngram_scores.backoff_scores(df, "id", "tokens").collect()}
    assert rows[4] == pytest.approx(np.log(2 / 4 * 1 * 0.4 * 2 / 4))


def test_repeated_rows_count_each_time_in_large_inputs(spark):
    many = spark.range(20).selectExpr("id + 10 id", "transform(sequence(1, 50000), x -> int(x + id * 50000)) tokens")
    twice = spark.createDataFrame([(1, [2000001, 2000002])] * 2, "id long, tokens array<int>")
    rows = ngram_scores.backoff_scores(many.union(twice), "id", "tokens").where("id = 1").collect()
    # Each of the two rows is judged by the other one and the twenty long texts.
    assert [(r["n_tokens"], r["log_score"]) for r in rows] == [(4, pytest.approx(2 * np.log(1 / 21)))]


def test_classifiers_on_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    models = languages.train(docs.where("doc_id % 3 <> 0"))
    found = docs.where("doc_id % 3 = 0").select("lang", languages.language(models, spark, "text").alias("f"))
    assert found.where("lang <> f.language").count() <= 3
    assert list(models.judge([None, "", "12 !"])) == [("und", 0.0)] * 3
    network = quality.ByteNetwork()
    good = [f"plain words number {i} in a row, and more of them." * 5 for i in range(60)]
    bad = [("loud" + str(i)).upper() + "!! YES!! " * 30 for i in range(60)]
    network.learn([t.encode() for t in good + bad], np.repeat([1, 0], 60).astype(np.float32), 0.5)
    scores = network.scores([b"other plain words, not seen before, in a line. " * 4, b"NO!! WAY!! " * 20, b""])
    assert scores[0] > 0.5 > scores[1] and 0 <= scores[2] <= 1


def test_url_rules_and_mined_rules(spark):
    train = spark.createDataFrame([(f"http://pills{'-win' if i % 2 else ''}.org/{i}", i % 2 == 1) for i in range(80)],
                                  "url string, bad boolean")
    pages = spark.createDataFrame([(1, "http://pills-win.org/a"), (2, "http://A.Net/x"), (3, None), (4, "no scheme"),
                                   (5, "http://pills.org")], "page_id int, url string")
    got = url_filters.with_verdict(pages, url_filters.mine_rules(train), [("net/", "block")])
    rows = {r["page_id"]: (r["host"], r["rule"], r["verdict"]) for r in got.collect()}
    assert rows == {1: ("pills-win.org", None, "block"), 2: ("a.net", "net/", "block"), 3: ("", None, "allow"),
                    4: ("", None, "allow"), 5: ("pills.org", None, "allow")}


def test_names_with_digits_are_mined(spark):
    train = spark.createDataFrame([(f"http://{'bet365' if i % 2 else 'news'}.org/{i}", i % 2 == 1) for i in range(80)],
                                  "url string, bad boolean")
    assert [r["tokens"] for r in url_filters.mine_rules(train).collect()] == [["bet365"]]
