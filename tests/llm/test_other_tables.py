"""Corpus operators on vectors, conversations, urls and labels, on small made-up rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from eventlens.llm.chat_format import format_conversations, read_back
from eventlens.llm.embedding_dedup import fit_codebook, near_vectors, nearest_cells, visits_needed
from eventlens.llm.quality_classifier import score, train
from eventlens.llm.url_filter import Rule, judge_urls


def test_near_vectors(spark):
    rnd = np.random.default_rng(5)
    centres = rnd.normal(size=(60, 16))
    rows = (centres[rnd.integers(0, 60, 900)] + rnd.normal(scale=0.08, size=(900, 16))).tolist()
    rows += [rows[0]] * 20 + [[2 * x for x in rows[1]]]
    odd = [None, [0.0] * 16, [None] * 16, [float("nan")] * 16, [1.0], []]
    table = spark.createDataFrame([*enumerate(rows + odd), (None, rows[0])], "vec_id long, embedding array<double>")
    found = {r.vec_id: r for r in near_vectors(table).collect()}
    units = np.array(rows) / np.linalg.norm(rows, axis=1)[:, None]
    linked = units @ units.T >= 0.95
    links = linked.sum(axis=1) - 1
    got = np.array([found[i].n_links for i in range(len(rows))])
    assert (got <= links).all() and got.sum() >= 0.98 * links.sum()
    root = np.arange(len(rows))
    for _ in range(50):
        root = np.where(linked, root[None, :], len(rows)).min(axis=1)
    same = [found[i].component_id == root[i] for i in range(len(rows))]
    assert np.mean(same) > 0.98
    for i in range(len(rows), len(rows) + len(odd)):
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True)
    assert near_vectors(table.where("vec_id < 0")).count() == 0


def test_vectors_of_every_length_are_compared(spark):
    rows = [[1.0, 2.0, 3.0]] * 3 + [[1.0, 2.0], [2.0, 4.1], [1.0, -1.0], [5.0], [0.5], [-1.0], [3.0, 2.0, 1.0]]
    table = spark.createDataFrame([*enumerate(rows)], "vec_id long, embedding array<float>")
    found = sorted((r.vec_id, r.n_links, r.component_id) for r in near_vectors(table).collect())
    roots, links = [0, 0, 0, 3, 3, 5, 6, 6, 8, 9], [2, 2, 2, 1, 1, 0, 1, 1, 0, 0]
    assert found == [*zip(range(len(rows)), links, roots)]


def test_different_vectors_may_share_an_id(spark):
    rows = [(1, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 0.01]), (3, [0.01, 1.0]), (0, [0.02, 1.0])]
    found = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in found) == [(0, 2, 0), (1, 1, 1), (1, 2, 0), (2, 1, 1), (3, 2, 0)]


@pytest.mark.parametrize("pairs, crowd", [(8, 0), (60, 2500)], ids=["few pairs", "one large group"])
def test_rare_near_vectors_are_found(spark, pairs, crowd):
    rnd = np.random.default_rng(3)
    units = lambda rows: rows / np.linalg.norm(rows, axis=1)[:, None]
    rows = units(rnd.normal(size=(9000, 24)))
    left = rows[:pairs]
    aside = rnd.normal(size=left.shape)
    aside = units(aside - (aside * left).sum(axis=1)[:, None] * left)
    right = 0.952 * left + np.sqrt(1 - 0.952**2) * aside
    group = rnd.normal(size=24) + rnd.normal(scale=0.05, size=(crowd, 24))
    table = spark.createDataFrame([*enumerate(np.concatenate([rows, right, group]).tolist())], "vec_id long, embedding array<double>")
    found = {r.vec_id: r.component_id for r in near_vectors(table).where(f"vec_id between 9000 and {8999 + pairs}").collect()}
    assert [found[9000 + i] for i in range(pairs)] == list(range(pairs))


def test_as_many_cells_are_visited_as_the_recall_needs():
    rows = np.random.default_rng(8).normal(size=(3000, 16))
    rows /= np.linalg.norm(rows, axis=1)[:, None]
    books = fit_codebook(rows[:, :8], 40), fit_codebook(rows[:, 8:], 40)
    visits = visits_needed(rows, books, 0.5, 0.995)
    assert 256 < visits <= 1600
    probe, row = np.nonzero(np.abs(rows[:500] @ rows.T - 0.5) < 0.01)
    cells, home = nearest_cells(rows[:500], books, visits), nearest_cells(rows, books, 1)
    assert (cells[probe] == home[row]).any(axis=1).mean() > 0.99
    assert (np.sort(nearest_cells(rows[:9], books, 1600)) == np.arange(1600)).all()


def test_conversations_read_back_from_windows(spark):
    # Made-up turns; some look like the marks of chat templates.
    rnd = random.Random(2)
    marks = ["</s>[INST] ok [/INST]", "<|im_end|>", "<\\|im_sep|>", "<<s>", "[\\\\INST]", "plain", "é" * 700, ""]
    rows = [(c, t, ("user", "assistant")[t % 2], rnd.choice(marks)) for c in range(20) for t in range(rnd.randrange(1, 12))]
    rows += [(50, 0, "system", "be brief"), *((50, t, ("user", "assistant")[t % 2], "word " * (t % 90)) for t in range(1, 1500))]
    rows += [(51, 0, "system", None), (52, None, None, "x"), (None, 0, "assistant", "y"), (None, 0, "assistant", "y")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = format_conversations(table, max_tokens=400, history_tokens=100).cache()
    found = {r.conv_id: r for r in read_back(windows).collect()}
    assert set(found) == {r[0] for r in rows}
    for conv, row in found.items():
        own = sorted(((-1 if t is None else t, r or "", x or "") for c, t, r, x in rows if c == conv))
        assert [(t.role, t.text) for t in row.turns] == [x[1:] for x in own]
        assert list(row.learned) == [x for _, r, x in own if r == "assistant"]
    long = windows.where("conv_id = 50")
    assert long.count() > 50
    assert long.where(~F.col("text").startswith("<|im_start|>system<|im_sep|>be brief")).count() == 0
    assert long.agg(F.max(F.octet_length("text"))).first()[0] < 4 * 400 * 4


def test_urls(spark):
    rules = [Rule("block", "net"), Rule("allow", "b.net", "/en/"), Rule("block", "b.net", "/en/x")]
    expected = {
        "http://a.NET/": ("net/", "block"), "http://b.net/en/": ("b.net/en/", "allow"),
        "x://c.b.net/en/xyz?q": ("b.net/en/x", "block"), "http://internet/": (None, "allow"),
        "http://a.net": (None, "allow"), "a.net/": (None, "allow"), "": (None, "allow"), None: (None, "allow"),
        "http://net/?u=://b.net/en/": ("net/", "block"),
    }
    pages = spark.createDataFrame([(u, 1) for u in expected] * 2, "url string, host int")
    rows = judge_urls(pages, rules).collect()
    assert len(rows) == 2 * len(expected)
    assert all((r.rule, r.verdict) == expected[r.row.url] for r in rows)
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert judge_urls(pages, []).where("verdict = 'allow'").count() == len(rows)


def test_random_urls_against_every_rule(spark):
    rnd = random.Random(9)
    name = lambda: ".".join(rnd.choices(["a", "b", "net", "", "x1"], k=rnd.randrange(1, 5)))
    path = lambda: "/" + "".join(rnd.choices("de/", k=rnd.randrange(4)))
    rules = {(r.host, r.path): r for r in (Rule(rnd.choice(["block", "allow"]), name(), path()) for _ in range(40))}
    urls = [f"http://{name()}{path()}{rnd.choice(['', '?q', '#/d'])}" for _ in range(600)]
    urls += ["http://" + "a." * 50_000 + "net/d", "http://" + "a" * 100_000 + ".net/"]
    for r in judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), list(rules.values())).collect():
        host, _, rest = r.row.url.removeprefix("http://").partition("/")
        fits = [x for x in rules.values() if f".{host}".endswith(f".{x.host}") and f"/{rest}".split("?")[0].split("#")[0].startswith(x.path)]
        best = max(fits, key=lambda x: len(x.key), default=None)
        longest = {x.key: x.action for x in fits if len(x.key) == len(best.key)}
        assert (r.rule is None and r.verdict == "allow") if best is None else longest[r.rule] == r.verdict, r.row.url[:99]


def made_up_corpus(spark):
    rnd = random.Random(4)
    word = lambda: "".join(rnd.choices("etaoinshr", k=rnd.randrange(2, 9)))
    good = [" ".join(word() for _ in range(rnd.randrange(20, 200))) + "." for _ in range(400)]
    bad = [" ".join([word().upper() + "!!"] * rnd.randrange(20, 200)) for _ in range(200)]
    rows = [(i, t, "en", "s", len(t)) for i, t in enumerate(good + bad)]
    docs = spark.createDataFrame([*rows, (900, None, None, None, None)], "doc_id long, text string, lang string, source string, n_chars long")
    return docs, [(i, int(i < 400)) for i in range(600)]


def test_quality_on_held_out_documents(spark):
    docs, labels = made_up_corpus(spark)
    table = spark.createDataFrame(labels, "doc_id long, label int")
    model = train(docs, table.where("doc_id % 3 <> 0"))
    rows = score(docs, model).select("row.doc_id", "score").where("doc_id % 3 = 0 and doc_id < 600").collect()
    assert np.mean([(r.score >= 0.5) == (r.doc_id < 400) for r in rows]) > 0.97
    without = train(docs, table.limit(0))
    assert {r.score for r in score(docs, without).collect()} == {0.5}
    assert score(docs.limit(0), model).count() == 0


def test_pipeline_stages(spark, tmp_path):
    docs, labels = made_up_corpus(spark)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    good = corpus_pipeline.keep_good_texts(spark, docs, str(tmp_path))
    assert good.schema.names == docs.schema.names
    ids = {r.doc_id for r in good.collect()}
    assert len(ids & set(range(400))) == 400 and len(ids & set(range(400, 600))) < 10
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} <= ids
