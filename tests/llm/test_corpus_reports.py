"""Term, token and vector reports against brute-force versions, on small made-up rows."""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from decimal import Decimal
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from eventlens.llm import source_divergence
from eventlens.llm.queries import on_grid
from eventlens.llm.token_counts import count_tokens, token_counter
from eventlens.llm.whitening import whiten

LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
WORD_VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def made_up_sources() -> list[tuple[str | None, str | None, str | None]]:
    """Documents of made-up words: one source holds most, one has no terms, one language none kept."""
    rnd = random.Random(5)
    words = ["The", "the", "été", "naïve", " ", "zz", "x1y", "日本", *(f"w{c}" for c in ascii_lowercase)]
    rows = [
        ("en", rnd.choice(["big", "big", "big", "b", "Ç"]), " ".join(rnd.choices(words, k=rnd.randrange(40))))
        for _ in range(120)
    ]
    rows += [("en", "empty", "1 2 3"), ("en", None, None), (None, "a", "one"), (None, None, "two"), ("de", "a", "x")]
    return rows + [("en", "long", "the " * 30_000 + "q" * 200_000)] + rows[:9]


def expected_report(rows, min_docs: int, top: int) -> set[tuple]:
    counts: dict[tuple[str, str], Counter] = {}
    in_docs: dict[str, Counter] = {}
    for lang, source, text in rows:
        terms = [t.translate(LOWER) for t in TERM.findall(text or "")]
        counts.setdefault((lang or "", source or ""), Counter()).update(terms)
        in_docs.setdefault(lang or "", Counter()).update(set(terms))
    report = set()
    for lang, docs in in_docs.items():
        kept = [t for t, n in docs.items() if n >= min_docs]
        groups = {s: c for (of, s), c in counts.items() if of == lang}

        def shares(c: Counter) -> dict[str, int]:
            total = sum(c[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (c[t] + 5) // total for t in kept}

        whole = shares(sum(groups.values(), Counter()))
        own = {s: shares(c) for s, c in groups.items()}
        for s, c in groups.items():
            pairs = [(sum(abs(own[s][t] - own[o][t]) for t in kept), o) for o in groups if o != s]
            terms = [(own[s][t] - whole[t], t) for t in kept if c[t] and own[s][t] > whole[t]]
            for part, found, most in (("pair", pairs, None), ("term", terms, top)):
                found = sorted(found, key=lambda x: (-x[0], x[1].encode()))[:most]
                report |= {(lang, s, part, item, value, i + 1) for i, (value, item) in enumerate(found)}
    return report


@pytest.mark.parametrize("cells", [1 << 20, 30])
def test_source_divergence(spark, monkeypatch, cells):
    monkeypatch.setattr(source_divergence, "CELLS", cells)
    rows = made_up_sources()
    docs = spark.createDataFrame([(*r, 1, "t") for r in rows], "lang string, source string, text string, count int, term string")
    found = source_divergence.source_divergence(docs.repartition(3), min_docs=9, top=6)
    assert {tuple(r) for r in found.collect()} == expected_report(rows, 9, 6)
    assert source_divergence.source_divergence(docs.limit(0)).count() == 0


def test_term_counts_passed_on_early_add_up(monkeypatch):
    monkeypatch.setattr(source_divergence, "MOST_ENTRIES", 10)
    rows = [("en", "a", text.encode()) for _, _, text in made_up_sources() if text]
    batches = [pa.table(list(map(pa.array, zip(*rows[i : i + 7]))), ["lang", "source", "text"]) for i in range(0, len(rows), 7)]
    parts = list(source_divergence.tally_terms(b for t in batches for b in t.to_batches()))
    assert len(parts) > 5
    counts: Counter = Counter()
    for part in parts:
        for term, n in zip(part["term"].to_pylist(), part["count"].to_pylist()):
            counts[term] += n
    del counts[None]
    assert counts == Counter(t.translate(LOWER) for _, _, x in rows for t in TERM.findall(x.decode()))


def test_shares_stay_exact_beyond_64_bits():
    rnd = random.Random(2)
    totals = [rnd.randrange(1, 9 * 10**15) for _ in range(200)]
    counts = [rnd.randrange(t + 1) for t in totals]
    got = source_divergence.smoothed_share(np.array(counts), np.array(totals)).tolist()
    assert got == [1 + 10**9 * c // t for c, t in zip(counts, totals)]


def test_token_counts_equal_the_library(spark):
    library = Tokenizer.from_file(WORD_VOCABULARY)
    rnd = random.Random(3)
    # Special strings among made-up characters, whole and cut short.
    parts = [*"  ab's019ÉßΣ中\U0001f600\n\t\x00\x1c\x1f\x85　ﬁİ!?.éJ̌", "'ll", "'S", "the", "<|endoftext|>", "<|endof"]
    texts = ["".join(rnd.choices(parts, k=rnd.randrange(30))) for _ in range(2000)]
    texts += ["", "a" * 50_000, "中文" * 20_000, "Word, " * 30_000]
    docs = spark.createDataFrame([(t, 1, "r") for t in [None, *texts]], "text string, n_tokens int, row string")
    for row in count_tokens(docs, WORD_VOCABULARY).collect():
        text = row.row.text or ""
        assert row.n_tokens == len(library.encode(text, add_special_tokens=False).ids), text[:100]
        assert row.n_bytes == len(text.encode())
    assert count_tokens(docs.limit(0), WORD_VOCABULARY).count() == 0


def test_proven_words_are_one_token():
    library, proven = Tokenizer.from_file(WORD_VOCABULARY), token_counter(WORD_VOCABULARY).whole
    assert len(proven) > 30_000 and "hello" in proven
    assert all(len(library.model.tokenize(w)) == 1 for w in proven)


@pytest.mark.parametrize("by_copies", [True, False])
def test_whitening(spark, by_copies):
    rnd = np.random.default_rng(4)
    x = rnd.integers(-90, 90, (40, 6)) * [1, 2, 3, 4, 5, 0] + 1_000_000
    x[:, 5] = x[:, 0]  # a dimension that adds no direction of its own
    x = np.concatenate([x, np.repeat(x[:1], 60, axis=0), x[3:9]])
    rows = [(i, v.tolist(), 1, "l") for i, v in enumerate(x)] + [(900, None, 1, "l"), (901, [1, None, 1, 1, 1, 1], 1, "l"), (902, [], 1, "l"), (903, [7, 8], 1, "l")]
    vectors = spark.createDataFrame(rows, "id long, x array<long>, n int, length string")
    found = whiten(vectors.repartition(3), components=9, by_copies=by_copies).toPandas()
    fitted = x if by_copies else np.unique(x, axis=0)
    n, sums = len(fitted), fitted.sum(axis=0)
    centred = fitted - sums / n
    variances, directions = (a[..., ::-1] for a in np.linalg.eigh(centred.T @ centred / n))
    expected = (x - sums / n) @ directions[:, :5] / np.sqrt(variances[:5])
    found["id"] = [r.id for r in found.row]
    got = found.pivot(index="id", columns="component", values="whitened")
    assert list(got.index) == list(range(len(x))) and list(got.columns) == [1, 2, 3, 4, 5]
    assert np.allclose(np.abs(got), np.abs(expected), atol=1e-9)
    first = found[found.component == 1].sort_values("id")
    assert [int(d) for d in first.deviation] == [sum((n * int(a) - int(s)) ** 2 for a, s in zip(v, sums)) for v in x]
    assert set(found.n) == {n} and found.identity_error.max() < 1e-9
    assert np.allclose(found.groupby("component").explained.first(), variances[:5] / variances.sum())


def test_whitening_without_variance_or_rows(spark):
    same = spark.createDataFrame([(1, [5, 6]), (2, [5, 6])], "id long, x array<long>")
    assert whiten(same).count() == 0
    assert whiten(same.limit(0)).count() == 0


def test_deviation_passes_64_bits(spark):
    far = spark.createDataFrame([([0, 0],), ([4 * 10**9, 1],)], "x array<long>")
    assert {r.deviation for r in whiten(far).collect()} == {Decimal((4 * 10**9) ** 2 + 1)}


def test_grid(spark):
    nan, inf = float("nan"), float("inf")
    rows = [([0.5, -0.01],), ([nan, 1.0],), ([inf, 1.0],), ([-inf, 1.0],), ([None, 1.0],), (None,)]
    vectors = spark.createDataFrame(rows, "v array<float>")
    assert [r[0] for r in vectors.select(on_grid(vectors.v)).collect()] == [[1_000_032, 999_999]] + [None] * 5
