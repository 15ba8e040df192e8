"""Corpus operators against brute-force versions, on small made-up documents."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventlens.llm import packing, sentencepiece_codec, simhash_dedup, token_files
from eventlens.llm.exact_dedup import exact_copies
from eventlens.llm.line_dedup import drop_shared_lines
from eventlens.llm.token_ids import WordTokens, token_ids

LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)
# The extra columns have names that the operators use themselves.
SCHEMA = "doc_id long, text string, row string, count long, word int, key string, fingerprint int"


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def made_up_texts() -> list[str | None]:
    rnd = random.Random(7)
    words = ["Menu", "home", "é", "naïve", "the", "of", "İ", "\U0001f600", "a,", "b.", "x" * 40]
    prose = ["\n".join(" ".join(rnd.choices(words, k=rnd.randrange(9))) for _ in range(rnd.randrange(90))) for _ in range(30)]
    shared = [f"own {i}\n  Cookie Notice \t\nlast {i}" for i in range(12)]
    near = " ".join(f"word{i}" for i in range(900))
    return [
        None, "", " ", "\n", "\n\n", "Same Text", "same text", "SAME TEXT", "a  b", "tab\tand \x85 space ",
        near, near + " more", near.replace("word5 ", "w5 "), "long " * 40_000, *prose, *shared,
    ]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, text, "r", 1, 2, "k", 3) for i, text in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_shared_lines(docs, texts):
    key = lambda line: line.strip(" \t\n\v\f\r").translate(LOWER)
    found_in = Counter(k for t in texts.values() for k in {key(x) for x in (t or "").split("\n")})
    for row in drop_shared_lines(docs).collect():
        lines = (texts[row.row.doc_id] or "").split("\n")
        kept = [x for x in lines if not key(x) or found_in[key(x)] < 10]
        assert (row.n_lines, row.n_dropped) == (len(lines), len(lines) - len(kept))
        assert row.kept_text == "\n".join(kept)


def test_exact_copies(docs, texts):
    groups = defaultdict(list)
    for i, text in texts.items():
        groups[(text or "").translate(LOWER)].append(i)
    rows = exact_copies(docs).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = (texts[row.doc_id] or "").translate(LOWER)
        best = max(groups[text])
        assert (row.keep_id, row.group_size, row.kept) == (best, len(groups[text]), row.doc_id == best)
        assert row.text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_repeated_and_unnamed_rows_keep_one(spark):
    docs = spark.createDataFrame([(5, "a"), (5, "a"), (None, "a"), (None, "b"), (None, None)], "doc_id long, text string")
    kept = sorted(map(str, (r.doc_id for r in exact_copies(docs).where("kept").collect())))
    assert kept == ["5", "None", "None"]
    assert simhash_dedup.without_near_duplicates(docs).where("text = 'a'").count() == 1
    assert drop_shared_lines(docs).count() == 5


def test_near_duplicates(docs, texts):
    rows = {r.doc_id: r for r in simhash_dedup.near_duplicates(docs).collect()}
    prints = {i: simhash_dedup.fingerprint(t) for i, t in texts.items()}
    assert {i: int(r.fingerprint, 16) for i, r in rows.items()} == prints
    root = dict(zip(prints, prints))
    for _ in prints:
        for i in prints:
            root[i] = min(root[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2)
    assert {i: r.component_id for i, r in rows.items()} == root
    assert {i for i, r in rows.items() if r.kept} == set(root.values())


def test_fingerprint_is_the_majority_of_shingle_hashes(spark):
    words = "one two three four five".split()
    shingles = [" ".join(words[i : i + 3]) for i in range(3)]
    hashes = [r[0] & (1 << 64) - 1 for r in spark.createDataFrame([(s,) for s in shingles], "s string").select(F.xxhash64("s")).collect()]
    expected = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) >= 2)
    assert simhash_dedup.fingerprint("One  two\tTHREE four five") == expected


def test_every_close_pair_shares_a_golay_key():
    rnd = np.random.default_rng(1)
    base = rnd.integers(-(2**63), 2**63 - 1, 500)
    flips = np.array([sum(1 << int(b) for b in set(rnd.integers(0, 64, 2))) for _ in base], np.uint64)
    keys = []
    for prints in (base, (base.view(np.uint64) ^ flips).view(np.int64)):
        by_print = defaultdict(set)
        for owner, key in zip(*simhash_dedup.golay_keys(prints)):
            by_print[owner].add(key)
        assert max(map(len, by_print.values())) <= 18
        keys.append(by_print)
    assert all(keys[0][i] & keys[1][i] for i in range(len(base)))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_equal_the_library(name):
    library = Tokenizer.from_file(vocabulary(name))
    rnd = random.Random(3)
    parts = [*"  ab's019ÉßΣ中\U0001f600\n\t\x00\x1c\x1f\x85\u3000ﬁİ!?.é", "'ll", "the", "<|endoftext|>", "<|endof"]
    for text in ["".join(rnd.choices(parts, k=rnd.randrange(30))) for _ in range(3000)]:
        ids = np.frombuffer(token_ids(vocabulary(name)).encode(text), "<u4").tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids, text


def test_words_are_merged_in_whole_texts():
    library = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    words = WordTokens(library)
    texts = ["Größe, l'été 12½; they'll\n«Это» 中文 don’t… Ω한국어\t(x_1)"]
    texts += ["".join(map(chr, range(i, i + 256))) for i in range(0, 0x20000, 256) if not 0xD800 <= i < 0xE000]
    for text in texts:
        assert np.frombuffer(words.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
        if text is texts[0]:
            assert not words._pieces.known and not words._after_space.known


def test_texts_without_spaces_are_not_kept():
    rnd = random.Random(6)
    texts = ["".join(chr(rnd.randrange(0x4E00, 0x9FA5)) for _ in range(2000)) for _ in range(200)]
    words = token_ids(vocabulary("word_bpe_49k.json"))
    pieces = sentencepiece_codec.piece_codec(vocabulary("piece_bpe_32k.model"))
    library = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    for text in texts:
        assert np.frombuffer(words.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    assert [np.frombuffer(i, "<i4").tolist() for i in pieces.encode(texts)[0]] == pieces.library.encode(texts)
    for known in (words._pieces.known, words._after_space.known, pieces.known):
        assert sum(map(len, known)) < 100_000


@pytest.mark.parametrize("crowd", [0, 3, 1000])
def test_links_found_in_shared_keys(spark, crowd):
    rnd = random.Random(8)
    prints = {rnd.getrandbits(64) for _ in range(40)}
    for p in list(prints):
        for _ in range(rnd.randrange(12)):
            p ^= 1 << rnd.randrange(64) | 1 << rnd.randrange(64)
            prints.add(p)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = simhash_dedup.near_links(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), crowd).collect()
    distance = lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count()

    def groups(pairs):
        root = {p: p for p in signed}
        for _ in signed:
            for a, b in pairs:
                root[a] = root[b] = min(root[a], root[b])
        return root

    assert groups([(r.a, r.b) for r in links]) == groups([(a, b) for a in signed for b in signed if distance(a, b) <= 2])


def test_packing_places_every_id_once(docs, texts):
    name, window = vocabulary("byte_bpe_50k.json"), 64
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs, name, end_id=0, window=window).collect():
        pieces[r.doc_id].append((r.start, r.length, r.ids, r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in texts.items():
        whole, at = token_ids(name).encode(text) + bytes(4), 0
        for start, length, ids, total in sorted(pieces[i]):
            assert start == at and total == len(whole) // 4
            assert ids == whole[4 * at : 4 * (at + length)]
            at += length
        assert at == len(whole) // 4
    padding = 0
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= window
        padding += window - end
    assert padding < window


def test_token_files_hold_all_documents_in_order(docs, texts, tmp_path):
    name, folder = vocabulary("word_bpe_49k.json"), str(tmp_path)
    files = token_files.write_token_files(docs, folder, name, end_id=2)
    rows, at = {r.doc_id: r for r in token_files.read_token_files(files, folder).collect()}, 0
    for i, text in texts.items():
        expected = token_ids(name).encode(text) + (2).to_bytes(4, "little")
        assert (rows[i].start, bytes(rows[i].ids)) == (at, expected)
        at += len(expected) // 4
    first = files.first()
    index = np.fromfile(tmp_path / f"{first.file}.idx", "<u8")
    assert len(index) == first.records and index[0] == 0
    shuffled = token_files.read_token_files(files, folder, shuffle_seed=1).collect()
    assert [r.doc_id for r in shuffled] != sorted(texts)
    assert {r.doc_id: (r.start, r.ids) for r in shuffled} == {i: (r.start, r.ids) for i, r in rows.items()}
    data = tmp_path / f"{first.file}.rec"
    whole = data.read_bytes()
    data.write_bytes(whole[: int(index[-1])])
    with pytest.raises(Exception, match="damaged"):
        token_files.read_token_files(files, folder).collect()
    data.write_bytes(whole)
    damaged = bytearray(data.read_bytes())
    damaged[30] ^= 1
    data.write_bytes(damaged)
    with pytest.raises(Exception, match="damaged"):
        token_files.read_token_files(files, folder).collect()


def test_sentencepiece_equals_the_library(docs, texts):
    name = vocabulary("piece_bpe_32k.model")
    codec = sentencepiece_codec.piece_codec(name)
    for r in sentencepiece_codec.encode_documents(docs, name).collect():
        ids = codec.library.encode(texts[r.doc_id] or "") + [codec.library.eos_id()]
        assert (r.ids, r.decoded, r.n_corrected) == (ids, codec.library.decode(ids), 0)


def test_empty_tables(empty, tmp_path):
    name = vocabulary("byte_bpe_50k.json")
    assert drop_shared_lines(empty).count() == 0
    assert exact_copies(empty).count() == 0
    assert simhash_dedup.without_near_duplicates(empty).count() == 0
    assert packing.pack_documents(empty, name).count() == 0
    assert sentencepiece_codec.encode_documents(empty, vocabulary("piece_bpe_32k.model")).count() == 0
    files = token_files.write_token_files(empty, str(tmp_path), name, end_id=2)
    assert token_files.read_token_files(files, str(tmp_path)).count() == 0
