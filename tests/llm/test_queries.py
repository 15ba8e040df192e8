"""The digest columns of the corpus jobs against the same values computed in plain Python."""

from __future__ import annotations

import hashlib
import os
import zlib

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from eventlens.llm import queries

TEXTS = {1: "One line\nshared", 2: None, 3: "", 4: "Ünï " * 900, **{i: f"own {i}\n SHARED \t" for i in range(5, 17)}}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, "en", "s", 0) for i, t in TEXTS.items()]
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, columns).repartition(3).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, i % 2) for i in TEXTS]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return folder


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def library_ids(name: str, text: str | None, end: int) -> list[int]:
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, end]


def crc32(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_kept_lines(spark, tables):
    for r in queries.shared_lines_dropped(spark, tables).collect():
        lines = (TEXTS[r.doc_id] or "").split("\n")
        kept = [x for x in lines if x.strip().lower() != "shared"]
        assert (r.n_lines, r.n_dropped, r.kept_sha256) == (len(lines), len(lines) - len(kept), sha256("\n".join(kept)))


def test_packed_ids(spark, tables):
    rows = queries.packed_sequences(spark, tables).collect()
    for i, text in TEXTS.items():
        ids, own = library_ids("byte_bpe_50k.json", text, 0), sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert sum(r.length for r in own) == len(ids)
        assert all(r.ids_crc32 == crc32(ids[r.start : r.start + r.length]) and r.doc_tokens == len(ids) for r in own)


def test_token_files(spark, tables):
    rows, start = {r.doc_id: r for r in queries.token_file_contents(spark, tables).collect()}, 0
    for i in sorted(TEXTS):
        ids = library_ids("word_bpe_49k.json", TEXTS[i], 2)
        assert (rows[i].start, rows[i].n_tokens, rows[i].ids_crc32) == (start, len(ids), crc32(ids))
        start += len(ids)


def test_piece_ids(spark, tables):
    model = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    for r in queries.piece_ids(spark, tables).collect():
        ids = model.encode(TEXTS[r.doc_id] or "", add_eos=True)
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids), sha256(" ".join(map(str, ids))), sha256(model.decode(ids)))


def test_quality_columns(spark, tables):
    for r in queries.text_quality(spark, tables).collect():
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0)
        assert r.predicted == int(r.score >= 0.3) and 0 <= r.score <= 1
