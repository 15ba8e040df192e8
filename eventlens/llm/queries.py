"""Corpus jobs over the tables in a folder, each with the digest columns that tell its result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.chat_format import format_conversations, read_back
from eventlens.llm.common import tokenizer_file
from eventlens.llm.embedding_dedup import near_vectors
from eventlens.llm.exact_dedup import exact_copies
from eventlens.llm.line_dedup import drop_shared_lines
from eventlens.llm.packing import pack_documents
from eventlens.llm.quality_classifier import score, train
from eventlens.llm.sentencepiece_codec import encode_documents
from eventlens.llm.simhash_dedup import near_duplicates
from eventlens.llm.source_divergence import source_divergence
from eventlens.llm.token_counts import count_tokens
from eventlens.llm.token_files import read_token_files, write_token_files
from eventlens.llm.url_filter import Rule, judge_urls
from eventlens.llm.whitening import whiten
from eventlens.session import new_work_dir
from eventlens.sources.tables import read_table

LEAST_QUALITY = 0.3
FOLDS = 5
CONTEXT_TOKENS = 2048

URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def shared_lines_dropped(spark: SparkSession, tables: str) -> DataFrame:
    """Documents without the lines that ten or more documents share."""
    kept = drop_shared_lines(read_table(spark, tables, "documents").select("doc_id", "text"))
    return kept.select(
        "row.doc_id", "n_lines", "n_dropped", sha256(F.col("kept_text")).alias("kept_sha256")
    )


def similar_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.95."""
    return near_vectors(read_table(spark, tables, "embeddings"))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Documents packed into sequences of 1,024 tokens, a row for each piece."""
    pieces = pack_documents(
        read_table(spark, tables, "documents"), tokenizer_file("byte_bpe_50k.json"), end_id=0
    )
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def similar_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents with SimHash fingerprints at most two bits apart."""
    return near_duplicates(read_table(spark, tables, "documents"), shingle_words=3).select(
        "doc_id", "fingerprint", "component_id", "kept"
    )


def chat_windows(conversations: DataFrame) -> DataFrame:
    """Conversations formatted for training and read back from the formatted windows."""
    back = read_back(format_conversations(conversations))
    turns = F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n")))
    learned = F.array_join("learned", "")
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        sha256(F.array_join(turns, "")).alias("turns_sha256"),
        F.char_length(learned).cast("long").alias("loss_chars"),
        sha256(learned).alias("loss_sha256"),
        F.col("formatted_chars").cast("long").alias("formatted_chars"),
    )


def judged_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Pages blocked or allowed by the longest of ``URL_RULES`` that fits; others are allowed."""
    judged = judge_urls(read_table(spark, tables, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("row.page_id", "host", "path", "rule", "verdict")


def token_file_contents(spark: SparkSession, tables: str) -> DataFrame:
    """Documents written to token files in the order of their ids, and what the files then hold."""
    folder = new_work_dir(spark, "token-files")
    files = write_token_files(
        read_table(spark, tables, "documents"), folder, tokenizer_file("word_bpe_49k.json"), end_id=2
    )
    return read_token_files(files, folder).select(
        "doc_id",
        "start",
        F.expr("cast(octet_length(ids) div 4 as bigint)").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def piece_ids(spark: SparkSession, tables: str) -> DataFrame:
    """SentencePiece ids of every document and the text they decode to."""
    encoded = encode_documents(
        read_table(spark, tables, "documents"), tokenizer_file("piece_bpe_32k.model")
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        sha256(F.array_join(F.col("ids").cast("array<string>"), " ")).alias("ids_sha256"),
        sha256(F.col("decoded")).alias("decoded_sha256"),
        "n_corrected",
    )


def is_held_out(doc_id: Column) -> Column:
    """True for the fifth of all documents whose labels are never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0


def quality_labels(spark: SparkSession, tables: str) -> DataFrame:
    labels = read_table(spark, tables, "labels").select("doc_id", F.col("quality").alias("label"))
    return labels.where(~is_held_out(F.col("doc_id")))


def text_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality scores of all documents, learned from the labels of four fifths of them."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    scored = score(docs, train(docs, quality_labels(spark, tables)))
    return scored.select(
        "row.doc_id",
        is_held_out(F.col("row.doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted"),
    )


def equal_texts(spark: SparkSession, tables: str) -> DataFrame:
    """For every document, the one that stays of those with the same text but for A-Z's case."""
    return exact_copies(read_table(spark, tables, "documents"))


def diverging_sources(spark: SparkSession, tables: str) -> DataFrame:
    """How far the sources of each language differ in their words, and by which words."""
    return source_divergence(read_table(spark, tables, "documents"), min_docs=30, top=50)


def token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Tokens of every document, and whether they pass a context of 2,048."""
    counted = count_tokens(
        read_table(spark, tables, "documents").select("doc_id", "text"), tokenizer_file("word_bpe_49k.json")
    )
    return counted.select(
        "row.doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    )


def on_grid(vector: Column) -> Column:
    """Components in whole steps of 1/64, counted from a million below zero; null for a vector
    that is null or holds null or non-finite components."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(finite, F.transform(vector, lambda c: F.floor(c.cast("double") * 64) + 1_000_000))


def whitened_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Embeddings on a grid of 1/64, on their first 32 principal components with unit variance."""
    vectors = read_table(spark, tables, "embeddings").select("vec_id", on_grid(F.col("embedding")).alias("x"))
    return whiten(vectors, "x", components=32).select(
        "row.vec_id",
        "component",
        "n",
        # Null where the exact number passes 64 bits.
        F.col("deviation").try_cast("long").alias("deviation"),
        "whitened",
        "explained",
        "identity_error",
    )
