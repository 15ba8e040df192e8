"""Token counts of whole texts without encoding them.

Most words of a text are a token of their own. Which ones is proven from the vocabulary alone,
before any text is read: a string that encodes to a single token does so wherever the
vocabulary's split pattern cuts it out of a text. Such words are counted, and only the others go
through the vocabulary's merges.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventlens.llm.common import text_of
from eventlens.llm.token_ids import byte_characters

REMEMBERED = 200_000
LONGEST_REMEMBERED = 40


class TokenCounter:
    """Counts tokens as ``Tokenizer.encode(text, add_special_tokens=False)`` makes them.

    For vocabularies of byte-level BPE whose words end in a suffix and whose split pattern joins
    no character to white space. A special token written in a text is one token.
    """

    def __init__(self, path: str) -> None:
        tokenizer = Tokenizer.from_file(path)
        layout = json.loads(tokenizer.to_str())
        self._normalize = tokenizer.normalizer.normalize_str
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        merge = tokenizer.model.tokenize
        self._merge = lambda word: len(merge(word))
        self._merge_short = lru_cache(REMEMBERED)(self._merge)
        self._characters = byte_characters()
        special = sorted((t["content"] for t in layout["added_tokens"]), key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, special)))
        # The vocabulary's own pattern, for lower-cased ASCII texts.
        pattern = layout["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self._words = re.compile(pattern.replace(r"\p{L}", "a-z").replace(r"\p{N}", "0-9"), re.ASCII)
        self.whole = self._proven(tokenizer, layout["model"]["end_of_word_suffix"])

    def _proven(self, tokenizer: Tokenizer, suffix: str) -> frozenset[str]:
        """The words, written in byte characters, that encode alone as one token."""
        byte_of = {c: b for b, c in enumerate(self._characters)}
        words = [t.removesuffix(suffix) for t in tokenizer.get_vocab(False) if t.endswith(suffix)]
        texts = [bytes(map(byte_of.get, w)).decode(errors="replace") for w in words]
        encoded = tokenizer.encode_batch(texts, add_special_tokens=False)
        return frozenset(w for w, e in zip(words, encoded) if e.tokens == [w + suffix])

    def _count_merged(self, word: str) -> int:
        return (self._merge_short if len(word) <= LONGEST_REMEMBERED else self._merge)(word)

    def _count(self, text: str) -> int:
        other: list[str] = []
        if not text.isascii():
            # Only words with other characters need the library's normalising and splitting.
            parts = text.split(" ")
            text = " ".join([p for p in parts if p.isascii()])
            apart = " ".join([p for p in parts if not p.isascii()])
            other = [word for word, _ in self._split(self._normalize(apart))]
        words = self._words.findall(text.lower())
        rest = [w for w in words if w not in self.whole]
        merged = [w if w.isprintable() else "".join([self._characters[ord(c)] for c in w]) for w in rest]
        merged += [w for w in other if w not in self.whole]
        return len(words) + len(other) - len(merged) + sum(map(self._count_merged, merged))

    def count(self, text: str) -> int:
        parts = self._special.split(text)
        return len(parts) - 1 + sum(map(self._count, parts))


@lru_cache(maxsize=2)
def token_counter(path: str) -> TokenCounter:
    """The counter of a vocabulary file, made once in each Python process."""
    return TokenCounter(path)


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Every row of ``docs`` as a struct ``row``, with ``n_bytes`` (UTF-8) and ``n_tokens`` of its
    whole text. Both are 0 for a null or empty text."""

    def run(texts: pa.Array) -> pa.Array:
        counter = token_counter(tokenizer)
        return pa.array([counter.count(text.as_py()) for text in texts], pa.int64())

    return docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("row"),
        F.octet_length(text_of()).cast("long").alias("n_bytes"),
        F.arrow_udf(run, "long")(text_of()).alias("n_tokens"),
    )
