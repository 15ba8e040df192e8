"""Token ids of whole texts, equal to those of the tokenizers library.

Plain byte-level vocabularies go through ``ByteTokens``, those whose words have an end mark through
``WordTokens``. Both merge whole texts with the tiktoken library where they can.

Some characters change with their neighbours when a text is normalised, such as accents that stand
alone. Words with them are encoded apart: vocabularies whose split pattern never joins a character to
white space that follows it can encode the two sides of such a place apart. Each new word of this kind
goes through the tokenizer's steps once and its ids are kept. The ids equal those of the whole text.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterable
from functools import lru_cache
from itertools import groupby
from string import ascii_letters
from struct import pack

import numpy as np
from tiktoken import Encoding
from tokenizers import Token, Tokenizer

REMEMBERED = 500_000
# Longer pieces, as in texts without spaces, hardly recur and would fill the memory.
LONGEST_REMEMBERED = 40
MARKS = ".,;:!?"

# How byte-level vocabularies without a pattern of their own split a text.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Unicode white space; Python's \s also has the separators \x1c-\x1f, which the patterns lack.
_SPACE = r"[^\S\x1c-\x1f]"
_PIECES = re.compile(rf"{_SPACE}*[\S\x1c-\x1f]+|{_SPACE}+")
_SPACE_RUN = re.compile(r"\s ")


def byte_characters() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies: printable bytes stand
    for themselves, the others for characters from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class _Remembered:
    """Ids of pieces that follow ``prefix``, as little-endian unsigned 32-bit integers.

    Most new pieces are a word of letters, perhaps with marks after it, which every split pattern
    cuts off. Such a word goes straight to the vocabulary's merges; other pieces take the
    tokenizer's own split first. Once full, the pieces met first stay, frequent ones among them,
    until as many others have been met.
    """

    def __init__(self, tokenizer: Tokenizer, prefix: str = "") -> None:
        self.prefix = prefix
        self.normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str
        self.merge = tokenizer.model.tokenize
        self.characters = byte_characters()
        # What normalising does to ASCII letters, where it is as simple as that.
        folds = {ascii_letters: str, ascii_letters.lower(): str.lower}
        self.fold = folds.get(self.normalize(ascii_letters), self.normalize)
        # How a word after the prefix starts: some vocabularies keep the space, some drop it.
        self.lead = self.split(self.normalize(prefix + "a"))[0][0][:-1]
        self.after_word = _Remembered(tokenizer) if prefix else self
        self.known: dict[str, bytes] = {}
        self.met = 0

    def join(self, pieces: list[str]) -> bytes:
        found = list(map(self.known.get, pieces))
        if None in found:
            found = [self.find(p) if ids is None else ids for p, ids in zip(pieces, found)]
        return b"".join(found)

    def find(self, piece: str) -> bytes:
        if (ids := self.known.get(piece)) is not None:
            return ids
        word = piece.rstrip(MARKS)
        plain = self.fold(word) if word.isascii() else self.normalize(word)
        if not plain.isalpha():
            words = self.split(self.normalize(self.prefix + piece))
            ids = self.pack(token for w, _ in words for token in self.merge(w))
        elif word != piece:
            ids = self.find(word) + self.after_word.find(piece[len(word) :])
        else:
            if not plain.isascii():
                plain = "".join([self.characters[b] for b in plain.encode()])
            ids = self.pack(self.merge(self.lead + plain))
        if len(piece) > LONGEST_REMEMBERED:
            return ids
        self.met += 1
        if self.met > 2 * REMEMBERED:
            self.known, self.met = {}, 0
        if self.met <= REMEMBERED:
            self.known[piece] = ids
        return ids

    @staticmethod
    def pack(tokens: Iterable[Token]) -> bytes:
        ids = [token.id for token in tokens]
        return pack(f"<{len(ids)}I", *ids)


def _character_class(codes: Iterable[int]) -> str:
    """The inside of a regular expression's brackets for ascending code points."""
    runs = [[code for _, code in run] for _, run in groupby(enumerate(codes), lambda x: x[1] - x[0])]
    return "".join(f"\\U{run[0]:08x}-\\U{run[-1]:08x}" for run in runs)


class _MarkedWords:
    """Merges the words of whole texts at once, each with a space after it as its end mark.

    For vocabularies with an end mark whose split pattern keeps words and drops all between them.
    ``other`` finds the characters that texts must not have here: those beyond U+FFFF and those that
    normalising does more to than lower-casing them one by one.
    """

    def __init__(self, tokenizer: Tokenizer, layout: dict) -> None:
        characters, suffix = byte_characters(), tokenizer.model.end_of_word_suffix
        byte_of = {c: b for b, c in enumerate(characters)}

        def marked(token: str) -> bytes:
            word = token.removesuffix(suffix)
            return bytes(map(byte_of.get, word)) + (b" " if word != token else b"")

        # In the order of merging: bytes, bytes at a word's end, then what the merges make.
        merges = [m.split(" ") if isinstance(m, str) else m for m in layout["model"]["merges"]]
        tokens = [*characters, *(c + suffix for c in characters), *map("".join, merges)]
        ranks: dict[bytes, int] = {}
        for rank, token in enumerate(tokens):
            ranks.setdefault(marked(token), rank)
        # Without any special token, tiktoken looks for one at every character. No word has a line break.
        self._encoding = Encoding(
            "words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={"\n": len(tokens)}
        )
        self._ids = np.array(list(map(tokenizer.get_vocab(False).get, tokens)), "<u4")
        self._read_characters(tokenizer, layout["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])

    def _read_characters(self, tokenizer: Tokenizer, pattern: str) -> None:
        """Learns from the tokenizer itself how it normalises and splits each character."""
        codes = [*range(0xD800), *range(0xE000, 0x10000)]
        characters = list(map(chr, codes))

        def pieces(groups: list[str]) -> np.ndarray:
            """Into how many pieces each of ``groups``, all of one length, is split."""
            found = tokenizer.pre_tokenizer.pre_tokenize_str(" ".join(groups))
            starts = np.array([start for _, (start, _) in found])
            return np.bincount(starts // (len(groups[0]) + 1), minlength=len(groups))

        twice, between = pieces([c + c for c in characters]), pieces([f"a{c}a" for c in characters])
        kinds = {r"\s": twice == 0, r"\p{L}": between == 1, r"\p{N}": twice == 2}
        for name, is_kind in kinds.items():
            pattern = pattern.replace(name, _character_class(np.array(codes)[is_kind].tolist()))
        self._words = re.compile(pattern)

        # A private character keeps the others apart.
        apart = "\ue000"
        normal = tokenizer.normalizer.normalize_str(apart.join(characters)).split(apart)
        # The private character itself leaves two empty texts in its place.
        at = characters.index(apart)
        normal[at : at + 2] = [""]
        plain = [
            code
            for code, c, n, space in zip(codes, characters, normal, kinds[r"\s"].tolist())
            if (space or n == c.lower() and len(n) == 1 and n < "\U00010000")
            # Marks and the later parts of Korean syllables join the character before them. Python
            # lower-cases a capital sigma by its place in the word.
            and unicodedata.category(c) not in ("Mn", "Mc", "Me", "Cn")
            and not "\u1100" <= c <= "\u11ff"
            and c != "Σ"
        ]
        self.other = re.compile(f"[^{_character_class(plain)}]")

    def encode(self, text: str) -> bytes:
        words = self._words.findall(text.lower())
        # The empty word gives the last one its mark.
        ranks = self._encoding.encode_to_numpy(" ".join([*words, ""]), disallowed_special=())
        return self._ids[ranks].tobytes()


class WordTokens:
    """Encodes texts to the ids of a byte-level vocabulary of the tokenizers library whose words
    have an end mark.

    Special tokens written in a text are single tokens, as the library takes them by default.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._pieces = _Remembered(tokenizer)
        self._after_space = _Remembered(tokenizer, " ")
        self._special = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
        longest_first = sorted(self._special, key=len, reverse=True)
        self._parts = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")")
        layout = json.loads(tokenizer.to_str())
        first_split = (layout["pre_tokenizer"].get("pretokenizers") or [{}])[0]
        keeps_words = first_split.get("behavior") == "Removed" and first_split.get("invert")
        marked = tokenizer.model.end_of_word_suffix and tokenizer.normalizer and keeps_words
        self._marked = _MarkedWords(tokenizer, layout) if marked else None

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers; none for null."""
        if not text:
            return b""
        # Every other part is a special token.
        first, *rest = self._parts.split(text) if self._special else [text]
        ids = [self._encode(first)]
        for token, part in zip(rest[::2], rest[1::2]):
            ids += self._special[token].to_bytes(4, "little"), self._encode(part)
        return b"".join(ids)

    def _encode(self, text: str) -> bytes:
        if self._marked is None:
            return self._encode_pieces(text)
        ids, at = [], 0
        while other := self._marked.other.search(text, at):
            start = text.rfind(" ", at, other.start()) + 1 or at
            end = text.find(" ", other.end())
            end = len(text) if end < 0 else end
            ids += self._marked.encode(text[at:start]), self._encode_pieces(text[start:end])
            at = end
        return b"".join([*ids, self._marked.encode(text[at:])])

    def _encode_pieces(self, text: str) -> bytes:
        if _SPACE_RUN.search(text):
            return self._pieces.join(_PIECES.findall(text))
        first, *rest = text.split(" ")
        head = self._pieces.find(first) if first else b""
        return head + (self._after_space.join(rest) if rest else b"")


class ByteTokens:
    """Encodes texts to the ids of a plain byte-level vocabulary, through the tiktoken library.

    It merges whole texts several times as fast as the tokenizers library and keeps no words. The
    ids are those that ``Tokenizer.encode(text, add_special_tokens=False)`` gives.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        byte_of = {c: b for b, c in enumerate(byte_characters())}
        self._encoding = Encoding(
            "bytes",
            pat_str=BYTE_LEVEL_PATTERN,
            mergeable_ranks={bytes(map(byte_of.get, t)): i for t, i in tokenizer.get_vocab(False).items()},
            special_tokens={t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()},
        )

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers; none for null."""
        if not text:
            return b""
        return self._encoding.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()


@lru_cache(maxsize=2)
def token_ids(path: str) -> ByteTokens | WordTokens:
    """The encoder of a vocabulary file, loaded once in each Python process."""
    tokenizer = Tokenizer.from_file(path)
    plain = tokenizer.normalizer is None and not tokenizer.model.end_of_word_suffix
    return ByteTokens(tokenizer) if plain else WordTokens(tokenizer)
