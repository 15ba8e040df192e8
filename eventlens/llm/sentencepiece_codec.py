"""Encoding and decoding with merge-type SentencePiece vocabularies."""

from __future__ import annotations

import re
import sys
from array import array
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from eventlens.llm.common import small_batches

SPACE = "▁"
REMEMBERED = 600_000
# Words of up to so many characters are merged side by side, so many at a time.
SHORT = 32
ABREAST = 4_096
MARKS = ".,;:!?"
_WORDS = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
# The same, with a word of letters cut off from a mark after it.
_WORDS_AND_MARKS = re.compile(rf"{SPACE}+[^\W\d_]+(?=[{MARKS}])|{_WORDS.pattern}")


class PieceCodec:
    """Ids of texts under a SentencePiece model of the byte-pair kind.

    Symbols start as characters. An agenda holds every adjacent pair whose joint piece is in the
    vocabulary; the pair with the best score is merged first, the leftmost on a tie, until none is
    left. A symbol without a piece becomes its bytes, or the unknown id.

    Short words are merged side by side: each is a row of symbols with an agenda of its own, and
    every step merges the best pair of each row.

    No piece of such vocabularies has other characters before a space mark, so no merge crosses
    the start of a word, and a word's ids are found once and remembered. Where no piece joins a
    letter to a mark after it either, those are parted too. Each newly met word is
    checked against the library; where the two differ the library's ids stand and are counted.
    """

    def __init__(self, path: str) -> None:
        self.library = library = SentencePieceProcessor(model_file=path)
        every = range(library.get_piece_size())
        special = [
            library.is_control(i) or library.is_unknown(i) or library.is_byte(i) for i in every
        ]
        self.pieces = {
            library.id_to_piece(i): (-library.get_score(i), i) for i in every if not special[i]
        }
        self.bytes = {
            int(library.id_to_piece(i)[3:5], 16): i for i in every if library.is_byte(i)
        }
        self.by_word = not any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.pieces)
        marked = any(re.search(rf"[^\W\d_][{MARKS}]", piece) for piece in self.pieces)
        self.words = _WORDS if marked else _WORDS_AND_MARKS
        self.letter_ids = len(library.encode("a"))
        self.prefix = library.normalize("a").removesuffix("a")
        self.known: dict[str, bytes] = {}
        self.differing: set[str] = set()
        self._number_pieces()

    def _number_pieces(self) -> None:
        """Pieces as numbers: their ranks by score, their characters and the pairs that join."""
        number = {piece: i for i, piece in enumerate(self.pieces)}
        self.none = none = len(number)
        scores = [score for score, _ in self.pieces.values()]
        ranks = np.unique(scores, return_inverse=True)[1]
        self.ranks = np.append(ranks, none).astype(np.int32)
        self.ids = np.array([i for _, i in self.pieces.values()], np.int32)
        self.of_character = np.full(sys.maxunicode + 1, none, np.int32)
        joints = {}
        for piece, joint in number.items():
            if len(piece) == 1:
                self.of_character[ord(piece)] = joint
            for i in range(1, len(piece)):
                left, right = number.get(piece[:i]), number.get(piece[i:])
                if left is not None and right is not None:
                    joints[left * (none + 1) + right] = joint
        # The last entry stands for all pairs beyond the others.
        self.pairs = np.array([*sorted(joints), (none + 1) ** 2], np.int64)
        self.joints = np.array([*(joints[pair] for pair in sorted(joints)), none], np.int32)

    def _joint(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) * (self.none + 1) + right
        at = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[at] == pairs, self.joints[at], self.none)

    def merge_abreast(self, words: list[str]) -> list[bytes]:
        """What ``merge`` finds for each of ``words``, none of them empty."""
        width, none = max(map(len, words)), self.none
        characters = np.array(words, f"<U{width}").view(np.uint32).reshape(-1, width)
        symbols = np.full((len(words), width + 1), none, np.int32)
        symbols[:, :-1] = self.of_character[characters]
        agenda = np.full_like(symbols, none)
        agenda[:, :-1] = self._joint(symbols[:, :-1], symbols[:, 1:])
        plain = (symbols != none).sum(axis=1) == list(map(len, words))
        merged, rows, columns = symbols.copy(), np.arange(len(words)), np.arange(width + 1)
        while len(rows):
            ranks = self.ranks[agenda]
            best = ranks.argmin(axis=1)
            going = ranks[np.arange(len(rows)), best] < none
            merged[rows[~going]] = symbols[~going]
            rows, symbols, agenda, best = rows[going], symbols[going], agenda[going], best[going]
            each, before = np.arange(len(rows)), np.maximum(best - 1, 0)
            joint = agenda[each, best]
            # The joint piece takes the left symbol's place, and what follows the right one moves up.
            source = np.minimum(columns + (columns > best[:, None]), width)
            symbols = np.take_along_axis(symbols, source, axis=1)
            agenda = np.take_along_axis(agenda, source, axis=1)
            symbols[each, best] = joint
            for i in (before, best):
                agenda[each, i] = self._joint(symbols[each, i], symbols[each, i + 1])
        used = merged != none
        ids = self.ids[merged[used]].tobytes()
        ends = (4 * used.sum(axis=1).cumsum()).tolist()
        # Characters without a piece need their bytes.
        return [
            ids[start:end] if simple else self.merge(word)
            for word, simple, start, end in zip(words, plain.tolist(), [0, *ends], ends)
        ]

    def merge(self, word: str) -> bytes:
        """Ids of normalised text, as 32-bit integers, by merging its symbols in the order of
        their scores."""
        pieces, symbols = self.pieces, list(word)
        before = list(range(-1, len(word) - 1))
        after = [*range(1, len(word)), -1]
        agenda = [
            (pieces[pair][0], i, i + 1, pair)
            for i, pair in enumerate(map("".join, zip(symbols, symbols[1:])))
            if pair in pieces
        ]
        heapify(agenda)
        while agenda:
            _, left, right, pair = heappop(agenda)
            # An entry is stale once one of its symbols has been merged with another.
            if not symbols[left] or not symbols[right] or symbols[left] + symbols[right] != pair:
                continue
            symbols[left], symbols[right] = pair, ""
            after[left] = follower = after[right]
            if follower >= 0:
                before[follower] = left
            for a, b in ((before[left], left), (left, follower)):
                if a >= 0 and b >= 0 and (joint := symbols[a] + symbols[b]) in pieces:
                    heappush(agenda, (pieces[joint][0], a, b, joint))
        ids: list[int] = []
        for symbol in filter(None, symbols):
            if symbol in pieces:
                ids.append(pieces[symbol][1])
            elif self.bytes:
                ids.extend(self.bytes[b] for b in symbol.encode())
            elif not ids or ids[-1] != self.library.unk_id():
                ids.append(self.library.unk_id())
        return array("i", ids).tobytes()

    def encode(self, texts: list[str]) -> tuple[list[bytes], list[int]]:
        """Ids of each text, as 32-bit integers, and in how many of its words the library's ids
        had to be taken."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        marked = [self.library.normalize(text) if text else "" for text in texts]
        words = [
            self.words.findall(text) if self.by_word else [text] if text else [] for text in marked
        ]
        long = self._learn({word for found in words for word in found if word not in self.known})
        ids = [b"".join(map(self.known.__getitem__, found)) for found in words]
        corrected = [0] * len(texts)
        if self.differing:
            corrected = [sum(map(self.differing.__contains__, found)) for found in words]
        # Long words, as in texts without spaces, hardly recur and would fill the memory.
        for word in long:
            del self.known[word]
            self.differing.discard(word)
        return ids, corrected

    def _learn(self, new: Iterable[str]) -> list[str]:
        """Finds the ids of ``new`` words; returns those that are too long to be kept."""
        words = sorted(new, key=len)
        short = bisect_right(words, SHORT, key=len)
        own: list[bytes] = []
        for start in range(0, short, ABREAST):
            own += self.merge_abreast(words[start : min(short, start + ABREAST)])
        own += map(self.merge, words[short:])
        # The library puts a space mark before a text, which stands for the word's first one. It
        # does so for no empty text, so a mark by itself can't be checked.
        # Marks that follow a word are checked after a letter.
        follows = [word[0] in MARKS for word in words]
        plain = [
            "a" + word if after else word.removeprefix(self.prefix).replace(SPACE, " ")
            for word, after in zip(words, follows)
        ]
        found = self.library.encode(plain, num_threads=1)
        for word, text, after, ids, merged in zip(words, plain, follows, found, own):
            self.known[word] = merged
            if text and (checked := array("i", ids[self.letter_ids * after :]).tobytes()) != merged:
                self.known[word] = checked
                self.differing.add(word)
        return words[short:]


@lru_cache(maxsize=1)
def piece_codec(path: str) -> PieceCodec:
    """The codec of a model file, loaded once in each Python process."""
    return PieceCodec(path)


def encode_documents(docs: DataFrame, model: str) -> DataFrame:
    """Every document's ids with the end id, and the text they decode to.

    Ids equal those of the sentencepiece library for the whole text, without sampling. Null and
    empty texts have the end id only. Rows keep their number; an empty table gives an empty one.

    Returns doc_id, ids, decoded and n_corrected (words of the document on which this encoder and
    the library differed, so that the library's ids were taken; 0 is expected).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = piece_codec(model)
        end = array("i", [codec.library.eos_id()]).tobytes()
        for batch in small_batches(batches):
            texts = [text or "" for text in batch.column("text").to_pylist()]
            found, corrected = codec.encode(texts)
            ids = np.frombuffer(b"".join(x + end for x in found), np.int32)
            ends = np.cumsum([0, *(len(x) // 4 + 1 for x in found)]).tolist()
            decoded = [codec.library.decode(ids[a:b].tolist()) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids)),
                    pa.array(decoded, pa.string()),
                    pa.array(corrected, pa.int32()),
                ],
                ["doc_id", "ids", "decoded", "n_corrected"],
            )

    rows = docs.select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, ids array<int>, decoded string, n_corrected int")
