"""Encoding texts into vocabulary pieces and back.

A text is cut into words, which no piece crosses.  The characters of a word and the
pieces that its neighbouring parts can form are a lattice; encoding picks a path through it.
The vocabulary is a byte-pair one: its path is not the one of the best total score but the result
of joining neighbours, best piece first, until no two form a piece.  Every step is
an equi-join of all neighbours of all waiting words with the table of
pieces by their two parts, followed by the choice of the best match in each word.
This gives the same pieces as the vocabulary's own library.
Characters without a piece are written as their UTF-8 bytes.

Each task keeps the words it has encoded, up to a bounded number, so frequent words are encoded
once per task and nothing is shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = "▁"
# A run of spaces with the letters after it, or a line feed; joined, the parts
# give the text again.
WORD = re.compile(f"{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+|\n")

# Longer words are encoded one by one, in time that grows little faster than their length.
LONG_WORD = 48
# Words a task remembers, and characters of text whose words it encodes together.
KNOWN_WORDS = 500_000
CHARS_AT_ONCE = 1 << 21


def piece_table(spark: SparkSession, path: str) -> DataFrame:
    """``(id, piece, score, bytes)`` of the model file at ``path``.  ``piece`` is
    null for entries that no text matches (bytes and control symbols);
    ``bytes`` is what the entry stands for, as hex."""
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            rows.append((i, None, None, piece[3:5]))
        elif model.is_control(i) or model.is_unknown(i):
            rows.append((i, None, None, ""))
        else:
            rows.append((i, piece, model.get_score(i), piece.replace(SPACE, " ").encode().hex()))
    return spark.createDataFrame(rows, "id int, piece string, score double, bytes string")


class PieceJoiner:
    """Joins the characters of words into pieces.  ``rows`` are those of ``piece_table``."""

    def __init__(self, rows: list):
        number = {r.piece: r.id for r in rows if r.piece}
        self.pieces = 1 + max((r.id for r in rows), default=0)
        self.first_byte = next((r.id for r in rows if r.piece is None and r.bytes == "00"), 0)
        # Characters that are part of pieces but none themselves get numbers after the pieces.
        self.spare = {}
        for char in sorted({c for piece in number for c in piece} - number.keys()):
            number[char] = self.pieces + len(self.spare)
            self.spare[number[char]] = char
        self.width = 1 + max(number.values(), default=0)
        # Other characters get a negative number each.
        self.of_char = -1 - np.arange(0x110000, dtype=np.int32)
        for piece, i in number.items():
            if len(piece) == 1:
                self.of_char[ord(piece)] = i
        cost = {r.id: -r.score for r in rows if r.piece}
        parts = sorted((number[r.piece[:k]] * self.width + number[r.piece[k:]], r.id) for r in rows if r.piece
                       for k in range(1, len(r.piece)) if r.piece[:k] in number and r.piece[k:] in number)
        self.parts = np.array([p for p, _ in parts] + [np.iinfo(np.int64).max])
        self.joined = np.array([i for _, i in parts] + [0], np.int32)
        self.cost = np.array([cost[i] for _, i in parts] + [np.inf])

    def match(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The place of the neighbours' piece in the table; its last place, of endless cost, if there is none."""
        keys = left.astype(np.int64) * self.width + right
        place = np.searchsorted(self.parts, keys)
        place[(self.parts[place] != keys) | (left < 0) | (right < 0)] = len(self.parts) - 1
        return place

    def _bytes_for_unknown(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        unknown = np.flatnonzero((symbols < 0) | (symbols >= self.pieces))
        if not len(unknown):
            return symbols, word
        raw = [(self.spare[s] if s >= 0 else chr(-1 - s)).encode() for s in symbols[unknown].tolist()]
        count = np.ones(len(symbols), np.int64)
        count[unknown] = [len(b) for b in raw]
        symbols = np.repeat(symbols, count)
        symbols[np.repeat(np.isin(np.arange(len(count)), unknown), count)] = self.first_byte + np.frombuffer(b"".join(raw), np.uint8)
        return symbols, np.repeat(word, count)

    def join_all(self, words: list[str]) -> list[bytes]:
        """The ids of every word, as little-endian 32-bit numbers."""
        symbols = self.of_char[np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)]
        word = np.repeat(np.arange(len(words), dtype=np.int32), np.fromiter(map(len, words), np.int64, len(words)))
        nothing, done = len(self.parts) - 1, []
        # The piece that each symbol forms with the next one of its word.
        place = np.full(len(symbols), nothing, np.int32)
        inner = np.flatnonzero(word[1:] == word[:-1])
        place[inner] = self.match(symbols[inner], symbols[inner + 1])
        while len(symbols):
            # The cheapest match of each word, the leftmost of equal ones.
            cost = self.cost[place]
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            size = np.diff(np.append(first, len(word)))
            lowest = np.minimum.reduceat(cost, first)
            goes_on = np.repeat(lowest < np.inf, size)
            at = np.flatnonzero((cost == np.repeat(lowest, size)) & goes_on)
            if len(at):
                at = at[np.append(True, word[at[1:]] != word[at[:-1]])]
            symbols[at] = self.joined[place[at]]
            kept = goes_on.copy()
            kept[at + 1] = False
            if not goes_on.all():
                done.append((symbols[~goes_on], word[~goes_on]))
            at = np.cumsum(kept)[at] - 1
            symbols, word, place = symbols[kept], word[kept], place[kept]
            # Only the joined symbols have new neighbours.
            place[at] = nothing
            for left in (at[at > 0] - 1, at[at < len(word) - 1]):
                left = left[word[left] == word[left + 1]]
                place[left] = self.match(symbols[left], symbols[left + 1])
        symbols, word = (np.concatenate(c) for c in zip(*done)) if done else (symbols, word)
        order = np.argsort(word, kind="stable")
        ids, word = self._bytes_for_unknown(symbols[order], word[order])
        ends = (np.cumsum(np.bincount(word, minlength=len(words))) * 4).tolist()
        raw = ids.astype("<i4").tobytes()
        return [raw[a:b] for a, b in zip([0, *ends], ends)]

    def join_long(self, word: str) -> bytes:
        """The ids of one word of any length: the matches wait in a queue, cheapest first."""
        symbols = self.of_char[np.frombuffer(word.encode("utf-32-le", "surrogatepass"), np.uint32)]
        size = len(symbols)
        place = self.match(symbols[:-1], symbols[1:])
        after = list(range(1, size + 1))
        before = list(range(-1, size))
        symbols = symbols.tolist()
        queue = [(self.cost[p], i, symbols[i], symbols[i + 1], int(self.joined[p]))
                 for i, p in enumerate(place.tolist()) if p < len(self.parts) - 1]
        heapify(queue)
        while queue:
            _, left, a, b, piece = heappop(queue)
            right = after[left]
            if symbols[left] != a or right >= size or symbols[right] != b:
                continue
            symbols[left], symbols[right] = piece, None
            after[left] = after[right]
            before[after[left]] = left
            for i, j in ((before[left], left), (left, after[left])):
                if i >= 0 and j < size:
                    place = self.match(np.array([symbols[i]]), np.array([symbols[j]]))[0]
                    if place < len(self.parts) - 1:
                        heappush(queue, (self.cost[place], i, symbols[i], symbols[j], int(self.joined[place])))
        left = np.array([s for s in symbols if s is not None])
        ids, _ = self._bytes_for_unknown(left, np.zeros(len(left), int))
        return ids.astype("<i4").tobytes()


def encode_texts(joiner: PieceJoiner, texts: Iterable[str], known: dict[str, bytes]) -> Iterator[bytes]:
    """Ids of every text.  ``known`` holds encoded words and is added to."""
    waiting, size = [], 0

    def finish() -> Iterator[bytes]:
        new = set().union(*waiting).difference(known)
        short = [w for w in new if len(w) <= LONG_WORD]
        known.update(zip(short, joiner.join_all(short)))
        known.update((w, joiner.join_long(w)) for w in new if len(w) > LONG_WORD)
        for words in waiting:
            yield b"".join(map(known.__getitem__, words))
        if len(known) > KNOWN_WORDS:
            # Frequent words are met early, so the oldest are the ones to keep.
            oldest = dict(islice(known.items(), KNOWN_WORDS // 2))
            known.clear()
            known.update(oldest)

    for text in texts:
        waiting.append(WORD.findall(SPACE + text.replace(" ", SPACE)) if text else [])
        size += len(text)
        if size >= CHARS_AT_ONCE:
            yield from finish()
            waiting, size = [], 0
    yield from finish()


def encode(docs: DataFrame, pieces: DataFrame, text_col: str = "text", name: str = "ids") -> DataFrame:
    """``docs`` plus ``name``: the piece ids of every row's text, in order; an empty
    or null text has none.  Every row stays, repeated ones too."""
    vocabulary_rows = docs.sparkSession.sparkContext.broadcast(pieces.orderBy("id").collect())  # bounded: the vocabulary
    state = {}

    @F.arrow_udf("array<int>")
    def piece_ids(texts: pa.Array) -> pa.Array:
        if not state:
            state.update(joiner=PieceJoiner(vocabulary_rows.value), known={})
        found = list(encode_texts(state["joiner"], (t.as_py() or "" for t in texts), state["known"]))
        ends = np.cumsum([0] + [len(ids) // 4 for ids in found], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), "<i4")))

    # Columns that use the ids would otherwise encode the text once more each.
    return docs.withColumn(name, piece_ids.asNondeterministic()(F.col(text_col)))


def decode(encoded: DataFrame, pieces: DataFrame, ids_col: str = "ids", name: str = "text") -> DataFrame:
    """``encoded`` plus ``name``: the text that the ids stand for; null ids give an
    empty text.  Ids that encode no text at all, such as single bytes of a character, become replacement characters."""
    parts = encoded.sparkSession.sparkContext.broadcast([bytes.fromhex(r.bytes) for r in pieces.orderBy("id").collect()])

    @F.arrow_udf("string")
    def text_of(lists: pa.Array) -> pa.Array:
        part = parts.value.__getitem__
        texts = (b"".join(map(part, ids.values.to_numpy().tolist())) if ids.is_valid else b"" for ids in lists)
        # The space that encoding puts before a text goes again.
        return pa.array([t.removeprefix(b" ").decode("utf-8", "replace") for t in texts], pa.string())

    return encoded.withColumn(name, text_of(F.col(ids_col)))
