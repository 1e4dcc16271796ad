"""Byte-level BPE: texts to token ids and back, exactly as rank-ordered merging gives them.

A text is cut into pieces by the vocabulary's split pattern and each piece is encoded by
itself. Instead of merging pair by pair, the encoder walks a piece from left to right and takes
the longest vocabulary token at each position, found by an Aho-Corasick automaton over bytes
mapped to Latin-1 characters. A token may follow another only if merging the bytes of both
gives those two tokens again; which one may follow is remembered per pair. Where no token fits,
the walk steps back and marks the position as closed, so every position is closed at most once
and the time is linear in the length of the piece.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator
from functools import cached_property, lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.batches import few_rows

#: Splits a text into the pieces that are encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

#: Pieces that a Python worker remembers within a task before it starts anew, and pairs of tokens.
CACHE_PIECES, CACHE_PAIRS = 200_000, 60_000


def read_ranks(path: str) -> bytes:
    """The rank file: one line for each token, its bytes in base64 and its id."""
    with open(path, "rb") as f:
        return f.read()


class _PieceCache(dict):
    """Token ids of a piece, as little-endian unsigned 32-bit integers."""

    def __init__(self, encode):
        super().__init__()
        self._encode = encode

    def __missing__(self, piece: str) -> bytes:
        tokens = self._encode(piece.encode("utf-8"))
        ids = struct.pack(f"<{len(tokens)}I", *tokens)
        if len(self) >= CACHE_PIECES:
            self.clear()
        if len(piece) <= 64:
            self[piece] = ids
        return ids


class BytePairCodec:
    """Encodes and decodes with the vocabulary of one rank file."""

    def __init__(self, rank_lines: bytes, pattern: str = SPLIT_PATTERN):
        pairs = (line.split() for line in rank_lines.splitlines() if line.strip())
        self.ids = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.token_bytes = {i: t for t, i in self.ids.items()}
        self.pieces = regex.compile(pattern)
        self._sizes = {i: len(t) for i, t in self.token_bytes.items()}
        self._shorter: dict[int, int | None] = {}
        self._followers: dict[int, int | None] = {}
        self._made_of: dict[int, tuple[int, int] | None] = {}
        self._cache = _PieceCache(self.encode_piece)

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        """Finds all tokens within a piece; only encoding needs it."""
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token, i in self.ids.items():
            automaton.add_word(token.decode("latin-1"), i)
        automaton.make_automaton()
        return automaton

    def encode(self, text: str) -> bytes:
        """All token ids of ``text`` as little-endian unsigned 32-bit integers."""
        return b"".join(map(self._cache.__getitem__, self.pieces.findall(text)))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.token_bytes.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def forget_pieces(self) -> None:
        """Free what was remembered of the texts so far."""
        self._cache.clear()

    def encode_piece(self, piece: bytes) -> list[int]:
        whole = self.ids.get(piece)
        if whole is not None:
            return [whole]
        sizes = self._sizes
        longest: list[int] = [0] * len(piece)
        for end, i in self._automaton.iter(piece.decode("latin-1")):
            longest[end - sizes[i] + 1] = i  # matches that end later are longer
        return self._walk(longest, len(piece))

    def _walk(self, longest: list[int], size: int) -> list[int]:
        sizes, followers = self._sizes, self._followers
        closed: set[int] = set()
        tokens: list[int] = []
        at, token = 0, longest[0]
        while True:
            if tokens and token is not None:
                pair = tokens[-1] << 32 | token
                token = followers[pair] if pair in followers else self._follower(tokens[-1], token)
            if token is None:
                closed.add(at)
                token = tokens.pop()
                at -= sizes[token]
            else:
                end = at + sizes[token]
                if end not in closed:
                    tokens.append(token)
                    if end == size:
                        return tokens
                    at, token = end, longest[end]
                    continue
            token = self._next_shorter(token)

    def _next_shorter(self, token: int) -> int | None:
        """The longest token that is a proper prefix of ``token``."""
        if token not in self._shorter:
            whole = self.token_bytes[token]
            prefixes = (self.ids.get(whole[:k]) for k in range(len(whole) - 1, 0, -1))
            self._shorter[token] = next((i for i in prefixes if i is not None), None)
        return self._shorter[token]

    def _follower(self, left: int, token: int) -> int | None:
        """The longest of ``token`` and its prefixes that may follow ``left``.

        It may if merging the bytes of both gives these two tokens again.
        """
        found: int | None = token
        while found is not None and self._merges_across(left, found):
            found = self._next_shorter(found)
        if len(self._followers) >= CACHE_PAIRS:
            self._followers.clear()
        self._followers[left << 32 | token] = found
        return found

    def _merges_across(self, left: int, right: int) -> bool:
        """Whether a merge joins the end of ``left`` with the start of ``right``.

        Takes the merges inside both tokens back, the latest first. The two parts that then meet
        at the border would have merged if their rank comes before the merge just taken back;
        of equal ranks, the one further left comes first.
        """
        before = 4 * len(self.ids)
        while True:
            joined = self.ids.get(self.token_bytes[left] + self.token_bytes[right])
            if joined is not None and 2 * joined < before:
                return True
            left_parts, right_parts = self._parts(left), self._parts(right)
            if left_parts and (not right_parts or left > right):
                before, left = 2 * left, left_parts[1]
            elif right_parts:
                before, right = 2 * right + 1, right_parts[0]
            else:
                return False

    def _parts(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes ``token``; none for a single byte."""
        if token not in self._made_of:
            parts = self._merge(self.token_bytes[token])
            self._made_of[token] = tuple(parts) if len(parts) == 2 else None
        return self._made_of[token]

    def _merge(self, data: bytes) -> list[int]:
        """Merge the bytes of one token by rank until two parts are left."""
        parts = [data[k : k + 1] for k in range(len(data))]
        while len(parts) > 2:
            ranks = [self.ids.get(a + b, len(self.ids) * 2) for a, b in zip(parts, parts[1:])]
            k = min(range(len(ranks)), key=ranks.__getitem__)
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return [self.ids[p] for p in parts]


@lru_cache(maxsize=2)
def codec(rank_lines: bytes) -> BytePairCodec:
    """The codec of a vocabulary, built once in each Python worker."""
    return BytePairCodec(rank_lines)


def _map_column(docs: DataFrame, ranks: bytes, source: str, target: str, function) -> DataFrame:
    """``docs`` with the binary column ``target``, made by a codec, in place of ``source``."""
    columns = [c for c in docs.columns if c not in (source, target)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = codec(ranks)
        for batch in few_rows(batches):
            made = pa.array([function(tokens, x.as_py()) for x in batch[source]], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in columns), made], [*columns, target]
            )
        tokens.forget_pieces()

    schema = docs.select(*columns, F.lit(b"").alias(target)).schema
    return docs.select(*columns, source).mapInArrow(run, schema)


def encode(docs: DataFrame, ranks: bytes, text_col: str = "text") -> DataFrame:
    """``docs`` with ``ids`` in place of the text: its token ids, 4 bytes each, little-endian.

    A null text counts as empty and has no ids. Special tokens are ordinary text. An existing
    column named ``ids`` is replaced. ``ranks`` is the content of a rank file.
    """
    return _map_column(docs, ranks, text_col, "ids", lambda codec, text: codec.encode(text or ""))


def decode(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """``encoded`` with ``decoded`` in place of ``ids``: the bytes that the ids stand for."""
    return _map_column(encoded, ranks, "ids", "decoded", lambda codec, ids: codec.decode(ids or b""))
