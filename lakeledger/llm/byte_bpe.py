"""Byte-level BPE encoding and decoding with a given table of merge ranks.

A text is cut into pieces by the tokenizer's pattern.  Within a piece, a
segment tree over byte positions holds the rank of each token's merge with its
right neighbour and yields the leftmost pair of the lowest rank.  A merge
changes the two pairs beside it, and each change climbs one path of the tree,
so a piece of n bytes takes O(n log n) steps however long it is.  Short pieces,
nearly all there are, go through their trees many at a time.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: Cuts texts into pieces for the rank files of byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Encoded pieces that a task remembers.
KNOWN_PIECES = 1_000_000
#: Bytes of a short piece at most; a power of two.
SHORT = 32
#: Characters of the texts whose pieces are encoded together.
TOGETHER = 1_000_000
#: Short pieces that are merged at once; each takes about a kilobyte then.
MERGED = 20_000

NO_PAIR = 1 << 62


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks from a file with a base64 token and its rank on each line."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in file if line.strip())}


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece."""
    if (whole := ranks.get(piece)) is not None:
        return [whole]
    n = len(piece)
    base = 1 << (n - 1).bit_length()
    # A leaf is rank * base + position, so the smallest leaf is the leftmost pair of the lowest rank.
    tree = [NO_PAIR] * (2 * base)
    for i in range(n - 1):
        if (rank := ranks.get(piece[i : i + 2])) is not None:
            tree[base + i] = rank * base + i
    for i in range(base - 1, 0, -1):
        left, right = tree[2 * i], tree[2 * i + 1]
        tree[i] = left if left < right else right
    end = list(range(1, n + 1))  # of the token that begins here
    before = list(range(-1, n))  # where the token that ends here begins, less one place

    def put(i: int, value: int) -> None:
        i += base
        while i and tree[i] != value:
            tree[i] = value
            other = tree[i ^ 1]
            if other < value:
                value = other
            i >>= 1

    while tree[1] < NO_PAIR:
        i = tree[1] % base
        middle = end[i]
        stop = end[i] = end[middle]
        before[stop] = i
        put(middle, NO_PAIR)
        rank = ranks.get(piece[i : end[stop]]) if stop < n else None
        put(i, NO_PAIR if rank is None else rank * base + i)
        if i:
            left = before[i]
            rank = ranks.get(piece[left:stop])
            put(left, NO_PAIR if rank is None else rank * base + left)
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i : end[i]]])
        i = end[i]
    return ids


class PairRanks:
    """Ranks of merges by the ids of both tokens, for arrays of pairs."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = sorted(
            (ranks[token[:i]] << 32 | ranks[token[i:]], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        )
        self.keys, self.found = np.array([*pairs, (1 << 62, 0)], np.int64).T.copy()

    def leaves(self, left: np.ndarray, right: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Tree leaves for the pairs of tokens at the positions; a negative id has no pair."""
        key = left << 32 | right
        at = np.searchsorted(self.keys, key)
        return np.where((self.keys[at] == key) & (right >= 0), self.found[at] * SHORT + position, NO_PAIR)


def merge_short(pieces: list[bytes], of_byte: np.ndarray, pairs: PairRanks) -> list[bytes]:
    """Ids of each piece, of 1 to SHORT bytes, as little-endian 32-bit numbers; all trees take their steps together."""
    n = len(pieces)
    size = np.fromiter(map(len, pieces), np.int64, n)
    place = np.arange(SHORT + 1)
    token = np.full((n, SHORT + 1), -1, np.int64)
    begins = place < size[:, None]
    token[begins] = of_byte[np.frombuffer(b"".join(pieces), np.uint8)]
    end = np.tile(place + 1, (n, 1))
    before = np.tile(place - 1, (n, 1))
    tree = np.full((n, 2 * SHORT), NO_PAIR)
    tree[:, SHORT:] = pairs.leaves(np.maximum(token[:, :-1], 0), token[:, 1:], place[:-1])
    for i in range(SHORT - 1, 0, -1):
        tree[:, i] = np.minimum(tree[:, 2 * i], tree[:, 2 * i + 1])
    while len(rows := np.flatnonzero(tree[:, 1] < NO_PAIR)):
        rank, i = np.divmod(tree[rows, 1], SHORT)
        middle = end[rows, i]
        stop = np.minimum(end[rows, middle], SHORT)
        token[rows, i] = rank
        begins[rows, middle] = False
        end[rows, i] = stop
        before[rows, stop] = i
        left = np.maximum(before[rows, i], 0)
        tree[rows, SHORT + middle % SHORT] = NO_PAIR
        tree[rows, SHORT + left] = pairs.leaves(token[rows, left], token[rows, i], left)
        tree[rows, SHORT + i] = pairs.leaves(rank, token[rows, stop], i)
        rows, node = np.tile(rows, 3), np.concatenate([middle, left, i]) + SHORT
        while node[0] > 1:
            node >>= 1
            tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])
    ids = token[begins].astype("<u4").tobytes()
    stops = (4 * np.cumsum(begins.sum(1))).tolist()
    return [ids[a:b] for a, b in zip([0, *stops], stops)]


class Codec:
    """Encodes and decodes texts, and remembers the pieces that it has met."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)])
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.split = regex.compile(PATTERN).findall
        self.known: dict[str, bytes] = {}

    @cached_property
    def pairs(self) -> PairRanks:
        return PairRanks(self.ranks)

    def _learn(self, pieces: set[str]) -> None:
        new = [p for p in pieces if p not in self.known]
        if len(self.known) + len(new) > KNOWN_PIECES:
            self.known, new = {}, list(pieces)
        data = [p.encode("utf-8", "surrogatepass") for p in new]
        short = [i for i, d in enumerate(data) if len(d) <= SHORT and d not in self.ranks]
        found: dict[int, bytes] = {}
        for start in range(0, len(short), MERGED):
            part = short[start : start + MERGED]
            found |= zip(part, merge_short([data[i] for i in part], self.of_byte, self.pairs))
        for i, d in enumerate(data):
            self.known[new[i]] = found[i] if i in found else np.array(merge(d, self.ranks), "<u4").tobytes()

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """Ids of each text; null counts as empty."""
        held, chars = [], 0
        for text in texts:
            held.append(self.split(text or ""))
            chars += len(text or "")
            if chars > TOGETHER:
                yield from self._join(held)
                held, chars = [], 0
        yield from self._join(held)

    def _join(self, texts: list[list[str]]) -> Iterator[np.ndarray]:
        self._learn(set().union(*texts))
        for pieces in texts:
            yield np.frombuffer(b"".join(map(self.known.__getitem__, pieces)), "<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


def _codecs(spark: SparkSession, ranks: dict[bytes, int]):
    shared = spark.sparkContext.broadcast(ranks)  # one vocabulary, whatever the corpus
    return lambda: Codec(shared.value)


def encoded(spark: SparkSession, text: str | Column, ranks: dict[bytes, int]) -> Column:
    """Token ids of a whole text; null and empty texts have none."""
    codec_of = _codecs(spark, ranks)

    @F.pandas_udf("array<int>")
    def encode(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = codec_of()
        for batch in texts:
            yield pd.Series([ids.astype(np.int32) for ids in codec.encode_all(batch)], dtype=object)

    return encode(text)


def decoded(spark: SparkSession, ids: str | Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that token ids stand for; null ids give none."""
    codec_of = _codecs(spark, ranks)

    @F.pandas_udf("binary")
    def decode(rows: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = codec_of()
        for batch in rows:
            yield pd.Series([codec.decode(np.asarray(r)) if r is not None else b"" for r in batch], dtype=object)

    return decode(ids)


def checked_tokens(spark: SparkSession, text: str | Column, ranks: dict[bytes, int]) -> Column:
    """``token_ids`` of a whole text, and whether they decode to it again (``restored``), from one pass."""
    codec_of = _codecs(spark, ranks)

    @F.pandas_udf("token_ids array<int>, restored boolean")
    def encode(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = codec_of()
        for batch in texts:
            ids = [i.astype(np.int32) for i in codec.encode_all(batch)]
            restored = [codec.decode(i) == (t or "").encode() for i, t in zip(ids, batch)]
            yield pd.DataFrame({"token_ids": pd.Series(ids, dtype=object), "restored": np.array(restored, bool)})

    return encode(text)


def round_trip(spark: SparkSession, text: str | Column, ranks: dict[bytes, int]) -> Column:
    """Digests of a text's ids and of the bytes they decode to, to compare corpora without moving either.

    ``n_tokens``, ``ids_sha256`` over the ids as little-endian 32-bit numbers
    and ``decoded_sha256``; a null text counts as empty.
    """
    codec_of = _codecs(spark, ranks)

    @F.pandas_udf("n_tokens bigint, ids_sha256 string, decoded_sha256 string")
    def digest(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = codec_of()
        for batch in texts:
            rows = []
            for ids in codec.encode_all(batch):
                rows.append((len(ids), hashlib.sha256(ids).hexdigest(), hashlib.sha256(codec.decode(ids)).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digest(text)


def default_ranks() -> dict[bytes, int]:
    """The vocabulary ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names."""
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
