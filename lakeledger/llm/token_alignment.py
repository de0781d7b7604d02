"""Which tokens of two tokenizers cover the same bytes of a text.

``A`` is a byte-level BPE and ``B`` a piece model with byte fallback, which
puts a space before each text; ``A`` encodes the text with that space too.
Both token lists are compared by the byte offsets at which tokens end.  Where
both end, a group of tokens closes.  Most groups hold one token of each, and
their ends stay equal at a constant shift between the two lists, so runs of
them are jumped over by steps that double while all ends agree.  A group that
breaks the run is resolved token by token, and gives the next shift.

How often two tokens overlap in the whole corpus shows which token of ``A``
stands for a token of ``B``.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeledger.llm.byte_bpe import PATTERN, Codec
from lakeledger.llm.count_matrix import SHARD_FILES, row_sums, shard_row, shard_type, slices, with_facts
from lakeledger.sources.lakehouse import settle

#: Bytes of the texts that are aligned together.
TOGETHER = 500_000
#: White space that the fast encoder can't take at once.
_LONG_SPACE = re.compile(r"\s{10000}")

FACTS = ("doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256")


def read_vocabulary(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a byte-level BPE stored as JSON, whose ids must follow the order of its merges."""
    with open(path, encoding="utf-8") as file:
        found = json.load(file)
    vocabulary, merges = found["model"]["vocab"], found["model"]["merges"]
    merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in merges]
    if merged != sorted(merged):
        raise ValueError(f"{path}: token ids aren't in the order of the merges")
    # Bytes that print as a character of Latin-1 stand for themselves, the others for characters from 256 on.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    special = {token["content"] for token in found["added_tokens"]}
    return {bytes(map(byte_of.__getitem__, token)): i for token, i in vocabulary.items() if token not in special}


class Tokenizers:
    """Both tokenizers: ids of texts, and the bytes of each token."""

    def __init__(self, bpe_file: str, piece_file: str):
        self.ranks = read_vocabulary(bpe_file)
        self.fast = tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=self.ranks, special_tokens={})
        self.slow: Codec | None = None
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        self.a_bytes = [b""] * (max(self.ranks.values()) + 1)
        for token, i in self.ranks.items():
            self.a_bytes[i] = token
        self.b_bytes = [self._piece_bytes(i) for i in range(self.pieces.get_piece_size())]
        self.a_size, self.b_size = (np.array([*map(len, x)], np.int64) for x in (self.a_bytes, self.b_bytes))

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.pieces.id_to_piece(i)
        if self.pieces.is_byte(i):
            return bytes([int(piece[3:-1], 16)])
        return piece.replace("▁", " ").encode()

    def encode(self, texts: list[bytes]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of both for each text; none where a text is empty or either's tokens don't give its bytes."""
        found: tuple[list[list[int]], list[list[int]]] = ([], [])
        for text in texts:
            a, b = self._encode(text) if text else ([], [])
            whole = b" " + text
            same = b"".join(map(self.a_bytes.__getitem__, a)) == whole == b"".join(map(self.b_bytes.__getitem__, b))
            found[0].append(a if same else [])
            found[1].append(b if same else [])
        return found

    def _encode(self, data: bytes) -> tuple[list[int], list[int]]:
        text = data.decode()
        if not _LONG_SPACE.search(text):
            return self.fast.encode_ordinary(" " + text), self.pieces.encode(text)
        self.slow = self.slow or Codec(self.ranks)
        return next(self.slow.encode_all([" " + text])).tolist(), self.pieces.encode(text)


def align(a: list[int], b: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Links and groups of two token lists, given the offsets at which their tokens end.

    The last offsets must be equal.  Returns the positions of linked tokens of
    both lists, and those of the last tokens of each group.
    """
    runs: list[tuple[int, int, int]] = []
    link_a: list[int] = []
    link_b: list[int] = []
    close_a: list[int] = []
    close_b: list[int] = []
    i = j = 0
    n = len(a)
    while i < n:
        x, y = a[i], b[j]
        if x == y:
            start, step = i, 1
            i, j = i + 1, j + 1
            while i < n and a[i : i + step] == b[j : j + step]:
                i, j, step = i + step, j + step, 2 * step
            while step > 1:
                step //= 2
                if i < n and a[i : i + step] == b[j : j + step]:
                    i, j = i + step, j + step
            i, j = min(i, n), j - max(i - n, 0)
            runs.append((start, start + j - i, i - start))
            continue
        link_a.append(i)
        link_b.append(j)
        while x != y:
            if x < y:
                i += 1
                x = a[i]
            else:
                j += 1
                y = b[j]
            link_a.append(i)
            link_b.append(j)
        close_a.append(i)
        close_b.append(j)
        i, j = i + 1, j + 1
    run_a, run_b, length = np.array(runs, np.int64).reshape(-1, 3).T
    within = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
    run_a, run_b = np.repeat(run_a, length) + within, np.repeat(run_b, length) + within
    return (
        np.concatenate([run_a, np.array(link_a, np.int64)]),
        np.concatenate([run_b, np.array(link_b, np.int64)]),
        np.concatenate([run_a, np.array(close_a, np.int64)]),
        np.concatenate([run_b, np.array(close_b, np.int64)]),
    )


class _Writer:
    """Groups of tokens as text, such as ``1,2|3;4|5``."""

    def __init__(self, tokenizers: Tokenizers):
        self.first_b = 2 * len(tokenizers.a_bytes)
        names = [f"{i}{end}" for size, ends in ((len(tokenizers.a_bytes), ",|"), (len(tokenizers.b_bytes), ",;")) for i in range(size) for end in ends]
        self.names = np.array(names, "S")

    def write(self, a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray, cuts: np.ndarray) -> list[bytes]:
        """The groups of each text; ``last_a`` and ``last_b`` mark the last tokens of groups, and ``cuts`` counts both ids before each text."""
        ends_a, ends_b = np.flatnonzero(last_a) + 1, np.flatnonzero(last_b) + 1
        code = np.empty(len(a) + len(b), np.int64)
        code[np.arange(len(a)) + np.concatenate([[0], ends_b])[np.cumsum(last_a) - last_a]] = 2 * a + last_a
        code[np.arange(len(b)) + ends_a[np.cumsum(last_b) - last_b]] = self.first_b + 2 * b + last_b
        return [self.names[code[x:y]].tobytes().translate(None, b"\0")[:-1] for x, y in zip(cuts, cuts[1:])]


def pair_shards(docs: DataFrame, bpe_file: str, piece_file: str) -> DataFrame:
    """Shards (see ``count_matrix``) that count the links of token pairs in each document.

    A term is ``id of A << 32 | id of B``.  ``docs`` has the columns FACTS.
    """
    counts = [T.StructField(name, T.LongType()) for name in FACTS[1:-1]]
    known = T.StructType([docs.schema["doc_id"], *counts, T.StructField(FACTS[-1], T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = Tokenizers(bpe_file, piece_file)
        writer = _Writer(both)
        for number, batch, texts in slices(batches, "text"):
            facts: list[tuple] = []
            rows, pairs = [], []
            part = np.cumsum([len(t) for t in texts]) // TOGETHER
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
            for low, high in zip(cuts, cuts[1:]):
                ids_a, ids_b = both.encode(texts[low:high])
                n_a, n_b = ([*map(len, ids)] for ids in (ids_a, ids_b))
                a, b = (np.array([i for x in ids for i in x], np.int64) for ids in (ids_a, ids_b))
                # Texts follow each other in one list: where a text ends, both lists have a token's end.
                link_a, link_b, close_a, close_b = align(np.cumsum(both.a_size[a]).tolist(), np.cumsum(both.b_size[b]).tolist())
                last_a, last_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
                last_a[close_a], last_b[close_b] = 1, 1
                text_of = np.repeat(np.arange(high - low), n_a)
                groups = np.bincount(text_of[close_a], minlength=high - low)
                links = np.bincount(text_of[link_a], minlength=high - low)
                written = writer.write(a, b, last_a, last_b, np.concatenate([[0], np.cumsum(np.add(n_a, n_b))]))
                digests = [hashlib.sha256(w).hexdigest() if w else "" for w in written]
                facts += zip(n_a, n_b, groups.tolist(), links.tolist(), digests)
                rows.append(text_of[link_a] + low)
                pairs.append(a[link_a] << 32 | b[link_b])
            column, terms = pd.factorize(np.concatenate(pairs))
            columns = [batch.column("doc_id"), *map(pa.array, zip(*facts))]
            stated = pa.StructArray.from_arrays(columns, list(FACTS))
            yield shard_row(number, stated, np.concatenate(rows), column, pa.array(terms, pa.int64()))

    return docs.select("doc_id", "text").mapInArrow(run, shard_type(known, T.LongType()))


def pair_counts(shards: DataFrame) -> DataFrame:
    """``term, n, best``: links of each pair of tokens in the corpus, and 1 if its token of B has no more with another."""

    @F.pandas_udf("array<bigint>")
    def totals(columns: pd.Series, counts: pd.Series) -> pd.Series:
        return pd.Series([np.bincount(c, n).astype(np.int64) for c, n in zip(columns, counts)], dtype=object)

    found = shards.select(F.inline(F.arrays_zip("terms", totals("columns", "counts").alias("n"))))
    found = found.groupBy(F.col("terms").alias("term")).agg(F.sum("n").alias("n"))
    # A token of B meets no more tokens than A has.
    of_b = Window.partitionBy(F.col("term").bitwiseAND((1 << 32) - 1))
    return found.withColumn("best", (F.col("n") == F.max("n").over(of_b)).cast("bigint"))


def aligned_tokens(docs: DataFrame, bpe_file: str, piece_file: str) -> DataFrame:
    """How the tokens of both tokenizers match in each document.

    Columns: ``doc_id, n_a, n_b`` (tokens), ``n_groups`` (the smallest
    stretches that both cover with whole tokens), ``n_links`` (pairs of tokens
    that share bytes), ``n_best`` (links whose pair is the most frequent of its
    token of B in the corpus), ``count_sum`` (corpus-wide links of the pair,
    over all links) and ``groups_sha256``, a digest of the groups' ids.  Null
    and empty texts, and those that a tokenizer changes, have zeros and an
    empty digest.  Every row gets a row, repeated ones too.
    """
    shards = settle(pair_shards(docs, bpe_file, piece_file), "token-pairs", **SHARD_FILES)
    counted = with_facts(shards, settle(pair_counts(shards), "pair-counts"), ["n", "best"])

    @F.pandas_udf("array<struct<n_best:bigint,count_sum:bigint>>")
    def sums(starts: pd.Series, columns: pd.Series, counts: pd.Series, n: pd.Series, best: pd.Series) -> pd.Series:
        found = []
        for s, c, k, *facts in zip(starts, columns, counts, best, n):
            found.append([*zip(*(row_sums(s, np.asarray(x, np.int64)[c] * k).tolist() for x in facts))])
        return pd.Series([[{"n_best": x, "count_sum": y} for x, y in rows] for rows in found], dtype=object)

    found = sums("starts", "columns", "counts", "n", "best").alias("sums")
    rows = counted.select(F.explode(F.arrays_zip("docs", found)).alias("r")).select("r.docs.*", "r.sums.*")
    return rows.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def default_files() -> tuple[str, str]:
    """``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names."""
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
