"""The alignment of two tokenizers against overlaps of all their tokens."""

from __future__ import annotations

import hashlib
import random
from collections import Counter
from itertools import accumulate

import pyarrow.parquet as pq
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakeledger.llm import count_matrix, token_alignment
from lakeledger.llm.count_matrix import SHARD_FILES
from lakeledger.sources import settle

DOCS = "doc_id bigint, text string, n_a string"


def naive_links(a, b):
    """Pairs of tokens whose byte ranges overlap."""
    spans = [list(zip([0, *ends], ends)) for ends in (a, b)]
    return [(i, j) for i, (s, e) in enumerate(spans[0]) for j, (t, f) in enumerate(spans[1]) if s < f and t < e]


def test_links_and_groups_of_random_lists():
    rng = random.Random(2)
    for n in [1, 2, 3, *range(5, 120)]:
        common = rng.random()
        a, b = ([i for i in range(1, n) if rng.random() < 0.5] for _ in range(2))
        b = sorted({*b, *(i for i in a if rng.random() < common)}) + [n]
        a.append(n)
        link_a, link_b, close_a, close_b = token_alignment.align(a, b)
        assert sorted(zip(link_a.tolist(), link_b.tolist())) == naive_links(a, b)
        assert sorted(a[i] for i in close_a) == sorted(b[j] for j in close_b) == sorted(set(a) & set(b))


def test_equal_lists_are_one_run():
    ends = list(range(1, 1001))
    link_a, link_b, close_a, _ = token_alignment.align(ends, ends)
    assert link_a.tolist() == link_b.tolist() == close_a.tolist() == list(range(1000))
    assert [len(x) for x in token_alignment.align([], [])] == [0] * 4


@pytest.fixture(scope="module")
def texts():
    # Invented texts in several scripts, with characters that tokenizers treat in their own way.
    rng = random.Random(4)
    found = [None, "", " ", "a", "  two  spaces ", "tab\tand\n\nlines\r\n", "<|endoftext|> </s> <unk>", "ﬁ Ａ é é", "今天天气 ดี 🙂👩‍👧", "x\0y"]
    found += ["made with ▁ inside", "it's we'll 12345 !!??", "﻿mark", " \n" * 12_000 + "end"]
    words = "the quick brown foxes jumped over Straße déjà 2024 http://example.org/path?x=1 тест наука".split()
    found += [" ".join(rng.choices(words, k=rng.randrange(1, 60))) for _ in range(30)]
    return found + found[-3:]


def expected(texts):
    bpe_file, piece_file = token_alignment.default_files()
    a_model, b_model = Tokenizer.from_file(bpe_file), sentencepiece.SentencePieceProcessor(model_file=piece_file)
    a_model.encode_special_tokens = True
    ranks = token_alignment.read_vocabulary(bpe_file)
    a_bytes = {i: token for token, i in ranks.items()}
    rows, pairs = [], Counter()
    for text in texts:
        a = a_model.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_model.encode(text) if text else []
        pieces = [b_model.id_to_piece(i) for i in b]
        shown = [bytes([int(p[3:5], 16)]) if b_model.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces)]
        if text and b"".join(shown) != (" " + text).encode():
            a, b, shown = [], [], []
        ends_a, ends_b = list(accumulate(len(a_bytes[i]) for i in a)), list(accumulate(map(len, shown)))
        links, i = [], 0
        for j, end in enumerate(ends_b):
            start = ends_b[j - 1] if j else 0
            while i and ends_a[i - 1] > start:
                i -= 1
            while i < len(ends_a) and (ends_a[i - 1] if i else 0) < end:
                if ends_a[i] > start:
                    links.append((a[i], b[j]))
                i += 1
        pairs.update(links)
        groups, p, q = [], 0, 0
        for end in sorted(set(ends_a) & set(ends_b)):
            x, y = ends_a.index(end, p) + 1, ends_b.index(end, q) + 1
            groups.append(f"{','.join(map(str, a[p:x]))}|{','.join(map(str, b[q:y]))}")
            p, q = x, y
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        rows.append((len(a), len(b), len(groups), links, digest))
    most = Counter()
    for (_, y), n in pairs.items():
        most[y] = max(most[y], n)
    return [
        (n_a, n_b, n_groups, len(links), sum(pairs[x] == most[x[1]] for x in links), sum(pairs[x] for x in links), digest)
        for n_a, n_b, n_groups, links, digest in rows
    ]


def test_documents_match_all_overlaps(spark, texts, monkeypatch):
    monkeypatch.setattr(count_matrix, "SHARD_BYTES", 2_000)
    monkeypatch.setattr(token_alignment, "TOGETHER", 500)
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], DOCS)
    got = token_alignment.aligned_tokens(docs, *token_alignment.default_files()).orderBy("doc_id").collect()
    want = expected(texts)
    assert [r.doc_id for r in got] == list(range(len(texts)))
    for text, row, values in zip(texts, got, want):
        assert tuple(row)[1:] == values, text


def test_odd_rows(spark):
    files = token_alignment.default_files()
    rows = [(None, "one", ""), (1, "one", ""), (1, "one", "")]
    got = token_alignment.aligned_tokens(spark.createDataFrame(rows, DOCS), *files).collect()
    assert len(got) == 3 and len({tuple(r)[1:] for r in got}) == 1
    assert token_alignment.aligned_tokens(spark.createDataFrame([], DOCS), *files).count() == 0
    assert len(token_alignment.Tokenizers(*files).encode([b" " * 2_000_000])[0][0]) > 0


def test_stored_shards_are_read_a_few_at_a_time(spark):
    cells = F.transform(F.sequence(F.lit(1), F.lit(2_000_000)), lambda x: F.hash(x, "shard"))
    shards = spark.range(12).select(F.col("id").alias("shard")).coalesce(1).select("shard", cells.alias("columns"))
    (path,) = settle(shards, "shards", **SHARD_FILES).inputFiles()
    stored = pq.ParquetFile(path.removeprefix("file://")).metadata
    assert stored.num_rows == 12
    assert max(stored.row_group(i).num_rows for i in range(stored.num_row_groups)) <= 4
