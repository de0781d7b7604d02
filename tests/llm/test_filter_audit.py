"""The filter audit against filters applied one after the other."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from lakeledger.llm import count_matrix, filter_audit

DOCS = "doc_id bigint, text string, source string, n_words string"
LABELS = "doc_id bigint, quality int, toxic int"


def failures(rows):
    """Set of failed filters of each row."""
    found = []
    for doc_id, text, _, _ in rows:
        text = text or ""
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
        failed = {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t, _, _ in rows),
        }
        found.append({name for name, fails in failed.items() if fails})
    return found


def audited(rows, labels):
    good = {i for i, quality, _ in labels if quality == 1} - {None}
    toxic = {i for i, _, is_toxic in labels if is_toxic == 1} - {None}
    failed, found, shapley = failures(rows), {}, Counter()
    for part in {r[2] or "" for r in rows}:
        own = [(r[0], f) for r, f in zip(rows, failed) if (r[2] or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, name in enumerate(order, 1):
                gone = [i for i, f in left if name in f]
                left = [(i, f) for i, f in left if name not in f]
                shapley[part, name] += len(gone)
                found[part, order, step] = [
                    len(left),
                    len(gone),
                    sum(name in f for _, f in own) - len(gone),
                    sum(f == {name} for _, f in own),
                    sum(i in good for i in gone),
                    sum(i in toxic for i in gone),
                ]
    return {key: (*values, shapley[key[0], key[1][key[2] - 1]]) for key, values in found.items()}


def made_up_rows():
    # Invented texts that fail different filters, with copies, and odd rows.
    rng = random.Random(3)
    texts = [None, "", " \n ", "É" * 30, "#", "no break\x1cspace\x85here " * 20]
    for _ in range(60):
        words = [f"{rng.choice(['w', 'W', 'é'])}{rng.randrange(rng.choice([20, 500]))}" for _ in range(rng.choice([5, 49, 50, 90]))]
        texts.append(rng.choice([" ", "\t", "\n"]).join(words) + rng.choice(["", "", " $", "|"]))
    texts += texts[:30] + texts[6:9] * 5
    rows = [(i, t, rng.choice(["web", "web", "books", "", None]), "clash") for i, t in enumerate(texts)]
    return [*rows, (None, texts[8], "web", ""), rows[9], rows[9]]


def test_equals_filters_in_turn(spark, monkeypatch):
    monkeypatch.setattr(count_matrix, "SHARD_BYTES", 2_000)
    rows = made_up_rows()
    labels = [(i, i % 2, int(i % 3 == 0)) for i in range(0, 90, 2)] + [(None, 1, 1), (4, None, None), (4, 1, 0), (999, 1, 1)]
    got = filter_audit.filter_interactions(spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels, LABELS)).collect()
    found = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in got}
    assert len(found) == len(got) == 3 * 120 * 5
    assert found == audited(rows, labels)


@pytest.mark.parametrize("hash_of", [filter_audit.word_hash, lambda word: F.octet_length(word).cast("bigint")])
def test_matrix_holds_each_word_under_one_number(spark, monkeypatch, hash_of):
    monkeypatch.setattr(count_matrix, "SHARD_BYTES", 10)
    monkeypatch.setattr(filter_audit, "word_hash", hash_of)
    texts = {1: "to be or not to be", 2: "to see", 3: None}
    docs = spark.createDataFrame([(i, t, "", "") for i, t in texts.items()], DOCS)
    matrix, dictionary = filter_audit.document_terms(docs)
    words = {r.term_id: r.term.decode() for r in dictionary.collect()}
    assert sorted(words.values()) == ["be", "not", "or", "see", "to"]
    counts = {}
    for shard in matrix.collect():
        for i, doc in enumerate(shard.docs):
            cells = range(shard.starts[i], shard.starts[i + 1])
            counts[doc.doc_id] = {words[shard.term_ids[shard.columns[c]]]: shard.counts[c] for c in cells}
    assert counts == {i: Counter((t or "").split()) for i, t in texts.items()}


def test_empty_tables(spark):
    docs, labels = spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS)
    assert filter_audit.filter_interactions(docs, labels).count() == 0
    one = spark.createDataFrame([(1, "word", "web", "")], DOCS)
    assert filter_audit.filter_interactions(one, labels).count() == 600
