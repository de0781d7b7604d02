"""Classifiers by held-out accuracy, rule statistics against a plain count, and their odd rows."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from conftest import table_dir

from lakeledger.llm import jobs, language_profiles, quality_ranking, rule_outliers, toxicity
from lakeledger.llm.labelled import fold

ODD = [None, "", " \n\t", "a", "ÅÄ", "123 456", "x" * 300_000, "same " * 2_000, "line\nline\nline"]


def test_misspelled_words_are_caught():
    # Invented remarks; two made-up insults stand for toxic words.
    rng = np.random.default_rng(2)
    plain = [f"{a}{b}" for a in ("mar", "tol", "wen", "sil", "bor", "nad") for b in ("ing", "an", "ote", "ush", "ily")]
    texts, toxic = [], []
    for i in range(600):
        words = rng.choice(plain, 40).tolist()
        if i % 3 == 0:
            words[5] = rng.choice(["grumblefink", "snotwaffle"])
        texts.append(" ".join(words))
        toxic.append(i % 3 == 0)
    model = toxicity.train(texts, np.array(toxic))
    new = pd.Series([t.replace("grumblefink", "grumbelfink").replace("snotwaffle", "snotwafle") for t in texts])
    found = np.concatenate(list(model.scores(iter([new]))))
    assert ((found >= 0.5) == toxic).mean() > 0.95


@pytest.mark.parametrize("labels", [[], [0, 0], [1, 1]])
def test_one_class_or_none(labels):
    texts = ["some text", "another one"][: len(labels)]
    odd = pd.Series(ODD)
    for model in (toxicity.train(texts, np.array(labels)), quality_ranking.train(texts, np.array(labels))):
        found = model.scores(iter([odd])) if isinstance(model, toxicity.ToxicityModel) else [model.scores(odd)]
        assert all(0 <= x <= 1 for batch in found for x in batch)


def test_quality_agrees_with_held_out_labels(spark):
    path = table_dir("sf0.1")
    scores = jobs.quality_scores(spark, path).filter("held_out")
    judged = scores.join(spark.read.parquet(f"{path}/labels.parquet"), "doc_id").toPandas()
    assert (judged["predicted"] == judged["quality"]).mean() > 0.95


def test_toxic_texts_are_found_in_held_out_rows(spark):
    path = table_dir("sf0.1")
    scores = jobs.toxicity_scores(spark, path).filter("held_out")
    judged = scores.join(spark.read.parquet(f"{path}/labels.parquet"), "doc_id").toPandas()
    found = judged.groupby("toxic")["predicted"].mean()
    assert found[1] > 0.7 and found[0] < 0.03


def test_the_forest_rejects_bad_documents_that_pass_the_rules(spark):
    path = table_dir("sf0.1")
    labels = spark.read.parquet(f"{path}/labels.parquet").filter(fold("doc_id", 5) == 0)
    judged = jobs.rule_verdicts(spark, path).filter("not base_failed").join(labels, "doc_id").toPandas()
    kept = judged.groupby("quality")["kept"].mean()
    assert kept[0] < 0.5 and kept[1] > 0.97


def test_language_agrees_with_held_out_rows(spark):
    path = table_dir("sf0.01")
    found = jobs.document_languages(spark, path).filter("held_out")
    judged = found.join(spark.read.parquet(f"{path}/documents.parquet"), "doc_id").toPandas()
    assert (judged["lang_pred"] == judged["lang"]).mean() > 0.98


def test_texts_without_letters_have_no_language():
    profiles = language_profiles.train(["the cat", "die Katze"], ["en", "de"])
    assert [profiles.nearest(t)[0] for t in (None, "", "12 34!")] == ["und"] * 3
    assert profiles.nearest("KATZE")[0] == "de"
    assert language_profiles.train([], []).nearest("cat") == ("und", 0.0)


def plain_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts, repeated, seen, lines = Counter(windows), set(), set(), 0
    for i, w in enumerate(windows):
        if counts[w] > 1:
            repeated |= set(range(i, i + 5))
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            lines += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), lines, len(repeated)


def test_rule_statistics(spark):
    texts = [r.text for r in spark.read.parquet(f"{table_dir('odd')}/documents.parquet").limit(300).collect()]
    for text in [*ODD, "a b c d e a b c d e", "a b\x1cc d", *texts]:
        assert rule_outliers.statistics(text) == plain_statistics(text)


def test_unusual_statistics_are_rejected():
    rng = np.random.default_rng(4)
    n = rng.integers(50, 800, 500)
    # Trees only split where rows differ, so the usual rows vary in word length too.
    chars = (n * rng.normal(5, 0.3, 500)).astype(int)
    usual = np.column_stack([n, chars, rng.integers(0, 3, 500), n * 0, n * 0])
    forest = rule_outliers.train(usual, np.ones(500))
    odd = np.array([[300, 1500, 290, 0, 0], [20, 600, 20, 0, 0]])
    assert (forest.anomaly(odd) > forest.threshold).all()
    # Out of range in one statistic only: ahead of nine tenths of the usual rows.
    long_words = np.array([[200, 6000, 0, 0, 0]])
    assert forest.anomaly(long_words)[0] > np.quantile(forest.anomaly(usual), 0.9)
    assert (forest.anomaly(usual) <= forest.threshold).mean() > 0.98
    assert rule_outliers.train(usual[:0], np.ones(0)) is None


def test_an_overlong_word_counts_wherever_it_stands():
    words = ["word"] * 1_200
    scores = {tuple(quality_ranking.features(" ".join(words[:i] + ["x" * 70] + words[i + 1 :]))) for i in range(1, 7)}
    assert len(scores) == 1
