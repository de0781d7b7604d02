"""Encoding against the reference tokenizer, planted leaks and personal data, and shard sizes."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import tiktoken

from lakeledger.llm import byte_bpe, decontamination, sharding, surrogates
from lakeledger.sources import fresh_folder

DOCS = "doc_id bigint, text string, surrogate string"


def test_ids_equal_the_reference_tokenizer():
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    reference = tiktoken.Encoding("bpe", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(1)
    texts = [None, "", " ", "a" * 5_000, "ab" * 20_000, "<|endoftext|>", "é" * 99, "日本語 текст 😀　 \n\n x"]
    texts += ["".join(rng.choice("abcdeéth ñ1\n.'s😀") for _ in range(rng.randint(0, 90))) for _ in range(1_000)]
    codec = byte_bpe.Codec(ranks)
    for text, ids in zip(texts, codec.encode_all(texts), strict=True):
        assert ids.tolist() == reference.encode_ordinary(text or "")
        assert codec.decode(ids) == (text or "").encode()


def test_planted_passages_are_found(spark):
    item = "which of these rivers flows north through three countries before it reaches the sea"
    changed = item.replace("three", "four").replace("flows", "runs")
    docs = [(1, f"intro {item} outro", ""), (2, f"x y z. {changed.upper()}!", ""), (3, "which of these rivers", "")]
    docs += [(4, None, ""), (5, "", ""), (None, item, "")]
    frame = spark.createDataFrame(docs, DOCS)
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id bigint, text string")
    found = decontamination.benchmark_leaks(frame, benchmark).collect()
    assert sorted((r.doc_id or 0, r.item_id, r.agreeing_words) for r in found) == [(0, 7, 14), (1, 7, 14), (2, 7, 12)]
    kept = decontamination.without_leaks(frame, benchmark)
    assert sorted(r.doc_id for r in kept.collect()) == [3, 4, 5] and kept.columns == frame.columns
    assert decontamination.benchmark_leaks(frame, benchmark.limit(0)).count() == 0


def test_short_items_are_found_word_for_word(spark):
    items = [(1, "Name the five great lakes"), (2, "Yes"), (3, "of all nine"), (4, "seven words make up this benchmark item")]
    texts = ["he said: name the FIVE great lakes!", "yes, of all the nine", "seven words make up that benchmark item", "of all nine"]
    docs = spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], DOCS)
    found = decontamination.benchmark_leaks(docs, spark.createDataFrame(items, "item_id bigint, text string")).collect()
    assert sorted(tuple(r) for r in found) == [(0, 1, 5, 2, 6), (3, 3, 3, 0, 2)]


def test_no_leak_escapes_all_masks():
    """The fewest replaced words that hide a stretch of each length are more than a leak may have."""
    masks = [(len(m), int(m, 2)) for m in decontamination.MASKS]
    fewest = {(1, 1): 0}  # the last ten words as bits, and how many there are: 1 where they agree
    for length in range(2, 200):
        following = {}
        for (bits, n), replaced in fewest.items():
            for same in (0, 1):
                state = ((bits << 1 | same) & 1023, min(n + 1, 10))
                if not any(state[1] >= size and state[0] & mask == mask for size, mask in masks):
                    following[state] = min(following.get(state, length), replaced + 1 - same)
        fewest = following
        if length >= decontamination.MIN_WORDS:
            hidden = min((r for (bits, _), r in fewest.items() if bits & 1), default=length)
            assert 100 * (length - hidden) < decontamination.MIN_AGREEMENT * length, length


def test_leaks_equal_those_of_every_alignment():
    rng = random.Random(4)
    words = [f"w{i}" for i in range(40)]
    items = [(i, " ".join(rng.choices(words, k=rng.randint(3, 30)))) for i in range(30)]
    texts = [None, "", "unknown"]
    for _, item in items * 4:
        copy = [w if rng.random() < 0.85 else rng.choice(words) for w in item.split()]
        texts.append(" ".join(rng.choices(words, k=rng.randint(0, 20)) + copy + rng.choices(words, k=rng.randint(0, 20))))
    index = decontamination.SeedIndex(items)
    for text, found in zip(texts, index.leaks(texts), strict=True):
        own = np.array([index.number.get(w, 0) for w in (text or "").split()], np.uint64)
        best = {}
        for (name, _), item in zip(items, index.texts):
            stretches = [decontamination.aligned_stretch(own, item, shift) for shift in range(-len(item), len(own))]
            if any(stretches):
                best[name] = max(filter(None, stretches))
        assert {name: tuple(rest) for name, *rest in found} == best


def test_surrogates_keep_kind_format_and_identity(spark):
    # People, addresses and numbers are made up for the test.
    docs = [
        (1, "Mr. John Smith and Mrs. Anna Smith: +1 (017) 555-7713, +1-017-555-7713, joe@firm.org", ""),
        (2, "Mr. John Smith wrote to JOE@FIRM.ORG from 10.20.30.40; 4845168114407329", ""),
        (3, 'г-жа Анна Петрова; token = "b44e15e09fd311c3cf3163b66d5a9875b883d8ce"', ""),
        (4, "version 1.2, page 12", ""),
        (5, None, ""),
        (6, "", ""),
        (None, " ".join(f"{i}@x.de" for i in range(60)), ""),
    ]
    frame = spark.createDataFrame(docs, DOCS)
    got = {r.doc_id: (r.text, r.replaced) for r in surrogates.with_surrogates(frame, "key").collect()}
    one, two, three = (got[i][0] for i in (1, 2, 3))
    m = re.fullmatch(r"Mr\. (\S+) (\S+) and Mrs\. (\S+) (\S+): \+(\d) \((\d{3})\) (\d{3})-(\d{4}), \+(\S+), (\S+@\S+)", one)
    assert m and m[2] == m[4] != "Smith" and m[1] != m[3] and "-".join(m.group(5, 6, 7, 8)) == m[9]
    assert two.startswith(f"Mr. {m[1]} {m[2]} wrote to {m[10].upper()} from ")
    assert re.search(r" (\d{1,3}\.){3}\d{1,3}; \d{16}$", two) and "10.20.30.40" not in two
    assert re.fullmatch(r'г-жа [А-Яа-яё]+ [А-Яа-я]+; token = "[0-9a-f]{40}"', three) and "Петрова" not in three
    assert got[4] == (docs[3][1], 0) and got[5] == (None, 0) and got[6] == ("", 0)
    assert len(set(got[None][0].split())) == 60 == got[None][1]


def test_people_are_replaced_where_the_title_is_missing(spark):
    # People are made up for the test.
    docs = [
        (1, "Mr. John Smith came. John Smith's car; Smith left, Smithson stayed.", ""),
        (2, "Mr. McDonald, Mrs. Anne-Marie Dupont and Mr. O'Brien met. O'Brien and Anne-Marie left.", ""),
        (3, "Smith without a title", ""),
    ]
    got = {r.doc_id: (r.text, r.replaced) for r in surrogates.with_surrogates(spark.createDataFrame(docs, DOCS), "key").collect()}
    m = re.fullmatch(r"Mr\. (\S+) (\S+) came\. (\S+) (\S+)'s car; (\S+) left, Smithson stayed\.", got[1][0])
    assert m and m[1] == m[3] != "John" and m[2] == m[4] == m[5] != "Smith" and got[1][1] == 4
    m = re.fullmatch(r"Mr\. (\w+), Mrs\. (\S+) (\w+) and Mr\. (\w+) met\. (\w+) and (\S+) left\.", got[2][0])
    assert m and m[4] == m[5] and m[2] == m[6] and not re.search("Donald|Anne|Marie-|Dupont|Brien", got[2][0])
    assert got[3] == (docs[2][1], 0)


def test_names_keep_their_script_and_titles_of_any_gender_count(spark):
    # People are made up for the test.
    docs = [(1, "Mr. Παπαδόπουλος met Dr. John Smith. Smith left.", ""), (2, "Prof. Anna Novak, Κυρία Ελένη Νικολάου", "")]
    got = {r.doc_id: r.text for r in surrogates.with_surrogates(spark.createDataFrame(docs, DOCS), "key").collect()}
    m = re.fullmatch(r"Mr\. [Α-Ωα-ωά-ώ]+ met Dr\. (\S+) (\S+)\. (\S+) left\.", got[1])
    assert m and m[2] == m[3] != "Smith" and m[1] != "John" and "Παπαδ" not in got[1]
    assert re.fullmatch(r"Prof\. [A-Z]\S+ [A-Z]\S+, Κυρία [Ά-ώ]+ [Ά-ώ]+", got[2]) and not re.search("Novak|Νικολ", got[2])


def test_long_runs_of_what_patterns_repeat(spark):
    # Made up to fill the stack of a pattern engine.
    n = 50_000
    runs = ["a@" + "b." * n + "c", "Mr. A" + "'Ab" * n, "token = " + "x" * n, "1 " * n, "1." * n, "AB12" + " ABCD" * n, "f" * n, "+1" + " 23" * n]
    docs = spark.createDataFrame([(i, run, "") for i, run in enumerate(runs)], DOCS)
    assert surrogates.with_surrogates(docs, "key").select("doc_id", "replaced").count() == len(runs)
    assert all(r.text is not None for r in surrogates.with_surrogates(docs, "key").collect())


def test_clashing_proposals_are_renewed(spark):
    # More given names than the pool holds: the rest get longer ones.
    parts = spark.createDataFrame([(f"given.latin.f:Name{i}",) for i in range(100)], "part string")
    found = surrogates.surrogate_map(parts, "key").collect()
    assert len({r.part for r in found}) == len({r.surrogate for r in found}) == 100


def test_shards_are_even_and_places_gapless(spark):
    rng = random.Random(6)
    docs = [(i, "x" * rng.randint(0, 2_000), "") for i in range(2_000)] + [(None, None, ""), (None, "a", ""), (1, "é", "")]
    folder = fresh_folder(spark, "slot-map")
    got = sharding.sharded(spark.createDataFrame(docs, DOCS), 7, folder).toPandas()
    assert len(got) == len(docs) and sorted(got["size"]) == sorted(8 + len((t or "").encode()) for _, t, _ in docs)
    sizes = got.groupby("shard")["size"].sum()
    assert len(sizes) == 7 and sizes.max() - sizes.min() < 2_100
    for _, own in got.groupby("shard"):
        assert sorted(own["slot"]) == list(range(len(own)))
    assert sharding.sharded(spark.createDataFrame([], DOCS), 7, fresh_folder(spark, "slot-map")).count() == 0


def test_added_records_and_shards_get_the_next_map(spark):
    rng = random.Random(8)
    docs = [(i, "x" * rng.randint(0, 900), "") for i in range(3_000)]
    folder = fresh_folder(spark, "slot-map")
    # The first records leave most slots empty.
    first = sharding.sharded(spark.createDataFrame(docs[:500], DOCS), 4, folder).toPandas().set_index("doc_id")
    assert set(sharding.latest_map(spark, folder)[1]) == set(range(sharding.SLOTS))
    for shards in (4, 5, 3):
        version, before = sharding.latest_map(spark, folder)
        got = sharding.rebalanced(spark.createDataFrame(docs, DOCS), shards, folder).toPandas().set_index("doc_id")
        sizes = got.groupby("shard")["size"].sum()
        assert len(got) == 3_000 and len(sizes) == shards and sizes.max() - sizes.min() < 1_000
        assert (got["virtual_slot"].loc[first.index] == first["virtual_slot"]).all()
        assert sharding.latest_map(spark, folder)[0] == version + 1
        moved = (got["shard"] != got["virtual_slot"].map(before)).mean()
        assert moved < {4: 0.1, 5: 0.3, 3: 0.5}[shards]


def test_rebalancing_moves_few_slots():
    sizes = {s: 100 + s % 7 for s in range(1_000)}
    first = sharding.edit_map(sizes, 10)
    grown = sharding.edit_map(sizes, 11, first)
    moved = sum(first[s] != grown[s] for s in sizes)
    totals = [sum(sizes[s] for s in sizes if grown[s] == i) for i in range(11)]
    assert moved < 130 and max(totals) - min(totals) < 110
