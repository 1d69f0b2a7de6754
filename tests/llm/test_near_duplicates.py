"""The n-gram join finds the same components as comparing all pairs of documents."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest

from shopcast.llm.near_duplicates import (
    _blocks_by_part,
    _candidates,
    bucket_keys,
    near_duplicate_components,
    on_enough_lists,
    part_keys,
)


def brute_force(rows, size, similarity):
    sets = {}
    for doc, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        grams = {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
        sets[doc] = grams
    label = {doc: doc for doc in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and both >= similarity * len(sets[a] | sets[b]) and label[a] != label[b]:
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    return {doc: (len(sets[doc]), label[doc]) for doc in sets}


def made_up_rows():
    """Made-up texts: copies with growing numbers of edits, short, blank, NULL and long ones."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    rows = [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, "ONE"), (6, "one two"), (7, "é É"), (8, "é é")]
    for base in range(12):
        text = [rng.choice(words) for _ in range(rng.choice([12, 40, 90, 300]))]
        for copy in range(9):
            edited = list(text)
            for _ in range(copy // 2):
                edited[rng.randrange(len(edited))] = rng.choice(words).upper()
            rows.append((100 + base * 10 + copy, " ".join(edited)))
    rows.append((900, "x" * 200_000))
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize(("size", "similarity", "part_bytes"), [(3, 0.9, 1 << 20), (5, 0.8, 1 << 20), (3, 0.9, 2000)])
def test_components_equal_brute_force(spark, size, similarity, part_bytes):
    rows = made_up_rows()
    docs = spark.createDataFrame([(d, t, "x", 0) for d, t in rows], "doc_id long, text string, family string, part int")
    got = near_duplicate_components(docs, size, similarity, part_bytes).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_force(rows, size, similarity)


def test_empty_table_repeated_rows_and_missing_ids(spark):
    schema = "doc_id long, text string"
    assert near_duplicate_components(spark.createDataFrame([], schema)).collect() == []
    docs = spark.createDataFrame([(None, "a b c d"), (2, "a b c d"), (2, "a b c d"), (1, "a b c d")], schema)
    got = sorted(map(tuple, near_duplicate_components(docs).collect()), key=str)
    assert got == [(1, 2, 1), (2, 2, 1), (2, 2, 1), (None, 2, None)]


def test_no_search_task_holds_a_whole_family(spark):
    """A made-up family of 400 texts of 100 bytes, all of them outside its largest component."""
    rows = [(i, f"{i:0100d}", 1, 10) for i in range(400)]
    family = spark.createDataFrame(rows, "doc_id long, text string, family long, parts int")
    tasks = {}
    for r in _blocks_by_part(family, family, part_bytes=4000).collect():
        tasks.setdefault((r.part, r.block), {True: set(), False: set()})[r.only_query].add(r.doc_id)
    assert max(len(t[True]) + len(t[False]) for t in tasks.values()) < 160
    assert len({(a, b) for t in tasks.values() for a in t[True] for b in t[False]}) == 400 * 400


@pytest.mark.parametrize("per_mille", [900, 800])
def test_similar_sets_share_a_key(per_mille):
    rng = np.random.default_rng(0)
    for _ in range(800):
        a = np.unique(rng.integers(0, 2**63, rng.integers(1, 60), dtype=np.uint64))
        b = np.unique(np.concatenate([a[rng.integers(0, len(a) // 6 + 1) :], rng.integers(0, 2**63, 1, dtype=np.uint64)]))
        both = len(np.intersect1d(a, b))
        if 1000 * both >= per_mille * (len(a) + len(b) - both) and not np.array_equal(a, b):
            keys, at, needed = bucket_keys(np.concatenate([a, b]), np.array([0, len(a), len(a) + len(b)]), per_mille)
            common = set(keys[: at[1]].tolist()) & set(keys[at[1] :].tolist())
            assert len(common) >= max(needed) >= 1


@pytest.mark.parametrize("per_mille", [900, 800])
def test_similar_sets_have_equal_parts(per_mille):
    rng = np.random.default_rng(1)
    n_similar = 0
    for _ in range(1500):
        a = np.unique(rng.integers(0, 2**64, rng.integers(1, 400), dtype=np.uint64))
        left_out, added = rng.integers(0, len(a) * (1000 - per_mille) // 1000 + 1, 2)
        b = np.unique(np.concatenate([rng.permutation(a)[left_out:], rng.integers(0, 2**64, added, dtype=np.uint64)]))
        both = len(np.intersect1d(a, b))
        if 1000 * both >= per_mille * (len(a) + len(b) - both):
            n_similar += 1
            keys, at, needed = part_keys(np.concatenate([a, b]), np.array([0, len(a), len(a) + len(b)]), per_mille)
            assert len(set(keys[: at[1]].tolist()) & set(keys[at[1] :].tolist())) >= max(needed)
    assert n_similar > 500


def test_phrases_in_common_make_no_candidates(spark):
    """Made-up texts of phrases that many others use too, and two that differ in one word."""
    rng = random.Random(3)
    phrases = [" ".join(f"w{rng.randrange(10_000)}" for _ in range(8)) for _ in range(200)]
    texts = [" ".join(rng.sample(phrases, 25)) for _ in range(600)]
    texts.append(texts[0] + " more")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    copies = spark.createDataFrame([], "doc_id long, first_id long")
    found = {r.doc_id for r in _candidates(docs, copies, shingle_words=3, per_mille=900).collect()}
    assert {0, 600} <= found
    assert len(found) < 60


@pytest.mark.parametrize(("per_mille", "share"), [(900, 0.14), (800, 0.24)])
def test_keys_are_few_next_to_the_elements(per_mille, share):
    """They are shuffled for every document, so they decide how much disk a search takes."""
    sizes = np.array([200, 500, 900, 3000])
    sets = np.concatenate([np.sort(np.random.default_rng(n).integers(0, 2**63, n, dtype=np.uint64)) for n in sizes])
    _, at, needed = bucket_keys(sets, np.append(0, np.cumsum(sizes)), per_mille)
    assert np.all(np.diff(at) <= share * sizes)
    assert np.all(needed > sizes * per_mille**2 // 32_000_000)


def test_values_on_enough_lists():
    rng = random.Random(9)
    for _ in range(300):
        lists = [sorted(rng.sample(range(40), rng.randrange(1, 25))) for _ in range(rng.randrange(12))]
        counts = Counter(itertools.chain(*lists))
        threshold = rng.randrange(1, 9)
        assert on_enough_lists(lists, threshold) == {v: n for v, n in counts.items() if n >= threshold}
