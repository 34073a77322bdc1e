"""Near-duplicates among many texts that resemble each other. All texts are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from topicflow.llm import similar


def word(*numbers: int) -> str:
    return "w" + "x".join(map(str, numbers))


def compared(spark, monkeypatch, texts: list[str]) -> tuple[int, dict[int, int]]:
    """Number of pairs that were compared, and each text's component."""
    pairs, stage = [], similar.staged

    def counted(spark, df, job):
        kept = stage(spark, df, job)
        if job in ("shingle_pairs", "shingle_rest"):
            pairs.append(kept.count())
        return kept

    with monkeypatch.context() as patched:
        patched.setattr(similar, "staged", counted)
        docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
        components = {r.doc_id: r.component_id for r in similar.near_duplicates(docs).collect()}
        return sum(pairs), components


def all_pairs(texts: list[str]) -> dict[int, int]:
    """Each text's component, by comparing all pairs."""
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    component = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = [low if c == high else c for c in component]
    return dict(enumerate(component))


@pytest.mark.parametrize("shared", [60, 80])
def test_pairs_do_not_grow_with_the_square_of_texts_that_share_a_passage(spark, monkeypatch, shared):
    passage = [word(n) for n in range(shared)]
    texts = [" ".join([*passage, *(word(t, n) for n in range(100 - shared))]) for t in range(200)]
    few, _ = compared(spark, monkeypatch, texts[:100])
    many, components = compared(spark, monkeypatch, texts)
    assert many <= 2 * few + 200
    assert components == {t: t for t in range(200)}


def test_edited_copies_of_a_text_are_grouped_without_all_pairs(spark, monkeypatch):
    random = np.random.default_rng(3)
    texts = []
    for t in range(150):
        words = [word(n) for n in range(140)]
        for place in random.choice(140, t % 6, replace=False):
            words[place] = word(t, place)
        texts.append(" ".join(words))
    pairs, found = compared(spark, monkeypatch, texts)
    assert found == all_pairs(texts)
    assert pairs < len(texts) * 6


def test_different_texts_of_one_id_keep_all_links(spark):
    one, two = (" ".join(word(k, n) for n in range(40)) for k in (1, 2))
    rows = [(1, one), (2, one + " more"), (3, two), (2, two + " more"), (4, ""), (4, None), (None, one)]
    found = similar.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, found.select("doc_id", "component_id").collect())) == [(1, 1), (2, 1), (2, 1), (3, 1), (4, 4), (4, 4)]


def test_copies_too_far_from_the_original_are_not_compared_with_all_others(spark, monkeypatch):
    """Half of the copies are edited in one place, the others in just too many to be similar to any."""
    random = np.random.default_rng(5)
    texts = [" ".join(word(n) for n in range(1000))]
    for t in range(1, 100):
        words = [word(n) for n in range(1000)]
        for place in random.permutation(np.arange(35, 995, 10))[: 1 if t % 2 else 26]:
            words[place] = word(t, place)
        if t % 2 == 0:  # edits that all of these copies have, so that none stands alone with them
            words[5], words[15], words[25] = "five", "fifteen", "twentyfive"
        texts.append(" ".join(words))
    pairs, components = compared(spark, monkeypatch, texts)
    assert components == {t: t if t and t % 2 == 0 else 0 for t in range(100)}
    assert 0 < pairs < 49 * 50  # as many as there are pairs of a far and a near copy


def test_far_copies_meet_only_those_that_share_their_edits(spark, monkeypatch):
    """Some of the far copies are similar to a near one, but only through an edit that both have."""
    random = np.random.default_rng(7)
    texts = [" ".join(word(n) for n in range(400))]
    for t in range(1, 160):
        words = [word(n) for n in range(400)]
        for place in random.choice(np.arange(5, 395, 10), 12 if t % 2 else 1 + t % 3, replace=False):
            words[place] = word(place, random.integers(12))
        texts.append(" ".join(words[: 400 - t % 4]))
    met, stage = [], similar.staged

    def counted(spark, df, job):
        kept = stage(spark, df, job)
        if {"meeting", "main", similar.MARKS[0]} <= set(kept.columns):
            far = kept.where("component != main").groupBy("meeting").count()
            met.append(kept.join(far, "meeting").agg(F.sum("count")).first()[0])
        return kept

    monkeypatch.setattr(similar, "staged", counted)
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in similar.near_duplicates(docs).collect()}
    expected = all_pairs(texts)
    assert found == expected
    assert 0 < sum(c == 0 for t, c in expected.items() if t % 2) < 80
    # In their meetings, which overlap, the far copies would meet all others about twenty times.
    assert len(met) == 1 and 0 < met[0] < 8 * 80 * 160


def test_each_copy_of_a_text_is_held_against_one_other(spark, monkeypatch):
    """Copies edited in different places meet in many crowds, each of which could have its own first member."""
    random = np.random.default_rng(11)
    texts = [" ".join(word(n) for n in range(400))]
    for t in range(1, 150):
        words = [word(n) for n in range(400)]
        for place in random.choice(np.arange(5, 395, 10), 3 + t % 5 if t % 8 else 12, replace=False):
            words[place] = word(place, random.integers(12))
        texts.append(" ".join(words))
    held, stage = [], similar.staged

    def counted(spark, df, job):
        kept = stage(spark, df, job)
        if job == "shingle_beyond":
            held.append(kept.count())
        return kept

    monkeypatch.setattr(similar, "staged", counted)
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in similar.near_duplicates(docs).collect()}
    assert found == all_pairs(texts)
    assert len(held) == 1 and 0 < held[0] < 2 * len(texts)
