"""Every operator against a brute-force version, a round trip or held-out labels, on small rows.

All texts and vectors are made up for the tests.
"""

from __future__ import annotations

import os
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor, sentencepiece_model_pb2
from tokenizers import Tokenizer

import corpus_pipeline
from topicflow.llm import language, nearest, packing, pieces, quality, repeats, similar, token_files, top_k, url_rules
from topicflow.llm.tokens import pack, word_encoder
from topicflow.sources.topics import read_table

WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te") for b in ("n", "sh", "d", "", "rt", "ve")]
ODD = [None, "", " ", "a", "A  b\n\nc ", "naïve ▁ 日本語 😀 ΣΑΣ", "x\x1cy\xa0z", "na " * 400, "it's 12.5!! <|endoftext|> b"]


def path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    random = np.random.default_rng(1)
    plain = [" ".join(random.choice(WORDS, n)) for n in random.integers(3, 120, 40)]
    near = [" ".join([*plain[i].split()[:-2], "other", "end"]) for i in range(10)]
    shared = [f"{plain[-1]} {plain[i]}" for i in range(5)]
    return [*plain, *near, *shared, *plain[:5], *ODD, *ODD]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Documents with a null id, and columns whose names the operators use inside."""
    rows = [*enumerate(texts), (None, "no id")]
    return spark.createDataFrame(rows, "doc_id long, text string").withColumns(
        {"group": F.lit(1), "spans": F.lit("x"), "score": F.lit(0.5), "lang": F.lit("en")}
    ).repartition(3)


def test_near_duplicates_match_all_pairs(docs, texts):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    component = list(range(len(sets)))
    for a, b in combinations(range(len(sets)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((component[a], component[b]))
            component = [low if c == high else c for c in component]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar.near_duplicates(docs).collect()}
    assert found == {i: (len(s), component[i]) for i, s in enumerate(sets)}


def test_similar_large_sets_share_a_signature_and_pass_the_sketches():
    random = np.random.default_rng(7)
    for size in (5, 60, 130, 1000, 4095, 5000):
        for extra in (0, size // 7, size // 3):  # sizes on both sides of a band's edge
            left = np.unique(random.integers(0, 1 << 63, size, dtype=np.uint64))
            right = np.unique(np.concatenate([left, random.integers(0, 1 << 63, extra, dtype=np.uint64)]))
            doc, shingles = np.repeat([0, 1], [len(left), len(right)]), np.concatenate([left, right])
            for common in (left[:0], left[: size // 2], left):
                owner, signature = similar.signatures(doc, shingles, 2, common)
                assert np.intersect1d(signature[owner == 0], signature[owner == 1]).size, (size, extra, len(common))
            sketches = similar._sketch(doc, shingles, np.bincount(doc))
            assert similar._differences(*sketches) <= len(right) - len(left)


def test_repeats_match_a_scan_of_all_strings(docs, texts):
    seen, expected = set(), {}
    for number, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for start in range(len(data) - repeats.LENGTH + 1):
            string = data[start : start + repeats.LENGTH]
            gone[start : start + repeats.LENGTH] |= string in seen
            seen.add(string)
        expected[number] = np.frombuffer(data, np.uint8)[~gone].tobytes()
    assert {r.doc_id: bytes(r.kept) for r in repeats.remove_repeats(docs).collect()} == expected


def kept_of(rows: list[tuple[int, str]]) -> list[tuple[int, bytes]]:
    """What is left of each text when every string that a row before it holds goes."""
    seen, kept = set(), []
    for number, text in rows:
        data = text.encode()
        gone = np.zeros(len(data), bool)
        for start in range(len(data) - repeats.LENGTH + 1):
            string = data[start : start + repeats.LENGTH]
            gone[start : start + repeats.LENGTH] |= string in seen
            seen.add(string)
        kept.append((number, np.frombuffer(data, np.uint8)[~gone].tobytes()))
    return kept


def test_a_line_of_many_documents_does_not_fill_one_group(spark, monkeypatch):
    random = np.random.default_rng(3)
    line = " ".join(random.choice(WORDS, 40))[:90]
    letters = random.integers(97, 123, (12_000, 60), dtype=np.uint8)
    letters[:, 26:34] = letters[:, 26:34] % 2 + 97  # some strings around the line repeat
    rows = [(i, f"{x[:30].tobytes().decode()}{line}{x[30:].tobytes().decode()}") for i, x in enumerate(letters)]
    whole = repeats.match_lengths

    def bounded(text, ends, reach):
        assert len(text) < 1_000_000
        return whole(text, ends, reach)

    monkeypatch.setattr(repeats, "match_lengths", bounded)
    found = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, bytes(r.kept)) for r in found) == kept_of(rows)


def test_rows_that_share_an_id_lose_what_earlier_documents_hold(spark, texts):
    long = [t for t in texts if t and len(t) > 300][:6]
    one, two = f"{long[0]} {long[1]}", f"{long[1]} {long[2]}"
    once = [(1, long[0]), (2, one), (3, two), (4, long[3]), (5, f"{long[3]} {long[4]}")]
    schema = "doc_id long, text string"
    found = repeats.remove_repeats(spark.createDataFrame(once * 2, schema).repartition(3)).collect()
    assert sorted((r.doc_id, bytes(r.kept)) for r in found) == sorted(kept_of(once) * 2)

    shared = [(1, long[0]), (7, one), (7, two)]
    found = sorted((r.doc_id, bytes(r.kept)) for r in repeats.remove_repeats(spark.createDataFrame(shared, schema)).collect())
    assert found in (sorted(kept_of(shared)), sorted(kept_of([shared[0], shared[2], shared[1]])))


def test_a_table_delivered_twice_leaves_each_document_once(spark, texts):
    rows = [(i, t, "en", "web", len(t)) for i, t in enumerate(texts[:20])]
    docs = spark.createDataFrame(rows * 2, "doc_id long, text string, lang string, source string, n_chars long")
    assert sorted(r.doc_id for r in corpus_pipeline.one_of_each_group(spark, docs, "").collect()) == list(range(20))


def test_cuts_take_whole_characters_and_no_others(spark, texts):
    # Made-up damaged text: the sign for an unreadable character stands in it from the start.
    passage = next(t for t in texts if t and len(t) > 300)[:200]
    rows = [(1, f"é{passage}é"), (2, "a \ufffd b"), (3, f"\ufffd x é{passage}è y \ufffd"), (4, f"ũ{passage}ĩ")]
    docs = spark.createDataFrame([(*r, "en", "web") for r in rows], "doc_id long, text string, lang string, source string")
    found = {r.doc_id: r.text for r in corpus_pipeline.without_repeats(spark, docs, "").collect()}
    assert found == {1: rows[0][1], 2: rows[1][1], 3: "\ufffd x è y \ufffd", 4: "ũĩ"}


def test_token_files_round_trip(spark, docs, texts, tmp_path):
    tokenizer = Tokenizer.from_file(path("word_bpe_49k.json"))
    parts = token_files.write_tokens(docs, str(tmp_path / "tokens"), path("word_bpe_49k.json"))
    read = {}
    for part in parts:
        ids, starts, names = token_files.open_part(str(tmp_path / "tokens"), part)
        for name, a, b in zip(names, starts, starts[1:]):
            read[int(name)] = ids[int(a) - part["base"] : int(b) - part["base"]].tolist()
    assert read == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}


def test_word_encoder_matches_the_tokenizer(texts):
    tokenizer, given = Tokenizer.from_file(path("word_bpe_49k.json")), [t or "" for t in texts]
    assert word_encoder(path("word_bpe_49k.json"))(given) == [pack(tokenizer.encode(t, add_special_tokens=False).ids) for t in given]


def test_packed_pieces_hold_every_id_once(docs, texts):
    tokenizer = Tokenizer.from_file(path("byte_bpe_50k.json"))
    found, sequences = {}, {}
    for r in packing.pack_documents(docs, path("byte_bpe_50k.json"), size=64).orderBy("doc_id", "start").collect():
        found[r.doc_id] = found.get(r.doc_id, b"") + bytes(r.ids)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert found == {i: pack([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0]) for i, t in enumerate(texts)}
    for own in map(sorted, sequences.values()):
        ends = np.cumsum([length for _, length in own])
        assert [offset for offset, _ in own] == [0, *ends[:-1]] and ends[-1] <= 64


def test_best_cuts_cost_no_more_than_any_others():
    points, penalty = np.array([0, 3, 5, 9, 12, 17, 20]), np.array([0, 4, 0, 4, 64, 0, 0])

    def cost(cuts):
        total = sum(penalty[np.isin(points, cuts)])
        for length in np.diff(cuts):
            padding = 10 - length
            total += np.inf if length > 10 else min(padding, packing.SHORT_SEQUENCE) if length & (length - 1) == 0 else padding
        return total

    all_cuts = [np.array([0, *inner, 20]) for n in range(6) for inner in combinations(points[1:-1], n)]
    assert cost(packing.best_cuts(points, penalty, 10)) == min(map(cost, all_cuts))


def test_pieces_match_the_library_and_cover_the_text(docs, texts):
    model = SentencePieceProcessor(model_file=path("piece_bpe_32k.model"))
    for r in pieces.encode_pieces(docs, path("piece_bpe_32k.model")).collect():
        text = texts[r.doc_id] or ""
        assert r.ids == model.encode(text)
        assert b"".join(text.encode()[a:b] for a, b in zip(r.begins, r.ends)) == text.encode()


def test_character_map_normalises_like_the_library():
    library = SentencePieceNormalizer(rule_name="nfkc")
    spec = sentencepiece_model_pb2.NormalizerSpec()
    spec.ParseFromString(library.serialized_normalizer_spec())
    rules = pieces.CharacterMap(spec.precompiled_charsmap)
    for text in ("ﬁne Ａ１ é", "㍿ ½ ｶﾞ", "plain"):
        out, source = rules.apply(text.encode())
        # The library also puts a blank before the text and writes blanks as a sign of their own.
        assert "▁" + out.decode().replace(" ", "▁") == library.normalize(text) and len(source) == len(out) + 1


@pytest.fixture(scope="module")
def vectors(spark):
    random = np.random.default_rng(2)
    rows = [(i, random.integers(-9, 10, 8).astype(float).tolist()) for i in range(300)]
    rows += [(300 + i, rows[20][1]) for i in range(40)]  # ties
    rows += [(400, None), (420, []), (440, [float("nan")] * 8), (460, [None] * 8)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>"), dict(rows[:340])


def expected_top(vectors: dict, query: int, k: int) -> list[tuple[int, float]]:
    scores = [(-float(np.dot(vectors[query], v)), i) for i, v in vectors.items() if i != query]
    return [(i, -s) for s, i in sorted(scores)[:k]]


def test_top_k_is_exact(vectors):
    frame, known = vectors
    found = {}
    for r in top_k.top_k(frame, F.col("vec_id") % 20 == 0, 7).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert found == {q: expected_top(known, q, 7) for q in known if q % 20 == 0}


def test_neighbours_are_mostly_found(vectors):
    frame, known = vectors
    found = nearest.nearest(frame, F.col("vec_id") % 20 == 0, 10).collect()
    right = sum((r.vec_id, r.score) in expected_top(known, r.query_id, 10) for r in found)
    assert right >= 0.8 * 10 * len([q for q in known if q % 20 == 0])


def test_small_tables_give_all_neighbours(vectors):
    frame, known = vectors
    for size in (2, 10, 25):
        few = {i: known[i] for i in range(size)}
        found = {}
        for r in nearest.nearest(frame.where(F.col("vec_id") < size), F.lit(True), 20).collect():
            found.setdefault(r.query_id, set()).add(r.vec_id)
        assert {q: len(ids) for q, ids in found.items()} == dict.fromkeys(few, min(20, size - 1))


def test_longest_rule_wins(spark, monkeypatch):
    urls = [None, "", "x", "http://", "https://WWW.Example.com/en/a?b", "http://example.com/en", "http://notexample.com/en/", "http://a.net/fr/#x", "ftp://b.org/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("rule", F.lit("clash"))
    for sweep in (1, 100):
        monkeypatch.setattr(url_rules, "RULES_PER_SWEEP", sweep)
        found = {r.page_id: (r.rule, r.verdict) for r in url_rules.judge_urls(pages, url_rules.WEB_RULES).collect()}
        none = (None, "allow")
        assert [found[i] for i in range(len(urls))] == [none, none, none, none, ("www.example.com/en/", "allow"), ("com/", "allow"), ("com/", "allow"), ("net/fr/", "block"), none]


def test_models_hold_on_documents_they_did_not_learn_from(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    for found, truth, said in (
        (language.document_languages(spark, sf001), docs.select("doc_id", "lang"), "lang_pred = lang"),
        (quality.document_quality(spark, sf001), read_table(spark, sf001, "labels"), "predicted = quality"),
    ):
        held = found.where("held_out").join(truth, "doc_id")
        assert held.select(F.avg(F.expr(said).cast("int"))).first()[0] > 0.95


def test_empty_tables_give_no_rows(spark, docs, vectors, tmp_path):
    none = docs.limit(0)
    assert similar.near_duplicates(none).isEmpty() and repeats.remove_repeats(none).isEmpty()
    assert packing.pack_documents(none, path("byte_bpe_50k.json")).isEmpty()
    assert token_files.write_tokens(none, str(tmp_path / "none"), path("word_bpe_49k.json")) == []
    assert language.identify_languages(none, language.learn_languages(none, F.lit(True))).isEmpty()
    assert top_k.top_k(vectors[0].limit(0), F.lit(True), 3).isEmpty() and nearest.nearest(vectors[0].limit(0), F.lit(True), 3).isEmpty()
