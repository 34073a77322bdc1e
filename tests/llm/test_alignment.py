"""Aligned tokens against a plain comparison of byte ranges. All texts are made up for the test."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from topicflow.llm import alignment
from topicflow.llm.incidence import Incidence, intervals, product_sizes, row_products, transposed

TEXTS = [
    None, "", " ", "  ", "a", "a ", " a  b", "naïve 日本語 😀 ΣΑΣ", "has ▁ inside", "<|endoftext|> <s> <0x41>", "x\x1cy\xa0 z\n \n b\t\n",
    "it's 12.5!!\r\n\r\n  end  ", "\0 zero", "the same words, the same words", "日本語" * 300, "word " * 900, "the words differ", "\x85   　 x",
]


@pytest.fixture(scope="module")
def tokens():
    folder = os.environ["TOKENIZER_DIR"]
    level = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    level.encode_special_tokens = True
    pieces = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))

    def both(text: str | None):
        """Tokens of both kinds as (id, first byte, end)."""
        if not text:
            return [], []
        ids = pieces.encode(text)
        names = [pieces.id_to_piece(i) for i in ids]
        covered = [bytes([int(n[3:5], 16)]) if pieces.is_byte(i) else n.replace("▁", " ").encode() for i, n in zip(ids, names)]
        if b"".join(covered) != (" " + text).encode():
            return [], []
        encoded = level.encode(" " + text, add_special_tokens=False)
        # A byte-level token has one character for each byte.
        sides = []
        for found, lengths in ((encoded.ids, map(len, encoded.tokens)), (ids, map(len, covered))):
            ends = np.cumsum(list(lengths)).tolist()
            sides.append(list(zip(found, [0, *ends], ends)))
        return tuple(sides)

    return both


def expected(texts, tokens):
    documents, linked = [], defaultdict(set)
    for number, text in enumerate(texts):
        a, b = tokens(text)
        links = [(i, j) for i, a0, a1 in a for j, b0, b1 in b if a0 < b1 and b0 < a1]
        for pair in links:
            linked[pair].add(number)
        common = sorted({end for *_, end in a} & {end for *_, end in b})
        groups = [
            "|".join(",".join(str(i) for i, _, end in side if low < end <= high) for side in (a, b)) for low, high in zip([0, *common], common)
        ]
        documents.append((len(a), len(b), groups, links))
    best = Counter()
    for (i, _), held in linked.items():
        best[i] = max(best[i], len(held))
    return {
        number: (
            n_a, n_b, len(groups), len(links), sum(len(linked[pair]) == best[pair[0]] for pair in links), sum(len(linked[pair]) for pair in links),
            hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "",
        )
        for number, (n_a, n_b, groups, links) in enumerate(documents)
    }


def test_documents_equal_a_plain_comparison(spark, tokens, tmp_path, monkeypatch):
    monkeypatch.setattr(alignment, "PAIRS_PER_BLOCK", 50)
    rows = [*enumerate(TEXTS), (None, "no id")]
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"row": F.lit(1), "pairs": F.lit("x")})
    table.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    found = alignment.aligned_documents(spark, str(tmp_path)).collect()
    assert {r.doc_id: tuple(r)[1:8] for r in found} == expected(TEXTS, tokens)


def test_long_texts_align_alike_in_sections(spark, monkeypatch):
    names = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    table = spark.createDataFrame([(1, " some words\n\n  in a\t row" * 500)], "doc_id long, text string")
    whole = alignment.align_tokens(table, *names).first()
    encoder = alignment.Aligner(*names)
    monkeypatch.setattr(alignment, "SECTION_CHARS", 100)
    sections = list(alignment._sections(table.first().text))
    parts = alignment._document([encoder.align([section])[0] for section in sections])
    assert len(sections) > 50 and parts[:6] == (whole.n_a, whole.n_b, whole.n_groups, whole.n_links, whole.n_shared, whole.groups)
    assert alignment.align_tokens(table.limit(0), *names).count() == 0


def test_products_equal_those_of_full_matrices():
    def full(matrix: Incidence, columns: int) -> np.ndarray:
        out = np.zeros((len(matrix.starts) - 1, columns), int)
        for row, (start, end) in enumerate(zip(matrix.starts, matrix.starts[1:])):
            out[row, matrix.columns[start:end]] = 1
        return out

    a, b = intervals(np.array([3, 1, 4, 2])), intervals(np.array([1, 1, 5, 3]))
    product = full(a, 10) @ full(b, 10).T
    assert list(zip(*row_products(a, transposed(b, 10)))) == list(zip(*np.nonzero(product)))
    groups = Incidence(np.arange(5), np.array([0, 0, 1, 1]))
    assert product_sizes(groups, transposed(groups, 2)).tolist() == [2, 2, 2, 2]
