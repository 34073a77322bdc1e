"""Aligning the tokens of two tokenizers on the bytes that they cover.

Each tokenizer's tokens and the text's bytes form an incidence matrix. With ``A`` and ``B`` for the
two, the entries of ``A @ B.T`` are the pairs of tokens that share a byte. Where tokens of both end
at one byte, the text falls into groups; the product of the two token-group matrices has an entry for
each pair of tokens in one group. Those grow with the square of a group, so they are only counted.

No token reaches over a blank that follows other characters, so a long text is cut at such a blank and
aligned in sections.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from topicflow.llm.incidence import Incidence, intervals, product_sizes, row_products, transposed
from topicflow.llm.pieces import BLANK, piece_encoder
from topicflow.llm.tables import batch_slices, documents, read_documents
from topicflow.llm.tokens import _RARE_SPACE as RARE_SPACE
from topicflow.llm.tokens import BYTE_LEVEL_PATTERN, _ranks
from topicflow.plans.common import staged

SECTION_START = re.compile(r"(?<=\S) ")
SECTION_CHARS = 1 << 20
# Linked id pairs whose statistics are broadcast at a time: about 100 MB.
PAIRS_PER_BLOCK = 2_000_000

ALIGNED_SCHEMA = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_shared long, groups string, "
    "pairs array<long>, times array<long>"
)


class Aligned(NamedTuple):
    """The alignment of one section. ``links`` are pairs of ids, see ``Aligner.pair``."""

    n_a: int
    n_b: int
    n_groups: int
    n_shared: int
    groups: str
    links: np.ndarray


class Aligner:
    """Aligns a byte-level vocabulary (A) with a piece model (B)."""

    def __init__(self, byte_level: str, pieces: str):
        self.tokenizer = Tokenizer.from_file(byte_level)
        self.tokenizer.encode_special_tokens = True  # their strings are plain text here
        vocabulary, _, byte_of = _ranks(byte_level)
        ranks = {bytes(byte_of[c] for c in token): i for token, i in vocabulary.items()}
        self.fast = tiktoken.Encoding("texts", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.a_bytes = sorted(ranks, key=ranks.get)
        self.model = piece_encoder(pieces).model
        names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.b_bytes = [
            bytes([int(name[3:5], 16)]) if self.model.is_byte(i) else name.replace(BLANK, " ").encode() for i, name in enumerate(names)
        ]
        self.a_lengths, self.b_lengths = (np.array(list(map(len, tokens))) for tokens in (self.a_bytes, self.b_bytes))
        # An id in the text of a group is followed by a comma, or by what ends its side of the group.
        size = max(len(self.a_bytes), len(names))
        self.written = [f"{i}{mark}" for i in range(size) for mark in ",|;"]

    def pair(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return a * len(self.b_bytes) + b

    def _encode_a(self, text: str) -> np.ndarray:
        """What counts as white space differs between the encoders for a few characters."""
        if RARE_SPACE.search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.int64)
        return self.fast.encode_to_numpy(text).astype(np.int64)

    def _encode_b(self, texts: list[str]) -> list[list[int]]:
        """The model itself puts the first blank before a text, but none before an empty one."""
        found = self.model.encode([text[1:] for text in texts], num_threads=1)
        return [[self.model.piece_to_id(BLANK)] if text == " " else ids for text, ids in zip(texts, found)]

    def align(self, sections: list[str]) -> list[Aligned | None]:
        """The alignment of each section, which begins with a blank; None if a tokenizer changes it."""
        encoded: list[tuple[np.ndarray, np.ndarray] | None] = []
        for text, b in zip(sections, self._encode_b(sections)):
            a, raw = self._encode_a(text), text.encode()
            same = b"".join(map(self.a_bytes.__getitem__, a.tolist())) == raw == b"".join(map(self.b_bytes.__getitem__, b))
            encoded.append((a, np.array(b, np.int64)) if same else None)
        kept = [pair for pair in encoded if pair is not None]
        aligned = iter(self._align(kept) if kept else [])
        return [None if pair is None else next(aligned) for pair in encoded]

    def _align(self, encoded: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[Aligned]:
        ids_a, ids_b = map(np.concatenate, zip(*encoded))
        a, b = intervals(self.a_lengths[ids_a]), intervals(self.b_lengths[ids_b])
        rows, columns = row_products(a, transposed(b, b.starts[-1]))
        links = self.pair(ids_a[rows], ids_b[columns])

        # Tokens that end a group, and the group of each token.
        last_a, last_b = (np.isin(x.starts[1:], y.starts[1:], assume_unique=True) for x, y in ((a, b), (b, a)))
        of_a, of_b = (np.cumsum(last) - last for last in (last_a, last_b))
        by_group = transposed(Incidence(np.arange(len(ids_b) + 1), of_b), of_b[-1] + 1)
        shared = product_sizes(Incidence(np.arange(len(ids_a) + 1), of_a), by_group)

        # In the text, a group's A tokens come before its B tokens.
        order = np.empty(len(ids_a) + len(ids_b), np.int64)
        order[np.arange(len(ids_a)) + by_group.starts[of_a]] = 3 * ids_a + last_a
        order[np.arange(len(ids_b)) + (np.flatnonzero(last_a) + 1)[of_b]] = 3 * ids_b + 2 * last_b

        ends_a, ends_b = (np.cumsum([0, *map(len, ids)]) for ids in zip(*encoded))
        ends_links = np.searchsorted(rows, ends_a)
        totals = [np.append(0, np.cumsum(x))[ends_a] for x in (last_a, shared)]
        for i in range(len(encoded)):
            (a0, a1), (b0, b1), (l0, l1) = (ends[i : i + 2].tolist() for ends in (ends_a, ends_b, ends_links))
            text = "".join(map(self.written.__getitem__, order[a0 + b0 : a1 + b1].tolist()))
            n_groups, n_shared = (int(total[i + 1] - total[i]) for total in totals)
            yield Aligned(a1 - a0, b1 - b0, n_groups, n_shared, text[:-1], links[l0:l1])


@lru_cache(maxsize=2)
def aligner(byte_level: str, pieces: str) -> Aligner:
    return Aligner(byte_level, pieces)


def _sections(text: str) -> Iterator[str]:
    """A text after one more blank, in parts that begin with a blank; none for an empty text."""
    text, start = " " + text if text else "", 0
    while found := SECTION_START.search(text, start + SECTION_CHARS):
        yield text[start : found.start()]
        start = found.start()
    if text:
        yield text[start:]


def _document(parts: list[Aligned | None]) -> tuple:
    """Counts, groups, and the distinct linked pairs of ids with how often each one is linked."""
    if not parts or None in parts:
        return 0, 0, 0, 0, 0, "", np.zeros(0, np.int64), np.zeros(0, np.int64)
    *counts, groups, links = zip(*parts)
    n_a, n_b, n_groups, n_shared = map(sum, counts)
    pairs, times = np.unique(np.concatenate(links), return_counts=True)
    return n_a, n_b, n_groups, int(times.sum()), n_shared, ";".join(groups), pairs, times


def align_tokens(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """How the tokens of a byte-level vocabulary (A) and a piece model (B) align in each document.

    A sees the text after one more blank, which B adds itself; special tokens in a text are plain
    text. ``groups`` lists the ids between common boundaries, as in ``a1,a2|b1;a3|b2,b3``. ``pairs``
    holds the distinct linked ids (``a * size of B + b``) and ``times`` how often each is linked;
    ``n_shared`` counts the pairs of tokens in one group, linked or not. A text that is null, empty
    or changed by a tokenizer has no tokens. Rows without an id take no part; repeated rows are
    aligned each. Long texts are walked in sections of a million characters.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(byte_level, pieces)
        for batch in batch_slices(batches):
            texts = batch.column("text").to_pylist()
            if len(texts) == 1:  # perhaps a long one
                found = [[both.align([section])[0] for section in _sections(texts[0])]]
            else:
                sections = [list(_sections(text)) for text in texts]
                aligned = iter(both.align([section for parts in sections for section in parts]))
                found = [[next(aligned) for _ in parts] for parts in sections]
            *values, pair_lists, time_lists = zip(*map(_document, found))
            cuts = pa.array(np.cumsum([0, *map(len, pair_lists)]), pa.int32())
            lists = [pa.ListArray.from_arrays(cuts, np.concatenate(part)) for part in (pair_lists, time_lists)]
            columns = [pa.array(v, pa.int64()) for v in values[:-1]] + [pa.array(values[-1], pa.string())]
            names = [field.split()[0] for field in ALIGNED_SCHEMA.split(", ")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns, *lists], names)

    return documents(docs).mapInArrow(run, ALIGNED_SCHEMA)


def link_counts(aligned: DataFrame, b_size: int) -> DataFrame:
    """``pair``, ``documents`` that hold it linked, and whether no other pair of its A id is in more."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("pair").alias("documents"))
    most = F.max("documents").over(Window.partitionBy(F.expr(f"pair div {b_size}")))
    return counts.select("pair", "documents", (F.col("documents") == most).cast("long").alias("best"))


def rate_links(aligned: DataFrame, counts: DataFrame, pairs_per_block: int = PAIRS_PER_BLOCK) -> DataFrame:
    """For each ``row`` of ``aligned``: over all its links, how many are the best of their A id, and
    the sum of their document counts.

    ``counts`` is read in blocks of about ``pairs_per_block`` pairs, each small enough to broadcast.
    """
    blocks = -(-counts.count() // pairs_per_block)
    links = aligned.select("row", F.posexplode("pairs").alias("at", "pair"), "times")
    links = links.select("row", "pair", F.get("times", F.col("at")).alias("n"))
    found = aligned.sparkSession.createDataFrame([], "row long, best long, total long")
    for number in range(blocks):
        block = counts.where(F.pmod(F.xxhash64("pair"), F.lit(blocks)) == number)
        rated = links.join(F.broadcast(block), "pair").select("row", "n", "best", "documents")
        sums = rated.groupBy("row").agg(
            F.sum(F.col("n") * F.col("best")).alias("best"), F.sum(F.col("n") * F.col("documents")).alias("total")
        )
        found = found.union(sums)
    return found.groupBy("row").agg(F.sum("best").alias("n_best"), F.sum("total").alias("count_sum"))


def aligned_documents(
    spark: SparkSession, tables_dir: str, byte_level: str = "byte_bpe_50k.json", pieces: str = "piece_bpe_32k.model"
) -> DataFrame:
    """Align every document's tokens and rate their links by how common they are in all documents."""
    byte_level, pieces = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (byte_level, pieces))
    aligned = align_tokens(read_documents(spark, tables_dir), byte_level, pieces)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    aligned = aligned.select("*", digest, F.monotonically_increasing_id().alias("row")).drop("groups")
    aligned = staged(spark, aligned, "aligned_tokens")
    counts = staged(spark, link_counts(aligned, len(aligner(byte_level, pieces).b_bytes)), "linked_tokens")
    rated = aligned.drop("pairs", "times").join(rate_links(aligned, counts), "row", "left")
    return rated.select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        F.coalesce("n_best", F.lit(0)).alias("n_best"), F.coalesce("count_sum", F.lit(0)).alias("count_sum"),
        "groups_sha256", "n_shared",
    )
