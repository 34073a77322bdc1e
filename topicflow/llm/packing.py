"""Packing documents into training sequences without reordering them.

The ids of a task's documents are laid end to end and cut into sequences. Cuts fall at ends of
documents or of sentences, wherever dynamic programming finds the least padding plus penalties for
documents cut apart. A sentence longer than a sequence is cut every ``size`` ids.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from topicflow.llm.tables import batch_slices, documents, read_documents
from topicflow.llm.tokens import byte_level_encoder

SEQUENCE_TOKENS = 1024
END_ID = 0
# Penalties in units of one padding id: ending a sequence at a sentence end inside a document, in
# the middle of a sentence, and using a short sequence whose length needs no padding.
SENTENCE_CUT, MID_SENTENCE_CUT, SHORT_SEQUENCE = 4, 64, 16

PIECES_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
)


@lru_cache(maxsize=4)
def sentence_enders(path: str) -> np.ndarray:
    """For each token id, whether its text ends a sentence or a line."""
    tokenizer = Tokenizer.from_file(path)
    texts = (tokenizer.decode([i], skip_special_tokens=False) for i in range(tokenizer.get_vocab_size()))
    return np.array([text.endswith((".", "!", "?", "\n")) for text in texts])


def cut_points(ends: np.ndarray, sentences: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions where a sequence may end, starting with 0 and at most ``size`` apart, and the
    penalty of each. ``ends`` are document ends, ``sentences`` sentence ends."""
    points = np.union1d(np.concatenate([[0], ends]), sentences)
    gaps = np.diff(points)
    long = np.flatnonzero(gaps > size)
    inside = [np.arange(points[i] + size, points[i + 1], size) for i in long]
    forced = np.concatenate([*inside, np.zeros(0, np.int64)])
    points = np.union1d(points, forced)
    penalty = np.full(len(points), SENTENCE_CUT)
    penalty[np.isin(points, forced)] = MID_SENTENCE_CUT
    penalty[np.isin(points, ends)] = 0
    return points.astype(np.int64), penalty


def best_cuts(points: np.ndarray, penalty: np.ndarray, size: int) -> np.ndarray:
    """The subset of ``points``, first and last included, that cuts sequences of at most ``size``
    at the least total of padding and penalties. A length that is a power of two needs no padding.

    The cost of a sequence from ``i`` to ``j`` is ``size - (j - i)``, so the best start for ``j`` is
    the least ``cost[i] + i`` in a sliding window, which a queue with rising values keeps in front.
    """
    pairs = []
    for length in (2**k for k in range(size.bit_length()) if 2**k < size):
        start = np.searchsorted(points, points - length)
        fits = np.flatnonzero((points >= length) & (points[start] == points - length))
        pairs.append(np.stack([fits, start[fits]]))
    short = np.concatenate([*pairs, np.zeros((2, 0), np.int64)], axis=1)
    short = short[:, np.argsort(short[0], kind="stable")]
    short_end, short_start = [*short[0].tolist(), -1], short[1].tolist()
    at, extra = points.tolist(), penalty.tolist()
    cost, before, next_short = [0] * len(at), [0] * len(at), 0
    queue = deque([(0, 0, 0)])  # cost + position, position, index
    for j in range(1, len(at)):
        here = at[j]
        while queue[0][1] < here - size:
            queue.popleft()
        best, _, i = queue[0]
        best += size - here
        while short_end[next_short] == j:
            start = short_start[next_short]
            next_short += 1
            if cost[start] + SHORT_SEQUENCE < best:
                best, i = cost[start] + SHORT_SEQUENCE, start
        cost[j], before[j] = best + extra[j], i
        value = cost[j] + here
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, here, j))
    cuts = [len(at) - 1]
    while cuts[-1]:
        cuts.append(before[cuts[-1]])
    return points[cuts[::-1]]


def pack_documents(
    docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID
) -> DataFrame:
    """One row for each piece of a document in a sequence, with the piece's ids (32-bit, packed).

    Each task packs the documents it reads in order of id, so nothing is shuffled. A null or empty
    text is one ``end_id``; repeated rows are packed as often as they occur; no documents give no
    rows. Sequence ids are unique, not consecutive.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, enders = byte_level_encoder(tokenizer), sentence_enders(tokenizer)
        end, first = np.array([end_id], "<u4").tobytes(), TaskContext.get().partitionId() << 32
        for batch in batch_slices(batches):
            packed = [ids + end for ids in encode(batch.column("text").to_pylist())]
            flat = b"".join(packed)
            ids = np.frombuffer(flat, "<u4")
            lengths = np.array([len(x) // 4 for x in packed])
            ends = np.cumsum(lengths)
            points, penalty = cut_points(ends, np.flatnonzero(enders[ids]) + 1, size)
            cuts = best_cuts(points, penalty, size)
            pieces = np.union1d(cuts, ends)
            start, length = pieces[:-1], np.diff(pieces)
            doc = np.searchsorted(ends, start, "right")
            sequence = np.searchsorted(cuts, start, "right") - 1
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column("doc_id").to_numpy()[doc],
                    "start": start - (ends - lengths)[doc],
                    "length": length,
                    "ids": [flat[4 * a : 4 * b] for a, b in zip(start.tolist(), pieces[1:].tolist())],
                    "doc_tokens": lengths[doc],
                    "sequence_id": first + sequence,
                    "offset": start - cuts[sequence],
                }
            )
            first += len(cuts) - 1

    return documents(docs).sortWithinPartitions("doc_id", "text").mapInArrow(pack, PIECES_SCHEMA)


def packed_pieces(docs: DataFrame, tokenizer: str = "byte_bpe_50k.json") -> DataFrame:
    """Where each piece of each document lies, with a checksum in place of its ids."""
    pieces = pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], tokenizer))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 1024 tokens."""
    return packed_pieces(read_documents(spark, tables_dir))
