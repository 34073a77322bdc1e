"""Removing long passages that occur earlier, byte by byte, over all documents.

Every string of ``LENGTH`` bytes has an anchor: of the 32-byte strings in it, the first of those with
the smallest hash. Equal strings have equal anchors at equal places, so anchors that occur once rule
out most of the text, and repeats are found by comparing the surroundings of equal anchors only.
Surroundings that are equal as a whole are repeats right away. The others are indexed in groups, each
by a full suffix array. Match lengths are compared at the ends of the runs of its Burrows-Wheeler
transform only; the lengths at all other positions follow from these.

An anchor that very many places share would bring all of them into one group. Its strings are
therefore compared one by one instead, each under its own hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.llm.hashing import FACTOR, mix, powers, running
from topicflow.llm.tables import TextSlice, batch_slices, documents, flat_bytes, read_documents, text_slices
from topicflow.plans.common import staged

LENGTH, ANCHOR = 100, 32
# Bytes before an anchor that a string with this anchor can reach.
BEFORE = LENGTH - ANCHOR
# Text whose anchors, and bytes of surroundings, that one group gets on average.
GROUP_TEXT, GROUP_BYTES = 16 << 20, 1 << 20
END = 255  # never a byte of UTF-8
# What tells documents apart: the id, and a hash of the text for rows that share one.
DOCUMENT = ["doc_id", "text_key"]
# One in ``SAMPLED`` pieces of ``PIECE`` bytes is searched for common anchors: those seen ``COMMON``
# times, so about 4096 times in all. This steers how large groups get, not which repeats are found.
PIECE, SAMPLED, COMMON = 1024, 64, 64
# Common anchors are sorted and end with the largest hash, so that every hash has a place among them.
NONE_COMMON = np.array([(1 << 64) - 1], np.uint64)


class Anchors(NamedTuple):
    """Places to compare: position and hash of the anchor, begin, end and hash of its surroundings."""

    at: np.ndarray
    hashes: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    around: np.ndarray


def anchors(part: TextSlice, common: np.ndarray = NONE_COMMON) -> Anchors:
    """Every anchor with its surroundings: from ``BEFORE`` bytes before it to ``LENGTH`` after, or as
    far as the document goes. Each string of a ``common`` anchor stands alone, as its own anchor."""
    size = len(part.data)
    starts = np.concatenate([np.arange(a, b - LENGTH + 1) for a, b in zip(part.starts, part.starts[1:])] or [np.zeros(0, int)])
    if not len(starts):
        return Anchors(starts, starts.astype(np.uint64), starts, starts, starts.astype(np.uint64))
    up, down = powers(size)
    sums = running((part.data + np.uint64(1)) * up[:size])
    hashes = mix((sums[ANCHOR:] - sums[:-ANCHOR]) * down[: size - ANCHOR + 1])
    bits = np.uint64(int(size).bit_length())
    least = (hashes >> bits << bits) | np.arange(len(hashes), dtype=np.uint64)
    width, wanted = 1, BEFORE + 1
    while width < wanted:  # minimum over a sliding window, doubled until it is wide enough
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    anchor = (least[starts] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    chosen = np.zeros(size, bool)
    chosen[anchor] = True
    at = np.flatnonzero(chosen)
    often = common[np.searchsorted(common, hashes[at])] == hashes[at]
    chosen[at[~often]] = False
    alone, at = starts[chosen[anchor]], at[~often]
    begin, end = surroundings(at, part.starts)
    hashes = hashes[at]
    at, begin, end = (np.concatenate(x) for x in ((at, alone), (begin, alone), (end, alone + LENGTH)))
    around = mix(mix((sums[end] - sums[begin]) * down[begin]) + ((end - begin) << 8 | (at - begin)).astype(np.uint64))
    return Anchors(at, np.concatenate([hashes, around[len(hashes) :]]), begin, end, around)


def surroundings(at: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    doc = np.searchsorted(starts, at, "right") - 1
    return np.maximum(at - BEFORE, starts[doc]), np.minimum(at + LENGTH, starts[doc + 1])


def match_lengths(text: np.ndarray, ends: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of all strings in order, and how many bytes each has in common with the one
    before it. The strings stand in ``text`` one after another, each closed by ``END`` at ``ends``,
    and have at most ``reach`` bytes; equal suffixes follow in the order of their strings.

    Where the bytes before two neighbours are equal, within a run of the transform, the suffixes one
    byte longer are neighbours as well. So lengths are compared at the ends of runs only, and drop
    by one with each following position until the next sample.
    """
    size = len(text)
    padded = np.concatenate([text, np.full(max(reach, 8), END, np.uint8)])
    left = np.repeat(ends, np.diff(ends, prepend=-1)) - np.arange(size)  # bytes before the string's end
    rank = np.zeros(size, np.uint64)
    for ahead in range(8):
        rank = rank << np.uint64(8) | np.where(ahead <= left, padded[ahead : ahead + size], END).astype(np.uint64)
    width = 8
    while True:
        order = np.argsort(rank, kind="stable")
        if width > reach:
            break
        new = np.concatenate([[False], rank[order[1:]] != rank[order[:-1]]])
        rank[order] = np.cumsum(new)
        following = np.zeros(size, np.uint64)
        following[:-width] = rank[width:] + np.uint64(1)
        rank = rank << np.uint64(32) | np.where(left >= width, following, np.uint64(0))
        width *= 2
    before = padded[order - 1]  # the transform
    sampled = np.concatenate([[True], before[1:] != before[:-1]])
    first = np.zeros(size, bool)
    first[0] = True
    first[ends[:-1] + 1] = True
    sampled |= first[order]
    rows = np.flatnonzero(sampled)
    lengths = np.zeros(size, np.int64)
    for start in range(0, len(rows), 1 << 16):
        block = rows[start : start + (1 << 16)]
        block = block[block > 0]
        here, there = order[block], order[block - 1]
        view = np.lib.stride_tricks.sliding_window_view(padded, reach)
        differ = view[here] != view[there]
        lengths[here] = np.where(differ.any(axis=1), differ.argmax(axis=1), reach)
    known = np.zeros(size, np.int64)
    known[order[rows]] = order[rows]
    known = np.maximum.accumulate(known)
    position = np.arange(size)
    return order, np.maximum(lengths[known] - (position - known), 0)[order]


def _spans(docs: np.ndarray, begin: np.ndarray, end: np.ndarray) -> dict[int, bytes]:
    """The union of spans of each document, packed as pairs of 64-bit integers."""
    order = np.lexsort((begin, docs))
    docs, begin, end = docs[order], begin[order], end[order]
    found = {}
    cuts = np.flatnonzero(np.concatenate([[True], docs[1:] != docs[:-1]])) if len(docs) else []
    for a, b in zip(cuts, [*cuts[1:], len(docs)]):
        reached = np.maximum.accumulate(end[a:b])
        gap = np.flatnonzero(begin[a + 1 : b] > reached[:-1])
        found[int(docs[a])] = np.stack([begin[a:b][np.append(0, gap + 1)], reached[np.append(gap, b - a - 1)]], axis=1).tobytes()
    return found


def _numbered(ids: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number documents in order of id and key: the number of each row, and a row of each number."""
    order = np.lexsort((keys, ids))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(ids[order]) != 0) | (np.diff(keys[order]) != 0)
    number = np.zeros(len(order), np.int64)
    number[order] = np.cumsum(new) - 1
    return number, order[new]


def _copies(place: np.ndarray, *content: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of rows with equal ``content``: one in the first place, and all that are in later places."""
    order = np.lexsort((place, *content))
    new = np.zeros(len(order), bool)
    new[:1] = True
    for x in content:
        new[1:] |= x[order][1:] != x[order][:-1]
    first = order[new]
    return first, order[place[order] > place[first][np.cumsum(new) - 1]]


def _groups(total: int, each: int) -> int:
    return max(1, -(-total // each))


def common_anchors(docs: DataFrame) -> tuple[np.ndarray, int]:
    """Hashes of the anchors that very many places share, and about how many places these are."""

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            counts = -(-np.diff(part.starts) // PIECE)
            doc = np.repeat(np.arange(len(counts)), counts)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)
            drawn = mix(mix(part.ids[doc]) + piece.astype(np.uint64)) % np.uint64(SAMPLED) == 0
            begin = part.starts[doc[drawn]] + PIECE * piece[drawn]
            end = np.minimum(begin + PIECE, part.starts[doc[drawn] + 1])
            data = np.concatenate([part.data[a:b] for a, b in zip(begin, end)] or [part.data[:0]])
            found = anchors(TextSlice(begin, data, np.concatenate([[0], np.cumsum(end - begin)])))
            yield pa.RecordBatch.from_pydict({"anchor": found.hashes.view(np.int64)})

    counts = docs.mapInArrow(draw, "anchor long").groupBy("anchor").count().where(F.col("count") >= COMMON).toPandas()
    hashes = np.sort(counts["anchor"].to_numpy(np.int64).view(np.uint64))
    return np.concatenate([hashes, NONE_COMMON]), int(counts["count"].sum()) * SAMPLED


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key`` and packed ``spans`` of bytes covered by strings that start earlier; a
    document may have several rows. Rows of ``docs`` that agree in id and key are one document."""
    spark = docs.sparkSession
    hashes, places = common_anchors(docs)
    common = spark.sparkContext.broadcast(hashes)
    # Other text has an anchor every BEFORE / 2 bytes, these places up to BEFORE + 1 strings each.
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = _groups(total + places * (BEFORE + 1) * BEFORE // 2, GROUP_TEXT)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batch_slices(batches):
            part = TextSlice(batch.column("doc_id").to_numpy(), *flat_bytes(batch.column("text")))
            keys = batch.column("text_key").to_numpy()
            at, anchor, begin, end, around = anchors(part, common.value)
            doc = np.searchsorted(part.starts, at, "right") - 1
            number, named = _numbered(part.ids, keys)
            base = part.starts[doc]
            # Copies within these documents need not travel: all but the first are repeats.
            fresh, again = _copies(number[doc] << 32 | (at - base), around)
            spans = _spans(number[doc[again]], (begin - base)[again], (end - base)[again])
            group = (anchor[fresh] >> np.uint64(40)).astype(np.int64) % groups
            fresh, group = fresh[np.argsort(group, kind="stable")], np.sort(group)
            cuts = np.searchsorted(group, np.arange(groups + 1))
            sides = (at - base) << 16 | (at - begin) << 8 | (end - at)
            rows = []
            for g, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
                if b > a:
                    own = fresh[a:b]
                    values = anchor[own], around[own], part.ids[doc[own]], keys[doc[own]], sides[own]
                    rows.append((g, *(x.tobytes() for x in values), None, None, None))
            for n, packed in spans.items():
                doc_id, key = int(part.ids[named[n]]), int(keys[named[n]])
                rows.append((doc_id % groups, *[b""] * 5, doc_id, key, packed))
            kinds = [pa.int64(), *[pa.binary()] * 5, pa.int64(), pa.int64(), pa.binary()]
            names = ["group", "anchor", "around", "ids", "keys", "places", "span_id", "span_key", "spans"]
            columns = zip(*rows) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    def meet(table: pa.Table) -> pa.Table:
        read = lambda name, kind: np.frombuffer(b"".join(table[name].to_pylist()), kind)
        anchor, around, places = read("anchor", np.uint64), read("around", np.uint64), read("places", np.int64)
        ids, keys = read("ids", np.int64), read("keys", np.int64)
        number, named = _numbered(ids, keys)
        at, left, right = places >> 16, places >> 8 & 255, places & 255
        first, again = _copies(number << 32 | at, around, anchor)
        spans = _spans(number[again], (at - left)[again], (at + right)[again])
        # Anchors with several surroundings: the first of each may still hold repeats.
        known = np.concatenate([[False], anchor[first][1:] == anchor[first][:-1]])[: len(first)]
        several = first[known | np.append(known[1:], False)[: len(known)]]
        order = several[np.argsort(number[several], kind="stable")]
        cuts = np.flatnonzero(np.concatenate([[True], np.diff(number[order]) != 0])) if len(order) else []
        wanted = np.stack([x[order] for x in (anchor.view(np.int64), at, left, right)], axis=1)
        rows = [(int(ids[named[n]]), int(keys[named[n]]), x, None) for n, x in spans.items()]
        rows += [x + (None,) for x in zip(*(table[c].to_pylist() for c in ("span_id", "span_key", "spans"))) if x[2] is not None]
        rows += [(int(ids[order[a]]), int(keys[order[a]]), None, wanted[a:b].tobytes()) for a, b in zip(cuts, [*cuts[1:], len(order)])]
        columns = zip(*rows) if rows else [[]] * 4
        kinds = pa.int64(), pa.int64(), pa.binary(), pa.binary()
        return pa.Table.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [*DOCUMENT, "spans", "open"])

    schema = "group long, anchor binary, around binary, ids binary, keys binary, places binary, span_id long, span_key long, spans binary"
    found = docs.mapInArrow(find, schema).groupBy("group").applyInArrow(meet, "doc_id long, text_key long, spans binary, open binary")
    found = staged(spark, found, "repeats_found")
    unsettled = found.where("open is not null").groupBy(DOCUMENT).agg(F.collect_list("open").alias("open"))
    bytes_open = found.agg(F.sum(F.length("open"))).first()[0] or 0
    index_groups = _groups(bytes_open // 32 * (BEFORE + LENGTH), GROUP_BYTES)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batch_slices(batches):
            data, starts = flat_bytes(batch.column("text"))
            rows = []
            for doc_id, key, start, lists in zip(*(batch.column(c).to_pylist() for c in DOCUMENT), starts.tolist(), batch.column("open").to_pylist()):
                wanted = np.frombuffer(b"".join(lists), np.int64).reshape(-1, 4)
                group = (wanted[:, 0].view(np.uint64) >> np.uint64(20)).astype(np.int64) % index_groups
                for g in np.unique(group).tolist():
                    own = wanted[group == g, 1:]
                    pieces = [data[start + a - b : start + a + c].tobytes() for a, b, c in own.tolist()]
                    rows.append((g, doc_id, key, (own[:, 0] - own[:, 1]).tobytes(), bytes([END]).join(pieces)))
            if rows:
                yield pa.RecordBatch.from_pydict(dict(zip(("group", *DOCUMENT, "begins", "pieces"), map(list, zip(*rows)))))

    def index(table: pa.Table) -> pa.Table:
        table = table.take(_numbered(*(table[c].to_numpy() for c in DOCUMENT))[1])
        begins = [np.frombuffer(x, np.int64) for x in table["begins"].to_pylist()]
        number = np.repeat(np.arange(len(begins)), [len(x) for x in begins])
        text = np.frombuffer(bytes([END]).join(table["pieces"].to_pylist()) + bytes([END]), np.uint8)
        ends = np.flatnonzero(text == END)
        starts = np.concatenate([[0], ends[:-1] + 1])
        piece = np.searchsorted(ends, np.arange(len(text)))
        place = np.arange(len(text)) - starts[piece] + np.concatenate(begins)[piece]
        order, common = match_lengths(text, ends, BEFORE + LENGTH)
        # Neighbours with LENGTH bytes in common hold one string; it stays where it comes first.
        cuts = np.flatnonzero(common < LENGTH)
        rank = number[piece] << 32 | place
        earliest = np.repeat(np.minimum.reduceat(rank[order], cuts), np.diff(np.append(cuts, len(text))))
        repeat = order[(rank[order] > earliest)]
        repeat = repeat[repeat + LENGTH <= ends[piece[repeat]]]
        spans = _spans(number[piece[repeat]], place[repeat], place[repeat] + LENGTH)
        found = table.select(DOCUMENT).take(pa.array(list(spans), pa.int64()))
        return found.append_column("spans", pa.array(list(spans.values()), pa.binary()))

    pieces = docs.join(unsettled, DOCUMENT).select(*DOCUMENT, "text", "open")
    pieces = pieces.mapInArrow(cut, "group long, doc_id long, text_key long, begins binary, pieces binary")
    indexed = pieces.groupBy("group").applyInArrow(index, "doc_id long, text_key long, spans binary")
    return found.where("spans is not null").select(*DOCUMENT, "spans").union(indexed)


def remove_repeats(docs: DataFrame, *carried: str, whole_characters: bool = False) -> DataFrame:
    """``doc_id``, ``n_bytes``, the removed ``begins`` and ``ends`` and the bytes ``kept`` of every
    document, and its columns ``carried``.

    A byte goes if a string of 100 bytes that covers it also starts earlier: in a document of
    smaller id, or before it in the same one. Null, empty and short texts stay as they are.
    Different texts of one id follow each other in the order of their hashes. Rows that agree in id
    and text are one document: each of them keeps what the others keep. With ``whole_characters`` a
    character goes only if all of its bytes do.
    """
    whole = documents(docs, *carried).withColumn("text_key", F.xxhash64("text"))
    spans = repeated_spans(whole.select(*DOCUMENT, "text")).groupBy(DOCUMENT).agg(F.collect_list("spans").alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batch_slices(batches):
            data, starts = flat_bytes(batch.column("text"))
            begins, ends, kept = [], [], []
            for a, b, lists in zip(starts.tolist(), starts[1:].tolist(), batch.column("spans").to_pylist()):
                edges = np.zeros(b - a + 1, np.int64)
                found = np.frombuffer(b"".join(lists or []), np.int64).reshape(-1, 2)
                np.add.at(edges, found[:, 0], 1)
                np.subtract.at(edges, found[:, 1], 1)
                gone = np.cumsum(edges) > 0
                if whole_characters and gone.any():
                    first = np.flatnonzero(np.append(data[a:b] & 0xC0 != 0x80, True))
                    first[0] = 0
                    gone = np.repeat(np.logical_and.reduceat(gone, first), np.diff(np.append(first, len(gone))))
                turns = np.flatnonzero(np.diff(np.concatenate([[False], gone])))
                begins.append(turns[::2])
                ends.append(turns[1::2])
                kept.append(data[a:b][~gone[:-1]].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(starts)), pa.array(begins, pa.list_(pa.int64())), pa.array(ends, pa.list_(pa.int64())), pa.array(kept, pa.binary())]
                + [batch.column(name) for name in carried],
                ["doc_id", "n_bytes", "begins", "ends", "kept", *carried],
            )

    schema = "doc_id long, n_bytes long, begins array<long>, ends array<long>, kept binary"
    schema += "".join(f", `{name}` {whole.schema[name].dataType.simpleString()}" for name in carried)
    return whole.join(spans, DOCUMENT, "left").mapInArrow(remove, schema)


def repeats_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of what is left."""
    removed = F.aggregate(F.zip_with("begins", "ends", lambda a, b: b - a), F.lit(0).cast("long"), lambda x, y: x + y)
    return remove_repeats(read_documents(spark, tables_dir)).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("begins").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
