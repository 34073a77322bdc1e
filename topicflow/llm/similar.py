"""Near-duplicate documents: a Jaccard join on word shingles with PartEnum signatures.

If the sets of two documents are similar enough, they differ in few shingles. Sizes fall into bands;
within a band all shingles are dealt over so many parts that the differing ones cannot touch every
part, and the content of each part (the enumerated subsets are single parts) is one signature. So
two similar sets share a signature, and only sets that do are compared. A similarity of 3/4 lets
sets of ``a`` and ``b`` shingles differ in at most ``(a + b) / 7``, so in at most a third of either.

If up to ``n`` parts differ, it is enough that each set gives its first ``n + 1`` signatures in an
order that all sets share. Parts with most shingles come first, as few other sets have them too.

A signature says little if it covers only shingles that many documents have. Such shingles are left
out of the parts first; that never adds a difference. A set that then fills no more parts than may
differ is dealt again with all its shingles, and if that fails as well, every shingle becomes a part.
Two similar sets meet at the first of these levels where one of them fills enough parts.

Documents with equal sets count as one, named by a hash of the set. Where many sets share a signature,
those that hold too many shingles alone to be similar to any other leave first. Of the rest, the one with
fewest such shingles is compared with all: it is nearest to what a group of edited copies has in common,
so it links most of them. Only sets that are then still apart from it are compared with the others, unless
what both share with it rules them out: two sets have in common no more than one of them shares with it,
and what the other holds beyond it, but not alone. Of 512 marked bits, two sets also differ in no more than
they differ in shingles.

In a crowd even these are too many to look at in pairs. All crowds around one component take one of their
first sets for all, so that a set is held against it once, however many crowds it is in. A set that is not
similar to that first one has too little in common with it to be similar to another of at least its size by
that alone: both must also hold a shingle that the first has not. So the crowd splits into the holders of
each such shingle, and only they are looked at in pairs, besides the few sets small enough to do without.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicflow.llm.components import connected
from topicflow.llm.hashing import FACTOR, mix, powers, running
from topicflow.llm.tables import TextSlice, documents, read_documents, text_slices
from topicflow.plans.common import staged

SHINGLE_WORDS = 5
# Shingles of at least ``COMMON`` documents of a sample of about this size are common. The sample
# steers how selective signatures are, not which pairs are found.
SAMPLE_DOCUMENTS, COMMON = 20_000, 3
LEAST_BINS_BITS = 6
# Shingles whose signatures are compared in one group, on average.
GROUP_SHINGLES = 1_500_000
# With more members than this, a meeting is a crowd: shingles are counted before members are compared.
CROWD = 8
# Pairs of sets whose shingles leave Python in one batch.
PAIRS_AT_ONCE = 256
MARKS = [f"marks_{n}" for n in range(8)]


def shingle_sets(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of all documents as (row of the document, hash), in that order.

    Words are what white space separates, A-Z lower-cased. A shingle is five words in a row, or all
    words of a shorter text.
    """
    data = part.data
    lower = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    # Documents touch in the array, so a word also begins where its document does.
    first = np.zeros(len(data) + 1, bool)
    first[part.starts] = True
    begins = np.flatnonzero(~blank & (np.concatenate([[True], blank[:-1]]) | first[:-1]))
    ends = np.flatnonzero(~blank & (np.concatenate([blank[1:], [True]]) | first[1:])) + 1
    up, down = powers(len(data))
    total = running((lower + np.uint64(1)) * up[: len(data)])
    words = mix((total[ends] - total[begins]) * down[begins])
    doc = np.searchsorted(part.starts, begins, "right") - 1
    counts = np.bincount(doc, minlength=len(part.ids))
    shingles = np.zeros(len(words), np.uint64)
    left = np.repeat(np.cumsum(counts), counts) - np.arange(len(words))  # words up to the text's end
    for ahead in range(SHINGLE_WORDS):
        inside = left > ahead
        shingles[inside] = mix(shingles[inside] * np.uint64(FACTOR) + words[np.flatnonzero(inside) + ahead])
    whole = (left >= SHINGLE_WORDS) | ((counts[doc] < SHINGLE_WORDS) & (left == counts[doc]))
    doc, shingles = doc[whole], shingles[whole]
    order = np.lexsort((shingles, doc))
    doc, shingles = doc[order], shingles[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (shingles[1:] != shingles[:-1])
    return doc[new], shingles[new]


def set_names(doc: np.ndarray, shingles: np.ndarray, count: int) -> np.ndarray:
    """A hash of each of ``count`` documents' shingle sets. Among ten billion sets, about three pairs
    share one by chance."""
    ends = np.searchsorted(doc, np.arange(count + 1))
    sums = running(mix(shingles + np.uint64(1)))
    return mix(sums[ends[1:]] - sums[ends[:-1]]).view(np.int64)


def set_marks(doc: np.ndarray, shingles: np.ndarray, count: int) -> np.ndarray:
    """64 bits for each of ``MARKS`` and document; every shingle turns one bit over."""
    marks = np.zeros((count, len(MARKS)), np.uint64)
    column, bit = shingles % np.uint64(len(MARKS)), (shingles >> np.uint64(32)) % np.uint64(64)
    np.bitwise_xor.at(marks, (doc, column.astype(np.int64)), np.uint64(1) << bit)
    return marks.view(np.int64)


def distinct_sets(part: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names of the different sets in a slice, and their shingles as (row of the set, hash)."""
    doc, shingles = shingle_sets(part)
    names, first = np.unique(set_names(doc, shingles, len(part.ids)), return_index=True)
    place = np.full(len(part.ids), -1)
    place[np.sort(first)] = np.arange(len(first))
    kept = place[doc] >= 0
    return names[np.argsort(first)], place[doc[kept]], shingles[kept]


def _first(owner: np.ndarray, signature: np.ndarray, weight: np.ndarray, most: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first ``most[owner] + 1`` signatures of each owner, heaviest first."""
    order = np.lexsort((signature, -weight, owner))
    owner, signature = owner[order], signature[order]
    rank = np.arange(len(owner)) - np.searchsorted(owner, owner)
    kept = rank <= most[owner]
    return owner[kept], signature[kept]


def _deal(doc: np.ndarray, shingles: np.ndarray, parts: np.ndarray, salt: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deal shingles over ``parts[doc]`` parts: document, signature and number of shingles of each
    part with content."""
    first = np.concatenate([[0], np.cumsum(parts)])
    mixed = mix(shingles + np.uint64(FACTOR))
    at = first[doc] + (mixed % parts[doc].astype(np.uint64)).astype(np.int64)
    # Sums of 32-bit halves stay exact in doubles.
    low = np.bincount(at, (shingles & np.uint64(0xFFFFFFFF)) + np.uint64(1), first[-1]).astype(np.uint64)
    high = np.bincount(at, shingles >> np.uint64(32), first[-1]).astype(np.uint64)
    full = np.flatnonzero(low)
    owner = np.searchsorted(first, full, "right") - 1
    place = (full - first[owner]).astype(np.uint64) + (salt[owner].astype(np.uint64) << np.uint64(32))
    signature = mix(mix(low[full] + mix(high[full])) + mix(place))
    return owner, signature, np.bincount(at, minlength=first[-1])[full]


def signatures(doc: np.ndarray, shingles: np.ndarray, count: int, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Document and signature, such that similar sets of ``count`` documents share one."""
    sizes = np.bincount(doc, minlength=count)
    band = np.frexp(np.maximum(sizes, 1))[1] - 1  # 2**band <= size
    rare = ~np.isin(shingles, common)
    found = []
    # A set takes part in its own band and, if a smaller set of the band below can be similar, there.
    for lower in (0, 1):
        own = (sizes > 0) if not lower else (sizes > 0) & (band > 0) & (3 * sizes <= 4 << band)
        level = band - lower
        parts = np.where(own, np.ceil(0.8 * 2.0**level).astype(np.int64) + 8, 0)
        # Partners have up to 4/3 of a set's size.
        most = sizes // 3
        for number, kept in enumerate((rare, np.ones(len(doc), bool))):
            kept = kept & own[doc]
            owner, signature, weight = _deal(doc[kept], shingles[kept], parts, level * 4 + number)
            found.append(_first(owner, signature, weight, most))
            own = own & (np.bincount(owner, minlength=count) <= most)
            parts = np.where(own, parts, 0)
        single = own[doc]
        signature = mix(shingles[single] + np.uint64(1) + level[doc[single]].astype(np.uint64))
        found.append(_first(doc[single], signature, np.ones(len(signature), int), most))
    return np.concatenate([d for d, _ in found]), np.concatenate([s for _, s in found])


def _common_shingles(docs: DataFrame, total: int) -> np.ndarray:
    """Shingles that several of a sample of the ``total`` documents hold."""
    drawn = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(max(1, total))) < SAMPLE_DOCUMENTS)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            yield pa.RecordBatch.from_pydict({"shingle": shingle_sets(part)[1].view(np.int64)})

    counts = drawn.mapInArrow(spread, "shingle long").groupBy("shingle").count()
    return counts.where(F.col("count") >= COMMON).select("shingle").toPandas()["shingle"].to_numpy(np.int64).view(np.uint64)


def _meetings(docs: DataFrame, total: int, total_shingles: int) -> DataFrame:
    """Groups of sets that share a signature (``meeting``, ``member``), equal groups once."""
    common = docs.sparkSession.sparkContext.broadcast(_common_shingles(docs, total))
    groups = max(1, total_shingles // GROUP_SHINGLES)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            names, row, shingles = distinct_sets(part)
            row, signature = signatures(row, shingles, len(names), common.value)
            group = (signature >> np.uint64(40)).astype(np.int64) % groups
            order = np.argsort(group, kind="stable")
            cuts = np.searchsorted(group[order], np.arange(groups + 1))
            low, high = signature.astype("<u4")[order], (signature >> np.uint64(32)).astype(np.uint8)[order]
            names = names[row[order]]
            rows = [(g, low[a:b].tobytes(), high[a:b].tobytes(), names[a:b].tobytes()) for g, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]
            if rows:
                yield pa.RecordBatch.from_pydict(dict(zip(("group", "low", "high", "names"), map(list, zip(*rows)))))

    def meet(table: pa.Table) -> pa.Table:
        read = lambda name, kind: np.frombuffer(b"".join(table[name].to_pylist()), kind)
        signature = read("low", "<u4").astype(np.uint64) | read("high", np.uint8).astype(np.uint64) << np.uint64(32)
        names = read("names", np.int64)
        order = np.lexsort((names, signature))
        signature, names = signature[order], names[order]
        new = np.concatenate([[True], (signature[1:] != signature[:-1]) | (names[1:] != names[:-1])])
        signature, names = signature[new], names[new]
        starts = np.flatnonzero(np.concatenate([[True], signature[1:] != signature[:-1]]))
        sizes = np.diff(np.append(starts, len(names)))
        members = np.add.reduceat(mix(names.view(np.uint64) + np.uint64(FACTOR)), starts)
        shared = np.flatnonzero(sizes > 1)
        shared = shared[np.unique(members[shared], return_index=True)[1]]
        rows = np.repeat(starts[shared] - np.cumsum(sizes[shared]) + sizes[shared], sizes[shared]) + np.arange(sizes[shared].sum())
        return pa.table({"meeting": np.repeat(members[shared], sizes[shared]).view(np.int64), "member": names[rows]})

    signed = docs.mapInArrow(sign, "group long, low binary, high binary, names binary")
    return signed.groupBy("group").applyInArrow(meet, "meeting long, member long").distinct()


def _likely(docs: DataFrame, members: DataFrame) -> DataFrame:
    """All ``docs`` that are ``members`` and few others, found without shuffling any text.

    Members are marked in 2**25 bits by hash of the id, at most 1024 rows of 4 KB whatever their number.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 25))
    marks = members.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")
    )
    bit = F.bitmap_bit_position(place)
    byte = F.substring("bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))
    marked = F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (bit % 8).cast("int")) == 1
    placed = docs.withColumn("bucket", F.bitmap_bucket_number(place))
    return placed.join(F.broadcast(marks), "bucket").where(marked).select(docs.columns)


def _sets(docs: DataFrame, sets: DataFrame, pairs: DataFrame, column: str, pack: Callable[..., list[bytes]]) -> DataFrame:
    """``member``, ``size`` and packed ``column`` of the sets in ``pairs``, and of few others."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            names, row, shingles = distinct_sets(part)
            sizes = np.bincount(row, minlength=len(names))
            yield pa.RecordBatch.from_pydict({"member": names, "size": sizes, column: pack(row, shingles, sizes)})

    members = pairs.select(F.explode(F.array("a", "b")).alias("member")).distinct().join(sets, "member")
    found = _likely(docs, members.select("doc_id")).mapInArrow(spread, f"member long, size long, {column} binary")
    return found.dropDuplicates(["member"])


def _comparable(docs: DataFrame, meetings: DataFrame) -> DataFrame:
    """``meetings`` with the number of shingles that no other member of a crowd holds (``own``) and whether
    the meeting is a ``crowd``, without the members of crowds that have too many of them.

    Sets of ``a`` and ``b`` shingles are similar if they share ``3 * (a + b) / 7`` or more, and a set can
    share only what is not its own. No set similar to it has less than 3/4 of its size.
    """

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            names, row, shingles = distinct_sets(part)
            yield pa.RecordBatch.from_pydict({"member": names[row], "shingle": shingles.view(np.int64)})

    counted = meetings.groupBy("meeting").agg(F.min("size").alias("least"), F.count("*").alias("members"))
    placed = meetings.join(counted, "meeting")
    crowds = placed.where(F.col("members") > CROWD)
    held = _likely(docs, crowds.select("doc_id")).mapInArrow(spread, "member long, shingle long")
    held = held.groupBy("shingle").agg(F.min("member").alias("member"), F.max("member").alias("last"))
    own = held.where("member = last").groupBy("member").agg(F.count("*").alias("own"))
    placed = placed.join(own, "member", "left").withColumn("own", F.coalesce("own", F.lit(0)))
    fits = 28 * (F.col("size") - F.col("own")) >= 12 * F.col("size") + 3 * F.greatest(4 * F.col("least"), 3 * F.col("size"))
    placed = placed.where((F.col("members") <= CROWD) | fits)
    return placed.select("meeting", "member", "size", "own", (F.col("members") > CROWD).alias("crowd"))


def _sketch(doc: np.ndarray, shingles: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    """Each set's numbers of shingles by hash, up to 255, in a quarter to half as many bins.

    The number of bins is a power of two, so that a sketch can be folded to the length of another.
    """
    bins = 1 << np.maximum(np.frexp(np.maximum(sizes, 1))[1] - 2, LEAST_BINS_BITS).astype(np.int64)
    ends = np.cumsum(bins)
    at = (ends - bins)[doc] + (shingles % bins[doc].astype(np.uint64)).astype(np.int64)
    counts = np.minimum(np.bincount(at, minlength=bins.sum()), 255).astype(np.uint8)
    return [counts[a:b].tobytes() for a, b in zip(ends - bins, ends)]


def _differences(left: bytes, right: bytes) -> int:
    """At least so many shingles are in one of two sketched sets only."""
    left, right = (np.frombuffer(x, np.uint8).astype(np.int64) for x in (left, right))
    bins = min(len(left), len(right))
    return int(np.abs(left.reshape(-1, bins).sum(axis=0) - right.reshape(-1, bins).sum(axis=0)).sum())


def _short(doc: np.ndarray, shingles: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    """Each set's shingles in 40 bits: two sets of a million then agree by chance in about one."""
    short = shingles.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5]
    ends = np.cumsum(sizes)
    return [short[a:b].tobytes() for a, b in zip(ends - sizes, ends)]


def _beside(pairs: DataFrame, found: DataFrame, column: str) -> DataFrame:
    """``pairs`` with ``column`` of ``found`` as ``left`` (of ``a``) and ``right`` (of ``b``), and both sizes."""
    for key, name in (("a", "left"), ("b", "right")):
        side = found.select(F.col("member").alias(key), F.col(column).alias(name), F.col("size").alias(f"{name}_size"))
        pairs = pairs.join(side, key)
    return pairs


def _unpack(short: bytes) -> np.ndarray:
    """Shingles that ``_short`` packed."""
    return np.pad(np.frombuffer(short, np.uint8).reshape(-1, 5), ((0, 0), (0, 3))).view("<u8").ravel()


def _compared(pairs: DataFrame, docs: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) of ``sets``, how many shingles they share (``least`` and ``most``), and
    whether their similarity is 3/4 or more (``linked``).

    Sketches rule out most others first: two sets differ in at least as many shingles as their
    sketches do. Only of the pairs that are left the shared shingles are counted.
    """

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sketches = zip(batch.column("left").to_pylist(), batch.column("right").to_pylist())
            differ = np.array([_differences(*pair) for pair in sketches], np.int64)
            sizes = batch.column("left_size").to_numpy() + batch.column("right_size").to_numpy()
            yield batch.select(["a", "b"]).append_column("most", pa.array((sizes - differ) // 2)).append_column("close", pa.array(7 * differ <= sizes))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, linked = [], []
            for left, right in zip(batch.column("left"), batch.column("right")):
                both = np.sort(_unpack(left.as_py() + right.as_py()))
                shared = np.count_nonzero(both[1:] == both[:-1])
                counts.append(shared)
                linked.append(100 * shared >= 75 * (len(both) - shared))
            counts = pa.array(counts, pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), counts, counts, pa.array(linked, pa.bool_())], ["a", "b", "least", "most", "linked"])

    sketched = _beside(pairs, _sets(docs, sets, pairs, "sketch", _sketch), "sketch")
    sketched = staged(docs.sparkSession, sketched.mapInArrow(near, "a long, b long, most long, close boolean"), "shingle_close")
    close = sketched.where("close").select("a", "b")
    counted = _beside(close, _sets(docs, sets, close, "shingles", _short), "shingles")
    counted = counted.mapInArrow(compare, "a long, b long, least long, most long, linked boolean")
    return counted.union(sketched.where("not close").select("a", "b", F.lit(0).cast("long"), "most", F.lit(False)))


def _central(crowds: DataFrame, sets: DataFrame) -> DataFrame:
    """One ``head`` for all crowds of a ``main`` component, with its ``head_size``: the one that most members met."""
    met = crowds.groupBy("main", "head").agg(F.count("*").alias("met"))
    central = met.groupBy("main").agg(F.max_by("head", F.struct("met", "head")).alias("head"))
    return central.join(sets.select(F.col("member").alias("head"), F.col("size").alias("head_size")), "head")


def _past_head(crowds: DataFrame, docs: DataFrame, sets: DataFrame) -> DataFrame:
    """``crowds`` with how many shingles ``member`` and ``head`` share (``most``), and the others of the member
    (``shingles``)."""

    def lacking(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), PAIRS_AT_ONCE):
                part = batch.slice(start, PAIRS_AT_ONCE)
                sides = zip(part.column("left"), part.column("right"))
                extra = [np.setdiff1d(_unpack(b.as_py()), _unpack(a.as_py())).astype(np.int64) for a, b in sides]
                counts = np.array([len(x) for x in extra])
                ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                most = part.column("right_size").to_numpy() - counts
                shingles = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(extra)))
                yield pa.RecordBatch.from_arrays([part.column("a"), part.column("b"), pa.array(most), shingles], ["head", "member", "most", "shingles"])

    pairs = crowds.select(F.col("head").alias("a"), F.col("member").alias("b"))
    held = _beside(pairs, _sets(docs, sets, pairs, "shingles", _short), "shingles")
    held = held.mapInArrow(lacking, "head long, member long, most long, shingles array<long>")
    return crowds.join(held, ["head", "member"])


def _split(crowds: DataFrame) -> DataFrame:
    """Smaller meetings for the members of ``crowds``, such that similar sets of different components still meet.

    ``crowds`` has each ``member`` once for its ``head``, with the number of shingles that both share. A
    member apart from the head shares less than 3/7 of both sizes with it. So two similar sets, one of
    them apart, have at least ``need`` shingles in common that the head lacks, or one is small. As many
    but one of the most frequent such shingles can be left out of each set, in an order that all share.

    That takes a row for every such shingle. Where pairs with the members apart are no more than these, all
    members meet at once.
    """
    apart = F.col("component") != F.col("main")
    spare = 7 * F.col("most") - 3 * F.col("size")  # three times the size of the largest set similar by ``most`` alone
    bounds = crowds.groupBy("head").agg(
        F.min("size").alias("least"),
        F.max(F.when(apart, spare)).alias("reach"),
        (F.count("*") * F.count_if(apart) <= F.sum(F.size("shingles"))).alias("few"),
    )
    crowds = crowds.join(bounds, "head")
    few, crowds = crowds.where("few").withColumn("meeting", F.col("head")), crowds.where("not few")
    small = crowds.where((spare >= 3 * F.col("least")) & (apart | (3 * F.col("size") <= F.col("reach"))))
    # Those that hold one of these shingles both meet again below.
    small = small.withColumn("meeting", F.col("head")).withColumn("beyond", F.lit(0).cast("long"))

    need = F.greatest(F.lit(1), F.ceil((3 * (F.col("size") + F.col("least"))) / 7) - F.col("most"))
    held = crowds.select("head", "member", "component", need.alias("need"), F.explode("shingles").alias("shingle"))
    holders = held.groupBy("head", "shingle").agg(
        F.count("*").alias("holders"), F.bit_xor(F.xxhash64("member")).alias("members"), (F.min("component") < F.max("component")).alias("mixed")
    )
    # Shingles with equal holders, such as those around one edited word, count as one that weighs more.
    alike = holders.where("mixed").groupBy("head", "members", "holders").agg(F.min("shingle").alias("shingle"), F.count("*").alias("weight"))
    frequent = Window.partitionBy("head", "member").orderBy(F.desc("holders"), "shingle").rowsBetween(Window.unboundedPreceding, 0)
    held = held.join(alike, ["head", "shingle"]).withColumn("so_far", F.sum("weight").over(frequent)).where("so_far >= need")
    met = held.select("head", "member", F.xxhash64("head", "shingle").alias("meeting"))
    return crowds.join(met, ["head", "member"]).unionByName(small).unionByName(few)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document that has an id.

    Documents whose shingle sets have a Jaccard similarity of 3/4 or more are linked; a component
    is what links connect, named by its smallest id. A text without words, an empty or null one
    included, has no shingles and is linked with nothing. Other texts that share an id are linked.
    Long texts are compared whole. No documents give no rows.
    """
    spark, docs = docs.sparkSession, documents(docs)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            doc, shingles = shingle_sets(part)
            sizes, names = np.bincount(doc, minlength=len(part.ids)), set_names(doc, shingles, len(part.ids))
            marks = dict(zip(MARKS, set_marks(doc, shingles, len(part.ids)).T))
            yield pa.RecordBatch.from_pydict({"doc_id": part.ids, "n_shingles": sizes, "member": names, **marks})

    columns = ", ".join(f"{name} long" for name in ("doc_id", "n_shingles", "member", *MARKS))
    measured = staged(spark, docs.mapInArrow(measure, columns), "shingle_counts")
    filled = measured.where("n_shingles > 0")
    marked = filled.groupBy("member").agg(
        F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("size"), F.count("*").alias("copies"), *(F.max(m).alias(m) for m in MARKS)
    )
    marked = staged(spark, marked, "shingle_sets")
    sets = marked.drop(*MARKS)

    total, total_shingles = measured.agg(F.count("*"), F.coalesce(F.sum("n_shingles"), F.lit(0))).first()
    meetings = staged(spark, _meetings(docs, total, total_shingles).join(sets, "member"), "shingle_meetings")
    meetings = staged(spark, _comparable(docs, meetings), "shingle_comparable")

    # First compare every member of a meeting with the one that has fewest shingles of its own: that
    # joins groups of copies without looking at all of their pairs.
    heads = meetings.groupBy("meeting").agg(F.min(F.struct("own", "member", "size")).alias("head"))
    fits = lambda a, b: 3 * F.greatest(a, b) <= 4 * F.least(a, b)
    pairs = meetings.join(heads, "meeting").where(F.col("member") != F.col("head.member")).where(fits(F.col("size"), F.col("head.size")))
    pairs = pairs.select(F.least("member", "head.member").alias("a"), F.greatest("member", "head.member").alias("b"))
    pairs = staged(spark, pairs.distinct(), "shingle_pairs")

    same_id = filled.groupBy("doc_id").agg(F.min("member").alias("a"), F.max("member").alias("last")).where("a < last")
    same_id = filled.join(same_id, "doc_id").where("member != a").select("a", F.col("member").alias("b")).distinct()
    compared = staged(spark, _compared(pairs, docs, sets), "shingle_links")
    links = compared.where("linked").select("a", "b").union(same_id)

    # Then compare the members that are still apart from it with all others.
    groups = connected(links).withColumnRenamed("node", "member")
    placed = meetings.join(groups, "member", "left").withColumn("component", F.coalesce("component", "member"))
    main = placed.groupBy("meeting").agg(
        F.min_by("component", F.struct("own", "member")).alias("main"),
        F.min(F.struct("own", "member")).getField("member").alias("head"),
        F.min_by("size", F.struct("own", "member")).alias("head_size"),
        F.min("component").alias("low"),
        F.max("component").alias("high"),
    )
    apart = placed.join(main.where("low < high"), "meeting").where("member != head")
    apart = apart.withColumns({"a": F.least("member", "head"), "b": F.greatest("member", "head")}).join(compared, ["a", "b"], "left")
    # What a set may share with the head, and what it may share with others of the crowd beyond that.
    beyond = F.col("size") - F.coalesce("least", F.lit(0)) - F.when(F.col("crowd"), F.col("own")).otherwise(0)
    most = F.coalesce("most", F.least("size", "head_size")).alias("most")
    apart = staged(spark, apart.select("meeting", "head", "crowd", "member", "size", "component", "main", "own", most, beyond.alias("beyond")), "shingle_apart")
    # Crowds of one component take one of their heads for all, so that a member meets it once.
    crowds = apart.where("crowd")
    crowds = crowds.drop("meeting", "head", "most").join(_central(crowds, sets), "main").where("member != head").dropDuplicates(["head", "member"])
    crowds = staged(spark, _past_head(crowds, docs, sets), "shingle_beyond")
    near = 7 * F.col("most") >= 3 * (F.col("size") + F.col("head_size"))
    late = crowds.where(near & (F.col("component") != F.col("main"))).select(F.col("head").alias("a"), F.col("member").alias("b"))
    crowds = crowds.withColumn("component", F.when(near, F.col("main")).otherwise(F.col("component")))
    crowds = crowds.withColumn("beyond", F.col("size") - F.col("most") - F.col("own"))
    columns = ["meeting", "member", "size", "component", "main", "most", "beyond"]
    apart = apart.where("not crowd").select(columns).union(_split(crowds).select(columns))
    apart = staged(spark, apart.join(marked.select("member", *MARKS), "member"), "shingle_split")
    left, right = (apart.select("meeting", *(F.col(c).alias(f"{side}_{c}") for c in apart.columns if c != "meeting")) for side in ("a", "b"))
    differ = sum((F.bit_count(F.col(f"a_{m}").bitwiseXOR(F.col(f"b_{m}"))) for m in MARKS), F.lit(0))
    once = (F.col("b_component") == F.col("b_main")) | (F.col("a_member") < F.col("b_member"))
    rest = left.where("a_component != a_main").join(right, "meeting").where("a_component != b_component").where(once)
    share = F.least(F.col("a_most") + F.col("b_beyond"), F.col("b_most") + F.col("a_beyond"))
    rest = rest.where(7 * share >= 3 * (F.col("a_size") + F.col("b_size")))
    rest = rest.where(fits(F.col("a_size"), F.col("b_size")) & (7 * differ <= F.col("a_size") + F.col("b_size")))
    rest = rest.select(F.least("a_member", "b_member").alias("a"), F.greatest("a_member", "b_member").alias("b"))
    rest = staged(spark, rest.distinct().join(pairs, ["a", "b"], "left_anti"), "shingle_rest")
    late = staged(spark, late.union(_compared(rest, docs, sets).where("linked").select("a", "b")), "shingle_late")

    # These links are few, and join whole components.
    for end in ("a", "b"):
        late = late.join(groups.select(F.col("member").alias(end), F.col("component").alias(f"{end}_component")), end, "left")
    late = late.select(F.coalesce("a_component", "a").alias("a"), F.coalesce("b_component", "b").alias("b"))
    joined = connected(late).select("node", F.col("component").alias("joined"))
    groups = sets.join(groups, "member", "left").withColumn("node", F.coalesce("component", "member")).join(joined, "node", "left")
    groups = groups.where("copies > 1 or component is not null or joined is not null").withColumn("component", F.coalesce("joined", "node"))
    groups = staged(spark, groups.select("member", "doc_id", "component"), "shingle_groups")
    smallest = groups.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = groups.join(smallest, "component").select("member", "component_id")
    found = measured.withColumn("member", F.when(F.col("n_shingles") > 0, F.col("member"))).join(named, "member", "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of shingles and its group of near-duplicates."""
    return near_duplicates(read_documents(spark, tables_dir))
