"""Token files for training: flat unsigned ids, 64-bit document offsets, read through a memory map.

A token folder holds three files for each part, all little-endian: ``<part>.ids`` (the ids of its
documents one after another, 16 bits each if the vocabulary allows, else 32), ``<part>.offsets``
(where each document starts within the part, and the end; unsigned 64 bits) and ``<part>.docs``
(document ids, signed 64 bits). Parts follow each other in document order. A part's base, the
number of ids before it, is the prefix sum of the counts of the parts before.
"""

from __future__ import annotations

import os
import posixpath
import uuid
import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from topicflow.llm.tables import batch_slices, documents, read_documents
from topicflow.llm.tokens import word_encoder
from topicflow.streaming.paths import run_folder

END_ID = 1
PART_SCHEMA = "part int, name string, n_docs long, n_tokens long"
DIGEST_SCHEMA = "doc_id long, start long, n_tokens long, ids_crc32 long"


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``folder`` and the path in it; local files are memory-mapped when read."""
    path = folder.removeprefix("file://") if folder.startswith("file:") else folder
    if "://" not in path:
        return fs.LocalFileSystem(use_mmap=True), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


def write_tokens(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID, id_type: str = "<u2"
) -> list[dict]:
    """Encode ``docs`` into a token folder and return its parts in order, each with its base.

    Every document ends with ``end_id``; a null or empty text is that id alone. Documents that
    share an id are all written, in text order. No documents give no parts. A part's name is new in
    every attempt at its task, so a task that is lost and run again leaves no half-written part in use.
    """
    store_of = folder

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(tokenizer)
        store, root = _store(store_of)
        part = TaskContext.get().partitionId()
        name = f"{part:06d}-{uuid.uuid4().hex}"
        lengths, ids = [], []
        with store.open_output_stream(f"{root}/{name}.ids") as out:
            for batch in batch_slices(batches):
                packed = encode(batch.column("text").to_pylist())
                lengths += [len(x) // 4 + 1 for x in packed]
                ids.append(batch.column("doc_id").to_numpy())
                end = np.array([end_id], "<u4").tobytes()
                flat = np.frombuffer(b"".join(y for x in packed for y in (x, end)), "<u4")
                if len(flat) and flat.max() > np.iinfo(id_type).max:
                    raise ValueError(f"token id {flat.max()} does not fit {id_type}")
                out.write(flat.astype(id_type).tobytes())
        offsets = np.concatenate([[0], np.cumsum(lengths)]).astype("<u8")
        for suffix, values in (("offsets", offsets), ("docs", np.concatenate([*ids, []]).astype("<i8"))):
            with store.open_output_stream(f"{root}/{name}.{suffix}") as out:
                out.write(values.tobytes())
        rows = {"part": [part], "name": [name], "n_docs": [len(lengths)], "n_tokens": [int(offsets[-1])]}
        yield pa.RecordBatch.from_pydict(rows, pa.schema([("part", pa.int32()), ("name", pa.string()), ("n_docs", pa.int64()), ("n_tokens", pa.int64())]))

    store, root = _store(folder)
    store.create_dir(root, recursive=True)
    ordered = documents(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    # One row for each part: as many as tasks, however many documents.
    parts = sorted((r.asDict() for r in ordered.mapInArrow(write, PART_SCHEMA).collect()), key=lambda r: r["part"])
    parts = [p for p in parts if p["n_docs"]]
    bases = accumulate((p["n_tokens"] for p in parts), initial=0)
    return [p | {"base": base, "id_type": id_type} for p, base in zip(parts, bases)]


def open_part(folder: str, part: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A part's ids, global document offsets and document ids, mapped rather than read where local."""
    store, root = _store(folder)

    def mapped(suffix: str, kind: str) -> np.ndarray:
        with store.open_input_file(f"{root}/{part['name']}.{suffix}") as file:
            return np.frombuffer(file.read_buffer(), kind)

    return mapped("ids", part["id_type"]), mapped("offsets", "<u8") + np.uint64(part["base"]), mapped("docs", "<i8")


def digest_tokens(spark: SparkSession, folder: str, parts: list[dict]) -> DataFrame:
    """Read a token folder back: each document's start, number of ids and checksum of its ids."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number in batch.column("id").to_pylist():
                part = parts[number]
                ids, starts, docs = open_part(folder, part)
                cuts = (starts - np.uint64(part["base"])).astype(np.int64)
                sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(cuts[:-1], cuts[1:])]
                yield pa.RecordBatch.from_pydict(
                    {"doc_id": docs, "start": starts[:-1].astype(np.int64), "n_tokens": np.diff(cuts), "ids_crc32": np.array(sums, np.int64)}
                )

    return spark.range(0, len(parts), 1, max(1, len(parts))).mapInArrow(digest, DIGEST_SCHEMA)


def token_file_digests(
    spark: SparkSession, tables_dir: str, tokenizer: str = "word_bpe_49k.json"
) -> DataFrame:
    """Write all documents as token files and report, from the files, where each document lies."""
    folder = posixpath.join(run_folder(spark, "token_files"), "tokens")
    path = os.path.join(os.environ["TOKENIZER_DIR"], tokenizer)
    return digest_tokens(spark, folder, write_tokens(read_documents(spark, tables_dir), folder, path))
