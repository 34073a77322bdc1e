"""Subword pieces with the bytes of the original text that each one covers, and their decoding.

Text is normalised by the model's compiled character map: at each position the longest source
string in the map is replaced by its target. The source position of every normalised byte is kept,
so a piece found in the normalised text projects back to a span of the original.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from topicflow.llm.tables import batch_slices, documents, read_documents
from topicflow.llm.tokens import WordTable, pack

# Pieces and normalised text write a blank as this character.
BLANK = "▁"
PIECES_SCHEMA = "doc_id long, ids array<int>, begins array<int>, ends array<int>"


class CharacterMap:
    """A compiled map of source to target strings.

    The format: the length of a double-array trie in bytes (32 bits), the trie's 32-bit units, then
    the target strings, each ended by a zero byte. A trie unit holds its label in the low 8 bits, a
    flag for 'a key ends here' in bit 8, and the offset to its children in the bits from 10 on,
    shifted by 8 more if bit 9 is set. The leaf below a key's last unit holds the target's position.
    """

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4 : 4 + size], "<u4").tolist()
        self.targets = compiled[4 + size :]

    def longest_prefix(self, text: bytes, start: int) -> tuple[int, bytes] | None:
        """Length and target of the longest source string at ``start``, if any."""
        node, found = _child_offset(self.units[0]), None
        for at in range(start, len(text)):
            node ^= text[at]
            unit = self.units[node]
            if unit & 0x800000FF != text[at]:
                break
            node ^= _child_offset(unit)
            if unit >> 8 & 1:
                found = at + 1 - start, self.units[node] & 0x7FFFFFFF
        if found is None:
            return None
        return found[0], self.targets[found[1] : self.targets.index(b"\0", found[1])]

    def apply(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """Normalised bytes, and the position in ``text`` that each one and the end come from."""
        out, source, at = bytearray(), [], 0
        while at < len(text):
            length, target = self.longest_prefix(text, at) or (_char_length(text[at]), None)
            target = text[at : at + length] if target is None else target
            out += target
            source += [at] * len(target) if length != len(target) else range(at, at + length)
            at += length
        return bytes(out), np.array([*source, len(text)])


def _child_offset(unit: int) -> int:
    return unit >> 10 << ((unit & 1 << 9) >> 6)


def _char_length(first: int) -> int:
    return 1 if first < 0xC0 else 2 if first < 0xE0 else 3 if first < 0xF0 else 4


class PieceEncoder:
    """Encodes texts with one model, word by word: no piece reaches from one word into the next."""

    def __init__(self, path: str):
        self.model = SentencePieceProcessor(model_file=path)
        spec = sentencepiece_model_pb2.ModelProto()
        spec.ParseFromString(self.model.serialized_model_proto())
        rules = spec.normalizer_spec
        if not rules.add_dummy_prefix:
            raise ValueError("models without a blank before the first word are not supported")
        self.squeeze = rules.remove_extra_whitespaces
        self.map = CharacterMap(rules.precompiled_charsmap) if rules.precompiled_charsmap else None
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        apart = not any(BLANK in piece.lstrip(BLANK) for piece in pieces)
        self.words = re.compile(" *[^ ]+| +" if apart else "(?s).+")
        self.lengths = [
            1 if self.model.is_byte(i) else len(piece.replace(BLANK, " ").encode())
            for i, piece in enumerate(pieces)
        ]
        self.table = WordTable(self._encode_words)

    def _encode_words(self, words: list[str]) -> Iterable[bytes]:
        """Pairs of id and covered bytes. The model itself puts the first blank before a word."""
        unknown = self.model.unk_id()
        for word, ids in zip(words, self.model.encode([w[1:] for w in words], num_threads=1)):
            if word == " ":  # after the last word
                ids = [self.model.piece_to_id(BLANK)]
            lengths = [self.lengths[i] for i in ids]
            if unknown in ids:
                names = self.model.encode(word[1:], out_type=str)
                lengths = [len(name.replace(BLANK, " ").encode()) for name in names]
            yield pack(x for pair in zip(ids, lengths) for x in pair)

    def normalize(self, text: str) -> tuple[str, np.ndarray | None]:
        """Normalised text after a first blank, with the source position of each byte and the end;
        no positions if each byte comes from the same place as before."""
        if not text:
            return "", None
        if self.map is None and not self.squeeze and BLANK not in text:
            return " " + text, None
        raw = text.encode()
        out, source = self.map.apply(raw) if self.map else (raw, np.arange(len(raw) + 1))
        # The blank's own character counts as a blank: keep the first of its bytes.
        kept = np.ones(len(out), bool)
        for found in re.finditer(BLANK.encode(), out):
            kept[found.start() + 1 : found.end()] = False
        source = np.append(source[:-1][kept], source[-1])
        out = out.replace(BLANK.encode(), b" ")
        if self.squeeze:
            blank = np.frombuffer(out, np.uint8) == 32
            kept = ~(blank & np.concatenate([[True], blank[:-1]]))
            if kept.any() and blank[np.flatnonzero(kept)[-1]]:
                kept[np.flatnonzero(kept)[-1]] = False
            out = np.frombuffer(out, np.uint8)[kept].tobytes()
            source = np.append(source[:-1][kept], source[-1])
        return (" " + out.decode(), np.concatenate([source[:1], source])) if out else ("", None)

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Ids of each text, with the first byte and the end of the span that each covers."""
        normal = [self.normalize(text) for text in texts]
        packed = self.table.join([self.words.findall(text) for text, _ in normal])
        for (_, source), pairs in zip(normal, packed):
            ids, lengths = np.frombuffer(pairs, "<i4").reshape(-1, 2).T
            ends = np.cumsum(lengths)
            begins = ends - lengths
            if source is None:  # only the first blank is new
                yield ids, np.maximum(begins - 1, 0), ends - 1
            else:
                yield ids, source[begins], source[ends]


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    return PieceEncoder(path)


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """Piece ids of every document and the byte span ``[begin, end)`` of its text that each covers.

    A null or empty text has no pieces; repeated rows are encoded as often as they occur.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model)
        for batch in batch_slices(batches):
            found = list(encoder.encode(batch.column("text").to_pylist()))
            cuts = pa.array(np.cumsum([0, *(len(ids) for ids, _, _ in found)]), pa.int32())
            lists = [
                pa.ListArray.from_arrays(cuts, pa.array(np.concatenate(part), pa.int32()))
                for part in zip(*found)
            ]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *lists], ["doc_id", "ids", "begins", "ends"])

    return documents(docs).mapInArrow(encode, PIECES_SCHEMA)


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """``doc_id``, ``ids`` and the ``text`` that the ids decode to."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = piece_encoder(model).model
        for batch in batches:
            for row in range(0, batch.num_rows, 500):
                part = batch.slice(row, 500)
                texts = decoder.decode(part.column("ids").to_pylist(), num_threads=1)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")


def piece_digests(spark: SparkSession, tables_dir: str, model: str = "piece_bpe_32k.model") -> DataFrame:
    """Encode and decode every document; digests of its ids and of the decoded text."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], model)
    decoded = decode_pieces(encode_pieces(read_documents(spark, tables_dir), path), path)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
