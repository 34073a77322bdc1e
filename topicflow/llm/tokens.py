"""Token ids of whole texts, encoded word by word.

The vocabularies split text at white space before they merge anything, so a text's ids are the ids
of its words in order. Natural text repeats its words; each worker encodes a word once and keeps it.
"""

from __future__ import annotations

import json
import re
import unicodedata
from array import array
from collections.abc import Callable, Iterable
from functools import lru_cache

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

WORDS_KEPT = 700_000

# How byte-level vocabularies split a text before merging.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# How the lower-case vocabulary splits one, with Python's idea of a letter.
LOWER_CASE_PATTERN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
# White space other than blank, tab and line ends; whether it separates words depends on the library.
_RARE_SPACE = re.compile(r"[^\S \t\n\r]")
_SPACED_WORD = re.compile(r"[ \t\n\r]*[^ \t\n\r]+|[ \t\n\r]+")


def pack(ids: Iterable[int]) -> bytes:
    """Ids as unsigned 32-bit integers."""
    return array("I", ids).tobytes()


class WordTable(dict):
    """Packed ids by word; ``encode`` gets the words of a batch that are not in it yet."""

    def __init__(self, encode: Callable[[list[str]], Iterable[bytes]], limit: int = WORDS_KEPT):
        super().__init__()
        self.encode, self.limit = encode, limit

    def join(self, texts: list[list[str]]) -> list[bytes]:
        """The packed ids of each text, given as its words."""
        if len(self) > self.limit:
            self.clear()
        new = [word for word in set().union(*texts) if word not in self]
        self.update(zip(new, self.encode(new)))
        return [b"".join(map(self.__getitem__, words)) for words in texts]


def _ranks(path: str) -> tuple[dict[str, int], list[str], dict[str, int]]:
    """A byte-level vocabulary file: ids by token, its special tokens, and the byte that each
    character of a token stands for.

    A byte is written as the character of that code if that is printable; the others, in order, as
    the characters from 256 on.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    special = [token["content"] for token in spec["added_tokens"]]
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    return {t: i for t, i in spec["model"]["vocab"].items() if t not in special}, special, byte_of


def _cut(ids: np.ndarray, ends: np.ndarray, drop: int = 0) -> Iterable[bytes]:
    """Packed ids up to each end, without the last ``drop`` of each."""
    flat = ids.astype("<u4").tobytes()
    starts = [0, *ends.tolist()]
    return (flat[4 * a : 4 * (b - drop)] for a, b in zip(starts, starts[1:]))


@lru_cache(maxsize=4)
def word_encoder(path: str) -> Callable[[list[str]], list[bytes]]:
    """Encoder for a lower-case vocabulary that drops white space and marks the ends of words.

    Plain words go through a faster encoder of the same vocabulary, in which a zero byte stands for
    the end of a word; words with control characters, or with letters whose lower case depends on
    their place, go through the tokenizer itself.
    """
    tokenizer = Tokenizer.from_file(path)
    vocabulary, special, byte_of = _ranks(path)
    end = "</w>"
    ranks = {
        bytes(byte_of[c] for c in token.removesuffix(end)) + b"\0" * token.endswith(end): rank
        for token, rank in vocabulary.items()
    }
    fast = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})
    ends_word = np.zeros(max(ranks.values()) + 1, bool)
    ends_word[[rank for token, rank in ranks.items() if len(token) > 1 and token.endswith(b"\0")]] = True

    def encode(words: list[str]) -> Iterable[bytes]:
        plain = [w for w in words if w.isprintable() and (w.isascii() or w.isalpha()) and "Σ" not in w and "<|" not in w]
        split = [LOWER_CASE_PATTERN.findall(unicodedata.normalize("NFC", w).lower()) for w in plain]
        ids = fast.encode_to_numpy("".join(p + "\0" for pieces in split for p in pieces))
        ends = (np.flatnonzero(ends_word[ids]) + 1)[np.cumsum([len(pieces) for pieces in split], dtype=int) - 1]
        found = dict(zip(plain, _cut(ids, ends)))
        rest = [w for w in words if w not in found]
        found |= zip(rest, (pack(e.ids) for e in tokenizer.encode_batch_fast(rest, add_special_tokens=False)))
        return map(found.__getitem__, words)

    table = WordTable(encode)

    def split(text: str) -> list[str]:
        # These four count as white space in Python only.
        odd = any(c in text for c in "\x1c\x1d\x1e\x1f")
        return re.findall(r"[^ \t\n\r]+", text) if odd else text.split()

    return lambda texts: table.join([split(text) for text in texts])


@lru_cache(maxsize=4)
def byte_level_encoder(path: str) -> Callable[[list[str]], list[bytes]]:
    """Encoder for a byte-level vocabulary, whose tokens carry the white space before a word.

    Words go through a faster encoder of the same vocabulary; texts with special tokens or rare
    white space go through the tokenizer itself.
    """
    tokenizer = Tokenizer.from_file(path)
    vocabulary, special, byte_of = _ranks(path)
    ranks = {bytes(byte_of[c] for c in token): rank for token, rank in vocabulary.items()}
    # No word has white space after other characters, so none can hold the mark that ends a word.
    mark, mark_id = "\0 \0", len(ranks) + len(special)
    fast = tiktoken.Encoding(
        "words", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={mark: mark_id}
    )

    def encode_words(words: list[str]) -> Iterable[bytes]:
        ids = fast.encode_to_numpy("".join(w + mark for w in words), allowed_special={mark})
        return _cut(ids, np.flatnonzero(ids == mark_id) + 1, drop=1)

    table = WordTable(encode_words)

    def encode(texts: list[str]) -> list[bytes]:
        whole = [i for i, t in enumerate(texts) if any(s in t for s in special) or _RARE_SPACE.search(t)]
        kept = set(whole)
        packed = table.join([[] if i in kept else _SPACED_WORD.findall(t) for i, t in enumerate(texts)])
        for i in whole:
            packed[i] = pack(tokenizer.encode(texts[i], add_special_tokens=False).ids)
        return packed

    return encode
