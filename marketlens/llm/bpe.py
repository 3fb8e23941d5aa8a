"""Byte-level BPE encoding and decoding through a sentencepiece model made from the vocabulary.

The vocabulary is a rank file: one base64 byte string and its rank per line.  Each
byte is written as one printable character, so a byte string becomes a piece that
sentencepiece can hold.  A piece scores minus its rank: the library then merges the
pair of lowest rank first, which is the order byte-level BPE asks for.  The model is
serialised here, straight from the ranks; nothing is trained.

Null and empty texts have no tokens.  Text of any length is encoded whole.
"""

from __future__ import annotations

import base64
import functools
import os
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import Column, functions as F
from pyspark.sql.functions import arrow_udf

# Where the text is cut before merging: contractions, letters, numbers, other signs, white space.
SPLIT = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    .replace(r"[^\s", r"[^\p{White_Space}").replace(r"\s", r"\p{White_Space}")
    .replace(r"\S", r"\P{White_Space}"))

# Byte b is written as the character with this code plus b.
FIRST_CHARACTER = 0x100
TO_CHARACTERS = {b: FIRST_CHARACTER + b for b in range(256)}
TO_BYTES = {FIRST_CHARACTER + b: b for b in range(256)}

# Field numbers and values of the sentencepiece model format.
PIECES, TRAINER, NORMALIZER = 1, 2, 3
PIECE_TEXT, PIECE_SCORE, PIECE_TYPE = 1, 2, 3
NORMAL, UNKNOWN = 1, 2
MODEL_TYPE, BPE = 3, 2
NORMALIZER_NAME, ADD_DUMMY_PREFIX, REMOVE_EXTRA_SPACES, ESCAPE_SPACES = 1, 3, 4, 5

# A single space between two visible characters always starts a new token, so a text can be
# cut there and every repeated word encoded once.
WORD_START = re.compile(r" (?<=\S )(?=\S)")

# Encoded words that one Python worker remembers, the longest one it remembers, and the
# characters of text it cuts at a time.
REMEMBERED_WORDS, REMEMBERED_LENGTH, SLICE = 1_000_000, 64, 2_000_000


def default_ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def read_ranks(path: str) -> bytes:
    """Content of the rank file, to be sent to the tasks (about a megabyte)."""
    with open(path, "rb") as f:
        return f.read()


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes([*out, n])


def _number(field: int, value: int) -> bytes:
    return _varint(field << 3) + _varint(value)


def _block(field: int, value: bytes) -> bytes:
    return _varint(field << 3 | 2) + _varint(len(value)) + value


def serialize_model(tokens: list[bytes]) -> bytes:
    """A sentencepiece BPE model whose piece i is ``tokens[i]``, the token of i-th rank."""
    pieces = []
    for rank, token in enumerate(tokens):
        text = token.decode("latin-1").translate(TO_CHARACTERS).encode()
        score = _varint(PIECE_SCORE << 3 | 5) + struct.pack("<f", -rank)
        pieces.append(_block(PIECES, _block(PIECE_TEXT, text) + score + _number(PIECE_TYPE, NORMAL)))
    pieces.append(_block(PIECES, _block(PIECE_TEXT, b"<unk>") + _number(PIECE_TYPE, UNKNOWN)))
    identity = (_block(NORMALIZER_NAME, b"identity") + _number(ADD_DUMMY_PREFIX, 0)
                + _number(REMOVE_EXTRA_SPACES, 0) + _number(ESCAPE_SPACES, 0))
    return b"".join(pieces) + _block(TRAINER, _number(MODEL_TYPE, BPE)) + _block(NORMALIZER, identity)


class Codec:
    """Encodes texts to packed token ids (little-endian unsigned 32-bit integers) and back."""

    def __init__(self, ranks: bytes):
        rank_of = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        tokens = sorted(rank_of, key=rank_of.get)
        if [rank_of[token] for token in tokens] != list(range(len(tokens))):
            raise ValueError("the ranks of a vocabulary must be 0, 1, 2 and so on")
        self.packed_rank = {token: struct.pack("<I", rank) for token, rank in rank_of.items()}
        self.model = sentencepiece.SentencePieceProcessor(model_proto=serialize_model(tokens))
        self.bytes_of = np.array([self.model.id_to_piece(i).translate(TO_BYTES).encode("latin-1")
                                  for i in range(len(tokens))], dtype=object)
        self.words: dict[str, bytes] = {}

    def encode_parts(self, parts: list[str]) -> list[bytes]:
        """Ids of parts that begin and end where tokens do.  A token of the vocabulary is one id, others are merged."""
        tokens = [[part.encode()] if part[:1] == " " and part[1:].isalpha() else
                  [token.encode() for token in SPLIT.findall(part)] for part in parts]
        rest = list({token for found in tokens for token in found} - self.packed_rank.keys())
        merged = self.model.encode([token.decode("latin-1").translate(TO_CHARACTERS) for token in rest], num_threads=1)
        ids = {token: struct.pack(f"<{len(pieces)}I", *pieces) for token, pieces in zip(rest, merged)}
        return [b"".join([self.packed_rank.get(token) or ids[token] for token in found]) for found in tokens]

    def encode_slice(self, texts: list[str]) -> list[bytes]:
        cut = [text.split(" ") for text in texts]
        new = set().union(*cut) - self.words.keys()
        spaced = {word for word in new if word != word.strip() or not word}  # beside more than a single space
        if spaced:
            cut = [words if spaced.isdisjoint(words) else WORD_START.split(text) for words, text in zip(cut, texts)]
            new = set().union(*cut) - self.words.keys()
        if len(self.words) + len(new) > REMEMBERED_WORDS:
            self.words, new = {}, set().union(*cut)
        new, known = list(new), self.words
        known.update(zip(new, self.encode_parts([" " + word for word in new])))
        starts = self.encode_parts([words[0] for words in cut])
        out = [start + b"".join(map(known.__getitem__, words[1:])) for start, words in zip(starts, cut)]
        for word in new:
            if len(word) > REMEMBERED_LENGTH or word != word.strip():
                del known[word]
        return out

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        start = size = 0
        for end, text in enumerate(texts, 1):
            size += len(text or "")
            if size >= SLICE or end == len(texts):
                yield from self.encode_slice([text or "" for text in texts[start:end]])
                start, size = end, 0

    def decode(self, packed: bytes | None) -> bytes:
        return b"".join(self.bytes_of[np.frombuffer(packed or b"", dtype="<u4")])


@functools.lru_cache(maxsize=2)
def codec(ranks: bytes) -> Codec:
    return Codec(ranks)


def encode(text: Column | str, ranks: bytes) -> Column:
    """Token ids of a text as binary: little-endian unsigned 32-bit integers."""

    @arrow_udf("binary")
    def ids(texts: pa.Array) -> pa.Array:
        return pa.array(codec(ranks).encode(texts.to_pylist()), pa.binary())

    return ids(text)


def decode(ids: Column | str, ranks: bytes) -> Column:
    """The bytes that token ids stand for."""

    @arrow_udf("binary")
    def decoded(packed: pa.Array) -> pa.Array:
        return pa.array(map(codec(ranks).decode, packed.to_pylist()), pa.binary())

    return decoded(ids)


def token_count(ids: Column | str) -> Column:
    return (F.octet_length(ids) / 4).cast("long")
