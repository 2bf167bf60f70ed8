"""Byte-level BPE encoding and decoding by a local file of ranks.

Token ids are little-endian unsigned 32-bit integers in one binary value per
text.  Long texts are cut where no match of the split pattern can span the
cut, so the pieces give the same ids as the whole text.  Long runs of white
space are split off beforehand, as the pattern's lookahead overflows on them.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

#: How text is split before byte pairs are merged.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters after which a text is cut at the next safe place.
PIECE_CHARS = 100_000
#: Texts that are encoded before their ids are handed on.
ROWS_AT_ONCE = 256
#: Every pattern match ends before a space that follows a letter, digit or underscore.
_SAFE = re.compile(r"(?<=\w) ")
#: Runs of Unicode white space that are too long for the split pattern.
_LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


@lru_cache(maxsize=4)
def encoding(ranks: bytes, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding(
        "ranks", pat_str=pattern, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens={}
    )


def safe_pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """Pieces of at least ``size`` characters that join to the whole text."""
    low = 0
    while len(text) - low > size and (cut := _SAFE.search(text, low + size)):
        yield text[low : cut.start()]
        low = cut.start()
    yield text[low:]


def encode_text(ranks: bytes, text: str) -> bytes:
    """Ids of a whole text.  Of a long run of white space, the last character
    belongs to what follows and the others are one match of the split pattern."""
    ids, low = [], 0
    for run in _LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        ids += [encoding(ranks).encode_ordinary(piece) for piece in safe_pieces(text[low : run.start()])]
        ids.append(encoding(ranks, r"\s+").encode_ordinary(text[run.start() : end]))
        low = end
    ids += [encoding(ranks).encode_ordinary(piece) for piece in safe_pieces(text[low:])]
    return b"".join(np.array(part, "<u4").tobytes() for part in ids)


def read_ranks(path: str) -> bytes:
    """The rank file, read once by the driver; it holds about a megabyte."""
    with open(path, "rb") as file:
        return file.read()


def encode_documents(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Token ids of each row of ``docs`` (doc_id long, text): doc_id and ids.

    A null text is empty; strings that look like special tokens are ordinary
    text.  Rows without a doc_id and repeated rows are encoded like any other.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.slice(low, ROWS_AT_ONCE)
                ids = [encode_text(ranks, text or "") for text in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids binary")


def decoded(ids: Column, ranks: bytes) -> Column:
    """The bytes that token ids stand for; null ids give null."""

    @arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        encoder = encoding(ranks)
        return pa.array([None if x is None else encoder.decode_bytes(np.frombuffer(x, "<u4").tolist()) for x in ids.to_pylist()], pa.binary())

    return decode(ids)
