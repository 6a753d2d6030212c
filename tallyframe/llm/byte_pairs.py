"""Byte-pair encoding of whole texts with a trained byte-level vocabulary.

A text is cut into pieces by the vocabulary's split pattern. Inside a piece,
neighbouring symbols are merged in the order of the learned merge ranks: the
symbols form a doubly linked list, the possible merges a priority queue, and a
queue entry whose symbols have changed since is skipped. A piece of n bytes
costs O(n log n), so a text that is one huge word is no trap. Decoding joins
the byte strings of the tokens.

Defined results: a null or empty text has no tokens and decodes to the empty
text; the string of a special token in a text becomes that token; rows that
repeat an id are encoded one by one.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from tallyframe.llm import tables

#: The split pattern of byte-level vocabularies: English clitics, then letters, digits, other signs and white space.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Encoded words that a worker remembers, and characters of the longest of them, to bound its memory.
REMEMBERED, LONGEST = 150_000, 48
#: Stands in the symbol list where a symbol was merged into the one before.
GONE = 0xFFFFFFFF
#: Tokens that are decoded at once.
STEP = 1 << 16
VOCABULARY_FILE = "byte_bpe_50k.json"


class SpacesRun(Exception):
    """White space comes before a space, so the text can't be cut at every space."""


def _byte_of_sign() -> dict[str, int]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves, and the others as U+0100 and up."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairCodec:
    """Encodes and decodes texts by the vocabulary, merges and special tokens of a tokenizer file's JSON text."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        split = parts.get("pre_tokenizer") or {}
        if parts["model"]["type"] != "BPE" or split.get("type") != "ByteLevel" or parts.get("normalizer"):
            raise ValueError("only byte-level BPE vocabularies without a normalizer are supported")
        byte = _byte_of_sign()
        vocabulary = parts["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.strings: list[bytes] = [b""] * (1 + max([*vocabulary.values(), *self.special.values()]))
        for token, i in vocabulary.items():
            self.strings[i] = bytes(byte[c] for c in token)
        for token, i in self.special.items():
            self.strings[i] = token.encode()
        self._of_byte = [vocabulary[c] for c in sorted(byte, key=byte.get)]
        # The rank of each pair, and the token that the merge of each rank makes.
        self._ranks, self._made = {}, []
        for rank, pair in enumerate(parts["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self._ranks[vocabulary[left] << 32 | vocabulary[right]] = rank
            self._made.append(vocabulary[left + right])
        self._of_bytes = [self._ranks.get(a << 32 | b, -1) for a in self._of_byte for b in self._of_byte]
        self._strings = np.frombuffer(b"".join(self.strings), np.uint8)
        self._string_ends = np.cumsum([0, *map(len, self.strings)])
        self._at_special = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self._piece = lru_cache(REMEMBERED)(self._encode_piece)
        self._spaced = lru_cache(REMEMBERED)(self._encode_spaced)

    def merge(self, piece: bytes) -> list[int]:
        """Token ids of one piece."""
        ranks, ids, of_bytes = self._ranks.get, [self._of_byte[b] for b in piece], self._of_bytes
        size = len(ids)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        # A queue entry is rank * size + place.
        queue = [found * size + i for i in range(size - 1) if (found := of_bytes[piece[i] << 8 | piece[i + 1]]) >= 0]
        heapify(queue)
        while queue:
            rank, i = divmod(heappop(queue), size)
            j = after[i]
            if j == size or ranks(ids[i] << 32 | ids[j]) != rank:
                continue
            ids[i] = made = self._made[rank]
            ids[j] = GONE
            after[i] = k = after[j]
            if k < size:
                before[k] = i
                if (found := ranks(made << 32 | ids[k])) is not None:
                    heappush(queue, found * size + i)
            if (h := before[i]) >= 0 and (found := ranks(ids[h] << 32 | made)) is not None:
                heappush(queue, found * size + h)
        out, i = [], 0
        while i < size:
            out.append(ids[i])
            i = after[i]
        return out

    def _encode_piece(self, piece: str) -> bytes:
        return array("I", self.merge(piece.encode())).tobytes()

    def _encode_spaced(self, word: str) -> bytes:
        """Ids of a space and ``word``, in a text where the next character is a space or the text ends."""
        if not word or word[-1].isspace():
            raise SpacesRun
        return self._encode_run(" " + word)

    def _remembered(self, piece: str) -> bytes:
        return self._piece(piece) if len(piece) <= LONGEST else self._encode_piece(piece)

    def _encode_run(self, text: str) -> bytes:
        """Ids of a text by the split pattern alone."""
        return b"".join(map(self._remembered, PIECES.findall(text)))

    def _encode_plain(self, text: str) -> bytes:
        """Ids of a text without special tokens.

        The pattern always cuts before a space that follows a non-space. Where
        every space does, the text is cut at spaces and most words are
        remembered.
        """
        head, *words = text.split(" ")
        if words and (not head or head[-1].isspace()):
            return self._encode_run(text)
        try:
            piece, spaced = self._piece, self._spaced
            if len(max(words, key=len, default="")) >= LONGEST:
                piece, spaced = self._remembered, self._encode_spaced
            return self._encode_run(head) + b"".join([piece(" " + word) if word.isalpha() else spaced(word) for word in words])
        except SpacesRun:
            return self._encode_run(text)

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        parts = self._at_special.split(text) if self.special else [text]
        return b"".join(array("I", [self.special[part]]).tobytes() if k % 2 else self._encode_plain(part)
                        for k, part in enumerate(parts))

    def decode(self, ids: bytes) -> str:
        """Text of the ids: the strings of the vocabulary, gathered from one buffer in steps of bounded size."""
        tokens, out = np.frombuffer(ids, "<u4"), []
        for low in range(0, len(tokens), STEP):
            starts = self._string_ends[tokens[low: low + STEP]]
            sizes = self._string_ends[tokens[low: low + STEP] + 1] - starts
            begin = np.cumsum(sizes) - sizes
            out.append(self._strings[np.repeat(starts - begin, sizes) + np.arange(sizes.sum())].tobytes())
        return b"".join(out).decode("utf-8", "replace")


_CODECS: dict[str, BytePairCodec] = {}


def codec(definition: str) -> BytePairCodec:
    """The codec of a tokenizer file's text, built once in each worker."""
    key = hashlib.sha256(definition.encode()).hexdigest()
    if key not in _CODECS:
        _CODECS[key] = BytePairCodec(definition)
    return _CODECS[key]


def encode_texts(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text",
                 keep_ids: bool = True) -> DataFrame:
    """Encode every text and decode it again.

    Returns the id column, ``n_tokens``, the SHA-256 of the ids (as
    little-endian unsigned 32-bit integers) and of the decoded text, and with
    ``keep_ids`` the ids themselves as ``token_ids`` in that binary form.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(shared.value)
        for batch in batches:
            rows = []
            for text in batch.column(1):
                ids = bpe.encode(text.as_py() or "")
                decoded = bpe.decode(ids).encode()
                rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded).hexdigest(),
                             ids if keep_ids else None))
            n, ids_hash, text_hash, ids = zip(*rows) if rows else ((),) * 4
            out = [batch.column(0), pa.array(n, pa.int64()), pa.array(ids_hash, pa.string()),
                   pa.array(text_hash, pa.string())]
            names = ["id", "n_tokens", "ids_sha256", "decoded_sha256"]
            if keep_ids:
                out, names = [*out, pa.array(ids, pa.binary())], [*names, "token_ids"]
            yield pa.RecordBatch.from_arrays(out, names)

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", token_ids binary" * keep_ids
    return docs.select(id_col, text_col).mapInArrow(run, schema).withColumnRenamed("id", id_col)


def read_definition(folder: str | None = None) -> str:
    """Text of the vocabulary file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as file:
        return file.read()


def token_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    return encode_texts(tables.read(spark, base_dir, "documents"), read_definition(), keep_ids=False)
