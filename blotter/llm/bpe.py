"""Byte-pair encoding of texts with a word vocabulary, and decoding.

Reads the tokenizer's own file: white space parts words and is dropped, words are
lower-cased runs of letters, single digits or runs of other signs, and the last
byte of a word carries the end mark.  Short words are merged in a contiguous
array of adjacent ranks; a heap takes over for very long ones.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import pairwise
from operator import itemgetter
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

SHORT_WORD = 200
#: Words whose encoding a Python worker remembers before it begins anew.
REMEMBERED = 300_000
NO_RANK = 1 << 60

WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
#: The same for lower-case ASCII texts, which it parts in less time.
ASCII_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\t-\r a-z0-9]+")


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a vocabulary: printable Latin-1 as it is, others from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class WordEncoder(dict):
    """Maps a word to its ids (little-endian, 32 bits each) and its tokens parted by spaces."""

    def __init__(self, tokenizer: str):
        super().__init__()
        spec = json.loads(tokenizer)
        model = spec["model"]
        vocabulary, end = model["vocab"], model["end_of_word_suffix"] or ""
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.tokens = {i: t for t, i in vocabulary.items()}
        letters = byte_letters()
        self.inner, self.last = [vocabulary[x] for x in letters], [vocabulary[x + end] for x in letters]
        self.merges = {(vocabulary[a], vocabulary[b]): (rank, vocabulary[a + b]) for rank, (a, b) in enumerate(model["merges"])}

    def __missing__(self, word: str) -> tuple[bytes, str]:
        data = word.encode()
        parts = [self.inner[b] for b in data[:-1]] + [self.last[data[-1]]]
        parts = self._merge(parts) if len(parts) <= SHORT_WORD else self._merge_long(parts)
        found = np.array(parts, "<u4").tobytes(), " ".join(map(self.tokens.__getitem__, parts))
        if len(self) >= REMEMBERED:
            self.clear()
        if len(parts) <= SHORT_WORD:
            self[word] = found
        return found

    def _merge(self, parts: list[int]) -> list[int]:
        """Merge the first pair of the lowest rank until no pair has one."""
        find, none = self.merges.get, (NO_RANK, 0)
        ranks = [find(pair, none)[0] for pair in pairwise(parts)]
        while ranks and (least := min(ranks)) < NO_RANK:
            i = ranks.index(least)
            parts[i] = find((parts[i], parts[i + 1]))[1]
            del parts[i + 1], ranks[i]
            if i:
                ranks[i - 1] = find((parts[i - 1], parts[i]), none)[0]
            if i < len(ranks):
                ranks[i] = find((parts[i], parts[i + 1]), none)[0]
        return parts

    def _merge_long(self, parts: list[int]) -> list[int]:
        """The same result as ``_merge`` in time that grows with the length and its logarithm."""
        n = len(parts)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(self.merges[pair][0], i, *pair) for i, pair in enumerate(pairwise(parts)) if pair in self.merges]
        heapify(heap)
        while heap:
            _, i, a, b = heappop(heap)
            j = after[i]
            if j >= n or parts[i] != a or parts[j] != b:
                continue
            parts[i], parts[j], after[i] = self.merges[a, b][1], -1, after[j]
            if after[i] < n:
                before[after[i]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right < n and (pair := (parts[left], parts[right])) in self.merges:
                    heappush(heap, (self.merges[pair][0], left, *pair))
        return [p for p in parts if p >= 0]

    def encode(self, text: str) -> tuple[bytes, str]:
        """Ids and decoded text, which joins the tokens by spaces, of a whole text."""
        found: list[tuple[bytes, str]] = []
        for piece in self.special_split.split(text) if self.special_split else (text,):
            if piece in self.special:
                found.append((np.uint32(self.special[piece]).tobytes(), piece))
            else:
                # Letters are lowered one by one, so a final sigma stays an ordinary one.
                plain = piece.isascii()
                text = piece.lower() if plain else normalize("NFC", piece).replace("Σ", "σ").lower()
                found += map(self.__getitem__, (ASCII_WORDS if plain else WORDS).findall(text))
        return b"".join(map(itemgetter(0), found)), " ".join(map(itemgetter(1), found))


_ENCODERS: dict[int, WordEncoder] = {}


def encode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``(doc_id, ids, decoded)`` for every row of ``docs(doc_id, text)``.

    ``ids`` holds little-endian 32-bit numbers without added start and end marks;
    the marks' names in a text are encoded as the marks.  ``decoded`` joins the
    tokens by spaces.  Null and empty texts, and white space alone, give no ids.
    The file is read here and sent to the executors.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        sent = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(sent.value)
        if key not in _ENCODERS:
            _ENCODERS.clear()
            _ENCODERS[key] = WordEncoder(sent.value)
        encoder = _ENCODERS[key]
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids, decoded = zip(*(encoder.encode(text or "") for text in part["text"].to_pylist()), strict=True)
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(ids, pa.binary()), pa.array(decoded, pa.string())], ["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids binary, decoded string")
