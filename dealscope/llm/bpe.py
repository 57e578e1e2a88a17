"""Byte-pair encoding and decoding of whole texts with a word-level vocabulary.

A text is split into words; a word's bytes are its first parts. The ranks of all
adjacent pairs stand in one contiguous array: the smallest rank is found by
scanning, the boundary between its two parts is deleted, and only the ranks
beside it are refreshed, until no adjacent pair can merge. The arrays of many
short words stand in one matrix, so that a step takes all of them further. Words
repeat, so each Python worker remembers those it has encoded, up to a fixed
number.

Null texts count as empty and give no tokens. Repeated rows, null keys and
further columns pass through, because both operators only make a column.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: Words remembered by a worker before it starts anew.
REMEMBERED_WORDS = 600_000
#: Bytes of text whose words are held at once.
GROUP_BYTES = 4_000_000
#: Widths of the matrices of short words, in bytes.
SHORT_WORDS = (8, 16, 32)
NO_MERGE = 1 << 30


def byte_letters() -> dict[int, str]:
    """Printable stand-ins for all bytes, as byte-level vocabularies spell them."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordBpe:
    def __init__(self, content: str):
        spec = json.loads(content)
        model = spec["model"]
        vocab, end = model["vocab"], model["end_of_word_suffix"]
        letters = byte_letters()
        self.inner = np.array([vocab[letters[b]] for b in range(256)])
        self.last = np.array([vocab[letters[b] + end] for b in range(256)])
        merges = sorted((vocab[a] << 32 | vocab[b], rank, vocab[a + b])
                        for rank, (a, b) in enumerate(map(tuple, model["merges"])))
        self.pairs, self.ranks, self.merged = map(np.array, zip(*merges, strict=True))
        self.merges = {pair: (rank, new) for pair, rank, new in merges}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        tokens = {i: t for t, i in [*vocab.items(), *self.special.items()]}
        self.tokens = pa.array([tokens.get(i) for i in range(max(tokens) + 1)])
        words = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.pattern = regex.compile(words + r"|\n")
        self.known: dict[str, bytes] = {"\n": b""}

    def words(self, text: str) -> list[str]:
        """Normalised words of a text; special tokens stay whole."""
        if "<|" in text and len(parts := self.special_pattern.split(text)) > 1:
            return [w for p in parts for w in ([p] if p in self.special else self.words(p))]
        # Lower case must not depend on neighbours, as it does for a final sigma.
        plain = text if text.isascii() else unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return self.pattern.findall(plain.lower())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Token ids of whole texts.

        No word spans white space, so each distinct chunk between it is encoded once.
        """
        chunks = pc.ascii_split_whitespace(texts)
        coded = chunks.flatten().dictionary_encode()
        found = self.encode_chunks(coded.dictionary.to_pylist()).take(coded.indices)
        ends = found.offsets.to_numpy()[chunks.offsets.to_numpy()]
        return pa.ListArray.from_arrays(ends, found.values)

    def encode_chunks(self, chunks: list[str]) -> pa.ListArray:
        """Token ids of chunks that hold no line feed, which is why one can end each of them."""
        words = self.words("\n".join([*chunks, ""]))
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {"\n": b""}
        self.learn(set(words).difference(self.known))
        found = [*map(self.known.__getitem__, words)]
        ends = np.cumsum([0, *map(len, found)]) // 4
        offsets = ends[[0, *(i + 1 for i, word in enumerate(words) if word == "\n")]]
        return pa.ListArray.from_arrays(offsets.astype("i4"), np.frombuffer(b"".join(found), "<i4"))

    def learn(self, new: set[str]) -> None:
        self.known |= {w: np.int32(self.special[w]).tobytes() for w in new if w in self.special}
        words = [*new.difference(self.special)]
        spelled = [w.encode() for w in words]
        widths = np.searchsorted(SHORT_WORDS, np.fromiter(map(len, spelled), "i8", len(words)))
        for width, size in enumerate([*SHORT_WORDS, 0]):
            at = np.flatnonzero(widths == width).tolist()
            parts = [spelled[i] for i in at]
            ids = self.encode_short(parts, size) if size and at else map(self.encode_long, parts)
            self.known |= zip([words[i] for i in at], ids, strict=True)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of pairs of parts; a missing part is negative."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((self.pairs[at] == pair) & (right >= 0), self.ranks[at], NO_MERGE)

    def encode_short(self, words: list[bytes], width: int) -> list[bytes]:
        sizes = np.array([len(w) for w in words])
        spelled = np.array(words, f"S{width}").view("u1").reshape(-1, width)
        parts = np.where(np.arange(width) < sizes[:, None], self.inner[spelled], -1)
        at = np.arange(len(words))
        parts[at, sizes - 1] = self.last[spelled[at, sizes - 1]]
        # A column beyond the last part on both sides keeps neighbours in range.
        parts = np.pad(parts, ((0, 0), (1, 2)), constant_values=-1)
        ranks = self.rank(parts[:, :-1], parts[:, 1:])
        ranks[:, 0] = NO_MERGE
        column = np.arange(width + 2)
        rows, work = at, parts
        while True:
            i = ranks.argmin(axis=1)
            on = ranks[np.arange(len(i)), i] < NO_MERGE
            parts[rows[~on]] = work[~on]
            rows, work, ranks, i = rows[on], work[on], ranks[on], i[on]
            if not len(rows):
                break
            row = np.arange(len(rows))
            pair = work[row, i] << 32 | work[row, i + 1]
            work[row, i] = self.merged[np.searchsorted(self.pairs, pair)]
            moved = column + (column > i[:, None])
            work[:, :-1] = np.take_along_axis(work, moved, axis=1)
            ranks = np.take_along_axis(
                np.pad(ranks, ((0, 0), (0, 1)), constant_values=NO_MERGE), moved, axis=1)
            ranks[row, i] = self.rank(work[row, i], work[row, i + 1])
            ranks[row, i - 1] = np.where(
                i > 1, self.rank(work[row, i - 1], work[row, i]), NO_MERGE)
        kept = parts >= 0
        ids, ends = parts[kept].astype("<i4").tobytes(), (4 * np.cumsum(kept.sum(axis=1))).tolist()
        return [ids[a:b] for a, b in zip([0, *ends], ends, strict=False)]

    def encode_long(self, word: bytes) -> bytes:
        """The same merges for one long word, whose ranks stand in a heap."""
        spelled = np.frombuffer(word, "u1")
        parts = [*self.inner[spelled[:-1]].tolist(), int(self.last[spelled[-1]])]
        after, before = [*range(1, len(parts)), -1], [*range(-1, len(parts) - 1)]
        heap: list[tuple[int, int, int]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] >= 0:
                pair = parts[i] << 32 | parts[after[i]]
                if merge := self.merges.get(pair):
                    heapq.heappush(heap, (merge[0], i, pair))

        for i in range(len(parts)):
            offer(i)
        while heap:
            _, i, pair = heapq.heappop(heap)
            j = after[i]
            if parts[i] < 0 or j < 0 or parts[i] << 32 | parts[j] != pair:
                continue
            parts[i], parts[j] = self.merges[pair][1], -1
            after[i] = after[j]
            if after[i] >= 0:
                before[after[i]] = i
            offer(i)
            offer(before[i])
        return np.array([p for p in parts if p >= 0], "<i4").tobytes()

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Tokens as the vocabulary spells them, separated by spaces."""
        tokens = self.tokens.take(ids.values)
        return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, tokens), " ")


def groups(texts: pa.Array) -> Iterator[pa.Array]:
    """Texts in groups of bounded size; null becomes empty."""
    texts = pc.fill_null(texts, "")
    ends, start = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)), 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + GROUP_BYTES, "right")))
        yield texts.slice(start, end - start)
        start = end


@lru_cache(maxsize=2)
def loaded(content: str) -> WordBpe:
    return WordBpe(content)


def encode(spark: SparkSession, text: Column, tokenizer: str) -> Column:
    """Token ids (array of int) of a text column.

    tokenizer: the content of a JSON tokenizer file; workers get it once.
    """
    content = spark.sparkContext.broadcast(tokenizer)

    @F.arrow_udf("array<int>")
    def token_ids(texts: pa.Array) -> pa.Array:
        bpe = loaded(content.value)
        found = [bpe.encode(group) for group in groups(texts)]
        return pa.concat_arrays(found or [pa.array([], pa.list_(pa.int32()))])

    return token_ids(text)


def decode(spark: SparkSession, ids: Column, tokenizer: str) -> Column:
    """Text of a column of token ids."""
    content = spark.sparkContext.broadcast(tokenizer)

    @F.arrow_udf("string")
    def texts(lists: pa.Array) -> pa.Array:
        return loaded(content.value).decode(lists)

    return texts(ids)
