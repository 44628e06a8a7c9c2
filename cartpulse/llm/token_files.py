"""Token ids in Parquet: one list of ids per document, in ascending ``doc_id`` order.

Ids are dictionary-encoded list columns; lengths and offsets are plain columns beside them,
delta-encoded by the version-2 writer.  Small row groups and pages with page indexes let
a reader fetch the ids of a few documents, or the lengths of all, without the rest.
"""

from __future__ import annotations

import os
import sys
import zlib
from collections.abc import Iterator
from itertools import chain
from types import ModuleType

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

END_ID = 0
MAX_KNOWN_WORDS = 1_000_000
KEY_BYTES = 23
WORDS_IN_ROW = 1500
ROWS_AT_ONCE = 500
ROW_GROUP_BYTES = 16 << 20
PAGE_BYTES = 256 << 10

_BYTE = np.arange(256)
_WHITE = np.isin(_BYTE, list(b" \t\n\x0b\x0c\r"))
_VISIBLE = (_BYTE > 0x20) & (_BYTE < 0x7F)
_WORD = _VISIBLE & np.array([chr(b).isalnum() for b in _BYTE])
_SIGN = (_BYTE < 0x80) & ~_WORD
# First bytes of characters in UTF-8 of which none is white space, by their length.
_VISIBLE_OF_2 = (_BYTE >= 0xC3) & (_BYTE < 0xE0)
_VISIBLE_OF_3 = _BYTE >= 0xE4
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)  # odd numbers to hash keys with


def word_starts(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where texts in UTF-8 can be cut without changing their tokens.

    For a byte-level vocabulary, white space after a visible character begins a new word,
    and so does any ASCII sign after a Latin letter or a digit.  ``ends`` are the bounds of
    the texts within ``data``, which are word starts themselves.
    """
    bound = np.zeros(len(data) + 1, bool)
    signs = np.flatnonzero(_SIGN[data])
    signs = signs[signs > 2]
    last, second, third = (data[signs - n] for n in (1, 2, 3))
    accented = (second == 0xC3) & (last != 0x97) & (last != 0xB7)  # all but the signs for times and divided by
    visible = _VISIBLE[last] | _VISIBLE_OF_2[second] | _VISIBLE_OF_3[third]
    bound[signs[_WORD[last] | accented | (visible & _WHITE[data[signs]])]] = True
    bound[ends] = True
    return np.flatnonzero(bound)


def contents(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all ``words`` (large binary or string) in a row, and the bounds of each."""
    bounds = np.frombuffer(words.buffers()[1], np.int64)[words.offset : words.offset + len(words) + 1]
    return np.frombuffer(words.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def apart_from_others(words: pa.Array) -> np.ndarray:
    """Which ``words`` begin with white space and end with a visible character.

    In a row, no token reaches from one of these into the next.
    """
    data, bounds = contents(words)
    data, bounds = np.append(np.zeros(3, np.uint8), data), bounds + 3
    last, second, third = (data[bounds[1:] - n] for n in (1, 2, 3))
    return _WHITE[data[bounds[:-1]]] & (_VISIBLE[last] | _VISIBLE_OF_2[second] | _VISIBLE_OF_3[third])


def word_keys(words: pa.Array) -> np.ndarray:
    """Three 64-bit numbers per word: its first ``KEY_BYTES`` bytes and its length (at most 255)."""
    data, bounds = contents(words)
    size, place = np.diff(bounds), np.arange(KEY_BYTES)
    keys = np.empty((len(words), KEY_BYTES + 1), np.uint8)
    keys[:, :-1] = np.append(data, np.zeros(KEY_BYTES, np.uint8))[bounds[:-1, None] + place] * (place < size[:, None])
    keys[:, -1] = np.minimum(size, 255)
    return keys.view(np.uint64)


class WordEncoder:
    """Encodes texts word by word, each different word of a batch once.

    Words of up to ``KEY_BYTES`` bytes are remembered from batch to batch, in arrays, since
    Python objects would take several times the memory; beyond ``MAX_KNOWN_WORDS`` the rarer
    half is forgotten.  New words are encoded in rows, many as one text, since a call for each
    costs as much as its tokens.  Texts that name one of the vocabulary's special tokens are
    encoded whole.
    """

    def __init__(self, vocabulary: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        tokens = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(tokens.values(), default=0) + 1, np.int64)
        self.token_bytes[list(tokens.values())] = list(map(len, tokens))  # a letter stands for a byte
        # The known words, the empty one first, and a hash table of their places (-1: free).
        self.keys, self.flat = np.zeros((1, 3), np.uint64), np.zeros(0, np.int32)
        self.start, self.size, self.uses = np.zeros((3, 1), np.int32)
        self.table = np.full(1 << 10, -1, np.int32)

    @classmethod
    def of_worker(cls, vocabulary: str) -> WordEncoder:
        """This Python worker's encoder, kept from one task to the next.

        Every task brings its own copy of this class, so the encoder is kept in a module of
        its own, which lasts as long as the worker.
        """
        kept = sys.modules.setdefault("cartpulse_word_encoder", ModuleType("cartpulse_word_encoder"))
        if getattr(kept, "vocabulary", None) != vocabulary:
            kept.vocabulary, kept.encoder = vocabulary, cls(vocabulary)
        return kept.encoder

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """Where in the table to begin looking for ``keys``."""
        mixed = (keys * _MIX).sum(axis=1, dtype=np.uint64)
        return (((mixed ^ (mixed >> np.uint64(32))) * _MIX[0]) >> np.uint64(32)).astype(np.int64) & (len(self.table) - 1)

    def _find(self, keys: np.ndarray) -> np.ndarray:
        """The places of the words with these ``keys``, -1 for unknown ones."""
        places, slots, left = np.full(len(keys), -1, np.int64), self._slots(keys), np.arange(len(keys))
        while len(left):
            at = self.table[slots[left]]
            same = (at >= 0) & (self.keys[at] == keys[left]).all(axis=1)
            places[left[same]] = at[same]
            left = left[(at >= 0) & ~same]
            slots[left] = (slots[left] + 1) & (len(self.table) - 1)
        return places

    def _enter(self, places: np.ndarray) -> None:
        """Make the words at ``places`` known to ``_find``, except those too long for their keys."""
        if 2 * len(self.keys) > len(self.table):
            self.table, places = np.full(1 << (4 * len(self.keys)).bit_length(), -1, np.int32), np.arange(len(self.keys))
        places = places[self.keys[places].view(np.uint8)[:, -1] <= KEY_BYTES]
        slots = self._slots(self.keys[places])
        while len(places):
            free = self.table[slots] < 0
            self.table[slots[free]] = places[free]
            left = self.table[slots] != places
            places, slots = places[left], (slots[left] + 1) & (len(self.table) - 1)

    def _learn(self, words: pa.Array, keys: np.ndarray) -> np.ndarray:
        """Remember the ids of new ``words``; returns their places."""
        joined = apart_from_others(words)
        order = np.argsort(~joined, kind="stable")
        parts = self._encode_row(words.filter(pa.array(joined))), self._encode_apart(words.filter(pa.array(~joined)))
        ids, size = (np.concatenate(x) for x in zip(*parts))
        places = np.empty(len(words), np.int64)
        places[order] = np.arange(len(self.keys), len(self.keys) + len(words))
        self.keys = np.concatenate([self.keys, keys[order]])
        self.start = np.append(self.start, (len(self.flat) + np.cumsum(size) - size).astype(np.int32))
        self.size, self.uses = np.append(self.size, size.astype(np.int32)), np.append(self.uses, np.zeros(len(size), np.int32))
        self.flat = np.append(self.flat, ids)
        self._enter(places)
        return places

    def _encode_row(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``words`` and their number per word.

        The words are ``apart_from_others``, so the lengths of the tokens tell where each word
        ends.  They are encoded ``WORDS_IN_ROW`` at a time, as the library slows down on
        longer texts.
        """
        data, bounds = contents(words)
        text, cuts = data.tobytes(), [*bounds[:-1:WORDS_IN_ROW].tolist(), int(bounds[-1])]
        rows = self.tokenizer.encode_batch_fast([text[i:j].decode() for i, j in zip(cuts, cuts[1:])], add_special_tokens=False)
        ids = np.concatenate([np.zeros(0, np.int32), *[np.array(row.ids, np.int32) for row in rows]])
        upto = np.append(0, np.cumsum(self.token_bytes[ids]))
        stops = np.searchsorted(upto, bounds)
        if upto[-1] != bounds[-1] or (upto[stops] != bounds).any():  # a vocabulary without some bytes
            return self._encode_apart(words)
        return ids, np.diff(stops)

    def _encode_apart(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [x.ids for x in self.tokenizer.encode_batch_fast([w.decode() for w in words.to_pylist()], add_special_tokens=False)]
        size = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter(chain.from_iterable(ids), np.int32, int(size.sum())), size

    def _ids(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the known words ``at``, in a row, and where each word's begin and end."""
        size = self.size[at]
        upto = np.append(0, np.cumsum(size, dtype=np.int64))
        return self.flat[np.repeat((self.start[at] - upto[:-1]).astype(np.int32), size) + np.arange(upto[-1], dtype=np.int32)], upto

    def _forget_rare(self) -> None:
        kept = np.append(0, 1 + np.argsort(-self.uses[1:], kind="stable")[: MAX_KNOWN_WORDS // 2])
        self.flat, upto = self._ids(kept)
        self.keys, self.start, self.size, self.uses = self.keys[kept], upto[:-1].astype(np.int32), self.size[kept], self.uses[kept] // 2
        self.table.fill(-1)
        self._enter(np.arange(len(kept)))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, each text followed by ``END_ID``, and the number of ids per text."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        whole = np.zeros(len(texts), bool)
        for name in self.special:
            whole |= pc.match_substring(texts, name).to_numpy(zero_copy_only=False)
        if whole.any():
            return self._encode_each(texts, whole)
        data, ends = contents(texts)
        if not len(data):
            return np.full(len(texts), END_ID, np.int32), np.ones(len(texts), np.int64)
        starts = word_starts(data, ends)
        words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(data)])
        coded = words.dictionary_encode()
        if len(self.keys) > MAX_KNOWN_WORDS:
            self._forget_rare()
        keys = word_keys(coded.dictionary)
        places = self._find(keys)
        if len(new := np.flatnonzero(places < 0)):
            places[new] = self._learn(coded.dictionary.take(pa.array(new)), keys[new])
        at = places[coded.indices.to_numpy()]
        self.uses += np.bincount(at, minlength=len(self.uses)).astype(np.int32)
        ids, upto = self._ids(at)
        stops = upto[np.searchsorted(starts, ends)]
        return np.insert(ids, stops[1:], END_ID), np.diff(stops) + 1

    def _encode_each(self, texts: pa.Array, whole: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        parts = [
            (np.array([*self.tokenizer.encode(text.as_py(), add_special_tokens=False).ids, END_ID], np.int32), None)
            if alone
            else self.encode(texts.slice(n, 1))
            for n, (text, alone) in enumerate(zip(texts, whole))
        ]
        return np.concatenate([ids for ids, _ in parts]), np.array([len(ids) for ids, _ in parts])


def write_token_files(docs: DataFrame, vocabulary: str, path: str) -> None:
    """Encode every text of ``docs`` and write the ids to ``path``.

    ``vocabulary`` is the JSON text of a byte-level tokenizer.  Columns: ``part`` (range of
    ids, ascending), ``doc_id``, ``part_start`` (ids before the document in its part),
    ``n_tokens`` and ``tokens``.  Null and empty texts hold the end id alone; null ids come
    first.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, before = WordEncoder.of_worker(vocabulary), 0
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(at, ROWS_AT_ONCE)
                ids, sizes = encoder.encode(batch.column(2))
                ends = np.cumsum(sizes)
                tokens = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(ids))
                starts = pa.array(before + ends - sizes, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), starts, pa.array(sizes, pa.int64()), tokens],
                    ["part", "doc_id", "part_start", "n_tokens", "tokens"],
                )
                before += int(ends[-1])

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    encoded = ordered.select(F.spark_partition_id().alias("part"), "doc_id", "text").mapInArrow(
        run, "part int, doc_id long, part_start long, n_tokens long, tokens array<int>"
    )
    encoded.write.options(
        **{
            "parquet.block.size": ROW_GROUP_BYTES,
            "parquet.page.size": PAGE_BYTES,
            "parquet.writer.version": "PARQUET_2_0",
            "parquet.enable.dictionary": "true",
            "compression": "zstd",
        }
    ).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``tokens`` of every document.

    Reading the lengths alone skips the ids.
    """
    rows = spark.read.parquet(path)
    sizes = rows.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = F.coalesce(F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = sizes.select("part", before.alias("before"))
    return rows.join(F.broadcast(parts), "part").select("doc_id", (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", "tokens")


def with_checksums(tokens: DataFrame) -> DataFrame:
    """Replace ``tokens`` by ``ids_crc32``, the CRC-32 of the ids as little-endian 32-bit integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(3)
            offsets, ids = lists.offsets.to_numpy(), memoryview(lists.values.to_numpy().astype("<u4")).cast("B")
            sums = [zlib.crc32(ids[4 * i : 4 * j]) for i, j in zip(offsets.tolist(), offsets[1:].tolist())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    columns = ["doc_id", "start", "n_tokens", "tokens"]
    return tokens.select(*columns).mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")
