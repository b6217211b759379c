"""Byte-pair encoding through a table of distinct words, and decoding through piece lookup.

A word's ids do not depend on its neighbours, so each distinct word is encoded once:

1. Texts are split into words.  Every block of a few million characters lists its distinct
   words, and each text becomes their numbers in that list, by position.
2. The lists of all blocks meet by a hash of their words; a word is encoded once, however
   common it is, and its ids go back to the blocks that hold it, in lists like those it came in.
3. Each block puts the ids back by position.

Decoding looks every id up in the vocabulary's table of pieces, which is small and bounded.

Null texts count as empty and have no ids.  Texts are encoded whole; a text longer than a
block is a block of its own.  Repeated rows give repeated results, an empty table none.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StringType, StructField, StructType

from encore.llm.texts import each_text
from encore.llm.vocab import share_vocabulary
from encore.session import run_folder
from encore.sources.tables import materialize_grouped

BLOCK_CHARACTERS = 12_000_000
# Words are dealt to tasks by a hash; a row holds a block's words of one such bucket.
BUCKETS = 256
TEXT, NUMBERS = -1, -2
# Words given to the tokenizer at a time, and words of a bucket whose ids a task keeps.
WORDS_AT_ONCE = 10_000
WORDS_HELD = 1_000_000
# Texts decoded at a time.
TEXTS_AT_ONCE = 500
# Characters that str.split takes for white space and tokenizers do not.
NOT_SPACES = "\x1c\x1d\x1e\x1f"


def split_words(text: str) -> list[str]:
    """Runs of characters without white space, in lower case where that loses nothing."""
    if any(c in text for c in NOT_SPACES):
        words = regex.findall(r"[^\s]+", text)
    else:
        words = text.split()
    if "<|" in text:
        return words
    # Beyond ASCII, letters may join with marks before they are put in lower case.
    return [w.lower() if w.isascii() else w for w in words]


def _squeeze(numbers: np.ndarray) -> bytes:
    """Compressed 32-bit numbers; bytes of equal weight side by side compress well."""
    planes = numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def _expand(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").reshape(-1)


@lru_cache(maxsize=1)
def _tokenizer(vocabulary: str):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _coded_blocks(source: DataFrame) -> DataFrame:
    """Rows of ``block, bucket, id, packed``, told apart by ``bucket``.

    ``TEXT`` rows hold a text as numbers of its block's words, one ``NUMBERS`` row the bucket of
    every word by number, and each other row the words of one bucket, in order of their numbers.
    """
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        numbers: dict[str, int] = {}
        held = 0

        def rows(buckets: list[int], ids: pa.Array, packed: list[bytes]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.repeat(block, len(packed)), pa.array(buckets, pa.int32()), ids, pa.array(packed, pa.binary())],
                names=["block", "bucket", "id", "packed"])

        def words(kind: pa.DataType) -> pa.RecordBatch:
            lists: dict[int, list[bytes]] = {}
            buckets = np.empty(len(numbers), np.uint32)
            for i, word in enumerate(map(str.encode, numbers)):
                buckets[i] = bucket = crc32(word) % BUCKETS
                lists.setdefault(bucket, []).append(word)
            packed = [_squeeze(buckets)] + [zstandard.compress(b" ".join(found), 1) for found in lists.values()]
            return rows([NUMBERS, *lists], pa.nulls(len(packed), kind), packed)

        for batch in batches:
            ids = batch.column("id")
            codes, first = [], 0
            for row, text in enumerate(each_text(batch.column("text"))):
                codes.append(_squeeze(np.fromiter(
                    (numbers.setdefault(w, len(numbers)) for w in split_words(text)), "<u4")))
                held += len(text)
                if held >= BLOCK_CHARACTERS or row == batch.num_rows - 1:
                    yield rows([TEXT] * len(codes), ids.slice(first, len(codes)), codes)
                    codes, first = [], row + 1
                if held >= BLOCK_CHARACTERS:
                    yield words(ids.type)
                    numbers.clear()
                    block, held = block + 1, 0
        if numbers:
            yield words(ids.type)

    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(code, f"block long, bucket int, id {kind}, packed binary")


def encode_words(words: DataFrame, shared) -> DataFrame:
    """``block, bucket, ids``: for every list of words, each word's number of ids and all ids.

    All lists of a bucket meet in one task, which encodes each of their words once.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(shared.value)
        known: dict[bytes, list[int]] = {}
        last = None
        for batch in batches:
            packed = []
            for bucket, value in zip(batch.column("bucket").to_pylist(), batch.column("packed")):
                listed = zstandard.decompress(value.as_py()).split(b" ")
                # Lists come by bucket, and buckets share no word.
                if bucket != last or len(known) > WORDS_HELD:
                    known.clear()
                last = bucket
                new = [w for w in listed if w not in known]
                for i in range(0, len(new), WORDS_AT_ONCE):
                    part = new[i:i + WORDS_AT_ONCE]
                    found = tokenizer.encode_batch_fast([w.decode() for w in part], add_special_tokens=False)
                    known.update(zip(part, (e.ids for e in found)))
                ids = [known[w] for w in listed]
                packed.append(_squeeze(np.fromiter(chain(map(len, ids), chain.from_iterable(ids)), "<u4")))
            yield pa.RecordBatch.from_arrays([batch.column("block"), batch.column("bucket"),
                                              pa.array(packed, pa.binary())], names=["block", "bucket", "ids"])

    return words.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(encode, "block long, bucket int, ids binary")


def _restore(texts: pa.Table, words: pa.Table) -> pa.Table:
    """Ids of a block's texts from their numbers and the ids of its words."""
    kinds = texts.column("bucket").to_numpy()
    buckets = [_expand(p.as_py()) for p in texts.filter(pa.array(kinds == NUMBERS)).column("packed")]
    texts = texts.filter(pa.array(kinds == TEXT))
    # Words by bucket, then by number: the order in which their lists come.
    order = np.argsort(buckets[0], kind="stable") if buckets else np.empty(0, np.int64)
    counted = np.bincount(buckets[0], minlength=BUCKETS) if buckets else []
    lengths, values = [np.empty(0, np.int64)], [np.empty(0, np.uint32)]
    for bucket, packed in sorted(zip(words.column("bucket").to_pylist(), words.column("ids").to_pylist())):
        numbers = _expand(packed)
        lengths.append(numbers[:counted[bucket]].astype(np.int64))
        values.append(numbers[counted[bucket]:])
    length, value = np.concatenate(lengths), np.concatenate(values).astype(np.int32)
    sizes, starts = np.zeros(len(order), np.int64), np.zeros(len(order), np.int64)
    sizes[order], starts[order] = length, np.cumsum(length) - length
    out, ends = [np.empty(0, np.int32)], [0]
    for packed in texts.column("packed"):
        codes = _expand(packed.as_py())
        size = sizes[codes]
        first = np.cumsum(size) - size
        at = np.arange(int(size.sum())) + np.repeat(starts[codes] - first, size)
        out.append(value[at])
        ends.append(ends[-1] + len(at))
    return pa.table({"id": texts.column("id"), "ids": pa.ListArray.from_arrays(
        np.array(ends, np.int32), np.concatenate(out))})


def encode_texts(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``id_col, ids`` of every row, as the tokenizers library encodes its text."""
    shared = share_vocabulary(docs.sparkSession, vocabulary_path)
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # Texts stay where they are written; only words travel.
    coded = materialize_grouped(_coded_blocks(source), f"{run_folder(docs.sparkSession, 'encode_texts')}/coded", "block")
    words = encode_words(coded.where("bucket >= 0").select("block", "bucket", "packed"), shared)
    texts = coded.where("bucket < 0")
    kind = source.schema["id"].dataType.simpleString()
    return (texts.groupBy("block").cogroup(words.groupBy("block"))
            .applyInArrow(_restore, f"id {kind}, ids array<int>").withColumnRenamed("id", id_col))


def decode_ids(encoded: DataFrame, vocabulary_path: str, ids_col: str = "ids",
               text_col: str = "decoded") -> DataFrame:
    """``encoded`` with the text of its ids: their pieces with a space between.

    For vocabularies without a decoder of their own, whose ids run from 0 without gaps.
    """
    shared = share_vocabulary(encoded.sparkSession, vocabulary_path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spec = json.loads(shared.value)
        numbers = spec["model"]["vocab"] | {t["content"]: t["id"] for t in spec["added_tokens"]}
        pieces = pa.array(sorted(numbers, key=numbers.get), pa.string())
        for batch in batches:
            for first in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(first, TEXTS_AT_ONCE)
                lists = part.column(ids_col)
                found = pa.ListArray.from_arrays(pc.subtract(lists.offsets, lists.offsets[0]),
                                                 pieces.take(lists.flatten()))
                yield pa.RecordBatch.from_arrays([*part.columns, pc.binary_join(found, " ")],
                                                 names=[*part.schema.names, text_col])

    return encoded.mapInArrow(decode, StructType([*encoded.schema, StructField(text_col, StringType())]))
