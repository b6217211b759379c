"""Packing of tokenised documents into training sequences of a fixed length.

Two steps:

1. :func:`token_pieces` encodes each document, appends an end token and cuts only
   documents longer than a sequence.  The cut leaves whole sequences and one
   shorter piece at the front.
2. :func:`pack` places pieces by bounded-space online best fit.  Every task keeps a
   fixed number of open sequences in a bitset keyed by free space.  A piece goes
   to the fullest open sequence it fits; when too many are open the fullest one
   closes.  Placement needs lengths only, so no token ids are shuffled.

Null texts count as empty and still carry their end token.  Repeated rows are packed
as often as they occur.  An empty table gives no pieces.  Long documents are encoded
whole.
"""

from __future__ import annotations

import struct
import zlib
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import LongType, StructField, StructType

from encore.llm.texts import each_text
from encore.llm.vocab import byte_level_encoder, share_vocabulary
from encore.session import run_folder
from encore.sources.tables import materialize

SEQUENCE_LENGTH = 2048
OPEN_SEQUENCES = 65_536
# Pieces placed by one task: many enough that its last, unfilled sequences do not count.
PIECES_PER_TASK = 100_000
# Entries a task remembers before it starts afresh, about 150 bytes each.
CACHE_WORDS = 250_000
# Marks that, behind a letter, are always tokens of their own.
STOPS = ",.;:!?"

PIECE_SCHEMA = "piece int, start long, length long, ids_crc32 long"


class _Unsplittable(Exception):
    """White space next to a space: the text must be encoded in one go."""


class WordIds(dict):
    """Packed ids of ``" " + word``, encoded at first sight.

    A byte-level vocabulary never merges across the start of `` word``, so ids of a
    text are those of its words, unless several white-space characters meet.
    """

    def __init__(self, encode):
        super().__init__()
        self.encode = encode
        self.stops = {c: self.pack(c) for c in STOPS}

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace():
            raise _Unsplittable
        if len(self) >= CACHE_WORDS:
            self.clear()
        if word[-1] in STOPS and word[-2:-1].isalpha():
            ids = self[word[:-1]] + self.stops[word[-1]]
        else:
            ids = self.pack(" " + word)
        self[word] = ids
        return ids

    def pack(self, text: str) -> bytes:
        ids = self.encode(text)
        return struct.pack(f"<{len(ids)}I", *ids)

    def text_ids(self, text: str) -> bytes:
        """Little-endian 32-bit ids of a whole text."""
        first, *words = text.split(" ")
        if first[-1:].isspace():
            return self.pack(text)
        try:
            return self.pack(first) + b"".join(map(self.__getitem__, words))
        except _Unsplittable:
            return self.pack(text)


def token_pieces(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id",
                 text_col: str = "text", length: int = SEQUENCE_LENGTH, end_id: int = 0,
                 with_ids: bool = False) -> DataFrame:
    """Rows of ``id_col, piece, start, length, ids_crc32`` (and ``ids`` if asked).

    ``start`` counts the document's ids before the piece; the checksum is over its
    ids as little-endian unsigned 32-bit numbers.
    """
    shared = share_vocabulary(docs.sparkSession, vocabulary_path)
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    end = struct.pack("<I", end_id)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordIds(byte_level_encoder(shared.value))
        for batch in batches:
            rows, numbers, starts, sizes, sums, ids = [], *(array("q") for _ in range(4)), []
            for row, text in enumerate(each_text(batch.column("text"))):
                data = words.text_ids(text) + end
                total = len(data) // 4
                start, stop, piece = 0, total % length or length, 0
                while start < total:
                    part = data[4 * start:4 * stop]
                    rows.append(row)
                    numbers.append(piece)
                    starts.append(start)
                    sizes.append(stop - start)
                    sums.append(zlib.crc32(part))
                    if with_ids:
                        ids.append(array("I", part).tolist())
                    start, stop, piece = stop, stop + length, piece + 1
            columns = {id_col: batch.column("id").take(pa.array(rows, pa.int64())),
                       "piece": pa.array(numbers, pa.int32()), "start": pa.array(starts, pa.int64()),
                       "length": pa.array(sizes, pa.int64()), "ids_crc32": pa.array(sums, pa.int64())}
            if with_ids:
                columns["ids"] = pa.array(ids, pa.list_(pa.int64()))
            yield pa.RecordBatch.from_pydict(columns)

    kind = source.schema["id"].dataType.simpleString()
    schema = f"`{id_col}` {kind}, {PIECE_SCHEMA}" + ", ids array<long>" * with_ids
    return source.mapInArrow(cut, schema)


class OpenSequences:
    """Open sequences by free space; bit ``f`` of ``free`` is set if one has ``f`` left."""

    def __init__(self, capacity: int, most: int):
        self.capacity, self.most = capacity, most
        self.by_free: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.free = 0
        self.open = 0
        self.made = 0

    def _take(self, free: int) -> int:
        sequences = self.by_free[free]
        number = sequences.pop()
        if not sequences:
            self.free ^= 1 << free
        self.open -= 1
        return number

    def place(self, size: int) -> tuple[int, int]:
        """Sequence number and offset for a piece of ``size`` tokens."""
        fitting = self.free >> size
        if fitting:
            free = size + (fitting & -fitting).bit_length() - 1
            number = self._take(free)
        else:
            free, number = self.capacity, self.made
            self.made += 1
        left = free - size
        if left:
            self.by_free[left].append(number)
            self.free |= 1 << left
            self.open += 1
            if self.open > self.most:
                self._take((self.free & -self.free).bit_length() - 1)
        return number, self.capacity - free


def pack(pieces: DataFrame, length_col: str = "length", capacity: int = SEQUENCE_LENGTH,
         open_sequences: int = OPEN_SEQUENCES, pieces_per_task: int = PIECES_PER_TASK) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; every length is 1 to ``capacity``.

    Pieces are dealt to tasks by a hash of their columns and placed longest first, so
    that short ones fill what long ones leave; a repeated task places them alike.
    """
    stored = materialize(pieces, f"{run_folder(pieces.sparkSession, 'pack')}/pieces")
    tasks = max(1, -(-stored.count() // pieces_per_task))
    plain = [c for c, kind in stored.dtypes if not kind.startswith(("map", "variant"))]
    mixed = F.xxhash64(*[F.col(f"`{c}`") for c in plain])
    dealt = stored.repartition(tasks, mixed).sortWithinPartitions(
        F.desc(length_col), mixed)
    places = ("sequence_id", "offset")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = OpenSequences(capacity, open_sequences)
        first = TaskContext.get().partitionId() << 40
        for batch in batches:
            found = [sequences.place(n) for n in batch.column(length_col).to_pylist()]
            numbers = pa.array([first + n for n, _ in found], pa.int64())
            offsets = pa.array([o for _, o in found], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, numbers, offsets],
                                             names=[*batch.schema.names, *places])

    return dealt.mapInArrow(place, StructType([*stored.schema, *(StructField(p, LongType()) for p in places)]))


def pack_documents(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id",
                   text_col: str = "text", length: int = SEQUENCE_LENGTH,
                   with_ids: bool = False) -> DataFrame:
    """Where every piece of every document lies in the packed sequences."""
    return pack(token_pieces(docs, vocabulary_path, id_col, text_col, length, with_ids=with_ids),
                capacity=length)
