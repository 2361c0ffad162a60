"""Token-id files that answer questions without being decoded.

A file holds the token ids of consecutive documents as a wavelet matrix: one
bit-plane per bit of an id, the ids stably sorted by each bit on the way down.
Counting ones up to a place (rank) and finding the k-th one (select) are
enough to read any token, count a token in any range and list where it occurs.
Planes are cut into blocks that are compressed one by one, so a question
touches a few blocks per plane.
"""

from __future__ import annotations

import json
import os
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.text import Memo, documents, saved
from gridcast.sources.storage import run_dir

MAGIC = b"wavelet1"
BLOCK = 1 << 18  # bits per compressed block
FILE_TOKENS = 4_000_000  # a file is closed once it holds this many tokens
END_OF_DOCUMENT = 2


def write_shard(ids: np.ndarray, doc_ids: list, ends: list[int]) -> bytes:
    """The file content for ``ids``; ``ends`` holds each document's end place."""
    depth = max(1, int(ids.max()).bit_length()) if len(ids) else 1
    pack = zstandard.ZstdCompressor(level=1)
    parts, planes, at = [], [], 0

    def add(raw: bytes) -> int:
        nonlocal at
        parts.append(pack.compress(raw))
        at += len(parts[-1])
        return at

    documents_end = add(json.dumps([doc_ids, ends]).encode())
    level = ids.astype(np.uint16 if depth <= 16 else np.uint32)
    for shift in range(depth - 1, -1, -1):
        ones = (level >> shift & 1).astype(bool)
        packed, before, marks = np.packbits(ones, bitorder="little"), [0], [at]
        for i in range(0, len(packed), BLOCK // 8):
            block = packed[i:i + BLOCK // 8]
            before.append(before[-1] + int(np.bitwise_count(block).sum()))
            marks.append(add(block.tobytes()))
        planes.append({"ones": before, "marks": marks})
        # Places are taken, as picking by a mask is slower on mixed bits.
        level = np.concatenate([level.take(np.flatnonzero(~ones)), level.take(np.flatnonzero(ones))])
    head = zlib.compress(json.dumps({"tokens": len(ids), "documents": documents_end, "planes": planes}).encode())
    return b"".join([MAGIC, len(head).to_bytes(8, "little"), head, *parts])


class Shard:
    """Questions about the tokens of one file; ``content`` is the file's bytes."""

    def __init__(self, content: bytes):
        if content[:8] != MAGIC:
            raise ValueError("not a token file")
        size = int.from_bytes(content[8:16], "little")
        head = json.loads(zlib.decompress(content[16:16 + size]))
        self._data = memoryview(content)[16 + size:]
        self._unpack = zstandard.ZstdDecompressor()
        self.tokens, self._planes = head["tokens"], head["planes"]
        self.doc_ids, self.ends = json.loads(self._unpack.decompress(self._data[:head["documents"]]))
        self._zeros = [self.tokens - p["ones"][-1] for p in self._planes]
        self._open = Memo(self._read_block, 64)

    def _read_block(self, key: tuple[int, int]) -> np.ndarray:
        marks = self._planes[key[0]]["marks"]
        raw = self._unpack.decompress(self._data[marks[key[1]]:marks[key[1] + 1]])
        return np.unpackbits(np.frombuffer(raw, np.uint8), bitorder="little")

    def _rank(self, level: int, place: int) -> int:
        """Ones of a plane before ``place``."""
        block, rest = divmod(place, BLOCK)
        ones = self._planes[level]["ones"][block]
        return ones + int(self._open[level, block][:rest].sum()) if rest else ones

    def _select(self, level: int, bit: int, k: int) -> int:
        """Place of the k-th (from 0) bit of the given value in a plane."""
        ones = self._planes[level]["ones"]
        before = ones if bit else [i * BLOCK - n for i, n in enumerate(ones[:-1])] + [self._zeros[level]]
        block = min(bisect_right(before, k), len(before) - 1) - 1
        return block * BLOCK + int(np.flatnonzero(self._open[level, block] == bit)[k - before[block]])

    def token(self, place: int) -> int:
        """The id at ``place``."""
        if not 0 <= place < self.tokens:
            raise IndexError(place)
        value = 0
        for level, zeros in enumerate(self._zeros):
            ones = self._rank(level, place)
            bit = int(self._open[level, place // BLOCK][place % BLOCK])
            value = value << 1 | bit
            place = zeros + ones if bit else place - ones
        return value

    def _range(self, token: int, start: int, end: int) -> tuple[int, int]:
        if token < 0 or token >> len(self._planes):
            return 0, 0
        for level, zeros in enumerate(self._zeros):
            low, high = self._rank(level, start), self._rank(level, end)
            if token >> (len(self._planes) - 1 - level) & 1:
                start, end = zeros + low, zeros + high
            else:
                start, end = start - low, end - high
        return start, end

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """How often ``token`` occurs in places ``start`` to ``end``."""
        low, high = self._range(token, start, self.tokens if end is None else end)
        return high - low

    def find(self, token: int, k: int) -> int:
        """Place of the k-th (from 0) occurrence of ``token``."""
        low, high = self._range(token, 0, self.tokens)
        if not 0 <= k < high - low:
            raise IndexError(k)
        place = low + k
        for level in range(len(self._planes) - 1, -1, -1):
            bit = token >> (len(self._planes) - 1 - level) & 1
            place = self._select(level, bit, place - bit * self._zeros[level])
        return place

    def all_tokens(self) -> np.ndarray:
        """Every id in order, undoing the sorting plane by plane."""
        kind = np.uint16 if len(self._planes) <= 16 else np.uint32
        level = np.zeros(self.tokens, kind)
        for i in range(len(self._planes) - 1, -1, -1):
            blocks = [self._read_block((i, b)) for b in range(len(self._planes[i]["marks"]) - 1)]
            ones = np.concatenate(blocks or [np.zeros(0, np.uint8)])[:self.tokens].astype(bool)
            above = np.empty_like(level)
            above[~ones] = level[:self._zeros[i]]
            above[ones] = level[self._zeros[i]:] | kind(1 << (len(self._planes) - 1 - i))
            level = above
        return level


@cache
def encoder(path: str):
    """A function from a text to the little-endian 32-bit ids of the tokenizer file at ``path``.

    It is kept for the life of the Python worker, so later tasks know the words
    of earlier ones. The tokenizer must never join characters across a space or line end, as
    one that drops white space does. Pieces between them are encoded once and kept.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    model = tokenizer.model

    normalize, split = tokenizer.normalizer.normalize_str, tokenizer.pre_tokenizer.pre_tokenize_str
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]

    def whole(piece: str) -> bytes:
        if any(t in piece for t in special):
            ids = tokenizer.encode(piece, add_special_tokens=False).ids
        else:
            # The tokenizer's own steps, without the alignment it would also keep.
            ids = [t.id for part, _ in split(normalize(piece)) for t in model.tokenize(part)]
        return b"".join([i.to_bytes(4, "little") for i in ids])

    def word_ids(word: str) -> bytes:
        return b"".join([t.id.to_bytes(4, "little") for t in model.tokenize(word)])

    words, others = Memo(word_ids, 400_000), Memo(whole)

    def piece_ids(piece: str) -> bytes:
        word = piece.rstrip(".,!")
        # Plain letters and the marks after them are separate tokens, and case is ignored,
        # so the model can be asked for the bare word.
        if word.isascii() and word.isalpha():
            return words[word.lower()] + (others[piece[len(word):]] if len(word) < len(piece) else b"")
        return others[word] + others[piece[len(word):]] if word[-1:].isalpha() else others[piece]

    known = Memo(piece_ids, 800_000)
    return lambda text: b"".join(map(known.__getitem__, text.replace("\n", " ").split(" ")))


def _files(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def write_tokens(docs: DataFrame, tokenizer: str, end: int = END_OF_DOCUMENT) -> DataFrame:
    """Write the ids of every document in ascending doc_id order; returns the list of files.

    The list holds ``part`` and ``start`` (the file's first place among the
    tokens of its part) and ``file``. Files are named for the attempt that
    wrote them and the list names only those of finished tasks, so a task
    that runs twice leaves no mark. Null texts hold the end id only.
    """
    spark = docs.sparkSession
    folder = f"{run_dir(spark, 'token_files')}/ids"

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = encoder(tokenizer), TaskContext.get().partitionId()
        store, root = _files(folder)
        store.create_dir(root, recursive=True)
        stop = np.array([end], "<u4").tobytes()
        held, names, ends, size, start = [], [], [], 0, 0

        def close() -> pa.RecordBatch:
            name = f"{part:06d}-{uuid.uuid4().hex}.ids"
            with store.open_output_stream(f"{root}/{name}") as out:
                out.write(write_shard(np.frombuffer(b"".join(held), "<u4"), names, ends))
            return pa.RecordBatch.from_pydict(
                {"part": pa.array([part], pa.int32()), "start": pa.array([start], pa.int64()), "file": [name],
                 "tokens": pa.array([size], pa.int64())})

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                held += [encode(text.as_py() or ""), stop]
                size += (len(held[-2]) >> 2) + 1
                names.append(doc_id.as_py())
                ends.append(size)
                if size >= FILE_TOKENS:
                    yield close()
                    start += size
                    held, names, ends, size = [], [], [], 0
        if names:
            yield close()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    listed = ordered.mapInArrow(work, "part int, start bigint, file string, tokens bigint")
    return saved(listed, "token_files").withColumn("file", F.concat(F.lit(f"{folder}/"), "file"))


def read_tokens(files: DataFrame) -> DataFrame:
    """Per document of the listed files: start among all tokens, count and crc32 of its ids."""
    spark = files.sparkSession
    sums, before = {}, 0
    for r in files.groupBy("part").agg(F.sum("tokens").alias("n")).orderBy("part").collect():
        sums[r["part"]] = before
        before += r["n"]
    starts = spark.sparkContext.broadcast(sums)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = _files(row["file"])
                with store.open_input_stream(path) as source:
                    shard = Shard(source.read())
                raw = shard.all_tokens().astype("<u4").tobytes()
                first = starts.value[row["part"]] + row["start"]
                begins = [0, *shard.ends[:-1]]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(shard.doc_ids, pa.int64()),
                    "start": pa.array([first + b for b in begins], pa.int64()),
                    "n_tokens": pa.array([e - b for b, e in zip(begins, shard.ends, strict=True)], pa.int64()),
                    "ids_crc32": pa.array([zlib.crc32(raw[4 * b:4 * e])
                                           for b, e in zip(begins, shard.ends, strict=True)], pa.int64())})

    # A given number of partitions, because the list is tiny but the files are not.
    return files.repartition(max(1, len(sums)), "file").mapInArrow(
        work, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def token_file_report(spark: SparkSession, tables: str, tokenizer: str | None = None) -> DataFrame:
    """Write every document's token ids to files, read them back and report place, count and checksum."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return read_tokens(write_tokens(documents(spark, tables), path))
