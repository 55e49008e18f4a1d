"""Pack tokenized documents into training sequences by online best fit over a bounded set of open bins."""

from __future__ import annotations

import os
import struct
import sys
import zlib
from collections.abc import Iterator
from itertools import islice, pairwise
from types import ModuleType

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from buzzboard.llm.common import read_table

SEQUENCE_TOKENS = 2048
OPEN_BINS = 4096
TOKENIZER_FILE = "byte_bpe_50k.json"

#: Bytes that may begin a chunk behind a letter (1) and behind anything but white space (2): the tokenizer's
#: split pattern never joins a letter with a following sign or digit, nor any character with a following space.
STARTS = bytes((chr(c).isascii() and not chr(c).isalpha()) | 2 * (chr(c) in " \n") for c in range(256))
CACHED_CHUNKS, CACHED_LENGTH = 500_000, 64
#: Texts are cut into chunks so many bytes at a time, and chunks tokenized so many characters at a time: the
#: tokenizer's own results take hundreds of bytes a chunk.
GROUP_BYTES, ENCODED_CHARACTERS = 1 << 22, 1 << 16


def character_ends() -> np.ndarray:
    """What each pair of UTF-8 bytes ends with, as bits of ``STARTS``; 0 where it may be a sign or white space."""
    before, last = np.indices((256, 256))
    wide = last >= 128
    latin = wide & (before >= 0xC3) & (before <= 0xC8) & (last != 0x97) & (last != 0xB7)  # not the signs × and ÷
    letter = latin | ((last | 32 >= ord("a")) & (last | 32 <= ord("z")) & ~wide)
    space = np.where(wide, np.isin(before, [0xC2, 0x80, 0x81, 0x9A]), (last <= 32) | (last == 127))
    return (letter + 2 * ~space).astype("u1").ravel()


ENDS = character_ends()


def groups(sizes: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Start and end of groups of neighbours that have about ``most`` together, or a single larger one."""
    group = np.cumsum(sizes) // most
    return pairwise([0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(sizes)])


class ChunkTokenizer:
    """Token ids of whole texts as little-endian 32-bit bytes, remembering the latest chunks."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        ids = []
        for start, end in groups(np.fromiter(map(len, texts), "int64", len(texts)), ENCODED_CHARACTERS):
            found = self.tokenizer.encode_batch_fast(texts[start:end], add_special_tokens=False)
            ids += [struct.pack(f"<{len(x.ids)}I", *x.ids) for x in found]
        return ids

    def __call__(self, text: str) -> bytes:
        return next(self.encode_column(pa.array([text])))

    def encode_column(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text, null counting as empty; texts are taken in groups to bound the memory."""
        texts = texts.cast(pa.large_string()).fill_null("")
        for start, end in groups(pc.binary_length(texts).to_numpy(), GROUP_BYTES):
            yield from self.encode_group(texts.slice(start, end - start))

    def encode_group(self, texts: pa.LargeStringArray) -> Iterator[bytes]:
        """Cut the texts into chunks where the tokenizer cuts them too, and look up each different chunk once."""
        chunks, first = self.chunks(texts)
        coded = chunks.dictionary_encode()
        different, known = coded.dictionary.to_pylist(), self.known
        new = [chunk for chunk in different if chunk not in known]
        known.update(zip(new, self.encode(new)))
        ids = pa.array(map(known.__getitem__, different), pa.large_binary()).take(coded.indices)
        for chunk in new:
            if len(chunk) > CACHED_LENGTH:
                del known[chunk]
        for chunk in list(islice(known, max(0, len(known) - CACHED_CHUNKS))):
            del known[chunk]
        _, offsets, data = ids.buffers()
        ends = np.frombuffer(offsets, "int64")[first].tolist() if len(ids) else [0] * len(first)
        for start, end in pairwise(ends):
            yield data[start:end].to_pybytes()

    def chunks(self, texts: pa.LargeStringArray) -> tuple[pa.LargeStringArray, np.ndarray]:
        """All chunks of the texts, and the number of each text's first chunk, ending with the number of chunks."""
        edges = np.frombuffer(texts.buffers()[1], "int64")[texts.offset : texts.offset + len(texts) + 1]
        data = texts.buffers()[2].slice(edges[0], edges[-1] - edges[0])
        edges, letters = edges - edges[0], np.frombuffer(data, "u1")
        starts = np.zeros(len(letters) + 1, bool)
        kinds = np.frombuffer(data.to_pybytes().translate(STARTS), "u1")
        places = np.flatnonzero(kinds[2:]) + 2
        starts[places] = ENDS[letters[places - 2].astype("u2") << 8 | letters[places - 1]] & kinds[places]
        for token in self.added:  # texts with added tokens are tokenized in one piece
            for i in np.flatnonzero(pc.match_substring(texts, token)):
                starts[edges[i] : edges[i + 1]] = False
        starts[edges] = True
        places = np.flatnonzero(starts)
        chunks = pa.LargeStringArray.from_buffers(len(places) - 1, pa.py_buffer(places), data)
        return chunks, np.searchsorted(places, edges)


def process_tokenizer(path: str) -> ChunkTokenizer:
    """This process's tokenizer: Spark's Python workers outlive a task, and later tasks find its chunks known."""
    kept = vars(sys.modules.setdefault("buzzboard_tokenizers", ModuleType("buzzboard_tokenizers")))
    if path not in kept:
        kept[path] = ChunkTokenizer(path)
    return kept[path]


def pieces_of(length: int, most: int) -> Iterator[tuple[int, int]]:
    """Start and length of each piece of a document; only the first may be shorter than ``most``."""
    start, end = 0, length % most or min(length, most)
    while start < length:
        yield start, end - start
        start, end = end, end + most


def tokenized_pieces(docs: DataFrame, tokenizer_path: str, most: int = SEQUENCE_TOKENS, end_id: int = 0) -> DataFrame:
    """Tokenize whole documents, end each with ``end_id``, and cut only those longer than ``most``.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32``. A null text counts as
    empty and gives one piece with the end id alone.
    """
    added = {"piece": T.IntegerType(), "start": T.LongType(), "length": T.LongType(), "ids_crc32": T.LongType()}
    schema = T.StructType([docs.schema["doc_id"], *(T.StructField(name, kind) for name, kind in added.items())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encode, end = process_tokenizer(tokenizer_path).encode_column, np.asarray([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for i, ids in enumerate(encode(batch.column("text"))):
                ids += end
                for k, (start, length) in enumerate(pieces_of(len(ids) // 4, most)):
                    rows.append((i, k, start, length, zlib.crc32(ids[4 * start : 4 * (start + length)])))
            at, piece, *rest = np.array(rows, "int64").reshape(-1, 5).T
            columns = [batch.column("doc_id").take(pa.array(at.copy())), pa.array(piece.astype("int32")), *(pa.array(x.copy()) for x in rest)]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return docs.select("doc_id", "text").mapInArrow(cut, schema)


class OpenBins:
    """Open sequences by free space: bit ``f`` of ``free`` is set while a sequence with ``f`` free tokens is open."""

    def __init__(self, capacity: int, limit: int):
        self.capacity, self.limit = capacity, limit
        self.free, self.count, self.made = 0, 0, 0
        self.bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def take(self, free: int) -> int:
        stack = self.bins[free]
        number = stack.pop()
        self.count -= 1
        if not stack:
            self.free ^= 1 << free
        return number

    def put(self, length: int) -> tuple[int, int]:
        """Sequence number and offset for a piece: the open sequence that it fills best, else a new one."""
        fitting = self.free >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            number = self.take(free)
        else:
            free, number = self.capacity, self.made
            self.made += 1
        left = free - length
        if left:
            if self.count == self.limit:
                self.take((self.free & -self.free).bit_length() - 1)
            self.bins[left].append(number)
            self.free |= 1 << left
            self.count += 1
        return number, self.capacity - free


def pack_pieces(pieces: DataFrame, most: int = SEQUENCE_TOKENS, open_bins: int = OPEN_BINS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of ``most`` at most.

    Pieces, without their tokens, are rebalanced into large partitions; each packs its own
    sequences with ``open_bins`` sequences open. When one more would open, the fullest closes. Pieces
    come in the order of a hash, so that a repeated task gives the same sequences and short pieces
    keep coming to fill what long ones leave; only within a batch of rows the longest goes first.
    """
    schema = T.StructType([*pieces.schema, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    names = pieces.columns

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = OpenBins(most, open_bins)
        for batch in batches:
            length, placed = batch.column("length").to_numpy(), np.zeros((len(batch), 2), "int64")
            order = np.argsort(-length, kind="stable")
            placed[order] = np.array([bins.put(n) for n in length[order].tolist()], "int64").reshape(-1, 2)
            number = placed[:, 0] + (batch.column("partition").to_numpy().astype("int64") << 33)
            kept = [batch.column(c) for c in names]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(number), pa.array(placed[:, 1].copy())], [*names, "sequence_id", "offset"])

    dealt = pieces.hint("rebalance").withColumn("partition", F.spark_partition_id())
    return dealt.sortWithinPartitions(F.xxhash64(*names), "length").mapInArrow(pack, schema)


def pack_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Place of every piece of every document; repeated documents are packed as often as they occur."""
    return pack_pieces(tokenized_pieces(docs, tokenizer_path))


def default_tokenizer() -> str:
    """The tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), default_tokenizer())
