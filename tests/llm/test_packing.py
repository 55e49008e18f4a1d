import os
import random
import zlib
from collections import defaultdict
from itertools import product
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from buzzboard.llm import packing
from buzzboard.llm.packing import ChunkTokenizer, OpenBins, default_tokenizer, pack_documents, pack_pieces, pieces_of
from tests.llm.tables import documents, prose

TEXTS = ["", " ", "a  b\n\n c\t\n d", "x  y", "<|endoftext|> end<|endoftext|>", "don't  stop!!\r\n1234 ÄÖ", "\n\n\n", "a \n b", "é" * 50]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer())


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=" \n\t\r  \x1cab'sé1!<|>", max_size=40))
def test_chunks_give_the_ids_of_the_whole_text(text):
    chunked = test_chunks_give_the_ids_of_the_whole_text.__dict__.setdefault("own", ChunkTokenizer(default_tokenizer()))
    whole = chunked.tokenizer.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(chunked(text), "<u4").tolist() == whole


def test_a_column_gives_the_ids_of_each_whole_text(monkeypatch, tokenizer):
    monkeypatch.setattr(packing, "GROUP_BYTES", 50)
    marks = map(chr, [*range(0x2100), *range(0x3000, 0x3100), 0xFEFF, 0x1F600])
    texts = [*TEXTS, None, "", *(f"th{c}er {c} b{c}, {c}{c}  c{c}\n{c}'s 1{c}2{c} \n{c} {c}. a{c}" for c in marks)]
    found = ChunkTokenizer(default_tokenizer()).encode_column(pa.array(texts))
    for text, ids in zip(texts, found, strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids


def test_each_different_chunk_is_tokenized_once(monkeypatch):
    rng = random.Random(4)
    chunked, batches = ChunkTokenizer(default_tokenizer()), []
    encode = chunked.encode
    monkeypatch.setattr(chunked, "encode", lambda texts: batches.append(texts) or encode(texts))
    assert len(list(chunked.encode_column(pa.array([prose(rng, 50) for _ in range(200)])))) == 200
    assert len(batches) == 1 and len(batches[0]) == len(set(batches[0]))


def test_the_latest_chunks_are_remembered_and_no_more(monkeypatch, tokenizer):
    monkeypatch.setattr(packing, "GROUP_BYTES", 200)
    monkeypatch.setattr(packing, "CACHED_CHUNKS", 30)
    rng = random.Random(6)
    chunked, texts = ChunkTokenizer(default_tokenizer()), [prose(rng, 20) + f" {i} x{i}" for i in range(100)]
    for text, ids in zip(texts, chunked.encode_column(pa.array(texts)), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
        assert len(chunked.known) <= 30
    assert len(chunked.known) == 30


def test_few_characters_are_tokenized_at_once(tokenizer):
    chunked, sizes = ChunkTokenizer(default_tokenizer()), []

    def encode(texts, **options):
        sizes.append(sum(map(len, texts)))
        return tokenizer.encode_batch_fast(texts, **options)

    chunked.tokenizer = SimpleNamespace(encode_batch_fast=encode)
    text = "".join(f" {a}{b}{c}{d}" for a, b, c, d in product("abcdefghijklmno", repeat=4))
    assert np.frombuffer(chunked(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert sum(sizes) == len(text) and max(sizes) < 70_000


def test_only_the_first_piece_is_short():
    assert list(pieces_of(5, 2)) == [(0, 1), (1, 2), (3, 2)]
    assert list(pieces_of(4, 2)) == [(0, 2), (2, 2)]
    assert list(pieces_of(2, 2)) == [(0, 2)]


def test_fullest_bin_closes_first():
    bins = OpenBins(10, 2)
    assert [bins.put(n) for n in (6, 7, 8)] == [(0, 0), (1, 0), (2, 0)]
    assert bins.put(3) == (0, 6)
    assert bins.put(2) == (2, 8)


def test_bins_match_a_plain_search():
    rng = random.Random(5)
    bins, plain = OpenBins(100, 7), []
    for _ in range(3000):
        length = rng.randint(1, 100)
        number, offset = bins.put(length)
        fitting = [free for free, _ in plain if free >= length]
        if not fitting:
            assert offset == 0 and number == bins.made - 1
            plain.append((100, number))
        best = min(fitting, default=100)
        assert (best, number) in plain and offset == 100 - best
        plain.remove((best, number))
        if best > length:
            if len(plain) == 7:
                fullest = min(free for free, _ in plain)
                still_open = {(f, n) for f, stack in enumerate(bins.bins) for n in stack} - {(best - length, number)}
                plain.remove(next(x for x in plain if x[0] == fullest and x not in still_open))
            plain.append((best - length, number))


def test_many_pieces_waste_little(spark):
    length = "cast(case when id % 9 = 0 then 2048 else 1 + pow(2, 11 * rand(3)) end as bigint)"
    pieces = spark.range(250_000).selectExpr("id as doc_id", "0 as piece", f"least({length}, 2048) as length").coalesce(1)
    pieces = pieces.checkpoint()
    total, sequences = (
        pack_pieces(pieces).selectExpr("sum(length)", "count(distinct sequence_id)").first()
    )
    assert sequences <= 1.02 * total / 2048


def test_round_trip(spark, tokenizer):
    rng = random.Random(3)
    rows = [(i, t) for i, t in enumerate([*TEXTS, None])]
    rows += [(100 + i, prose(rng, rng.randint(1, 900))) for i in range(150)] + [(400, prose(rng, 20000)), (None, "a b")]
    rows += rows[-4:-2]
    ids = {r[0]: [*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 0] for r in rows}
    found = pack_documents(documents(spark, rows), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).collect()
    sequences = defaultdict(list)
    for r in found:
        part = ids[r.doc_id][r.start : r.start + r.length]
        assert len(part) == r.length and zlib.crc32(np.array(part, "<u4").tobytes()) == r.ids_crc32
        assert r.length == 2048 or r.piece == 0
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
    total = sum(r.length for r in found)
    assert total == sum(len(ids[r[0]]) for r in rows)
    assert len(sequences) <= 1.05 * total / 2048 + 2


def test_empty_table(spark):
    assert pack_documents(documents(spark, []), default_tokenizer()).count() == 0
