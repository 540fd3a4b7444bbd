"""Token ids, packing, and token-id files: exact against the tokenizers library, and round trips."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from apportion.llm import packing, token_files
from apportion.llm.packing import Limits, pack, plan
from apportion.llm.tokens import Encoder, default_tokenizer


@pytest.fixture(scope="module")
def reference():
    t = Tokenizer.from_file(default_tokenizer())
    return lambda text: t.encode(text or "", add_special_tokens=False).ids


def _odd_texts(n, seed=1):
    rng = random.Random(seed)
    letters = "ab,.'s1 \n\té !ls\u00a0\x1c日<|endoftext|>"
    return ["".join(rng.choice(letters) for _ in range(rng.randint(1, 40))) for _ in range(n)]


def test_pieces_give_the_ids_of_whole_texts(reference):
    texts = _odd_texts(3000) + ["", "Plain words, and more.\nNext line", "<|endoftext|>", "end<|endoftext|>next", "one <|endoftext|> two", "it's he'll", "a  b", " a", "a "]
    assert [np.frombuffer(x, "<u4").tolist() for x in Encoder(default_tokenizer()).encode(texts)] == [reference(t) for t in texts]
    assert Encoder(default_tokenizer()).encode([None]) == [b""]
    as_text = Tokenizer.from_file(default_tokenizer())
    as_text.encode_special_tokens = True
    got = Encoder(default_tokenizer(), special_as_text=True).encode(["end<|endoftext|>next"])[0]
    assert np.frombuffer(got, "<u4").tolist() == as_text.encode("end<|endoftext|>next", add_special_tokens=False).ids


@pytest.mark.parametrize("limits", [Limits(), Limits(documents=None, attention=None), Limits(tokens=64, documents=3), Limits(tokens=64, attention=2500, rule="dot", weights=(1, 1, 1)),
                                    Limits(tokens=64, documents=5, attention=4000, weights=(1, .5, .5))])
def test_plan_keeps_every_capacity(limits):
    rng = random.Random(2)
    histogram = Counter(rng.randint(1, min(limits.tokens, 50)) for _ in range(5000))
    bins, placed = defaultdict(list), Counter()
    for length, first, count, sequence, offset in plan(histogram, limits).tolist():
        assert first == placed[length]
        placed[length] += count
        for k in range(count):
            bins[sequence + k].append((offset, length))
    assert placed == histogram
    for items in bins.values():
        at = 0
        for offset, length in sorted(items):
            assert offset == at
            at += length
        assert at <= limits.tokens and len(items) <= (limits.documents or at)
        assert sum(n * n for _, n in items) <= (limits.attention or limits.tokens ** 2)
    assert set(bins) == set(range(len(bins)))
    if limits == Limits():
        assert len(bins) <= 1.01 * sum(a * b for a, b in histogram.items()) / limits.tokens + 1


def test_three_capacities_need_no_more_sequences():
    rng = random.Random(4)
    histogram = Counter(min(1024, int(rng.lognormvariate(5, 1.2)) + 1) for _ in range(20_000))
    three, tokens = (int((runs[:, 3] + runs[:, 2]).max()) for runs in (
        plan(histogram), plan(histogram, Limits(documents=None, attention=None, weights=(1, 0, 0)))))
    assert three <= 1.001 * tokens + 1


def test_packing_places_every_id_once(spark, reference):
    texts = [None, "", *_odd_texts(50), *["same text"] * 30, "long " * 100]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, piece int").repartition(4)
    rows = pack(docs, default_tokenizer(), Limits(tokens=32), keep_ids=True).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
        assert zlib.crc32(r.ids) == r.ids_crc32
    for i, t in enumerate(texts):
        pieces = sorted(by_doc[i], key=lambda r: r.piece)
        assert [r.piece for r in pieces] == list(range(len(pieces)))
        ids = b"".join(r.ids for r in pieces)
        assert np.frombuffer(ids, "<u4").tolist() == [*reference(t), packing.END_ID]
        assert all(r.length == 32 for r in pieces[1:])
        assert [r.start for r in pieces] == np.cumsum([0, *(r.length for r in pieces)])[:-1].tolist()
    for pieces in by_sequence.values():
        pieces.sort(key=lambda r: r.offset)
        assert [r.offset for r in pieces] == np.cumsum([0, *(r.length for r in pieces)])[:-1].tolist()
        assert sum(r.length for r in pieces) <= 32
    assert pack(docs.limit(0), default_tokenizer()).count() == 0


@pytest.mark.parametrize("planes", [4, 32])
def test_planes_round_trip(planes):
    for n in (0, 1, 7, 8, 1000):
        ids = np.random.default_rng(n).integers(0, 1 << 32, n, dtype=np.uint32)
        assert (token_files.from_planes(token_files.to_planes(ids, planes), n) == ids).all()


@pytest.mark.parametrize("planes", [4, 32])
def test_file_gives_any_range(tmp_path, planes):
    rng = np.random.default_rng(1)
    docs = [(i, rng.integers(0, 50_000, int(n), dtype=np.uint32)) for i, n in enumerate(rng.integers(0, 400, 60))]
    writer = token_files.Writer(str(tmp_path / "a.ids"), planes, block_ids=128)
    for i, ids in docs:
        writer.add(i, ids.tobytes())
    everything = np.concatenate([x for _, x in docs])
    assert writer.close() == (60, len(everything))
    reader = token_files.Reader(str(tmp_path / "a.ids"))
    assert [(i, ids) for i, _, ids in reader.documents()] == [(i, ids.tobytes()) for i, ids in docs]
    for start, count in ((0, 5), (127, 2), (1000, 700), (len(everything) - 1, 1), (5, 0)):
        assert (reader.ids(start, count) == everything[start:start + count]).all()
    (tmp_path / "b.ids").write_bytes((tmp_path / "a.ids").read_bytes()[:-9])
    with pytest.raises(ValueError):
        token_files.Reader(str(tmp_path / "b.ids"))


def test_token_files_keep_order_and_ids(spark, reference, tmp_path):
    texts = [None, "", *_odd_texts(80), *["same"] * 20]
    nameless = 30  # made up: rows without doc_id, which come first
    docs = spark.createDataFrame([(None if i < nameless else 7 * i, texts[0] if i < nameless else t, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, start string").repartition(5)
    texts[:nameless] = [texts[0]] * nameless
    shards = token_files.write_token_files(docs, str(tmp_path / "ids"), default_tokenizer(), files=4)
    rows = sorted(token_files.read_token_files(shards).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None] * nameless + [7 * i for i in range(nameless, len(texts))]
    start = 0
    for r, t in zip(rows, texts, strict=True):
        ids = np.array([*reference(t), token_files.END_ID], "<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    empty = token_files.write_token_files(docs.limit(0), str(tmp_path / "none"), default_tokenizer())
    assert token_files.read_token_files(empty).count() == 0
