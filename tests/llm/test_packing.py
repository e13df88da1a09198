"""Packing: plans against a packer that places pieces one by one, and tokens against whole-text encoding."""

from __future__ import annotations

import bisect
import os
import random
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from adlens.llm import packing
from adlens.llm.packing import pack, plan, token_pieces


def _sequences_one_by_one(lengths, size):
    rooms, used = [], 0
    for length in sorted(lengths, reverse=True):
        at = bisect.bisect_left(rooms, length)
        room = rooms.pop(at) if at < len(rooms) else size
        used += at == len(rooms) and room == size
        if room > length:
            bisect.insort(rooms, room - length)
    return used


def _check_gapless(places, size):
    """``places``: (sequence, offset, length) of all pieces."""
    content = defaultdict(list)
    for sequence, offset, length in places:
        content[sequence].append((offset, length))
    for own in content.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= size
    return len(content)


@pytest.mark.parametrize("seed", range(200))
def test_plan_is_best_fit(seed):
    rng = random.Random(seed)
    size = rng.choice([5, 10, 64])
    counts = {n: rng.choice([1, 2, 5, 30]) for n in rng.sample(range(1, size + 1), rng.randint(1, size))}
    placed, ranks = [], defaultdict(list)
    for p in plan(counts, size):
        placed += [(p.first_sequence + k, p.offset, p.length) for k in range(p.pieces)]
        ranks[p.length] += range(p.first_rank, p.first_rank + p.pieces)
    assert {n: sorted(r) for n, r in ranks.items()} == {n: list(range(c)) for n, c in counts.items()}
    lengths = [n for n, c in counts.items() for _ in range(c)]
    assert _check_gapless(placed, size) == _sequences_one_by_one(lengths, size)


def test_documents_are_packed_whole(spark):
    spec = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
    whole = Tokenizer.from_str(spec)
    whole.encode_special_tokens = True
    rng = random.Random(3)
    words = "the cat's don't über Σ日本 x1 <|endoftext|> 😀 naïve é \t a".split(" ")
    texts = [None, "", " ", "\n\n", "a  b\t\nc\r\n", "word " * 500] + ["same text"] * 40
    texts += [" ".join(rng.choices(words, k=rng.choice([1, 5, 40]))) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("ids", F.lit(1))
    pieces = token_pieces(docs, "doc_id", "text", spec, end_id=0, size=64).withColumn("offset", F.lit("clash"))
    rows = pack(pieces, "length", ["id", "piece"], size=64).collect()
    found = defaultdict(dict)
    for r in rows:
        ids = [int.from_bytes(r.ids[i : i + 4], "little") for i in range(0, len(r.ids), 4)]
        assert r.length == len(ids) and r.start == 64 * r.piece
        found[r.id][r.piece] = ids
    want = {i: whole.encode(t or "", add_special_tokens=False).ids + [0] for i, t in enumerate(texts)}
    assert {i: sum((own[p] for p in sorted(own)), []) for i, own in found.items()} == want
    assert sum(len(own) for own in found.values()) == len(rows)
    used = _check_gapless([(r.sequence_id, r.offset, r.length) for r in rows], 64)
    assert used == _sequences_one_by_one([r.length for r in rows], 64)


def test_next_task_knows_the_words_of_those_before():
    spec = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
    assert packing._encoder(spec) is packing._encoder(spec)


def test_no_documents(spark):
    pieces = spark.createDataFrame([], "id long, length long")
    assert pack(pieces, "length", ["id"]).columns == ["id", "length", "sequence_id", "offset"]
    assert pack(pieces, "length", ["id"]).count() == 0
    with pytest.raises(ValueError, match="1 to 10"):
        pack(spark.createDataFrame([(1, 11)], "id long, length long"), "length", ["id"], size=10)
