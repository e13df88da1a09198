"""SentencePiece encoding: round trips, and equal ids from the reference library."""

from __future__ import annotations

import os
import random
from types import SimpleNamespace

import pyarrow as pa
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from adlens.llm import sentencepiece_codec, word_tokens
from adlens.llm.queries import token_model
from adlens.llm.sentencepiece_codec import decode_ids, encode_texts
from adlens.llm.word_tokens import WordTokens

TEXTS = [None, "", " ", "a", "a ", "  a  b  ", "a\n\n b\t c", "<s> <0x41> </s>", "日本語 テスト 😀", "word " * 50_000, "x" * 3000, "a▁b"]


def test_round_trip_and_reference(spark):
    model = token_model(os.environ["TOKENIZER_DIR"])
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "ids long, text string").withColumnRenamed("ids", "n")
    encoded = encode_texts(rows, "text", model)
    got = {r.n: r for r in decode_ids(encoded, "ids", model).collect()}
    reference = SentencePieceProcessor(model_proto=model)
    for n, text in enumerate(TEXTS):
        assert got[n].ids == (None if text is None else reference.encode(text))
        assert got[n].same
        # The mark for white space can't be told from a space after encoding.
        assert got[n].restored == ("▁" not in (text or ""))
        assert got[n].text == (text and text.replace("▁", " "))


def test_checks_see_lost_words(spark, monkeypatch):
    monkeypatch.setattr(sentencepiece_codec, "_parts", lambda text, by_word: text.split(" ")[:1])
    frame = spark.createDataFrame([("one",), ("one two",)], "text string").withColumn("copy", F.col("text"))
    found = encode_texts(frame, "text", token_model(os.environ["TOKENIZER_DIR"]))
    assert {r["copy"]: (r["same"], r["restored"]) for r in found.collect()} == {"one": (True, True), "one two": (False, False)}


def test_decoder_gives_what_the_library_does():
    _, tokenizer, decode, _ = sentencepiece_codec._load(token_model(os.environ["TOKENIZER_DIR"]))
    rng = random.Random(3)
    for _ in range(3000):  # many of them broken characters
        ids = [rng.randrange(rng.choice([300, 32_000])) for _ in range(rng.randrange(6))]
        assert decode(ids) == tokenizer.decode(ids, skip_special_tokens=False)


def test_each_word_is_encoded_once():
    seen = []

    class Lengths:
        """Stands in for a tokenizer: a word's ids count down from its length."""

        def encode_batch_fast(self, words, add_special_tokens):
            seen.extend(words)
            return [SimpleNamespace(ids=[*range(len(w), 0, -1)]) for w in words]

    encoder = WordTokens(Lengths())
    for texts, ids, first in [
        ([["ab", "", "abc"], [], ["ab"]], [2, 1, 3, 2, 1, 2, 1], [0, 5, 5, 7]),
        ([["abc"], ["d"]], [3, 2, 1, 1], [0, 3, 4]),
        ([[]], [], [0, 0]),
    ]:
        got = encoder.ids(pa.array(texts, pa.list_(pa.string())))
        assert [x.tolist() for x in got] == [ids, first]
    assert sorted(seen) == ["", "ab", "abc", "d"]


def test_words_that_come_up_again_stay_known(monkeypatch):
    monkeypatch.setattr(word_tokens, "REMEMBERED_WORDS", 3)
    seen = []

    class Lengths:
        """Stands in for a tokenizer: a word's only id is its length."""

        def encode_batch_fast(self, words, add_special_tokens):
            seen.extend(words)
            return [SimpleNamespace(ids=[len(w)]) for w in words]

    encoder = WordTokens(Lengths())
    for n in range(20):
        assert encoder.ids(pa.array([["often", f"{n}", "often"]]))[0].tolist() == [5, len(str(n)), 5]
    assert sorted(seen) == sorted(["often", *map(str, range(20))])
    assert len(encoder._known) + len(encoder._older) <= 10
