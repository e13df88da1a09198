"""SentencePiece encoding and decoding with the tokenizers library.

The model file is read as the protocol buffer that it is, and its parts are
rebuilt: the normaliser, the mark for white space, the scores or merges of the
pieces, and the fallback to bytes.  No piece of a usual model goes on after a
new word began, so words are encoded one by one, and repeated ones once.

All encodings are compared with those of the SentencePiece library, and each
text is decoded again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec
from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

from adlens.llm.word_tokens import WordTokens
from adlens.llm.words import chunks

SPACE = "▁"
# A word with the spaces before it, and with those at the end of the text.
_WORD = re.compile(r" *[^ ]+(?: +\Z)?| +")
_BYTE_PIECE = re.compile("<0x[0-9A-Fa-f]{2}>")

_NORMAL, _UNKNOWN, _CONTROL, _USER, _BYTE = 1, 2, 3, 4, 6


def read_model(data: bytes) -> ModelProto:
    """The parts of a SentencePiece model file."""
    model = ModelProto()
    model.ParseFromString(data)
    return model


def merges(model: ModelProto) -> list[tuple[str, str]]:
    """All pairs of pieces that join to a piece, the best-scored piece first."""
    scores = {p.piece: p.score for p in model.pieces if p.type in (_NORMAL, _USER)}
    found = [
        (-score, at, piece[:at], piece[at:])
        for piece, score in scores.items()
        for at in range(1, len(piece))
        if piece[:at] in scores and piece[at:] in scores
    ]
    return [(left, right) for _, _, left, right in sorted(found)]


def build_tokenizer(model: ModelProto) -> Tokenizer:
    """A tokenizer that encodes as the SentencePiece ``model`` (unigram or BPE) does."""
    unknown = next(i for i, p in enumerate(model.pieces) if p.type == _UNKNOWN)
    fallback = model.trainer_spec.byte_fallback
    if model.trainer_spec.model_type == TrainerSpec.UNIGRAM:
        backend = models.Unigram([(p.piece, p.score) for p in model.pieces], unknown, fallback)
    elif model.trainer_spec.model_type == TrainerSpec.BPE:
        backend = models.BPE(
            {p.piece: i for i, p in enumerate(model.pieces)}, merges(model),
            unk_token=model.pieces[unknown].piece, fuse_unk=True, byte_fallback=fallback,
        )
    else:
        raise ValueError("only unigram and BPE models can be read")
    spec = model.normalizer_spec
    steps = [normalizers.Precompiled(spec.precompiled_charsmap)] if spec.precompiled_charsmap else []
    if spec.remove_extra_whitespaces:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    if spec.add_dummy_prefix:
        steps.append(normalizers.Prepend(" "))
    steps.append(normalizers.Replace(" ", SPACE))
    tokenizer = Tokenizer(backend)
    tokenizer.encode_special_tokens = True
    undo = [decoders.Replace(SPACE, " "), decoders.ByteFallback(), decoders.Fuse()]
    tokenizer.decoder = decoders.Sequence(undo + [decoders.Strip(" ", 1, 0)] * spec.add_dummy_prefix)
    tokenizer.normalizer = normalizers.Sequence(steps)
    if not any(SPACE in p.piece.lstrip(SPACE) for p in model.pieces if p.type in (_NORMAL, _USER)):
        tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(f"{SPACE}*[^{SPACE}]+|{SPACE}+"), "isolated")
    return tokenizer


def _parts(text: str, by_word: bool) -> list[str]:
    """Parts to encode one by one; the prefix that each gets stands for the space it starts with."""
    if not by_word:
        return [text]
    if "  " in text or text.startswith(" ") or text.endswith(" "):
        return [word[1:] for word in _WORD.findall(" " + text)]
    return text.split(" ")  # the same, but much faster


class _Decoder:
    """Texts of token ids, put together from the bytes of the pieces."""

    def __init__(self, tokenizer: Tokenizer, prefix: bool) -> None:
        self._tokenizer, self._prefix = tokenizer, prefix
        pieces = [tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())]
        self._bytes = [bytes([int(p[3:5], 16)]) if _BYTE_PIECE.fullmatch(p) else p.replace(SPACE, " ").encode() for p in pieces]

    def __call__(self, ids: list[int]) -> str:
        try:
            text = b"".join(map(self._bytes.__getitem__, ids)).decode()
        except (UnicodeDecodeError, IndexError):  # broken characters and unknown ids are left to the library
            return self._tokenizer.decode(ids, skip_special_tokens=False)
        return text[1:] if self._prefix and text.startswith(" ") else text


@lru_cache(maxsize=1)
def _load(data: bytes) -> tuple[bool, Tokenizer, _Decoder, SentencePieceProcessor]:
    """Whether words can be encoded one by one, the tokenizer, its decoder and the reference."""
    model = read_model(data)
    spec, tokenizer = model.normalizer_spec, build_tokenizer(model)
    plain = spec.add_dummy_prefix and not spec.remove_extra_whitespaces and not spec.precompiled_charsmap
    decoder = _Decoder(tokenizer, spec.add_dummy_prefix)
    return plain and tokenizer.pre_tokenizer is not None, tokenizer, decoder, SentencePieceProcessor(model_proto=data)


def encode_texts(docs: DataFrame, text_col: str, model: bytes) -> DataFrame:
    """The columns of ``docs`` but its text, with ``ids``, ``same`` and ``restored``.

    ``ids`` are the token ids without marks for start and end; ``same`` tells
    whether the SentencePiece library gives the same ids, and ``restored``
    whether they decode to the very text.  A null text has null ``ids``, an
    empty one has none; both count as same and restored.  ``model`` holds the
    bytes of a model file.  Columns named like the new ones are replaced.
    """
    new = {"ids": "array<int>", "same": "boolean", "restored": "boolean"}
    rest = [c for c in docs.columns if c != text_col and c not in new]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_word, tokenizer, decode, reference = _load(model)
        encoder = WordTokens(tokenizer)
        for batch in batches:
            for a, b in chunks(batch.column(text_col)):
                part = batch.slice(a, b - a)
                given = part.column(text_col)
                filled = pc.fill_null(given, "")
                texts = filled.to_pylist()
                tokens, first = encoder.ids(pa.array([_parts(t, by_word) for t in texts], pa.list_(pa.string())))
                all_ids = tokens.tolist()
                ids = [all_ids[i:j] for i, j in pairwise(first.tolist())]
                # Whole texts are compared, so that a fault in cutting or joining words shows too.
                same = [x == y for x, y in zip(ids, reference.encode(texts, num_threads=1))]
                restored = [x == decode(y) for x, y in zip(texts, ids)]
                bounds = pa.array(first.astype(np.int32), mask=np.append(given.is_null().to_numpy(zero_copy_only=False), False))
                lists = pa.ListArray.from_arrays(bounds, pa.array(tokens.astype(np.int32)))
                columns = [lists, pa.array(same, pa.bool_()), pa.array(restored, pa.bool_())]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *columns], [*rest, *new])

    fields = [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in rest] + [f"{c} {t}" for c, t in new.items()]
    return docs.select(*rest, text_col).mapInArrow(encode, ", ".join(fields))


def decode_ids(tokens: DataFrame, ids_col: str, model: bytes) -> DataFrame:
    """``tokens`` with the ``text`` that its token ids stand for; null ids give a null text."""

    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        to_text = _load(model)[2]
        return pd.Series([None if x is None else to_text(x.tolist()) for x in ids], dtype=object)

    return tokens.withColumn("text", decode(ids_col))
