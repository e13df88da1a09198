"""Token ids of texts whose words can be encoded one by one.

Most words of a text were seen before, so each distinct word is encoded once and
remembered.  Texts are then put together from the ids of their words as Arrow
arrays.
"""

from __future__ import annotations

import os
from array import array

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

# So many words are remembered for sure; of those before them, only the ones that came up again.
REMEMBERED_WORDS = 500_000


class WordTokens:
    """Encodes lists of words with ``tokenizer`` and remembers each word's ids."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        # Spark runs a task on each core, so more threads in each only get in each other's way.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._encode = tokenizer.encode_batch_fast
        self._known: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def ids(self, texts: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """All token ids of ``texts``, given as lists of words, and the first of each text (one entry more than texts)."""
        coded = texts.flatten().dictionary_encode()
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()  # much faster than to_pylist
        if len(self._known) > REMEMBERED_WORDS:
            self._known, self._older = {}, self._known
        known, older, unseen = self._known, self._older, []
        codes = [*map(known.get, words)]
        for n in [n for n, code in enumerate(codes) if code is None]:
            if words[n] in older:
                codes[n] = known[words[n]] = older[words[n]]
            else:
                unseen.append(n)
        for n, found in zip(unseen, self._encode([words[n] for n in unseen], add_special_tokens=False)):
            codes[n] = known[words[n]] = array("I", found.ids).tobytes()
        ids = pa.array(codes, pa.large_binary()).take(coded.indices)
        _, bounds, data = ids.buffers()
        ends = np.frombuffer(bounds, np.int64)[: len(ids) + 1] // 4 if len(ids) else np.zeros(1, np.int64)
        tokens = np.frombuffer(data, np.uint32, ends[-1]) if ends[-1] else np.zeros(0, np.uint32)
        return tokens, ends[np.concatenate([[0], np.cumsum(texts.value_lengths().to_numpy())])]
