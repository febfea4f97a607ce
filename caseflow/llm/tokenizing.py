"""Encode full texts as token ids using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import os
from array import array
from functools import lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from caseflow.llm.arrays import TokenizedTexts, from_binary, lengths_to_offsets

# Size limit of each Python worker's cache of token ids by word, enough for about a million words.
_CACHE_BYTES = 40 * 2**20
_MAX_CHUNKS = 64

_ENCODE_BATCH_SIZE = 1_024

# A whitespace-sensitive tokenizer encodes this text differently as a whole than word by word.
_PROBE_TEXT = " Of the  two,\tone's\r\nleft . 12 3 "


class Encoder:
    """A caching tokenizer. If it drops whitespace, words are independent and each distinct word is encoded once."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._drops_white_space = self._encoded([_PROBE_TEXT])[0] == b"".join(
            self._encoded(_PROBE_TEXT.split())
        )
        self._known = pa.schema({"word": pa.string(), "ids": pa.binary()}).empty_table()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the count per text, adding no special tokens. Nulls yield no ids."""
        if not self._drops_white_space:
            return from_binary(
                pa.array(self._encoded(texts.fill_null("").to_pylist()), pa.binary()),
                np.uint32,
            )
        words = TokenizedTexts.of(texts)
        ids, lengths = from_binary(
            self._looked_up(words.vocabulary).take(words.codes), np.uint32
        )
        return ids, np.diff(
            lengths_to_offsets(lengths)[lengths_to_offsets(words.counts)]
        )

    def _encoded(self, texts: list[str]) -> list[bytes]:
        return [
            array("I", encoding.ids).tobytes()
            for batch in batched(texts, _ENCODE_BATCH_SIZE)
            for encoding in self._tokenizer.encode_batch_fast(
                list(batch), add_special_tokens=False
            )
        ]

    def _looked_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words, using the cache where possible."""
        hit_indices = pc.index_in(self._known["word"], words)
        cached_ids = self._known["ids"].filter(hit_indices.is_valid())
        hit_indices = hit_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_words = words.take(miss_indices)
        new_ids = pa.array(self._encoded(new_words.to_pylist()), pa.binary())
        if len(miss_indices) and self._known.nbytes < _CACHE_BYTES:
            self._known = pa.concat_tables(
                [self._known, pa.table([new_words, new_ids], schema=self._known.schema)]
            )
            if self._known["word"].num_chunks > _MAX_CHUNKS:
                self._known = self._known.combine_chunks()
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(
            np.argsort(np.concatenate([hit_indices, miss_indices]))
        )


@lru_cache(maxsize=1)
def task_encoder(definition: str) -> Encoder:
    """Return the encoder shared by a Python worker's tasks. Parallelism is off by default, as a task has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)
