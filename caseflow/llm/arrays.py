"""NumPy helpers for ragged arrays: many short sequences concatenated into one flat array."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# SplitMix64 constants: the increment and the two multipliers.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def hash_integers(values: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each integer."""
    mixed = values.astype(np.uint64) + GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    return mixed ^ (mixed >> np.uint64(31))


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string."""
    return np.fromiter(
        map(xxh3_64_intdigest, texts.cast(pa.large_binary()).to_pylist()),
        np.uint64,
        len(texts),
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_sequence_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the sequence ID of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def chunk_sequences(
    lengths: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split sequences into chunks of up to ``max_length``. Return their sequence IDs, relative offsets and lengths."""
    chunk_counts = -(-lengths // max_length)
    sequence_ids = lengths_to_sequence_ids(chunk_counts)
    starts = (
        np.arange(len(sequence_ids)) - lengths_to_offsets(chunk_counts)[sequence_ids]
    ) * max_length
    return sequence_ids, starts, np.minimum(lengths[sequence_ids] - starts, max_length)


def as_binary(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Encode each sequence as one Arrow binary value."""
    offsets = pa.array(lengths_to_offsets(lengths) * values.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets.buffers()[1], pa.py_buffer(values)]
    )


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``as_binary`` into flat values and sequence lengths."""
    column = column.cast(pa.large_binary())
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset :][: len(column) + 1]
    values = np.frombuffer(data[offsets[0] : offsets[-1]], dtype)
    return values, np.diff(offsets) // values.itemsize


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words for a batch of texts, so expensive work runs once per vocabulary entry.

    Attributes:
        vocabulary: The distinct words.
        codes: The words of all texts in order, as indices into the vocabulary.
        counts: The number of words in each text.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize on ASCII whitespace. A null text yields no words."""
        word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        encoded = word_lists.flatten().dictionary_encode()
        words = cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            word_lists.value_lengths().to_numpy().astype(np.int64),
        )
        return words.only(pc.not_equal(words.vocabulary, ""))

    def only(self, vocab_mask: pa.Array) -> TokenizedTexts:
        """Keep only the words whose vocabulary entry is selected by ``vocab_mask``."""
        mask = vocab_mask.to_numpy(zero_copy_only=False)
        if mask.all():
            return self
        word_mask = mask[self.codes]
        counts = np.diff(lengths_to_offsets(word_mask)[lengths_to_offsets(self.counts)])
        return TokenizedTexts(
            self.vocabulary.filter(vocab_mask),
            (np.cumsum(mask) - 1)[self.codes[word_mask]],
            counts,
        )


class PackedSteps(NamedTuple):
    """Time-major packed indices for vectorizing a recurrence over all sequences without padding.

    Attributes:
        forward: Indices of every sequence's first element, longest sequence first, then of the second, and so on.
        backward: The same ordering, starting from the end of each sequence.
        slices: The slice of both arrays for each time step. Finished sequences are dropped from the end.
    """

    forward: np.ndarray
    backward: np.ndarray
    slices: list[slice]

    @classmethod
    def of(cls, lengths: np.ndarray) -> PackedSteps:
        """Build the packed indices for sequences of the given lengths."""
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        step_offsets = lengths_to_offsets(batch_sizes)
        step_ids = lengths_to_sequence_ids(batch_sizes)
        sequence_ids = np.argsort(-lengths, kind="stable")[
            np.arange(len(step_ids)) - step_offsets[step_ids]
        ]
        offsets = lengths_to_offsets(lengths)
        bounds = step_offsets.tolist()
        return cls(
            offsets[sequence_ids] + step_ids,
            offsets[sequence_ids + 1] - 1 - step_ids,
            list(map(slice, bounds, bounds[1:])),
        )
