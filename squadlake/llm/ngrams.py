"""Hashed tokens and n-grams for blocks of whole texts (a few MB each), partitioned by shard."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard

from squadlake.llm.arrays import to_python_list, lengths_to_offsets, splitmix64

# Words never contain a space, so none can collide with the end-of-text token.
_END_TOKEN = " "

_HALF_BITS = np.uint64(32)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TokenBlock:
    """Dictionary-encoded texts: sorted hashes of the distinct ``words``, each token's index into
    them (``picks``), and token counts per text (``lengths``). Texts end with an end-of-text token.
    """

    words: np.ndarray
    picks: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenBlock:
        """Tokenise texts on ASCII whitespace, lowercasing ASCII letters only."""
        tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
        text_offsets = lengths_to_offsets(is_word)[tokens.offsets.to_numpy()]
        encoded = tokens.flatten().filter(is_word).dictionary_encode()
        vocabulary = [
            *to_python_list(encoded.dictionary.cast(pa.large_binary())),
            _END_TOKEN.encode(),
        ]
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)
        word_hashes, inverse = np.unique(hashes, return_inverse=True)
        token_ids = np.insert(
            encoded.indices.to_numpy(), text_offsets[1:], len(vocabulary) - 1
        )
        return cls(
            word_hashes, inverse.astype(np.int32)[token_ids], np.diff(text_offsets) + 1
        )

    @property
    def firsts(self) -> np.ndarray:
        """The offset of each text's first token."""
        return lengths_to_offsets(self.lengths)[:-1]

    def before(self, values: np.ndarray, fill_value: float | np.uint64) -> np.ndarray:
        """Lag ``values`` by one token within each text, using ``fill_value`` for the first token."""
        shifted = np.roll(values, 1)
        shifted[self.firsts] = fill_value
        return shifted

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-token values within each text."""
        return np.add.reduceat(values, self.firsts)

    def grams(self, n: int, num_shards: int) -> np.ndarray:
        """Return the key of the n-gram ending at each token.

        The upper 32 bits of a key are its shard ID, and the lower 32 bits identify it within that
        shard. N-grams never cross text boundaries.
        """
        hashes = token_hashes = self.words[self.picks]
        for length in range(1, n):
            hashes = splitmix64(
                self.before(hashes, np.uint64(length)) * _HASH_MULTIPLIER + token_hashes
            )
        return get_shard_ids(hashes, num_shards) << _HALF_BITS | hashes.astype(
            np.uint32
        )

    def packed(self) -> dict[str, bytes]:
        """Serialise the fields. ``picks`` is compressed by byte plane, as high bytes vary little."""
        byte_planes = self.picks.view(np.uint8).reshape(-1, 4).T.tobytes()
        uncompressed = {
            "words": self.words.tobytes(),
            "lengths": self.lengths.tobytes(),
        }
        return uncompressed | {"picks": zstandard.compress(byte_planes, 1)}

    @classmethod
    def unpacked(cls, row: pa.Table | pa.RecordBatch) -> TokenBlock:
        """Deserialise a block from a row holding the output of :meth:`packed`."""
        words, lengths, token_ids = (
            row[name][0].as_py() for name in ("words", "lengths", "picks")
        )
        byte_planes = np.frombuffer(zstandard.decompress(token_ids), np.uint8).reshape(
            4, -1
        )
        token_ids = byte_planes.T.copy().view(np.int32).ravel()
        return cls(
            np.frombuffer(words, np.uint64), token_ids, np.frombuffer(lengths, np.int64)
        )


def get_shard_ids(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard ID of each hash. Sorted hashes produce sorted shard IDs."""
    return (hashes >> _HALF_BITS) * np.uint64(num_shards) >> _HALF_BITS


def split_ngram_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split n-gram keys into shard IDs and 32-bit shard-local keys."""
    return keys >> _HALF_BITS, keys.astype(np.uint32)


def pack_by_shard(**columns: tuple[np.ndarray, np.ndarray]) -> pa.RecordBatch:
    """Return one row per non-empty ``shard``, with its values for each column packed as bytes.

    Each column is a ``(shard_ids, values)`` pair, sorted by shard ID.
    """
    distinct_shards = np.unique(
        np.concatenate([np.unique(shard_ids) for shard_ids, _ in columns.values()])
    )

    def pack_column(shard_ids: np.ndarray, values: np.ndarray) -> pa.Array:
        offsets = (
            np.append(shard_ids.searchsorted(distinct_shards), len(values))
            * values.itemsize
        )
        buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(values)]
        return pa.Array.from_buffers(pa.binary(), len(distinct_shards), buffers)

    packed_columns = {name: pack_column(*column) for name, column in columns.items()}
    return pa.record_batch(
        {"shard": distinct_shards.astype(np.int64), **packed_columns}
    )
