"""A per-word tokenization cache and helpers for locating and broadcasting tokenizer files."""

import os
from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

from lapsewatch import storage
from lapsewatch.llm.texts import Spans, Texts

_SLOT_BITS = 22
_MAX_BYTES = 32 * 2**20


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return a vocabulary file's path in ``directory``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return storage.join(directory or os.environ["TOKENIZER_DIR"], filename)


def broadcast_file(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a vocabulary file's bytes, so the file only needs to exist on the driver."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


class _ByteStringBuffer:
    """An append-only buffer of byte strings, initialised with the empty string at index 0."""

    def __init__(self):
        self._data = bytearray()
        self._bounds = array("q", [0, 0])

    def __len__(self) -> int:
        return len(self._bounds) - 1

    @property
    def size(self) -> int:
        return len(self._data) + 8 * len(self._bounds)

    def extend(self, strings: Texts) -> None:
        self._bounds.frombytes((strings.bounds[1:] + len(self._data)).tobytes())
        self._data += strings.data

    def take(self, indices: np.ndarray) -> pa.Array:
        return Texts(self._data, self._bounds).to_arrow().take(indices)


class WordCache:
    """A direct-mapped cache of ``compute`` results. Lookups compare the full word, so hash collisions are safe.

    Each word hashes to one slot, which holds an index into the word and result buffers. The cache is
    cleared when their combined size exceeds ``max_bytes``.
    """

    def __init__(
        self, compute: Callable[[pa.Array], Texts], max_bytes: int = _MAX_BYTES
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._clear()

    def _clear(self) -> None:
        self._slots, self._words, self._results = (
            np.zeros(2**_SLOT_BITS, np.int32),
            _ByteStringBuffer(),
            _ByteStringBuffer(),
        )

    def results(self, texts: Texts, spans: Spans) -> Texts:
        """Return the result for each span, computing cache misses. ``spans`` must cover the texts without gaps."""
        if self._words.size + self._results.size > self._max_bytes:
            self._clear()
        words = Texts(texts.data, np.append(spans.starts, len(texts.data))).to_arrow()
        slots = (texts.hashes(spans) >> (64 - _SLOT_BITS)).astype(np.intp)
        entry_indices = self._slots[slots]
        miss_indices = np.flatnonzero(
            pc.not_equal(self._words.take(entry_indices), words)
        )
        if len(miss_indices):
            uncached_words = words.take(miss_indices).dictionary_encode()
            results = self._compute(uncached_words.dictionary)
            self._slots[slots[miss_indices]] = entry_indices[miss_indices] = (
                len(self._words) + uncached_words.indices.to_numpy()
            )
            self._words.extend(Texts.of(uncached_words.dictionary))
            self._results.extend(results)
        return Texts.of(self._results.take(entry_indices))
