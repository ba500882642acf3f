"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import json
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from lapsewatch.frames import require_columns
from lapsewatch.llm.batches import map_slices
from lapsewatch.llm.texts import (
    Texts,
    counts_to_bounds,
    bounds_to_row_indices,
    concat_ranges,
)
from lapsewatch.llm.word_cache import WordCache, broadcast_file

SEQUENCE_TOKENS = 2048

ID_TYPE = np.dtype("<u4")

_IS_VISIBLE_ASCII = bytes(0x20 < byte < 0x7F for byte in range(256))
_IS_LETTER = bytes(bytes([byte]).isalpha() for byte in range(256))
_PUNCTUATION = ".,;:!?"
_IS_PUNCTUATION = bytes(chr(byte) in _PUNCTUATION for byte in range(256))

# Delimits words batched into one tokenizer call. It cannot occur in a word because texts are split at its space.
_WORD_SEPARATOR = "\x01 x\x02"


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each ``text`` using a byte-level BPE file in ``tokenizers`` format, and append ``eos_id``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` (little-endian uint32).
    Only documents longer than ``capacity`` are split; the first piece holds the remainder and the rest are full.
    An empty text yields one piece containing only ``eos_id``. Rows with null or duplicate ids are tokenized too.
    """
    require_columns(docs, ["doc_id", "text"], "Tokenizing")
    tokenizer_json = broadcast_file(docs.sparkSession, tokenizer_path)
    if not _has_independent_words(json.loads(tokenizer_json.value)):
        raise ValueError(
            f"{tokenizer_path} is not a plain byte-level tokenizer, whose words stand on their own."
        )
    rows = docs.select("text", col("doc_id").cast("long"))
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_slices(
        rows, partial(_tokenize_slice, tokenizer_json, capacity, eos_id), schema
    )


def _has_independent_words(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_plain = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
    )
    is_split_safe = [
        set(token["content"]).isdisjoint(f"{_PUNCTUATION} \n")
        and not (token["lstrip"] or token["rstrip"])
        for token in config["added_tokens"]
    ]
    return is_plain and all(is_split_safe) and config["normalizer"] is None


@lru_cache(maxsize=1)
def _load_encoder(tokenizer_json: bytes) -> WordCache:
    tokenizer = Tokenizer.from_buffer(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.add_special_tokens([_WORD_SEPARATOR])
    separator_id = tokenizer.token_to_id(_WORD_SEPARATOR)

    def encode(words: pa.Array) -> Texts:
        joined = _WORD_SEPARATOR.join([*words.to_numpy(zero_copy_only=False), ""])
        ids = np.array(
            tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids,
            ID_TYPE,
        )
        ends = np.flatnonzero(ids == separator_id) - np.arange(len(words))
        return Texts(
            ids[ids != separator_id].tobytes(), np.append(0, ends) * ID_TYPE.itemsize
        )

    return WordCache(encode)


def _safe_split_offsets(texts: Texts) -> np.ndarray:
    """Return offsets that are byte-level pre-token boundaries regardless of the wider context."""
    is_letter = texts.flags(_IS_LETTER)
    is_newline = texts.octets == ord("\n")
    next_is_letter = np.roll(is_letter, -1)
    next_is_letter[texts.bounds[texts.bounds > 0] - 1] = False
    is_word_break = (is_newline | (texts.octets == ord(" "))) & (
        next_is_letter | np.roll(texts.flags(_IS_VISIBLE_ASCII), 1)
    )
    return np.flatnonzero(
        is_word_break
        | (is_letter & np.roll(is_newline, 1))
        | (texts.flags(_IS_PUNCTUATION) & np.roll(is_letter, 1))
    )


def encode_texts(
    tokenizer_json: bytes, text: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return a slice's concatenated token ids and per-text bounds. Each distinct word is tokenized only once."""
    texts = Texts.of(text)
    words = texts.split(_safe_split_offsets(texts))
    encoded = _load_encoder(tokenizer_json).results(texts, words)
    return (
        np.frombuffer(encoded.data, ID_TYPE),
        encoded.bounds[words.bounds] // ID_TYPE.itemsize,
    )


def _tokenize_slice(
    tokenizer_json: Broadcast,
    capacity: int,
    eos_id: int,
    text: pa.Array,
    doc_id: pa.Array,
) -> list:
    ids, id_bounds = encode_texts(tokenizer_json.value, text)
    ids = np.insert(ids, id_bounds[1:], eos_id)
    full_pieces, remainders = np.divmod(np.diff(id_bounds), capacity)
    counts = full_pieces + 1
    row_idx = bounds_to_row_indices(counts_to_bounds(counts))
    piece_idx = concat_ranges(np.zeros_like(counts), counts)
    lengths = np.where(piece_idx == 0, remainders[row_idx] + 1, capacity)
    starts = remainders[row_idx] + 1 + piece_idx * capacity - lengths
    ids_per_piece = (
        Texts(ids.tobytes(), counts_to_bounds(lengths) * ID_TYPE.itemsize)
        .to_arrow()
        .cast(pa.binary())
    )
    return [doc_id.take(row_idx), piece_idx, starts, lengths, ids_per_piece]
