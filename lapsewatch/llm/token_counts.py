"""Token counting for SentencePiece BPE models using vectorized merges.

The distinct pre-tokens in a batch of texts are stored in one ragged array of symbols. Each iteration merges
the lowest-ranked pair in every pre-token at once. A pre-token is finished when it has no mergeable pair, and
its remaining symbols are its tokens. The SentencePiece library is only used to read and validate the model.
"""

import heapq
from functools import lru_cache, partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame

from lapsewatch.frames import require_columns
from lapsewatch.llm.batches import with_computed_columns
from lapsewatch.llm.texts import Spans, Texts, counts_to_bounds, concat_ranges, row_sums
from lapsewatch.llm.word_cache import WordCache, broadcast_file

# The marker SentencePiece uses for a space within a piece.
SPACE_MARK = "▁"

# Vectorized merging handles one pair per iteration, so it is quadratic in pre-token length. Longer ones use a heap.
MAX_ARRAY_SYMBOLS = 256

_NO_MERGE = 2**30
_CODE_POINTS = 0x110000

# Whitespace, a ligature and a control character, all of which standard normalization rules would rewrite.
_PROBE_TEXT = " a  ﬁ\t\x01 "


def with_token_counts(docs: DataFrame, model_path: str) -> DataFrame:
    """Add ``n_tokens``, the token count of each ``text``, excluding BOS and EOS tokens.

    Null and empty texts have zero tokens, and strings like ``<s>`` are treated as plain text. The model must
    be BPE with byte fallback, add a leading space, and apply no other normalization.
    """
    require_columns(docs, ["text"], "Token counting")
    model = broadcast_file(docs.sparkSession, model_path)
    processor = sentencepiece.SentencePieceProcessor(model_proto=model.value)
    preserves_text = processor.normalize(_PROBE_TEXT) == f" {_PROBE_TEXT}".replace(
        " ", SPACE_MARK
    )
    has_integer_scores = all(
        processor.get_score(token_id).is_integer() for token_id in range(len(processor))
    )
    if not (
        preserves_text
        and has_integer_scores
        and processor.is_byte(processor.piece_to_id("<0x00>"))
    ):
        raise ValueError(
            f"{model_path} is not a BPE model with byte fallback that leaves texts unnormalized."
        )
    return with_computed_columns(
        docs, partial(_count_slice, model), ["text"], "n_tokens long"
    )


class BpeMerger:
    """BPE merge table for a vocabulary. Symbols are code points, or ids above that range for multi-character pieces."""

    def __init__(self, scores: dict[str, float]):
        symbols = {
            piece: ord(piece) if len(piece) == 1 else _CODE_POINTS + i
            for i, piece in enumerate(scores)
        }
        rank_by_score = {
            score: rank
            for rank, score in enumerate(sorted(set(scores.values()), reverse=True))
        }
        part_ids = symbols | {
            character: ord(character) for piece in scores for character in piece
        }
        self._merges = {
            part_ids[piece[:split]] << 32
            | part_ids[piece[split:]]: (rank_by_score[score], symbols[piece])
            for piece, score in scores.items()
            for split in range(1, len(piece))
            if piece[:split] in part_ids and piece[split:] in part_ids
        }
        self._pairs = pd.Index(list(self._merges), np.int64)
        # Unknown pairs get index -1, which selects the trailing sentinel entry.
        self._ranks, self._merged = np.array(
            [*self._merges.values(), (_NO_MERGE, 0)]
        ).T.copy()
        # An out-of-vocabulary character falls back to one token per UTF-8 byte.
        self._costs = np.repeat(
            np.int8([1, 2, 3, 4]),
            np.diff([0, 0x80, 0x800, 0x10000, _CODE_POINTS + len(scores)]),
        )
        self._costs[list(symbols.values())] = 1
        # Indexed by adjacent bytes as ``left | right << 8``. A break requires the right byte to start a character.
        self._is_break = np.arange(2**16) >> 14 != 0b10
        self._is_break[
            [
                left | right << 8
                for piece in scores
                for left, right in pairwise(piece.encode())
            ]
        ] = False

    def pre_tokens(self, texts: Texts) -> Spans:
        """Pre-tokenize by splitting between characters that no piece joins, such as a word and the following space."""
        byte_pairs = np.ndarray(
            len(texts.data), "<u2", texts.data + b"\0", strides=(1,)
        )
        return texts.split(np.flatnonzero(self._is_break.take(byte_pairs)) + 1)

    def count(self, pre_tokens: pa.Array) -> Texts:
        """Return the token count of each pre-token, encoded as a four-byte integer."""
        sizes = pc.utf8_length(pre_tokens).to_numpy()
        symbols = np.frombuffer(
            Texts.of(pre_tokens).data.decode().encode("utf-32-le"), "<u4"
        ).astype(np.int64)
        bounds = counts_to_bounds(sizes)
        counts = np.zeros(len(sizes), np.int32)
        short_rows = np.flatnonzero((sizes > 0) & (sizes <= MAX_ARRAY_SYMBOLS))
        counts[short_rows] = self._merge_together(
            symbols[concat_ranges(bounds[short_rows], sizes[short_rows])],
            sizes[short_rows],
        )
        for row in np.flatnonzero(sizes > MAX_ARRAY_SYMBOLS):
            counts[row] = self._costs[
                self._merge_by_heap(symbols[bounds[row] : bounds[row + 1]].tolist())
            ].sum()
        return Texts(counts.tobytes(), 4 * np.arange(len(counts) + 1))

    def _merge_together(self, symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        counts = np.zeros(len(sizes), np.int64)
        active = np.arange(len(sizes))
        while len(active):
            bounds = counts_to_bounds(sizes)
            pairs = self._pairs.get_indexer(symbols << 32 | np.roll(symbols, -1))
            pairs[bounds[1:] - 1] = -1
            # Pack the position into the low bits so the minimum is the leftmost pair with the lowest rank.
            best = np.minimum.reduceat(
                self._ranks[pairs] << 32 | np.arange(len(pairs)), bounds[:-1]
            )
            can_merge = best >> 32 < _NO_MERGE
            counts[active[~can_merge]] = row_sums(self._costs[symbols], bounds)[
                ~can_merge
            ]

            positions = best[can_merge] & 0xFFFFFFFF
            keep_mask = np.repeat(can_merge, sizes)
            symbols[positions], keep_mask[positions + 1] = (
                self._merged[pairs[positions]],
                False,
            )
            symbols = symbols[keep_mask]
            sizes = sizes[can_merge] - 1
            active = active[can_merge]
        return counts

    def _merge_by_heap(self, symbols: list[int]) -> list[int]:
        """Merge one long pre-token with a heap, in the same order as ``_merge_together``. -1 marks removed symbols."""
        symbols = [*symbols, -1]
        prev_pos = list(range(-1, len(symbols)))
        next_pos = list(range(1, len(symbols) + 1))

        def get_merge(pos: int) -> tuple[int, int]:
            return self._merges.get(
                symbols[pos] << 32 | symbols[next_pos[pos]], (_NO_MERGE, 0)
            )

        heap = sorted(get_merge(pos)[0] << 32 | pos for pos in range(len(symbols) - 1))
        while heap[0] >> 32 < _NO_MERGE:
            queued_rank, pos = divmod(heapq.heappop(heap), 2**32)
            rank, merged = get_merge(pos)
            if rank == queued_rank:
                symbols[pos], symbols[next_pos[pos]] = merged, -1
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for changed_pos in {max(prev_pos[pos], 0), pos}:
                    heapq.heappush(heap, get_merge(changed_pos)[0] << 32 | changed_pos)
        return [symbol for symbol in symbols if symbol >= 0]


@lru_cache(maxsize=1)
def _load_token_counter(model: bytes) -> tuple[BpeMerger, WordCache]:
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    special_token_checks = (
        processor.is_unknown,
        processor.is_control,
        processor.is_byte,
        processor.is_unused,
    )
    scores = {
        processor.id_to_piece(token_id).replace(SPACE_MARK, " "): processor.get_score(
            token_id
        )
        for token_id in range(len(processor))
        if not any(is_special(token_id) for is_special in special_token_checks)
    }
    merger = BpeMerger(scores)
    return merger, WordCache(merger.count)


def _count_slice(model: Broadcast, text: pa.Array) -> list[np.ndarray]:
    return [count_tokens(model.value, text)]


def count_tokens(model: bytes, text: pa.Array) -> np.ndarray:
    """Return the token count of each text in a batch."""
    prefixed = pc.binary_replace_slice(
        pc.replace_substring(text, SPACE_MARK, " "), 0, 0, " "
    )
    texts = Texts.of(pc.if_else(pc.equal(text, ""), text, prefixed))
    merger, cache = _load_token_counter(model)
    pre_tokens = merger.pre_tokens(texts)
    return row_sums(
        np.frombuffer(cache.results(texts, pre_tokens).data, np.int32),
        pre_tokens.bounds,
    )
