"""Token counting for SentencePiece BPE models, without materialising the tokens.

A vocabulary entry does not always encode to a single token, because the merges may never produce
it. Each entry is therefore encoded once, before the job runs, to find those that do. Pre-tokens in
that set count as one token directly, and BPE merges run only on the rest.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from forgesight.llm import arrays, merging
from forgesight.llm.columns import add_struct_fields, utf8_bytes
from forgesight.llm.runtime import prepare_executors
from forgesight.session import repartition_small_input

# SentencePiece's space marker. It is also treated as a space when it appears in input text.
SPACE_MARK = "▁"
# Inputs that detect normalisation, or any handling of unknown characters other than byte fallback.
_VALIDATION_TEXTS = ("a   b ", " \t\n", "ﬁ Ａ é", "\U000e0100\U000e0101", "<s>The</s>")


class PieceCounter:
    """A token counter built from a model's piece scores, with space markers replaced by spaces."""

    def __init__(self, scores: Mapping[str, float], adds_space: bool = True) -> None:
        if any(re.search("[^ ] ", piece) for piece in scores):
            raise ValueError("pieces must not reach from one word into the next")
        rank_by_score = {
            score: rank for rank, score in enumerate(sorted(set(scores.values()))[::-1])
        }
        self._ranks = {piece: rank_by_score[score] for piece, score in scores.items()}
        self._prefix = b" " if adds_space else b""
        self._merged_counts = merging.PreTokenCache(self._merged_count)
        single_token_pieces = [
            piece
            for piece in scores
            if len(merging.merge_pairs(piece, self._ranks)) == 1
        ]
        self.whole_tokens = pa.array(single_token_pieces, pa.binary())

    def count(self, texts: pa.Array) -> np.ndarray:
        """Count the tokens in each text. A pre-token is a word with its leading spaces."""
        marker = SPACE_MARK.encode()
        prepared_texts = [
            text and self._prefix + text.replace(marker, b" ")
            for text in texts.to_pylist()
        ]
        data, offsets = arrays.flatten_bytes(
            pa.array(prepared_texts, pa.large_binary())
        )
        is_space = data == ord(" ")
        pre_tokens, text_offsets = merging.split_words(
            data, offsets, is_space & ~np.roll(is_space, 1)
        )

        counts = np.ones(len(pre_tokens.dictionary), np.int64)
        is_single_token = pc.is_in(pre_tokens.dictionary, self.whole_tokens)
        merge_indices = np.flatnonzero(~is_single_token.to_numpy(zero_copy_only=False))
        counts[merge_indices] = self._merged_counts(
            pre_tokens.dictionary.take(merge_indices)
        )
        return np.diff(
            np.append(0, np.cumsum(counts[pre_tokens.indices.to_numpy()]))[text_offsets]
        )

    def _merged_count(self, pre_token: bytes) -> int:
        """Count tokens after BPE merges. Out-of-vocabulary characters take one token per byte."""
        ranks = self._ranks
        pieces = merging.merge_pairs(pre_token.decode(errors="replace"), ranks)
        return sum([1 if piece in ranks else len(piece.encode()) for piece in pieces])


def load_model(path: str) -> PieceCounter:
    """Load a BPE model with byte fallback and no normalisation. Raise `ValueError` for any other.

    Executors do not need access to the file.
    """
    model = SentencePieceProcessor(model_file=path)
    special_token_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    scores = {
        model.id_to_piece(token_id).replace(SPACE_MARK, " "): model.get_score(token_id)
        for token_id in range(model.vocab_size())
        if not any(check(token_id) for check in special_token_checks)
    }
    counter = PieceCounter(
        scores, adds_space=model.normalize("a").startswith(SPACE_MARK)
    )
    validation_texts = [
        *_VALIDATION_TEXTS,
        *(piece * 2 for piece in list(scores)[::20]),
    ]
    expected = [len(ids) for ids in model.encode(validation_texts, num_threads=1)]
    if counter.count(pa.array(validation_texts, pa.binary())).tolist() != expected:
        raise ValueError(
            f"{path} is not a BPE model with byte fallback and no normalisation"
        )
    return counter


def count_tokens(
    docs: DataFrame, counter: PieceCounter, limit: int = 4096, text_column: str = "text"
) -> DataFrame:
    """Add `n_bytes` (in UTF-8), `n_tokens` and `over_limit` (more than `limit` tokens).

    Texts are never truncated. No special tokens are added, and special token strings in the input
    are treated as plain text. A null or empty text has no tokens. Rows are counted independently.
    """
    prepare_executors(docs.sparkSession)
    broadcast_counter = docs.sparkSession.sparkContext.broadcast(counter)

    @F.arrow_udf("n_bytes long, n_tokens long, over_limit boolean")
    def count_batch(texts: pa.Array) -> pa.Array:
        n_bytes = pc.binary_length(texts).cast(pa.int64())
        n_tokens = broadcast_counter.value.count(texts)
        fields = {
            "n_bytes": n_bytes,
            "n_tokens": n_tokens,
            "over_limit": n_tokens > limit,
        }
        return pa.record_batch(fields).to_struct_array()

    return add_struct_fields(
        repartition_small_input(docs), count_batch(utf8_bytes(text_column))
    )
