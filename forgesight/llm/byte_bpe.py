"""Byte-level BPE encoding and decoding using the ranks from a `.tiktoken` file.

Each pre-token is first looked up in a minimal perfect hash table of the vocabulary. On a miss, it
falls back to BPE merging of its bytes, using a heap over a linked list.
"""

from __future__ import annotations

from array import array
from base64 import b64decode
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgesight.llm import arrays, merging, pre_tokens
from forgesight.llm.columns import add_struct_fields, utf8_bytes
from forgesight.llm.perfect_hash import PerfectHashTable
from forgesight.llm.runtime import prepare_executors
from forgesight.session import repartition_small_input

_ID_BYTES = 4


class ByteBpe:
    """Byte-level BPE tokeniser built from a token-to-rank mapping. A token's rank is its id."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must hold all 256 single bytes")
        self._ranks = dict(ranks)
        self._whole = PerfectHashTable(ranks)
        self._classes = pre_tokens.character_classes()
        self._encode_pieces = merging.PreTokenCache(self._encode_piece)
        id_to_token = {rank: token for token, rank in ranks.items()}
        # The last entry is the fallback for out-of-vocabulary ids.
        tokens = [
            id_to_token.get(rank, "�".encode()) for rank in range(max(id_to_token) + 2)
        ]
        self._tokens = pa.array(tokens, pa.large_binary())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode a batch of texts to token ids. Each distinct pre-token is encoded once."""
        pieces, text_offsets = pre_tokens.split(texts, self._classes)
        encoded = self._encode_pieces(pieces.dictionary)
        id_bytes, byte_offsets = arrays.flatten_bytes(
            pa.array(encoded, pa.large_binary()).take(pieces.indices)
        )
        return arrays.to_list_array(
            id_bytes.view(np.int32), np.diff(byte_offsets[text_offsets]) // _ID_BYTES
        )

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode a batch of token id lists to bytes."""
        unknown_id = len(self._tokens) - 1
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < unknown_id), flat_ids, np.int32(unknown_id)
        )
        data, byte_offsets = arrays.flatten_bytes(self._tokens.take(flat_ids))
        lengths = ids.value_lengths().fill_null(0).to_numpy()
        return arrays.to_binary_array(
            data, byte_offsets[np.append(0, np.cumsum(lengths))]
        )

    def _encode_piece(self, piece: bytes) -> bytes:
        if (token_id := self._whole.get(piece)) is not None:
            return array("i", [token_id]).tobytes()
        ranks = self._ranks
        return array(
            "i", [ranks[token] for token in merging.merge_pairs(piece, ranks)]
        ).tobytes()


def load_ranks(path: str) -> ByteBpe:
    """Load a vocabulary with one Base64 token and rank per line. Only the driver reads the file."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return ByteBpe({b64decode(token): int(rank) for token, rank in lines})


def encode_texts(
    docs: DataFrame,
    vocabulary: ByteBpe,
    text_column: str = "text",
    round_trip: bool = False,
) -> DataFrame:
    """Add `token_ids` and `n_tokens` columns, plus the `decoded` bytes if `round_trip` is set.

    Rows are encoded independently, without truncation, and no special tokens are added or
    recognised. Null or empty text produces no tokens, and invalid UTF-8 is read as U+FFFD.
    """
    prepare_executors(docs.sparkSession)
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf(
        "token_ids array<int>, n_tokens long" + ", decoded binary" * round_trip
    )
    def encode(texts: pa.Array) -> pa.Array:
        ids = broadcast_vocab.value.encode(texts)
        fields = {"token_ids": ids, "n_tokens": ids.value_lengths().cast(pa.int64())}
        if round_trip:
            fields["decoded"] = broadcast_vocab.value.decode(ids)
        return pa.record_batch(fields).to_struct_array()

    return add_struct_fields(
        repartition_small_input(docs), encode(utf8_bytes(text_column))
    )


def decode_ids(
    df: DataFrame, vocabulary: ByteBpe, ids_column: str = "token_ids"
) -> DataFrame:
    """Add a `decoded` column. Null lists decode to empty bytes, null or unknown ids to U+FFFD."""
    prepare_executors(df.sparkSession)
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        return broadcast_vocab.value.decode(ids)

    return add_struct_fields(df, F.struct(decode(ids_column).alias("decoded")))
