"""Tiktoken-compatible byte-level BPE encoding and decoding from a rank file.

No shuffle is required. :mod:`offerloom.llm.pretokenizer` splits each batch into pieces. Each worker
caches recently merged pieces and deduplicates cache misses before merging them.
"""

import base64
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from offerloom.llm import segments
from offerloom.llm.columns import (
    apply_in_batches,
    configure_session,
    sanitize_text,
    with_struct_fields,
)
from offerloom.llm.pair_merging import PairMerger
from offerloom.llm.pretokenizer import split_into_pieces

DEFAULT_RANK_FILE = "byte_bpe_multi_50k.tiktoken"


class Tokenizer:
    """A byte-level BPE tokenizer. A token's id is also its rank: lower ids merge first."""

    def __init__(self, ranks: dict[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.ranks = ranks

    @classmethod
    def load(cls, path: str | None = None) -> "Tokenizer":
        """Load a rank file of ``<base64 token> <rank>`` lines, by default from ``$TOKENIZER_DIR``."""
        rank_file = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
        )
        lines = filter(None, map(bytes.split, rank_file.read_bytes().splitlines()))
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's ``token_ids`` and the starting byte offset of each token."""
        ids, offsets = self._flat_ids(texts)
        byte_offsets = segments.lengths_to_offsets(self._token_lengths.take(ids))
        relative_offsets = byte_offsets[:-1] - np.repeat(
            byte_offsets[offsets[:-1]], np.diff(offsets)
        )
        return segments.to_structs(
            token_ids=segments.to_lists(ids, offsets),
            token_offsets=segments.to_lists(relative_offsets.astype(np.int32), offsets),
        )

    def count(self, texts: pa.Array) -> pa.Array:
        pieces, piece_offsets = split_into_pieces(texts)
        return pa.array(
            segments.reduce_segments(self._merger.merge(pieces).counts, piece_offsets)
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each id list to bytes, or to null if the list is null or contains an unknown id."""
        ids, offsets = segments.from_lists(id_lists)
        in_range = (ids >= 0) & (ids < len(self._tokens))
        tokens = self._tokens.take(
            pa.array(np.where(in_range, ids, 0), pa.int64(), ~in_range)
        )
        data, token_offsets = segments.from_strings(tokens)
        n_unknown = segments.reduce_segments(np.asarray(tokens.is_null()), offsets)
        is_decodable = (n_unknown == 0) & np.asarray(id_lists.is_valid())
        return pc.if_else(
            is_decodable, segments.to_binaries(data, token_offsets[offsets]), None
        )

    def __reduce__(self) -> tuple:
        """Serialize only the ranks; each worker builds its own lookup tables and cache."""
        return type(self), (self.ranks,)

    def _flat_ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        pieces, piece_offsets = split_into_pieces(texts)
        ids, starts, counts = self._merger.merge(pieces)
        return (
            ids.take(segments.concat_ranges(starts, counts)),
            segments.lengths_to_offsets(counts)[piece_offsets],
        )

    @cached_property
    def _merger(self) -> PairMerger:
        return PairMerger(self.ranks)

    @cached_property
    def _tokens(self) -> pa.Array:
        tokens_by_id = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.binary()
        )

    @cached_property
    def _token_lengths(self) -> np.ndarray:
        return np.diff(segments.from_strings(self._tokens)[1])


def encode(docs: DataFrame, tokenizer: Tokenizer, text_col: str = "text") -> DataFrame:
    """Add ``token_ids`` and ``token_offsets``, the starting UTF-8 byte offset of each token.

    Any token span decodes to the bytes between its offsets. There are no special tokens. Null and
    empty texts produce no tokens, invalid UTF-8 is replaced with U+FFFD, and texts are never
    truncated. Rows are encoded independently, including duplicates.
    """
    tokenizer_bc = _broadcast_vocabulary(docs, tokenizer)
    schema = "token_ids array<int>, token_offsets array<int>"
    encoded = apply_in_batches(
        lambda texts: tokenizer_bc.value.encode(texts), sanitize_text(text_col), schema
    )
    return with_struct_fields(docs, encoded)


def count_tokens(
    docs: DataFrame, tokenizer: Tokenizer, text_col: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, the number of ids :func:`encode` produces, without transferring the ids."""
    tokenizer_bc = _broadcast_vocabulary(docs, tokenizer)
    n_tokens = apply_in_batches(
        lambda texts: tokenizer_bc.value.count(texts), sanitize_text(text_col), "long"
    )
    return with_struct_fields(docs, struct(n_tokens.alias("n_tokens")))


def decode(
    df: DataFrame, tokenizer: Tokenizer, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode token ids into ``decoded``, which is binary because a token span may split a character.

    The result is null if the list is null or contains a null or out-of-vocabulary id.
    """
    tokenizer_bc = _broadcast_vocabulary(df, tokenizer)
    decoded = apply_in_batches(
        lambda ids: tokenizer_bc.value.decode(ids), ids_col, "binary"
    )
    return df.withColumn("decoded", decoded)


def _broadcast_vocabulary(df: DataFrame, tokenizer: Tokenizer) -> Broadcast:
    """Broadcast the vocabulary, which is about the size of its rank file."""
    configure_session(df.sparkSession)
    return df.sparkSession.sparkContext.broadcast(tokenizer)
