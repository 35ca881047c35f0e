"""Linear-time byte-level BPE, using longest-match backtracking instead of merging.

A token sequence is the BPE encoding if and only if every adjacent pair, re-encoded in isolation, yields the
same two tokens (van Antwerpen and Neubeck, "So Many Tokens, So Little Time", 2024). The encoder therefore
takes the longest token compatible with the previous one and backtracks if there is none. Dead-end positions
are never revisited, which keeps the runtime linear.
"""

import base64
import struct
from functools import cached_property, lru_cache, partial
from itertools import pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillwatch.llm.support.arrays import (
    from_binary,
    from_lists,
    to_binary,
    to_lists,
    to_struct,
)
from tillwatch.llm.support.token_cache import TokenCache
from tillwatch.llm.support.words import is_letter, is_space
from tillwatch.llm.support.workers import apply_text_udf
from tillwatch.sources.files import Location

# Standard byte-level BPE pre-tokenization pattern: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_PAIR_CACHE_SIZE = 2**18


def encode(docs: DataFrame, ranks_file: Location) -> DataFrame:
    """Add an `ids` column with the token ids of the full `text`, encoding each `SPLIT_PATTERN` match separately.

    `ranks_file` has one line per token: its base64-encoded bytes and its rank. There are no special tokens. Null or
    empty text yields no ids. Rows are processed independently and none are dropped. Overwrites any existing `ids`.
    """
    codec = _broadcast_codec(docs, ranks_file)
    return docs.withColumn(
        "ids",
        apply_text_udf(lambda texts: codec.value.encode(texts), "array<int>", "text"),
    )


def decode(df: DataFrame, ranks_file: Location) -> DataFrame:
    """Decode `ids` into a `decoded` column, which is binary because a token may end mid-character.

    A null list decodes to empty bytes, and a null or unknown id to the replacement character. Rows are processed
    independently and none are dropped. Overwrites any existing `decoded` column.
    """
    codec = _broadcast_codec(df, ranks_file)
    return df.withColumn(
        "decoded", apply_text_udf(lambda ids: codec.value.decode(ids), "binary", "ids")
    )


def encode_and_decode(docs: DataFrame, ranks_file: Location) -> DataFrame:
    """Apply `encode` and `decode` in a single UDF, using one Python worker per task instead of two."""
    codec = _broadcast_codec(docs, ranks_file)

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = codec.value.encode(texts)
        return to_struct(ids=ids, decoded=codec.value.decode(ids))

    fields = {name: col("ids")[name] for name in ("ids", "decoded")}
    return docs.withColumn(
        "ids", apply_text_udf(round_trip, "ids array<int>, decoded binary", "text")
    ).withColumns(fields)


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Parse the contents of a ranks file into a token-to-rank mapping."""
    lines = (line.split() for line in content.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class Codec:
    """BPE encoder and decoder for Arrow columns. Lookup tables are built lazily on the executors."""

    def __init__(self, ranks: dict[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self._ranks = ranks

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        data, offsets = from_binary(texts)
        chunk_offsets = _find_chunk_boundaries(data, offsets)
        chunks = to_binary(data, chunk_offsets).dictionary_encode()
        unique_chunks = chunks.dictionary.to_numpy(zero_copy_only=False).tolist()
        return to_lists(
            *self._cache.ids(
                unique_chunks,
                chunks.indices.to_numpy(),
                np.searchsorted(chunk_offsets, offsets),
            )
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        ids, offsets = from_lists(id_lists)
        ids = ids.fill_null(-1).to_numpy()
        unknown_id = len(self._tokens) - 1
        data, token_offsets = from_binary(
            self._tokens.take(np.where((ids < 0) | (ids > unknown_id), unknown_id, ids))
        )
        return to_binary(data, token_offsets[offsets]).cast(pa.binary())

    @cached_property
    def _cache(self) -> TokenCache:
        return TokenCache(_BacktrackingEncoder(self._ranks).encode)

    @cached_property
    def _tokens(self) -> pa.Array:
        """The tokens indexed by id, followed by the replacement character."""
        tokens = {rank: token for token, rank in self._ranks.items()}
        replacement = "\N{REPLACEMENT CHARACTER}".encode()
        return pa.array(
            [tokens.get(rank, replacement) for rank in range(max(tokens) + 2)],
            pa.large_binary(),
        )


class _BacktrackingEncoder:
    """Tokenizer for short chunks. Bytes are stored as Latin-1 text (one character per byte) for the automaton."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = {
            token.decode("latin-1"): rank for token, rank in ranks.items() if token
        }
        self._automaton = ahocorasick.Automaton()
        for token in self._ranks:
            self._automaton.add_word(token, token)
        self._automaton.make_automaton()
        self._shorter = {token: self._longest_prefix(token) for token in self._ranks}
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(
            partial(_is_valid_token_pair, self._ranks)
        )
        self._split = regex.compile(SPLIT_PATTERN).findall

    def encode(self, chunks: list[bytes]) -> list[bytes]:
        """Return each chunk's token ids, packed as little-endian 32-bit integers."""
        return list(map(self._encode_chunk, chunks))

    def _encode_chunk(self, chunk: bytes) -> bytes:
        tokens = []
        for match in self._split(chunk.decode(errors="surrogateescape")):
            piece = match.encode(errors="surrogateescape").decode("latin-1")
            tokens += [piece] if piece in self._ranks else self._backtrack(piece)
        return struct.pack(f"<{len(tokens)}i", *map(self._ranks.__getitem__, tokens))

    def _backtrack(self, piece: str) -> list[str]:
        size = len(piece)
        longest_prefix = self._shorter
        is_compatible = self._compatible
        longest_match = [""] * (size + 1)
        for last_index, token in self._automaton.iter(piece):
            longest_match[last_index + 1 - len(token)] = token
        tokens = [""]
        dead_ends = set()
        position = 0
        token = longest_match[0]
        while position < size:
            end = position + len(token)
            if not token:
                dead_ends.add(position)
                position -= len(tokens[-1])
                token = longest_prefix[tokens.pop()]
            elif end in dead_ends or not is_compatible(tokens[-1], token):
                token = longest_prefix[token]
            else:
                tokens.append(token)
                position, token = end, longest_match[end]
        return tokens[1:]

    def _longest_prefix(self, token: str) -> str:
        return next(
            (
                token[:size]
                for size in range(len(token) - 1, 0, -1)
                if token[:size] in self._ranks
            ),
            "",
        )


def _is_valid_token_pair(vocabulary: dict[str, int], left: str, right: str) -> bool:
    """Return whether merging the pair's bytes, lowest rank first, reproduces the pair. `left` may be empty."""
    parts = list(left + right)
    get_rank = vocabulary.get
    no_merge = float("inf")
    ranks = [get_rank(first + second, no_merge) for first, second in pairwise(parts)]
    while ranks and (min_rank := min(ranks)) != no_merge:
        merge_index = ranks.index(min_rank)
        parts[merge_index] += parts.pop(merge_index + 1)
        del ranks[merge_index]
        for pair_index in (merge_index - 1, merge_index):
            if 0 <= pair_index < len(ranks):
                ranks[pair_index] = get_rank(
                    parts[pair_index] + parts[pair_index + 1], no_merge
                )
    return parts == ([left, right] if left else [right])


def _find_chunk_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets that no `SPLIT_PATTERN` match crosses, so the chunks between them can be cached.

    Chunks are split at text boundaries, at whitespace after a visible character (printable ASCII, or U+00C0 to
    U+07FF), and at any ASCII non-letter after an ASCII letter.
    """
    visible_mask = (data > 0x20) & (data < 0x7F)
    visible_mask[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    letter_mask = is_letter(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (visible_mask[:-1] & is_space(data[1:])) | (
        letter_mask[:-1] & ~letter_mask[1:] & (data[1:] < 0x80)
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _broadcast_codec(df: DataFrame, ranks_file: Location) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast(
        Codec(parse_ranks(Path(ranks_file).read_bytes()))
    )
