"""Byte-level BPE encoding and decoding in SQL, using an in-memory DuckDB connection in each task.

A regex pre-tokenizes text into words. Each distinct word is expanded to one row per byte, and a recursive
query merges its leftmost lowest-ranked pair until no pair is in the merge table. No shuffle is needed.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from forgepulse.llm.batches import (
    binary_array_from_offsets,
    sizes_to_offsets,
    slice_bounds,
    with_computed_columns,
)
from forgepulse.llm.memo import DirectMappedCache
from forgepulse.llm.words import text_bytes

# Pre-tokenization pattern for the public 50k rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Each row holds a token spanning bytes [start, stop) of a word, plus the next token. Each iteration drops the
# best pair's left row, extends its right row and updates the preceding row. A merged token's ID is its rank.
CONTRACT_PAIRS_SQL = """
WITH RECURSIVE tokens(word, start, stop, token, following, final) AS (
    SELECT word, start, start + 1, token, following, false FROM word_bytes
    UNION ALL (
        WITH lowest AS (
            SELECT word, min((rank::BIGINT << 40) | (start::BIGINT << 20) | stop) AS packed
            FROM tokens JOIN merges USING (token, following) WHERE NOT final GROUP BY word
        ), best AS (
            SELECT word, (packed >> 40)::INTEGER AS rank, ((packed >> 20) & 1048575)::INTEGER AS pair_start,
                   (packed & 1048575)::INTEGER AS pair_middle
            FROM lowest
        )
        SELECT word, if(start = pair_middle, pair_start, start), stop, if(start = pair_middle, rank, token),
               if(stop = pair_start, rank, following), rank IS NULL
        FROM tokens LEFT JOIN best USING (word)
        WHERE NOT final AND start IS DISTINCT FROM pair_start
    )
)
SELECT word, token FROM tokens WHERE final ORDER BY word, start
"""

JOIN_TOKENS_SQL = """
SELECT run, if(count(hex) = count(*), unhex(string_agg(hex, '' ORDER BY position)), NULL) AS bytes
FROM token_rows LEFT JOIN vocabulary USING (token) GROUP BY run ORDER BY run
"""

_MAX_RANK = (1 << 23) - 1
_ROWS_PER_QUERY = 1 << 18
_SLICE_BYTES = 1 << 20
_BLOCK_BYTES = 256
_ID_LIST_TYPE = pa.list_(pa.int32())
_PIECES_SCHEMA = pa.schema({"run": pa.int32(), "bytes": pa.binary()})
_TOKEN_IDS_SCHEMA = pa.schema({"token_ids": _ID_LIST_TYPE})


@dataclass(frozen=True)
class Tokenizer:
    """A mapping from token bytes to ranks, which are also the token IDs, and a pre-tokenization pattern."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([value]) not in self.ranks for value in range(256)):
            raise ValueError("every single byte needs a rank")
        if not 0 <= min(self.ranks.values()) <= max(self.ranks.values()) <= _MAX_RANK:
            raise ValueError(f"ranks must be from 0 to {_MAX_RANK}")

    @classmethod
    def load(
        cls, file_name: str, directory: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> Tokenizer:
        """Load a ``.tiktoken`` rank file from a local directory, which defaults to ``$TOKENIZER_DIR``."""
        lines = (
            Path(directory or os.environ["TOKENIZER_DIR"], file_name)
            .read_bytes()
            .splitlines()
        )
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, filter(None, lines))
        }
        return cls(ranks, pattern)


def encode(docs_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add a ``token_ids`` column, empty for null text. Special token strings are encoded as plain text.

    Invalid UTF-8 bytes are encoded as the replacement character.
    """
    return with_computed_columns(
        docs_df,
        lambda: _Encoder(tokenizer),
        _TOKEN_IDS_SCHEMA,
        col("text"),
        slice_bytes=_SLICE_BYTES,
    )


def decode_token_ids(token_ids: Column | str, tokenizer: Tokenizer) -> Column:
    """Decode an array of token IDs to bytes; return null if the array is null or any ID is null or unknown."""

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = _Decoder(tokenizer)
        for batch in batches:
            yield from (
                decoder(batch[row_slice])
                for row_slice in slice_bounds(4 * _sizes(batch), _SLICE_BYTES)
            )

    return arrow_udf(decode, "binary")(token_ids)


def encode_and_decode(docs_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add ``token_ids`` and their ``decoded`` bytes, using one Python worker instead of two."""

    def make_round_trip():
        encoder = _Encoder(tokenizer)
        decoder = _Decoder(tokenizer)

        def round_trip(texts: pa.Array) -> list[pa.Array]:
            (token_ids,) = encoder(texts)
            return [token_ids, decoder(token_ids)]

        return round_trip

    result_schema = _TOKEN_IDS_SCHEMA.append(pa.field("decoded", pa.binary()))
    return with_computed_columns(
        docs_df, make_round_trip, result_schema, col("text"), slice_bytes=_SLICE_BYTES
    )


def _sizes(arrays: pa.ListArray) -> np.ndarray:
    return pc.list_value_length(arrays).fill_null(0).to_numpy()


def _connect(table_name: str, table: pa.Table) -> duckdb.DuckDBPyConnection:
    """Load ``table`` into a single-threaded database. Spilling is disabled, so callers must limit rows per query."""
    connection = duckdb.connect(config={"threads": 1, "temp_directory": ""})
    connection.from_arrow(table).create(table_name)
    return connection


def _build_merge_table(ranks: dict[bytes, int]) -> pa.Table:
    """Build a table of every token pair whose concatenation is also a token."""
    rows = [
        (ranks[merged[:split]], ranks[merged[split:]], rank)
        for merged, rank in ranks.items()
        for split in range(1, len(merged))
        if merged[:split] in ranks and merged[split:] in ranks
    ]
    return pa.table(
        list(np.array(rows, np.int32).reshape(-1, 3).T),
        names=["token", "following", "rank"],
    )


def _concat_lists(ids: pa.ListArray, offsets: np.ndarray | pa.Array) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return pa.ListArray.from_arrays(ids.offsets.take(offsets), ids.values)


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces that follow a one- or two-byte non-whitespace character. No match of
    ``SPLIT_PATTERN`` crosses these boundaries, so the chunks can be tokenized and cached independently.
    """
    second_prev = np.pad(data, (2, 0))[:-1]
    prev = np.pad(data, (1, 0))
    after_non_space = ((prev > 0x20) & (prev < 0x7F)) | (
        (second_prev >= 0xC3) & (second_prev <= 0xDF) & (prev >= 0x80)
    )
    return after_non_space & np.append(data == 0x20, False)


class _Encoder:
    """Encodes batches of texts, caching results for repeated chunks and words."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._ranks = tokenizer.ranks
        self._spellings = {rank: token for token, rank in tokenizer.ranks.items()}
        self._tokens = pa.array(tokenizer.ranks.keys(), pa.large_binary())
        self._byte_tokens = np.array(
            [tokenizer.ranks[bytes([value])] for value in range(256)], np.int32
        )
        self._pattern = regex.compile(tokenizer.pattern)
        self._connection = _connect("merges", _build_merge_table(tokenizer.ranks))
        self._chunks = DirectMappedCache(_ID_LIST_TYPE)
        self._words = DirectMappedCache(_ID_LIST_TYPE)

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        raw = text_bytes(texts)
        data = np.frombuffer(b"".join(raw), np.uint8)
        text_offsets = sizes_to_offsets([len(text) for text in raw])
        is_boundary = _find_safe_split_points(data) & (
            self._pattern.pattern == SPLIT_PATTERN
        )
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        encoded = self._chunks.apply(
            self._encode_chunks, binary_array_from_offsets(data, chunk_offsets)
        )
        return [_concat_lists(encoded, np.searchsorted(chunk_offsets, text_offsets))]

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        word_lists = (
            self._split(chunk.decode(errors="replace"))
            for chunk in chunks.to_numpy(zero_copy_only=False)
        )
        words = pa.array(list(map(tuple, word_lists)), pa.list_(pa.large_binary()))
        return _concat_lists(
            self._words.apply(self._encode_words, words.values), words.offsets
        )

    def _split(self, text: str) -> list[str]:
        if self._pattern.groups:
            return [match[0] for match in self._pattern.finditer(text)]
        return self._pattern.findall(text)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words. A word in the vocabulary maps directly to its token, even if merges would not produce it."""
        sizes = pc.binary_length(words).to_numpy()
        is_token = np.asarray(pc.is_in(words, self._tokens))
        is_batchable = (sizes > 0) & (sizes <= _BLOCK_BYTES) & ~is_token
        batchable = words.filter(is_batchable)
        other_words = words.filter(~is_batchable).to_pylist()
        other_ids = [
            [self._ranks[word]] if word in self._ranks else self._contract_long(word)
            for word in other_words
        ]
        batch_ids = [
            self._contract(batchable[part])
            for part in slice_bounds(sizes[is_batchable], _ROWS_PER_QUERY)
        ]
        inverse_order = np.argsort(np.argsort(is_batchable, kind="stable"))
        return pa.concat_arrays([pa.array(other_ids, _ID_LIST_TYPE), *batch_ids]).take(
            inverse_order
        )

    def _contract(self, words: pa.Array) -> pa.ListArray:
        sizes = pc.binary_length(words).to_numpy()
        offsets = sizes_to_offsets(sizes)
        tokens = self._byte_tokens[
            np.frombuffer(b"".join(words.to_numpy(zero_copy_only=False)), np.uint8)
        ]
        next_tokens = np.roll(tokens, -1)
        next_tokens[offsets[1:] - 1] = -1
        word_indices = np.repeat(np.arange(len(words), dtype=np.int32), sizes)
        starts = (np.arange(len(tokens)) - offsets[word_indices]).astype(np.int32)
        word_bytes = pa.table(
            {
                "word": word_indices,
                "start": starts,
                "token": tokens,
                "following": next_tokens,
            }
        )
        result = (
            self._connection.register("word_bytes", word_bytes)
            .execute(CONTRACT_PAIRS_SQL)
            .fetchnumpy()
        )
        return pa.ListArray.from_arrays(
            sizes_to_offsets(np.bincount(result["word"])), result["token"]
        )

    def _contract_long(self, word: bytes) -> list[int]:
        """Encode a long word block by block, since one merge per iteration would take quadratic time.

        A token sequence is the BPE encoding of its bytes if and only if the same holds for each adjacent pair.
        It is therefore enough to re-encode the last few tokens with each block, provided the first is unchanged.
        """
        encode_block = lru_cache(256)(
            lambda block: self._contract(pa.array([block])).values.to_pylist()
        )
        ids: list[int] = []
        for start in range(0, len(word), _BLOCK_BYTES):
            block, lookback = word[start : start + _BLOCK_BYTES], 4
            while True:
                tail = ids[-lookback:]
                reencoded = encode_block(
                    b"".join(map(self._spellings.__getitem__, tail)) + block
                )
                if len(tail) == len(ids) or reencoded[0] == tail[0]:
                    break
                lookback *= 2
            ids[len(ids) - len(tail) :] = reencoded
        return ids


class _Decoder:
    """Decodes token ID arrays, splitting them into runs at space-prefixed tokens and caching repeated runs."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        ids = pa.array(tokenizer.ranks.values(), pa.int32())
        vocabulary = pa.table(
            {"token": ids, "hex": [token.hex() for token in tokenizer.ranks]}
        )
        self._connection = _connect("vocabulary", vocabulary)
        self._openers = np.array(
            [rank for token, rank in tokenizer.ranks.items() if token.startswith(b" ")],
            np.int32,
        )
        self._runs = DirectMappedCache(pa.binary())

    def __call__(self, arrays: pa.ListArray) -> pa.Array:
        ids = (
            arrays.flatten()
            .fill_null(-1)
            .to_numpy()
            .clip(-1, _MAX_RANK + 1)
            .astype(np.int32)
        )
        is_boundary = np.append(np.isin(ids, self._openers), False)
        array_offsets = sizes_to_offsets(_sizes(arrays))
        is_boundary[array_offsets] = True
        run_offsets = np.flatnonzero(is_boundary)
        runs = self._runs.apply(
            self._decode_runs,
            binary_array_from_offsets(ids, run_offsets * ids.itemsize),
        )
        grouped_runs = pa.ListArray.from_arrays(
            np.searchsorted(run_offsets, array_offsets), runs, mask=arrays.is_null()
        )
        return pc.binary_join(grouped_runs, b"")

    def _decode_runs(self, runs: pa.Array) -> pa.Array:
        """Decode runs in pieces, since a run may span queries. A piece containing an unknown ID is null."""
        ids = np.frombuffer(b"".join(runs.to_numpy(zero_copy_only=False)), np.int32)
        run_indices = np.repeat(
            np.arange(len(runs), dtype=np.int32),
            pc.binary_length(runs).to_numpy() // ids.itemsize,
        )
        rows = pa.table(
            {
                "run": run_indices,
                "position": np.arange(len(ids), dtype=np.int32),
                "token": ids,
            }
        )
        results = [_PIECES_SCHEMA.empty_table()]
        for start in range(0, len(rows), _ROWS_PER_QUERY):
            self._connection.register("token_rows", rows.slice(start, _ROWS_PER_QUERY))
            results.append(self._connection.sql(JOIN_TOKENS_SQL).to_arrow_table())
        pieces = pa.concat_tables(results)
        offsets = sizes_to_offsets(np.bincount(pieces["run"].to_numpy()))
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, pieces["bytes"].combine_chunks()), b""
        )
