"""Byte-level BPE encoding and decoding that produces the same token ids as tiktoken for a given merge ranks file.

Texts are split into pre-tokens with a regex. The distinct pre-tokens of a few megabytes of text are stored in a single
linked list of bytes, and a ``RankQueue`` buckets each position by the rank of the pair starting there. Each step pops
the lowest-rank bucket, skips stale entries and merges the rest in one vectorised operation. Each byte is processed a
bounded number of times, so a one-megabyte pre-token costs no more than many short ones.
"""

from __future__ import annotations

import re
from base64 import b64decode
from collections.abc import Iterator, Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

from tillmart.llm.batches import (
    cut_into_words,
    sizes_to_offsets,
    map_text_batches,
    slice_texts,
    uncut,
)
from tillmart.llm.documents import utf8
from tillmart.llm.rank_queue import RankQueue

# GPT-2 pre-tokens: English contractions, runs of letters, digits or symbols after an optional space, and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and digits added after Unicode 16. The ``regex`` package recognises them, but tiktoken doesn't.
_ADDED_AFTER_UNICODE_16 = (
    "[\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2\ua7f1\uab6c-\uab6d"
    "\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a"
    "\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f\U00012475-\U0001247f\U00012550-\U00012686"
    "\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda"
    "\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128"
    "\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff"
    "\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4-\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4"
    "\U0001e6fe-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479"
    "\U0003d000-\U0003fc3f]"
)
_NONCHARACTER = "\uffff"


class Vocabulary:
    """A BPE vocabulary in which a token's rank is both its id and its merge order. There are no special tokens.

    The pattern's letter and digit classes follow Unicode 16 to match tiktoken.
    """

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        self._splitter = regex.compile(pattern)
        if self._splitter.groups or any(
            bytes([byte]) not in ranks for byte in range(256)
        ):
            raise ValueError(
                "every single byte needs a rank, and the pattern's groups must not capture"
            )
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self.size = max(tokens_by_rank) + 1
        self._tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(self.size)], pa.binary()
        )
        self.byte_ranks = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = sorted(
            (ranks[token[:split_idx]] << 32 | ranks[token[split_idx:]], rank)
            for token, rank in ranks.items()
            for split_idx in range(1, len(token))
            if token[:split_idx] in ranks and token[split_idx:] in ranks
        )
        pair_keys, merge_ranks = zip(
            *merges, (self.size << 32 | self.size, self.size), strict=True
        )
        self._pairs = np.array(pair_keys, np.int64)
        self._merged = np.array(merge_ranks, np.int32)

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a .tiktoken file, where each line contains a base64-encoded token and its rank."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls({b64decode(token): int(rank) for token, rank in lines}, pattern)

    def merged_ranks(
        self, left: np.ndarray | int, right: np.ndarray | int
    ) -> np.ndarray:
        """Return the rank of the token formed by merging each pair, or ``size`` if the pair cannot be merged."""
        pair_keys = np.asarray(left, np.int64) << 32 | right
        indices = np.searchsorted(self._pairs, pair_keys)
        return np.where(
            self._pairs[indices] == pair_keys, self._merged[indices], self.size
        )

    def encode(self, texts: list[bytes]) -> pa.ListArray:
        """Encode each UTF-8 text as token ids. A pre-token already in the vocabulary maps directly to its id."""
        words, indices, offsets = (
            cut_into_words(texts)
            if self._splitter.pattern == SPLIT_PATTERN
            else uncut(texts)
        )
        pre_tokens, word_offsets = [], [0]
        has_newer_unicode = pc.any(
            pc.match_substring_regex(words, _ADDED_AFTER_UNICODE_16)
        ).as_py()
        split = (
            self._split_as_unicode_16 if has_newer_unicode else self._splitter.findall
        )
        for matches in map(split, words.to_numpy(zero_copy_only=False)):
            pre_tokens += matches
            word_offsets.append(len(pre_tokens))
        dict_encoded = pa.array(pre_tokens, pa.binary()).dictionary_encode()
        pre_token_ranks = (
            pc.index_in(dict_encoded.dictionary, self._tokens)
            .fill_null(self.size)
            .to_numpy()
        )
        ids_per_pre_token = _TokenLinkedList(
            self, dict_encoded.dictionary, pre_token_ranks
        ).merged()
        return _gather_and_concat(
            _gather_and_concat(ids_per_pre_token, dict_encoded.indices, word_offsets),
            indices,
            offsets,
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes, or to null if the list is null or contains a null or unknown id."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= self.size))
        )
        offsets = sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=ids.is_null()), b""
        )

    def _split_as_unicode_16(self, text: str) -> list[str]:
        masked = re.sub(_ADDED_AFTER_UNICODE_16, _NONCHARACTER, text)
        return [
            text[match.start() : match.end()]
            for match in self._splitter.finditer(masked)
        ]


def encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode a text column as integer arrays of token ids. Null or empty text produces no tokens."""
    return map_text_batches(vocabulary.encode, "array<int>", text)


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to bytes, or to null if the array is null or contains a null or unknown id."""

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return vocabulary.decode(id_lists)

    return arrow_udf(decode_batch, "binary")(ids)


def encode_and_decode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Round-trip each row in one pass, returning ``doc_id``, ``token_ids``, ``packed_ids`` and the ``decoded`` bytes.

    Packed ids are little-endian 32-bit integers, the format used by training shards. Null text is treated as empty.
    Duplicate rows and rows with null ids are preserved, other columns are ignored, and empty input gives empty output.
    """

    def round_trip_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_texts(batch["text"]):
                ids = vocabulary.encode(batch["text"][row_slice].to_pylist())
                columns = [
                    batch["doc_id"][row_slice],
                    ids,
                    _pack_token_ids(ids),
                    vocabulary.decode(ids),
                ]
                yield pa.record_batch(columns, schema.names)

    texts = documents.select("doc_id", utf8("text")).toDF("doc_id", "text")
    result_fields = StructType.fromDDL(
        "token_ids array<int>, packed_ids binary, decoded binary"
    )
    schema = StructType([texts.schema["doc_id"], *result_fields])
    return texts.mapInArrow(round_trip_batches, schema)


def _gather_and_concat(
    lists: pa.ListArray, indices: Sequence[int], offsets: Sequence[int]
) -> pa.ListArray:
    """Gather the lists at ``indices`` and concatenate them within each group delimited by ``offsets``."""
    gathered = lists.take(indices)
    return pa.ListArray.from_arrays(gathered.offsets.take(offsets), gathered.values)


def _pack_token_ids(ids: pa.ListArray) -> pa.Array:
    values = ids.values.to_numpy().astype("<u4")
    buffers = [
        None,
        pa.py_buffer(ids.offsets.to_numpy() * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(ids), buffers)


class _TokenLinkedList:
    """A doubly linked list with one node per byte. Both ends of each pre-token link to a shared sentinel node."""

    def __init__(
        self, vocabulary: Vocabulary, pre_tokens: pa.Array, pre_token_ranks: np.ndarray
    ):
        self._vocabulary = vocabulary
        self._none = vocabulary.size
        lengths = pc.binary_length(pre_tokens).to_numpy()
        self._offsets = sizes_to_offsets(lengths)
        sentinel = self._offsets[-1]
        positions = np.arange(sentinel + 1, dtype=np.int32)
        self._next = positions + 1
        self._previous = positions - 1
        self._next[self._offsets - 1] = self._previous[self._offsets] = sentinel

        data = np.frombuffer(
            b"".join(pre_tokens.to_numpy(zero_copy_only=False)), np.uint8
        )
        in_vocabulary = (pre_token_ranks != self._none) & (lengths > 0)
        self._token = np.full(sentinel + 1, self._none, np.int32)
        self._token[:-1] = np.where(
            np.repeat(in_vocabulary, lengths), self._none, vocabulary.byte_ranks[data]
        )
        self._token[self._offsets[:-1][in_vocabulary]] = pre_token_ranks[in_vocabulary]
        self._pair_rank = vocabulary.merged_ranks(self._token, self._token[self._next])
        self._queue = RankQueue(vocabulary.size)
        self._queue.push(self._pair_rank, positions)

    def merged(self) -> pa.ListArray:
        """Merge until no mergeable pairs remain, and return the token ids of each pre-token."""
        while self._queue:
            rank, positions = self._queue.pop()
            valid_positions = positions[self._pair_rank[positions] == rank]
            if len(valid_positions):
                self._merge(rank, np.sort(valid_positions))
        remaining = np.flatnonzero(self._token != self._none)
        return pa.ListArray.from_arrays(
            np.searchsorted(remaining, self._offsets), self._token[remaining]
        )

    def _merge(self, rank: int, positions: np.ndarray) -> None:
        """Merge the pairs of one rank, with the same result as merging them sequentially from left to right."""
        left = self._without_overlaps(positions)
        right = self._next[left]
        prev_nodes = self._previous[left]
        next_nodes = self._next[right]
        prev_tokens = self._token[prev_nodes]
        adjacent = np.flatnonzero(next_nodes[:-1] == left[1:])
        prev_nodes[adjacent + 1], prev_tokens[adjacent + 1] = left[adjacent], rank
        prev_ranks = self._vocabulary.merged_ranks(prev_tokens, rank)
        next_ranks = self._vocabulary.merged_ranks(rank, self._token[next_nodes])

        # In some vocabularies a merge can create a lower-rank pair, which takes priority over the rest of this bucket.
        lower_rank_indices = np.flatnonzero(np.minimum(prev_ranks, next_ranks) < rank)
        to_merge = slice(lower_rank_indices[0] + 1 if len(lower_rank_indices) else None)
        if len(lower_rank_indices):
            deferred = positions[positions > left[lower_rank_indices[0]]]
            self._queue.push(np.full(len(deferred), rank), deferred)

        left = left[to_merge]
        right = right[to_merge]
        prev_nodes = prev_nodes[to_merge]
        next_nodes = next_nodes[to_merge]
        self._token[left], self._token[right], self._pair_rank[right] = (
            rank,
            self._none,
            self._none,
        )
        self._next[left], self._previous[next_nodes] = next_nodes, left
        self._pair_rank[left] = next_ranks[to_merge]
        self._pair_rank[prev_nodes] = prev_ranks[to_merge]
        self._queue.push(
            np.concatenate([next_ranks[to_merge], prev_ranks[to_merge]]),
            np.concatenate([left, prev_nodes]),
        )

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Keep every other pair in each run of overlapping pairs, such as in ``aaaa``."""
        overlaps = self._next[positions[:-1]] == positions[1:]
        if not overlaps.any():
            return positions
        indices = np.arange(len(positions))
        run_starts = np.maximum.accumulate(
            np.where(np.concatenate([[False], overlaps]), 0, indices)
        )
        return positions[(indices - run_starts) % 2 == 0]
