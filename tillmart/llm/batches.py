"""Apply Python functions to Arrow batches of text a few megabytes at a time, to bound worker memory usage."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tillmart.llm.documents import utf8

SLICE_BYTES = 4 << 20

# Second-to-last bytes in the UTF-8 encodings of non-ASCII whitespace characters.
_UNICODE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xA0, 0xC2]


class SplitTexts(NamedTuple):
    """Dictionary-encoded text segments: text ``i`` is ``distinct`` indexed by ``indices[offsets[i]:offsets[i + 1]]``."""

    distinct: pa.Array
    indices: np.ndarray
    offsets: np.ndarray


def map_text_batches(
    batch_func: Callable[..., Sequence],
    result_type: str,
    text: Column | str,
    *extra_cols: Column,
) -> Column:
    """Apply ``batch_func`` as an Arrow UDF that returns one value per row.

    The function receives a list of UTF-8 encoded texts (nulls become empty) and one list per extra column.
    """
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        results = [
            pa.array(
                batch_func(*[column[row_slice].to_pylist() for column in columns]),
                arrow_type,
            )
            for row_slice in slice_texts(columns[0])
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return arrow_udf(process_batch, spark_type)(utf8(text), *extra_cols)


def slice_texts(texts: pa.Array) -> list[slice]:
    """Return row slices of about ``SLICE_BYTES`` each, without splitting individual texts."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), SLICE_BYTES)


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Return slices of consecutive rows whose total size, excluding each slice's last row, is below ``limit``."""
    starts = np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // limit, prepend=-1))
    return [
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    ]


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert sizes to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def uncut(texts: list[bytes]) -> SplitTexts:
    """Return ``SplitTexts`` with each text as a single segment."""
    decoded_texts = pa.array(
        [text.decode(errors="replace") for text in texts], pa.string()
    )
    return SplitTexts(decoded_texts, np.arange(len(texts)), np.arange(len(texts) + 1))


def cut_into_words(texts: list[bytes]) -> SplitTexts:
    """Split texts into dictionary-encoded words, so that each distinct word is processed only once.

    Splits occur before each space or newline that follows a visible character. GPT-2 style tokens never span these
    boundaries, so tokenising the words gives the same result as tokenising the full text.
    """
    texts = [text.decode(errors="replace").encode() for text in texts]
    data = np.frombuffer(b"".join(texts), np.uint8)
    text_offsets = sizes_to_offsets(list(map(len, texts)))
    space_offsets = np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n"))) + 2
    follows_visible = np.where(
        data[space_offsets - 1] < 0x80,
        data[space_offsets - 1] > ord(" "),
        ~np.isin(data[space_offsets - 2], _UNICODE_SPACE_BYTES),
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = is_boundary[space_offsets[follows_visible]] = True
    word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    encoded_words = pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    ).dictionary_encode()
    return SplitTexts(
        encoded_words.dictionary,
        encoded_words.indices.to_numpy(),
        np.searchsorted(word_offsets, text_offsets),
    )
