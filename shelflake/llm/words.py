"""Vectorised tokenization and hashing of Arrow text batches, without a Python object per word."""

import unicodedata
from collections.abc import Callable, Iterable, Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from shelflake.llm.arrays import (
    lengths_to_offsets,
    factorize,
    concat_ranges,
    splitmix64,
    split_by_weight,
)

# Texts are processed in chunks of this size to bound task memory and fit CPU caches.
PIECE_BYTES = 2**20

# Character classes, ordered so that a word is a run of characters at or above a minimum class.
SPACE, SYMBOL, PUNCTUATION, DIGIT, MARK, LOWER, UPPER, IDEOGRAPH = range(8)

_LOW_BYTE_MASKS = np.array([2 ** (8 * size) - 1 for size in range(9)], np.uint64)
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_VECTORISED_BYTES = 64


class Words(NamedTuple):
    """The words in a batch of texts, stored as byte ranges into one concatenated buffer."""

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_ranges(self.data, self.starts, self.ends)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return start indices of ``width``-word windows within each text, and per-text offsets."""
        counts = np.maximum(self.counts() - width + 1, 0)
        return concat_ranges(self.bounds[:-1], counts), lengths_to_offsets(counts)


def tokenize_whitespace(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace. A null text yields no words."""
    data, text_bounds = utf8_bytes(texts)
    in_word = (data != 32) & (data - np.uint8(9) > 4)
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    return _build_words(
        data, text_bounds, boundaries[::2].copy(), boundaries[1::2].copy()
    )


def tokenize_alphanumeric(texts: pa.Array, least_kind: int = DIGIT) -> Words:
    """Split texts into runs of Unicode letters, marks and digits; each ideograph is one word."""
    data, text_bounds = utf8_bytes(texts)
    char_classes = classify_bytes(data)
    in_word = char_classes >= least_kind
    is_ideograph = char_classes == IDEOGRAPH
    continues_word = np.zeros(len(data) + 1, bool)
    ideograph_boundary = (is_ideograph[1:] | is_ideograph[:-1]) & is_character_start(
        data[1:]
    )
    continues_word[1:-1] = in_word[1:] & in_word[:-1] & ~ideograph_boundary
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    inclusive_ends = np.flatnonzero(in_word & ~continues_word[1:])
    return _build_words(data, text_bounds, starts, inclusive_ends + 1)


def _build_words(
    data: np.ndarray, text_bounds: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Words:
    return Words(data, text_bounds, starts, ends, np.searchsorted(starts, text_bounds))


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the newline-terminated texts as one end-padded byte buffer, and their offsets."""
    lines = pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", "\n")
    offsets = lengths_to_offsets(pc.binary_length(lines).to_numpy())
    data = np.full(offsets[-1] + 8, ord(" "), np.uint8)
    data[:-8] = np.frombuffer(lines.buffers()[2], np.uint8, offsets[-1])
    return data, offsets


def is_character_start(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that start a character."""
    return data & 0xC0 != 0x80


def classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return the class of the character that each UTF-8 byte belongs to."""
    lookup_table = bytes(_classify_character(chr(code)) for code in range(128)).ljust(
        256, bytes([SYMBOL])
    )
    char_classes = np.frombuffer(bytearray(data).translate(lookup_table), np.uint8)
    lead_offsets = np.flatnonzero(data >= 0xC0)
    sizes = 2 + (data[lead_offsets] >= 0xE0) + (data[lead_offsets] >= 0xF0)
    codes, unique_indices = factorize(pack_bytes(data, lead_offsets, sizes))
    characters = (
        data[pos : pos + 4].tobytes().decode(errors="replace")[0]
        for pos in lead_offsets[unique_indices]
    )
    multibyte_classes = np.array(
        [_classify_character(character) for character in characters], np.uint8
    )[codes]
    char_classes[concat_ranges(lead_offsets, sizes)] = np.repeat(
        multibyte_classes, sizes
    )
    return char_classes


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if character.isspace():
        return SPACE
    if category == "Lo" and unicodedata.name(character, "").startswith("CJK"):
        return IDEOGRAPH
    if category == "Lu":
        return UPPER
    return {"L": LOWER, "M": MARK, "N": DIGIT, "P": PUNCTUATION}.get(
        category[0], SYMBOL
    )


def pack_bytes(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray | int
) -> np.ndarray:
    """Pack up to eight bytes from each start offset into one integer."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    return uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over the full contents of each byte range."""
    sizes = ends - starts
    hashes = splitmix64(
        pack_bytes(data, starts, sizes) + sizes.view(np.uint64) * _ODD_MULTIPLIER
    )
    pending = np.flatnonzero(sizes > 8)
    for offset in range(8, _VECTORISED_BYTES, 8):
        next_blocks = pack_bytes(
            data, starts[pending] + offset, sizes[pending] - offset
        )
        hashes[pending] = splitmix64(hashes[pending] ^ next_blocks)
        pending = pending[sizes[pending] > offset + 8]
    digests = (
        blake2b(data[starts[i] : ends[i]], digest_size=8).digest() for i in pending
    )
    hashes[pending] = np.frombuffer(b"".join(digests), "<u8")
    return hashes


def ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every n-gram of ``width`` words; :meth:`Words.windows` selects those within one text."""
    count = max(len(hashes) - width + 1, 0)
    ngrams = hashes[:count].copy()
    for offset in range(1, width):
        ngrams *= _ODD_MULTIPLIER
        ngrams += hashes[offset : offset + count]
    return splitmix64(ngrams)


def text_slices(texts: pa.Array, chunk_bytes: int = PIECE_BYTES) -> Iterator[slice]:
    """Return row slices of about ``chunk_bytes`` bytes each, without splitting any text."""
    return split_by_weight(pc.binary_length(texts).fill_null(0).to_numpy(), chunk_bytes)


def split_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = PIECE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that the ``text`` column of each holds about ``chunk_bytes`` bytes."""
    for batch in batches:
        for row_slice in text_slices(batch["text"], chunk_bytes):
            yield batch[row_slice]


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str, chunk_bytes: int = PIECE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` in chunks. The first column must be text."""

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        slices = list(text_slices(columns[0], chunk_bytes)) or [slice(0)]
        return pa.concat_arrays(
            [func(*(c[row_slice] for c in columns)) for row_slice in slices]
        )

    return arrow_udf(apply_in_chunks, return_type)


def word_count(text: Column | str) -> Column:
    """Count the words in a text, as split by :func:`tokenize_whitespace`."""
    return make_text_udf(
        lambda texts: pa.array(tokenize_whitespace(texts).counts()), "long"
    )(text)
