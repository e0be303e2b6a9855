"""Vectorized pre-tokenization: split batches of texts into the pieces that a byte-level tokenizer encodes separately."""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The pre-tokenization regex of the GPT-2 vocabulary family. `pre_token_offsets` finds its matches without backtracking.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")

OTHER, LETTER, NUMBER, SPACE = range(4)


def build_char_class_table() -> np.ndarray:
    """Build a lookup table from code point to character class: letter, number, whitespace or other.

    Letters and numbers come from Arrow's Unicode tables, because Python's lag behind the ones tiktoken uses.
    """
    code_points = np.r_[:0xD800, 0xE000 : sys.maxunicode + 1]
    characters = pa.array(map(chr, code_points.tolist()), pa.string())
    class_table = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for char_class, is_in_class in (
        (LETTER, pc.utf8_is_alpha(characters)),
        (NUMBER, pc.utf8_is_numeric(characters)),
        (SPACE, pc.match_substring_regex(characters, r"\p{Z}")),
    ):
        class_table[code_points[is_in_class.to_numpy(zero_copy_only=False)]] = (
            char_class
        )
    class_table[[*range(0x09, 0x0E), 0x85]] = SPACE
    return class_table


def _classify_bytes(data: np.ndarray, class_table: np.ndarray) -> np.ndarray:
    """Return the class of the character that each byte belongs to. Invalid UTF-8 bytes are classified as `OTHER`."""
    byte_classes = np.frombuffer(
        bytearray(data).translate(class_table[:256].tobytes()), np.uint8
    )
    is_non_ascii = data >= 0x80
    characters = data[is_non_ascii].tobytes().decode("utf-8", "surrogateescape")
    code_points = np.frombuffer(characters.encode("utf-32-le", "surrogatepass"), "<u4")
    byte_lengths = np.where(
        code_points >> 8 == 0xDC,
        1,
        2 + (code_points >= 0x800) + (code_points >= 0x10000),
    )
    byte_classes[is_non_ascii] = np.repeat(class_table[code_points], byte_lengths)
    return byte_classes


def pre_token_offsets(
    data: np.ndarray, text_offsets: np.ndarray, class_table: np.ndarray
) -> np.ndarray:
    """Return the byte offsets of the `SPLIT_PATTERN` matches in each text. Together, the matches cover every byte."""
    byte_classes = _classify_bytes(data, class_table)
    is_start = np.zeros(len(data) + 1, bool)
    is_start[text_offsets] = True
    # Split the last whitespace character before a word off its run; it can be up to three bytes long.
    last_space = np.flatnonzero(
        (byte_classes[:-1] == SPACE) & (byte_classes[1:] != SPACE) & ~is_start[1:-1]
    )
    for _ in range(2):
        last_space -= data[last_space] >> 6 == 0b10
    is_start[last_space] = True
    # Every change of character class starts a pre-token, except that an ASCII space attaches to what follows it.
    is_start[1:-1] |= (byte_classes[1:] != byte_classes[:-1]) & (data[:-1] != 0x20)

    apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
    remaining_bytes = (
        text_offsets[np.searchsorted(text_offsets, apostrophes, "right")] - apostrophes
    )
    for contraction in CONTRACTIONS:
        match_starts = apostrophes[remaining_bytes >= len(contraction)]
        for offset, byte in enumerate(contraction):
            match_starts = match_starts[data[match_starts + offset] == byte]
        is_start[match_starts + 1] = False
        is_start[match_starts + len(contraction)] = True
    return np.flatnonzero(is_start)
