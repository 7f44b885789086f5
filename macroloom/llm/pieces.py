r"""Pre-tokenization for byte-level tokenizers. Tokens never cross a pre-token boundary.

Pre-tokens are the matches of this pattern:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each boundary depends only on nearby characters, so splitting is vectorized over a whole batch.
"""

import sys

import numpy as np
import pyarrow as pa
import regex

# Letters and digits added after Unicode 16, which the tokenizers library still treats as symbols.
_NEWER_UNICODE_RANGES = (
    r"\u0558\u058B-\u058C\u088F\u0C5C\u0CDC\u208F\u209D-\u209F\uA7CE-\uA7CF\uA7D2\uA7D4\uA7DD"
    r"\uA7E2\uA7F1\uAB6C-\uAB6D\U000107BB-\U000107BF\U00010940-\U00010959\U00010EC5-\U00010EC7"
    r"\U00010ED9-\U00010EEE\U00011B0A\U00011DB0-\U00011DDB\U00011DE0-\U00011DE9\U00011DF1"
    r"\U0001246F\U00012475-\U0001247F\U00012550-\U00012686\U00016EA0-\U00016EB8"
    r"\U00016EBB-\U00016ED3\U00016FF2-\U00016FF6\U000187F8-\U000187FF\U00018CD6-\U00018CDA"
    r"\U00018D09-\U00018D20\U00018D80-\U00018DF2\U00018E00-\U00019191\U000191A0-\U000191D2"
    r"\U0001B123-\U0001B128\U0001B168\U0001D6A6\U0001DF1F-\U0001DF24\U0001DF2B-\U0001DF81"
    r"\U0001DF90-\U0001DF96\U0001DFCD-\U0001DFFF\U0001E6C0-\U0001E6DE\U0001E6E0-\U0001E6E2"
    r"\U0001E6E4-\U0001E6E5\U0001E6E7-\U0001E6ED\U0001E6F0-\U0001E6F4\U0001E6FE-\U0001E6FF"
    r"\U0002B73A-\U0002B73F\U0002B81E\U0002CEA2-\U0002CEAD\U000323B0-\U00033479"
    r"\U0003D000-\U0003FC3F"
)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_SYMBOL, _LETTER, _DIGIT, _SPACE, _BORDER = range(5)
_CHAR_CLASS_PATTERNS = {
    _LETTER: rf"[\p{{L}}--[{_NEWER_UNICODE_RANGES}]]+",
    _DIGIT: rf"[\p{{N}}--[{_NEWER_UNICODE_RANGES}]]+",
    _SPACE: r"\s+",
}


def build_char_class_table() -> np.ndarray:
    """Build a lookup table classifying each code point as a symbol, letter, digit or whitespace."""
    characters = "".join(map(chr, range(sys.maxunicode + 1)))
    char_class_table = np.full(len(characters), _SYMBOL, np.uint8)
    for char_class, pattern in _CHAR_CLASS_PATTERNS.items():
        for match in regex.finditer(pattern, characters, regex.V1):
            char_class_table[match.start() : match.end()] = char_class
    return char_class_table


def pretokenize(
    texts: list[str], char_class_table: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return the UTF-8 pre-tokens of all texts in order, and each text's offset into that array."""
    data = "".join(texts).encode()
    separator_positions = np.cumsum([0, *(len(text) + 1 for text in texts)])
    code_points = np.frombuffer("\0".join(["", *texts, ""]).encode("utf-32-le"), "<u4")
    char_classes = char_class_table.take(code_points)
    char_classes[separator_positions] = _BORDER
    is_start = _find_pretoken_starts(code_points, char_classes)
    text_offsets = np.searchsorted(np.flatnonzero(is_start), separator_positions)

    is_leading_byte = np.frombuffer(data, np.uint8) & 0xC0 != 0x80
    is_start_byte = np.zeros(len(data), bool)
    is_start_byte[is_leading_byte] = is_start[char_classes != _BORDER]
    byte_offsets = np.append(np.flatnonzero(is_start_byte), len(data))
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    return (
        pa.Array.from_buffers(pa.large_binary(), len(byte_offsets) - 1, buffers),
        text_offsets,
    )


def _find_pretoken_starts(
    code_points: np.ndarray, char_classes: np.ndarray
) -> np.ndarray:
    """Return a mask of pre-token starts. Each text must be enclosed by ``_BORDER`` separators."""
    is_start = (char_classes != np.roll(char_classes, 1)) & (char_classes != _BORDER)
    # Split off the last whitespace character before other text; a plain space prefixes that text.
    is_last_space = (char_classes == _SPACE) & (np.roll(char_classes, -1) < _SPACE)
    is_start |= is_last_space
    is_start &= ~np.roll(is_last_space & (code_points == ord(" ")), 1)
    apostrophes = np.flatnonzero(is_start & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_start[matches + 1] = False
        match_ends = matches + len(suffix) + 1
        is_start[match_ends] = char_classes[match_ends] != _BORDER
    return is_start
