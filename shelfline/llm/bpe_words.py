"""Pre-tokenization for byte-level BPE: split texts into the words within which merges apply.

A word is an English contraction suffix, a run of letters, numbers or symbols with an optional
leading space, or a run of whitespace. The last whitespace character before a word is split from
the rest of its run.
"""

import sys

import numpy as np
import regex

_SIGN, _LETTER, _NUMBER, _SPACE = range(4)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Letters and numbers added after Unicode 16, which the tokenizers library splits like symbols.
_AFTER_UNICODE_16 = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA
    18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24
    1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED
    1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""


def build_character_classes() -> np.ndarray:
    """Build a lookup table from code point to character class."""
    codes = np.arange(sys.maxunicode + 1, dtype="<u4")
    characters = codes.tobytes().decode("utf-32-le", "surrogatepass")
    classes = np.full(len(codes), _SIGN, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}+"),
        (_NUMBER, r"\p{N}+"),
        (_SPACE, r"\s+"),
    ):
        for match in regex.finditer(pattern, characters):
            classes[match.start() : match.end()] = char_class
    for bounds in (entry.split("-") for entry in _AFTER_UNICODE_16.split()):
        classes[int(bounds[0], 16) : int(bounds[-1], 16) + 1] = _SIGN
    return classes


def find_word_boundaries(
    texts: list[str], classes: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the concatenated UTF-8 bytes and the byte offsets of word and text boundaries."""
    joined = "".join(texts)
    text_bounds = np.cumsum([0, *map(len, texts)])
    codes = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    char_classes = classes.take(codes)
    is_text_bound = np.zeros(len(codes) + 1, bool)
    is_text_bound[text_bounds] = True

    is_word_bound = is_text_bound.copy()
    is_word_bound[1:-1] |= char_classes[1:] != char_classes[:-1]
    before_word = (
        (char_classes[:-1] == _SPACE)
        & (char_classes[1:] != _SPACE)
        & ~is_text_bound[1:-1]
    )
    is_word_bound[:-2] |= before_word
    is_word_bound[1:-1] &= ~(before_word & (codes[:-1] == ord(" ")))

    apostrophes = np.flatnonzero((codes == ord("'")) & is_word_bound[:-1])
    for suffix in _CONTRACTIONS:
        starts = apostrophes
        for offset, letter in enumerate(suffix, 1):
            starts = starts[~is_text_bound[starts + offset]]
            starts = starts[codes[starts + offset] == ord(letter)]
        is_word_bound[starts + 1], is_word_bound[starts + 1 + len(suffix)] = False, True

    data = np.frombuffer(joined.encode(), np.uint8)
    byte_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
    return data, byte_offsets[is_word_bound], byte_offsets[text_bounds]
