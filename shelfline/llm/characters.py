"""A batch of texts stored as a single array of lowercase code points."""

from unicodedata import category

import numpy as np


class CharacterBatch:
    """Space-padded texts concatenated in ``codes``; text i spans ``starts[i]:ends[i]``."""

    def __init__(self, texts: list[bytes]):
        padded = [f" {text.decode(errors='replace').lower()} " for text in texts]
        self.codes = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
        self.ends = np.cumsum([len(text) for text in padded], dtype=np.int64)
        self.starts = np.append(0, self.ends[:-1])
        self._present = [
            *range(128),
            *np.unique(self.codes[self.codes >= 128]).tolist(),
        ]

    def in_categories(self, major_categories: str) -> np.ndarray:
        """Return a mask of the characters in the given major Unicode categories, e.g. "LN"."""
        lookup = np.zeros(self._present[-1] + 1, bool)
        lookup[self._present] = [
            category(chr(code))[0] in major_categories for code in self._present
        ]
        return lookup.take(self.codes)

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of each run of letters, marks and digits."""
        is_word_char = self.in_categories("LMN")
        bounds = np.flatnonzero(is_word_char[1:] != is_word_char[:-1]) + 1
        return bounds[::2], bounds[1::2]
