"""Vectorized computation of byte-level pre-tokenizer boundaries for a batch of texts.

A pre-token is a run of letters, digits or other symbols with an optional leading space; a run of
whitespace; or an English contraction.
"""

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from tallylake.functions.arrow import register_pickle_by_value
from tallylake.llm.arrays import is_code_point_start

_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
# A letter, a digit and a symbol. A character's class is the index of the probe it merges with.
_PROBE_CHARS = "a1!"
_SPACE_CLASS = len(_PROBE_CHARS)
_UNKNOWN_CLASS = 255


class CharacterClassifier:
    """Classify code points by probing the tokenizers library on first use and caching the result.

    The library has its own Unicode tables, whose version may differ from Python's.
    """

    def __init__(self) -> None:
        self._kinds = np.zeros(0, np.uint8)

    def __getitem__(self, code_points: np.ndarray) -> np.ndarray:
        pad_length = int(code_points.max(initial=0)) + 1 - len(self._kinds)
        self._kinds = np.pad(
            self._kinds, (0, max(pad_length, 0)), constant_values=_UNKNOWN_CLASS
        )
        classes = self._kinds.take(code_points)
        cache_misses = np.flatnonzero(classes == _UNKNOWN_CLASS)
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        for code_point in np.unique(code_points[cache_misses]):
            probe_matches = [
                len(pre_tokenize(probe + chr(code_point))) == 1
                for probe in _PROBE_CHARS
            ]
            self._kinds[code_point] = [*probe_matches, True].index(True)
        classes[cache_misses] = self._kinds[code_points[cache_misses]]
        return classes


def find_pretoken_boundaries(
    data: np.ndarray, text_boundaries: np.ndarray, classifier: CharacterClassifier
) -> np.ndarray:
    """Return a pre-token boundary mask over the byte offsets of UTF-8 ``data``, including its end.

    ``text_boundaries`` is a mask of the same shape marking where each text starts and ends.
    """
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    is_char_start = np.append(is_code_point_start(data), True)
    is_text_boundary = text_boundaries[is_char_start]
    classes = classifier[code_points]

    is_boundary = is_text_boundary.copy()
    is_last_space = (
        (classes[:-1] == _SPACE_CLASS)
        & (classes[1:] != _SPACE_CLASS)
        & ~is_text_boundary[1:-1]
    )
    is_boundary[1:-1] |= (classes[1:] != classes[:-1]) & (code_points[:-1] != ord(" "))
    is_boundary[:-2] |= is_last_space

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_boundary[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_text_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == letter]
        is_boundary[matches + 1] = False
        is_boundary[matches + 1 + len(suffix)] = True

    byte_boundaries = np.zeros(len(data) + 1, bool)
    byte_boundaries[is_char_start] = is_boundary
    return byte_boundaries


register_pickle_by_value(__name__)
