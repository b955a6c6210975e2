r"""Split batches of texts into pretokens, the spans within which BPE merges are applied.

Boundaries are found by comparing adjacent characters and match this byte-level pattern:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import re
import sys
import unicodedata
from collections.abc import Collection
from functools import cache
from itertools import pairwise

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from tallyline.llm.batches import decode_code_points, concat_ranges

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Unicode has no letters or numbers beyond its first four planes.
_END_OF_SCRIPTS = 0x40000


@cache
def character_classes() -> np.ndarray:
    """Build a lookup table from code point to character class: letter, number, space or other."""
    classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    class_by_category = {"L": _LETTER, "N": _NUMBER, "Z": _SPACE}
    pretokenizer = ByteLevel(False)
    for code_point in range(_END_OF_SCRIPTS):
        category = unicodedata.category(chr(code_point))
        classes[code_point] = class_by_category.get(category[0], _OTHER)
        # For code points unassigned in Python's Unicode version, defer to the `tokenizers` library.
        if (
            category == "Cn"
            and len(parts := pretokenizer.pre_tokenize_str(f"a{chr(code_point)}1")) == 2
        ):
            classes[code_point] = _NUMBER if parts[0][0] == "a" else _LETTER
    classes[[*range(0x09, 0x0E), 0x85]] = _SPACE
    return classes


def pretoken_offsets(
    data: np.ndarray,
    offsets: np.ndarray,
    classes: np.ndarray,
    special_tokens: Collection[bytes],
) -> np.ndarray:
    """Return the byte offset of each pretoken in the flattened texts, plus the final end offset.

    Each special token forms its own pretoken and terminates the preceding text.
    """
    code_points, byte_offsets = decode_code_points(data)
    special_spans = byte_offsets.searchsorted(
        _find_special_spans(data, offsets, special_tokens)
    )
    is_boundary = np.zeros(len(code_points) + 1, bool)
    is_boundary[byte_offsets.searchsorted(offsets)] = is_boundary[special_spans] = True

    char_classes = classes.take(code_points)
    is_last_space = (
        (char_classes[:-1] == _SPACE)
        & (char_classes[1:] != _SPACE)
        & ~is_boundary[1:-1]
    )
    is_prefix_space = is_last_space & (code_points[:-1] == ord(" "))
    is_start = is_boundary.copy()
    is_start[1:-1] |= (char_classes[1:] != char_classes[:-1]) & ~is_prefix_space
    is_start[:-2] |= is_last_space

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for distance, letter in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + distance]]
            matches = matches[code_points[matches + distance] == ord(letter)]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True

    is_start[
        concat_ranges(
            special_spans[:, 0] + 1, special_spans[:, 1] - special_spans[:, 0] - 1
        )
    ] = False
    return np.append(byte_offsets[is_start[:-1]], len(data))


def _find_special_spans(
    data: np.ndarray, offsets: np.ndarray, special_tokens: Collection[bytes]
) -> np.ndarray:
    spans = []
    if special_tokens:
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
        )
        for start, end in pairwise(offsets.tolist()):
            spans += [match.span() for match in pattern.finditer(data, start, end)]
    return np.array(spans, np.int64).reshape(-1, 2)
