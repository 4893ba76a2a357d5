"""Unicode character classification using lookup tables."""

from __future__ import annotations

import sys

import numpy as np
import regex


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code point of each character."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def char_class_mask(character_class: str) -> np.ndarray:
    """Build a boolean mask, indexed by code point, for a regex class such as ``\\p{L}``."""
    all_code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    all_chars = all_code_points.tobytes().decode("utf-32-le", "surrogatepass")
    mask = np.zeros(len(all_code_points), bool)
    for match in regex.finditer(f"{character_class}+", all_chars):
        mask[match.start() : match.end()] = True
    return mask
