"""Text quality features for any language with whitespace-delimited words."""

import math
import operator
import string
from collections import Counter

import numpy as np

_BYTE_CLASSES = {
    "upper_case": string.ascii_uppercase,
    "digits": string.digits,
    "white_space": string.whitespace,
    "line_ends": "\n",
    "pauses": ".,;:",
    "exclamations": "!?",
    "quotes_and_brackets": "\"'()[]-",
    "symbols": "#$%&*+/<=>@\\^_`{}~",
    "bars": "|",
}
_BYTE_CLASS_MATRIX = np.array(
    [[chr(byte) in chars for byte in range(256)] for chars in _BYTE_CLASSES.values()],
    float,
)

_RATIO_FEATURES = [
    *_BYTE_CLASSES,
    "repeated_words",
    "repeats_of_commonest_word",
    "doubled_words",
    "repeated_lines",
    "unfinished_lines",
]
FEATURES = [
    *_RATIO_FEATURES,
    *(f"root_of_{name}" for name in _RATIO_FEATURES),
    "log_words",
    "log_word_length",
]


def extract_text_features(text: bytes) -> np.ndarray | None:
    """Return the ``FEATURES`` vector for a whole UTF-8 text, or None if it has no words.

    The square root of each ratio is included so that a linear model can fit a nonlinear response.
    """
    words = text.lower().split()
    if not words:
        return None
    word_counts = Counter(words)
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    histogram = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    ratios = np.append(
        _BYTE_CLASS_MATRIX @ histogram / len(text),
        [
            1 - len(word_counts) / len(words),
            (max(word_counts.values()) - 1) / len(words),
            sum(map(operator.eq, words, words[1:])) / len(words),
            1 - sum(map(len, set(lines))) / sum(map(len, lines)),
            sum(line[-1] not in b".!?\"')" for line in lines) / len(lines),
        ],
    )
    length_features = [math.log(len(words)), math.log(len(text) / len(words))]
    return np.concatenate([ratios, np.sqrt(ratios), length_features])
