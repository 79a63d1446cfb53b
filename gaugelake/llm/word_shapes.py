"""Word shape features encoded as one-byte token IDs."""

import string

import numpy as np

from gaugelake.llm.kneser_ney import BOUNDARY
from gaugelake.llm.words import Words

# A shape combines the first and last byte classes with a length bucket. Unlisted bytes count as lowercase.
_FIRST_CHAR_CLASSES = (string.ascii_uppercase, string.digits + string.punctuation)
_LAST_CHAR_CLASSES = (
    ",;:",
    ".?!",
    string.ascii_uppercase + string.digits,
    "\"#$%&'()*+-/<=>@[\\]^_`{|}~",
)
_LENGTH_BUCKET_BOUNDS = (4, 7, 11)

_NUM_SHAPES = (
    (len(_FIRST_CHAR_CLASSES) + 1)
    * (len(_LAST_CHAR_CLASSES) + 1)
    * (len(_LENGTH_BUCKET_BOUNDS) + 1)
)
_FIRST_SHAPE_ID = BOUNDARY + 1
FIRST_WORD_ID = _FIRST_SHAPE_ID + _NUM_SHAPES


def compute_shape_ids(words: Words) -> np.ndarray:
    """Return the shape token ID of each word."""
    first_class = _build_char_class_table(_FIRST_CHAR_CLASSES)[words.data[words.starts]]
    last_class = _build_char_class_table(_LAST_CHAR_CLASSES)[words.data[words.ends - 1]]
    lengths = words.ends - words.starts
    length_bucket = sum(
        (lengths >= bound).view(np.uint8) for bound in _LENGTH_BUCKET_BOUNDS
    )
    return (
        _FIRST_SHAPE_ID
        + (first_class * (len(_LAST_CHAR_CLASSES) + 1) + last_class)
        * (len(_LENGTH_BUCKET_BOUNDS) + 1)
        + length_bucket
    )


def _build_char_class_table(groups: tuple[str, ...]) -> np.ndarray:
    classes = np.zeros(256, np.uint8)
    for class_id, characters in enumerate(groups, 1):
        classes[list(characters.encode())] = class_id
    return classes
