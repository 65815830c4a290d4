"""Extract optional speaker markers and simple features from the lines of a raw transcript."""

import re
import zlib
from collections import Counter
from typing import NamedTuple

import numpy as np

_NAME_PATTERN = r"([^\W\d_][\w.'-]{0,23}(?: [\w.'-]{1,24}){0,2})"
_TIMESTAMP_PATTERN = r"(?:[\[(]?\d{1,2}:\d\d(?::\d\d)?[\])]? )?"
_MARKER_PATTERNS = (
    rf"<\|{_NAME_PATTERN}\|>",
    rf"<{_NAME_PATTERN}>",
    rf"\[{_NAME_PATTERN}\]:?",
    rf"\*\*{_NAME_PATTERN}(?::\*\*|\*\*:)",
    rf"#{{1,4}} {_NAME_PATTERN}(?::|\r?$)",
    rf"{_NAME_PATTERN}:(?=\s|$)",
)
_MARKER = re.compile(rf"{_TIMESTAMP_PATTERN}(?:{'|'.join(_MARKER_PATTERNS)}) ?")
_END_PUNCTUATION_CODES = {".": 1, "!": 1, "?": 2, ":": 3}
_AFTER_BLANK = 4
_NAME_BUCKETS = 4096
_LENGTH_BUCKETS = 12

MISSING = -1


class Feature(NamedTuple):
    """A categorical line feature.

    ``doubt`` is the fraction of lines on which it is assumed to be uninformative about the state.
    """

    name: str
    values: int
    doubt: float


# Marker features generalise across sources; punctuation and length features mostly do not.
FEATURES = (
    Feature("has a marker", 2, 1e-4),
    Feature("marker's credibility", 8, 0.05),
    Feature("speaker's name", _NAME_BUCKETS, 1e-4),
    Feature("line before", 5, 0.5),
    Feature("ending", 4, 0.5),
    Feature("length", _LENGTH_BUCKETS, 0.5),
)


class ParsedLines(NamedTuple):
    """A parsed text. ``texts`` holds every line; the other fields cover only non-blank lines."""

    texts: list[str]
    numbers: list[int]
    marker_lengths: list[int]
    features: np.ndarray


def read_lines(text: str) -> ParsedLines:
    """Split a text into lines and extract their features.

    A marker is more credible if it uses the text's most common format, its speaker name recurs, and
    it is outside fenced code. These three signals are correlated, so they form a single feature.
    """
    lines = text.split("\n")
    markers = [_MARKER.match(line) for line in lines]
    name_counts = Counter(
        marker[marker.lastindex].casefold() for marker in markers if marker
    )
    format_counts = Counter(marker.lastindex for marker in markers if marker)
    dominant_format = max(format_counts, key=format_counts.get, default=None)

    line_numbers = []
    marker_lengths = []
    features = []
    prev_ending, in_code_block = MISSING, False
    for line_number, (line, marker) in enumerate(zip(lines, markers)):
        if not (stripped := line.strip()):
            prev_ending = _AFTER_BLANK
            continue
        credibility = name_bucket = MISSING
        if marker:
            name = marker[marker.lastindex].casefold()
            credibility = (
                (marker.lastindex == dominant_format)
                + 2 * (name_counts[name] > 1)
                + 4 * in_code_block
            )
            name_bucket = zlib.crc32(name.encode()) % _NAME_BUCKETS
        ending = _END_PUNCTUATION_CODES.get(stripped[-1], 0)
        length_bucket = min(len(line).bit_length(), _LENGTH_BUCKETS - 1)
        line_numbers.append(line_number)
        marker_lengths.append(marker.end() if marker else 0)
        features.append(
            (bool(marker), credibility, name_bucket, prev_ending, ending, length_bucket)
        )
        prev_ending = ending
        in_code_block = in_code_block ^ (line.count("```") % 2 == 1)
    feature_matrix = np.array(features, np.int64).reshape(-1, len(FEATURES))
    return ParsedLines(lines, line_numbers, marker_lengths, feature_matrix)
