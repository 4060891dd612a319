"""Streaming pre-tokenization for byte-level BPE, using bounded context around each byte.

Word boundaries match those of the standard pattern
``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``, applied between special
tokens. A regular expression would have to buffer an entire word before emitting it.
"""

import re
from collections.abc import Sequence
from functools import cache

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

END_OF_TEXT = (
    b"\xff"  # Terminates each text in a stream; this byte never occurs in UTF-8.
)

LETTER, NUMBER, OTHER, SPACE, BREAK = range(5)

_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_RULE_BYTES = 16  # No rule needs more than four characters of context.


class StreamingPreTokenizer:
    """Finds word boundaries in a byte stream, buffering only the bytes that need more lookahead."""

    def __init__(self, special_tokens: Sequence[bytes]) -> None:
        delimiters = sorted([*special_tokens, END_OF_TEXT], key=len, reverse=True)
        self._breaks = re.compile(b"|".join(map(re.escape, delimiters)))
        self.margin = _RULE_BYTES + len(delimiters[0])
        self._passed = END_OF_TEXT
        self.held = b""

    def feed(self, chunk: bytes) -> tuple[bytes, np.ndarray]:
        """Consume a chunk and return the newly finalized bytes and the word start offsets within them."""
        window = self._passed + self.held + chunk
        start = len(self._passed)
        end = max(start, len(window) - self.margin, window.rfind(END_OF_TEXT) + 1)
        self._passed, self.held = window[max(0, end - self.margin) : end], window[end:]
        return window[start:end], np.flatnonzero(
            self._cuts(window + END_OF_TEXT * 4)[start:end]
        )

    def _cuts(self, window: bytes) -> np.ndarray:
        data = np.frombuffer(window, np.uint8)
        classes = _classify_bytes(data)
        is_boundary = np.zeros(len(data), bool)
        for match in self._breaks.finditer(window):
            classes[match.start() : match.end()] = BREAK
            is_boundary[match.start()] = True
        is_boundary[1:] |= classes[1:] != classes[:-1]

        # Split off the last whitespace character before a word, and attach it to the word if it is an ASCII space.
        is_last_space = (classes[:-1] == SPACE) & (classes[1:] < SPACE)
        is_boundary[1:] &= ~(is_last_space & (data[:-1] == ord(" ")))
        is_boundary[:-1] |= is_last_space & (data[:-1] < 0x80)
        multibyte_ends = np.flatnonzero(is_last_space & (data[:-1] >= 0x80))
        is_boundary[multibyte_ends - 1 - (data[multibyte_ends - 1] < 0xC0)] = True

        apostrophes = np.flatnonzero(
            is_boundary & (data == ord("'")) & (classes == OTHER)
        )
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, start=1):
                matches = matches[
                    (data[matches + offset] == letter)
                    & (classes[matches + offset] == LETTER)
                ]
            is_boundary[matches + 1] = False
            is_boundary[matches + 1 + len(suffix)] = True
        return is_boundary


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Label each byte with the class of the UTF-8 character it belongs to."""
    classes = np.array(
        [*map(_classify_code_point, range(0x80)), *[OTHER] * 0x80], np.uint8
    )[data]
    lead_indices = np.flatnonzero(data >= 0xC0)
    for width, prefix in ((2, 0b110), (3, 0b1110), (4, 0b11110)):
        starts = lead_indices[data[lead_indices] >> (7 - width) == prefix]
        code_points = data[starts].astype(np.int32) & (0x7F >> width)
        for offset in range(1, width):
            code_points = code_points << 6 | data[starts + offset] & 0x3F
        distinct, inverse = np.unique(code_points, return_inverse=True)
        classes[starts[:, None] + np.arange(width)] = np.array(
            [*map(_classify_code_point, distinct.tolist())], np.uint8
        )[inverse, None]
    return classes


@cache
def _classify_code_point(code_point: int) -> int:
    """Classify a code point by probing the tokenizers library, since Python uses a different Unicode version."""
    if code_point > 0x10FFFF or 0xD800 <= code_point < 0xE000:
        return OTHER
    character = chr(code_point)
    pre_tokens = ByteLevel(add_prefix_space=False).pre_tokenize_str(
        f"a{character}\n1{character}\n!{character}"
    )
    token_ends = {end for _, (_, end) in pre_tokens}
    return next(
        (
            char_class
            for char_class, end in ((LETTER, 1), (NUMBER, 4), (OTHER, 7))
            if end not in token_ends
        ),
        SPACE,
    )
