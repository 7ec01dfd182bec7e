"""Splitting texts for byte-level BPE: the pre-token pattern, and safe places to cut long texts."""

from __future__ import annotations

import re
from collections.abc import Iterator

#: The split pattern of the byte-level vocabularies; no merge crosses its matches.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters with Unicode's White_Space property, as the pattern's \s takes them.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_BOUNDARY = re.compile(f"(?<=[^{_SPACE}])(?=[{_SPACE}])")
_LONG_SPACE = re.compile(f"[{_SPACE}]{{4096,}}")


def stretches(text: str, size: int = 1 << 17) -> Iterator[str]:
    """Cut a text into stretches of about ``size`` characters whose pre-tokens are those of the text.

    No pre-token holds white space after another character, so a cut right there is safe. A text
    without such a place stays whole.
    """
    at = 0
    while len(text) - at > size:
        cut = _BOUNDARY.search(text, at + size)
        if not cut:
            break
        yield text[at : cut.start()]
        at = cut.start()
    yield text[at:] if at else text


def without_long_space(text: str) -> Iterator[tuple[str, bool]]:
    """Cut out runs of thousands of white-space characters, on which a pattern search could overflow.

    Yields (part, is one pre-token). As the pattern has it, the last character of a run belongs to
    what follows.
    """
    at = 0
    for run in _LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        if run.start() > at:
            yield text[at : run.start()], False
        yield text[run.start() : end], True
        at = end
    if at < len(text):
        yield text[at:], False
