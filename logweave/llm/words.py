"""Splitting text where every byte-level BPE split pattern splits it too."""

from __future__ import annotations

import re

BORDER = re.compile(r"(?<=\S)(?= \S)")


def spaced_words(text: str) -> list[str]:
    """Pieces that join to ``text``, each but the first led by one space.

    A single space between two visible characters always begins a new match
    of the split pattern, so the pieces can be encoded one by one.
    """
    even = text.replace("\n", "").isprintable() and not ("  " in text or " \n" in text or "\n " in text)
    if even and text[:1] != " " and text[-1:] != " ":
        return text.replace(" ", "\0 ").split("\0")
    return BORDER.split(text)
