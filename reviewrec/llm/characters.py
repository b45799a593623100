"""Code point lookup tables, built on the driver from Python's Unicode database."""

from __future__ import annotations

import unicodedata
from functools import cache

import numpy as np

# Higher Unicode planes contain no letters, so lookups can safely clip code points to this range.
_TABLE_SIZE = 0x40000

# Maps the first word of a letter's Unicode name to its script.
_SCRIPT_OF_NAME = {
    "LATIN": "Latin",
    "GREEK": "Greek",
    "CYRILLIC": "Cyrillic",
    "HEBREW": "Hebrew",
    "ARABIC": "Arabic",
    "DEVANAGARI": "Devanagari",
    "BENGALI": "Bengali",
    "TAMIL": "Tamil",
    "THAI": "Thai",
    "HIRAGANA": "Kana",
    "KATAKANA": "Kana",
    "CJK": "Han",
    "HANGUL": "Hangul",
}
SCRIPTS = ("None", *dict.fromkeys(_SCRIPT_OF_NAME.values()), "Other")


@cache
def folded_letters() -> np.ndarray:
    """Return a table mapping letters and marks to lowercase, and everything else to a space."""
    table = np.full(_TABLE_SIZE, ord(" "), np.uint32)
    for character in map(chr, range(_TABLE_SIZE)):
        if unicodedata.category(character)[0] in "LM":
            table[ord(character)] = ord(character.lower()[0])
    return table


@cache
def script_numbers() -> np.ndarray:
    """Return a table mapping letters to their script's index in `SCRIPTS`, and non-letters to 0."""
    table = np.zeros(_TABLE_SIZE, np.uint8)
    for letter in filter(str.isalpha, map(chr, range(_TABLE_SIZE))):
        script = _SCRIPT_OF_NAME.get(
            unicodedata.name(letter, "").partition(" ")[0], "Other"
        )
        table[ord(letter)] = SCRIPTS.index(script)
    return table
