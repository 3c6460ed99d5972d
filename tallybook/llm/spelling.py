"""Normalize obfuscated spellings that are too many edits away for fuzzy matching."""

import re
import unicodedata

# Leetspeak digits and symbols, mapped to the letters they replace.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "!": "i",
    "$": "s",
    "@": "a",
}

_LETTER = r"[^\W\d_]"
_STAND_IN = f"[{''.join(LEET_SUBSTITUTIONS)}]"
# Skip @ and ! at the start of a word: @ begins a mention and ! ends the previous sentence.
_LEET_SEQUENCE = re.compile(rf"{_STAND_IN}(?<!\B[@!]){_STAND_IN}{{0,2}}(?={_LETTER})")
_REPEATED_LETTER = re.compile(rf"({_LETTER})\1\1+")
# The soft hyphen, and zero-width spaces and joiners.
_INVISIBLE_CHARS = re.compile(r"[\u00ad\u200b-\u200d\u2060\ufeff]")
_LEET_TRANSLATION = str.maketrans(LEET_SUBSTITUTIONS)


def normalize_spelling(text: str) -> str:
    """Strip invisible characters, apply NFKC normalization and lowercase the text.

    Up to three LEET_SUBSTITUTIONS characters before a letter are replaced with letters, and runs of three or more
    identical letters are collapsed to one. Numbers and punctuation between words are unchanged.
    """
    if not text.isascii():
        text = unicodedata.normalize("NFKC", _INVISIBLE_CHARS.sub("", text))
    text = _LEET_SEQUENCE.sub(
        lambda match: match[0].translate(_LEET_TRANSLATION), text.lower()
    )
    return _REPEATED_LETTER.sub(r"\1", text)
