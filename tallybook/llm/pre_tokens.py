"""Pre-tokenization pinned to the Unicode 16 letter and number categories.

The encoders used for serving support Unicode 16. The `regex` module supports later versions and would join a newly
assigned letter to its neighbours where those encoders split, giving different token ids in training and serving.
"""

import re
from itertools import accumulate, pairwise

import regex

# Code points of the letters and numbers assigned after Unicode 16.
NEWER_UNICODE_CHARACTERS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
    1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""

_NEWER_UNICODE_RANGES = re.sub(
    r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), NEWER_UNICODE_CHARACTERS
)
_BMP_RANGES = re.match(r"[\x00-\uffff]*", _NEWER_UNICODE_RANGES)[0]
# `re` checks BMP characters in a single lookup but scans other ranges linearly, so defer those to the lookbehind.
_NEWER_UNICODE_PATTERN = re.compile(
    rf"[{_BMP_RANGES}\U00010000-\U0010ffff](?<=[{_NEWER_UNICODE_RANGES}])"
)
_NONCHARACTER = "\uffff"


def pre_tokenize(pattern: str, text: str) -> list[str]:
    """Split text into matches of `pattern`, treating NEWER_UNICODE_CHARACTERS as unassigned.

    The pattern's matches must cover every character of the text.
    """
    masked_text, n_masked = (
        (text, 0)
        if text.isascii()
        else _NEWER_UNICODE_PATTERN.subn(_NONCHARACTER, text)
    )
    pre_tokens = regex.findall(pattern, masked_text, concurrent=False)
    if n_masked:
        return [
            text[start:end]
            for start, end in pairwise(accumulate(map(len, pre_tokens), initial=0))
        ]
    return pre_tokens
