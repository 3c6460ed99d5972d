"""Batch text encoding with a tokenizer file from the `tokenizers` library.

If a tokenizer drops whitespace, a text's ids are its words' ids concatenated, so each distinct word is encoded once.
Normalization and pre-tokenization cost more than merging, and a word of plain letters is known to stay a single
pre-token that can be normalized letter by letter. Such words are passed directly to the tokenizer's model.
"""

import os
import struct
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Latin letters neither combine with each other nor change form depending on their position in a word.
_LATIN_LETTERS = [letter for letter in map(chr, range(0x250)) if letter.isalpha()]
# A tokenizer that is sensitive to whitespace or adjacent words encodes this differently word by word than as a whole.
_PROBE_TEXT = " It's  a\ttest,\r\nof 12 3 Words... (a \u0301mark) ΟΔΟΣ 'll\v\f漢字 of the New York Times; Größe? Été: iPod! "


@dataclass(frozen=True)
class TextEncoder:
    """Encodes texts with a tokenizer's JSON `definition`, appending `end_id` to each and no other special token."""

    definition: str
    end_id: int

    @classmethod
    def from_file(
        cls, name: str, end_id: int, directory: str | None = None
    ) -> "TextEncoder":
        """Load a tokenizer file. `directory` defaults to the TOKENIZER_DIR environment variable."""
        return cls(
            Path(directory or os.environ["TOKENIZER_DIR"], name).read_text(
                encoding="utf-8"
            ),
            end_id,
        )

    def encode(self, texts: pa.ChunkedArray) -> pa.ChunkedArray:
        """Encode each text without truncation, packing its ids and `end_id` as little-endian uint32 values."""
        return self._by_word(texts) if self._drops_white_space else self._by_text(texts)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _drops_white_space(self) -> bool:
        probe = pa.chunked_array([[_PROBE_TEXT]])
        return bool(self._spellings) and self._by_word(probe).equals(
            self._by_text(probe)
        )

    @cached_property
    def _spellings(self) -> dict[int, str]:
        """Map each plain letter to its single pre-token. A capital is plain only if it maps like its lowercase form."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if pre_tokenizer is None:
            return {}

        def pre_tokenize_letter(letter: str) -> list[str]:
            normalized = normalizer.normalize_str(letter) if normalizer else letter
            return [
                pre_token for pre_token, _ in pre_tokenizer.pre_tokenize_str(normalized)
            ]

        translation_table = {}
        for letter, lowercase in zip(
            _LATIN_LETTERS, pc.utf8_lower(_LATIN_LETTERS).to_pylist()
        ):
            if len(
                pre_tokens := pre_tokenize_letter(letter)
            ) == 1 and pre_tokens == pre_tokenize_letter(lowercase):
                translation_table[ord(letter)] = translation_table[ord(lowercase)] = (
                    pre_tokens[0]
                )
        return translation_table

    def _text_ids(self, text: str) -> Sequence[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _plain_word_ids(self) -> Callable[[str], Sequence[int]]:
        tokenize = self._tokenizer.model.tokenize
        translation_table = self._spellings
        return lambda word: (
            [token.id for token in tokenize(word.translate(translation_table))]
            if word
            else []
        )

    def _by_text(self, texts: pa.ChunkedArray) -> pa.ChunkedArray:
        chunks = (
            _encode_packed(chunk, lambda text: [*self._text_ids(text), self.end_id])
            for chunk in texts.chunks
        )
        return pa.chunked_array(chunks, pa.binary())

    def _by_word(self, texts: pa.ChunkedArray) -> pa.ChunkedArray:
        splits = [
            pc.ascii_split_whitespace(chunk) for chunk in texts.chunks if len(chunk)
        ]
        words = (
            pa.chunked_array(chunk.values for chunk in splits)
            .dictionary_encode()
            .chunks
        )
        splits, distinct_words = [chunk.offsets for chunk in splits], words[
            -1
        ].dictionary

        plain_letters = "".join(map(chr, self._spellings))
        stems, punctuation = pc.extract_regex(
            distinct_words, f"^(?P<stem>[{plain_letters}]+)(?P<stop>[.,;:!?]*)$"
        ).flatten()
        stem_ids = _encode_packed(
            pc.utf8_lower(stems.fill_null("")), self._plain_word_ids()
        )
        word_ids = pc.binary_join_element_wise(
            stem_ids,
            _encode_packed(pc.coalesce(punctuation, distinct_words), self._text_ids),
            b"",
        )

        def concat_word_ids(
            offsets: pa.Array, chunk_words: pa.DictionaryArray
        ) -> pa.Array:
            joined = pc.binary_join(
                pa.ListArray.from_arrays(offsets, word_ids.take(chunk_words.indices)),
                b"",
            )
            return pc.binary_join_element_wise(
                joined, struct.pack("<I", self.end_id), b""
            )

        return pa.chunked_array(map(concat_word_ids, splits, words))


def _encode_packed(
    texts: pa.Array, encode_fn: Callable[[str], Sequence[int]]
) -> pa.BinaryArray:
    """Return the packed ids of each text, calling `encode_fn` once per distinct text."""
    dict_encoded = texts.dictionary_encode()
    id_lists = map(encode_fn, dict_encoded.dictionary.to_numpy(zero_copy_only=False))
    return pa.array(
        [struct.pack(f"<{len(ids)}I", *ids) for ids in id_lists], pa.binary()
    ).take(dict_encoded.indices)
