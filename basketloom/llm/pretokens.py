"""Split texts into pre-tokens, the substrings that a byte-level tokenizer encodes independently.

Letter and digit classes depend on the Unicode version, and the `regex` module tends to use a newer one than
the tokenizer libraries. To match those libraries, characters they do not support yet are treated as unassigned.
"""

import os
from collections.abc import Callable, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Regex, normalizers

from basketloom.llm.texts import counts_to_offsets

# The split pattern used to train the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_ALPHANUMERIC = r"[\p{L}\p{N}]+"
_NONCHARACTER = "\U0010ffff"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class PreTokens(NamedTuple):
    """Dictionary-encoded pre-tokens. Text `i` consists of `distinct[codes[offsets[i]:offsets[i + 1]]]`."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, per_text: Sequence[pa.Array]) -> "PreTokens":
        """Dictionary-encode the pre-tokens of one or more texts."""
        encoded_chunks = pa.chunked_array(per_text).dictionary_encode().chunks or [
            per_text[0].dictionary_encode()
        ]
        codes = pa.concat_arrays([chunk.indices for chunk in encoded_chunks]).to_numpy()
        return cls(
            encoded_chunks[-1].dictionary,
            codes,
            counts_to_offsets([len(pretokens) for pretokens in per_text]),
        )


Splitter = Callable[[pa.Array], PreTokens]


@cache
def _find_unsupported_characters() -> str:
    """Return the characters that `regex` classifies as letters or digits but `tokenizers` does not."""
    alphanumeric = "".join(
        regex.findall(_ALPHANUMERIC, "".join(map(chr, range(ord(_NONCHARACTER)))))
    )
    return normalizers.Replace(Regex(_ALPHANUMERIC), "").normalize_str(alphanumeric)


def make_splitter(pattern: str = SPLIT_PATTERN, added: Sequence[str] = ()) -> Splitter:
    """Build an executor-side function that isolates the `added` tokens and splits the rest into `pattern` matches."""
    split_regex = regex.compile(pattern)
    unsupported_chars = _find_unsupported_characters() + _NONCHARACTER
    if split_regex.groups:
        raise ValueError("the split pattern may not have capturing groups")
    added_token_regex = regex.compile(f"({'|'.join(map(regex.escape, added))})")

    def split(texts: pa.Array) -> PreTokens:
        mask_table = dict.fromkeys(map(ord, unsupported_chars), _NONCHARACTER)

        def findall_masked(text: str) -> list[str]:
            return [
                text[match.start() : match.end()]
                for match in split_regex.finditer(text.translate(mask_table))
            ]

        def pretokenize(text: str, has_unsupported: bool) -> list[str]:
            findall = findall_masked if has_unsupported else split_regex.findall
            if not any(token in text for token in added):
                return findall(text)
            parts = enumerate(added_token_regex.split(text))
            return [
                pretoken
                for i, part in parts
                for pretoken in ([part] if i % 2 else findall(part))
            ]

        flags = pc.match_substring_regex(texts, f"[{unsupported_chars}]").to_pylist()
        return PreTokens.of(
            [
                pa.array(pretokenize(text.as_py(), flag), pa.string())
                for text, flag in zip(texts, flags)
            ]
        )

    return split
