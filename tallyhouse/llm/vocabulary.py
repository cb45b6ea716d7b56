"""Pretrained tokenizer files, read once on the driver and shipped to executors in task closures."""

import os
import re
from base64 import b64decode
from collections.abc import Callable
from functools import cache
from pathlib import Path
from typing import NamedTuple

DEFAULT_VOCABULARY_FILE = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern for byte-level BPE vocabularies. Rank files do not include it.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The lookahead above overflows tiktoken's stack on very long whitespace runs, so those are split out first.
_LONG_RUN_CHARS = 100_000
_WHITESPACE_PATTERN = r"[^\S\x1c-\x1f]"
_LONG_WHITESPACE_PATTERN = rf"((?<!{_WHITESPACE_PATTERN}){_WHITESPACE_PATTERN}{{{_LONG_RUN_CHARS},}}(?={_WHITESPACE_PATTERN}|\Z))"

TokenCounter = Callable[[str], int]


class Vocabulary(NamedTuple):
    """The content of a `.tiktoken`, `.json` (tokenizers) or `.model` (SentencePiece) file."""

    suffix: str
    content: bytes

    @staticmethod
    def read(path: str = "") -> "Vocabulary":
        """Read a tokenizer file, defaulting to `DEFAULT_VOCABULARY_FILE` in the TOKENIZER_DIR directory."""
        file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY_FILE))
        if file.suffix not in _COUNTER_FACTORIES:
            raise ValueError(
                f"a tokenizer file must end in one of {', '.join(_COUNTER_FACTORIES)}"
            )
        return Vocabulary(file.suffix, file.read_bytes())

    def counter(self) -> TokenCounter:
        """Build the tokenizer and return a function that counts the tokens in a text."""
        return _COUNTER_FACTORIES[self.suffix](self.content)


def _build_tiktoken_counter(content: bytes) -> TokenCounter:
    import tiktoken

    ranks = {
        b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }

    @cache
    def get_encoding(pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "corpus", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )

    def count_tokens(text: str) -> int:
        parts = (
            re.split(_LONG_WHITESPACE_PATTERN, text)
            if len(text) >= _LONG_RUN_CHARS
            else [text]
        )
        patterns = (SPLIT_PATTERN, r"\s+")
        return sum(
            len(get_encoding(patterns[i % 2]).encode_ordinary(part))
            for i, part in enumerate(parts)
        )

    return count_tokens


def _build_huggingface_counter(content: bytes) -> TokenCounter:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def _build_sentencepiece_counter(content: bytes) -> TokenCounter:
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=content)
    return lambda text: len(processor.encode(text))


_COUNTER_FACTORIES = {
    ".tiktoken": _build_tiktoken_counter,
    ".json": _build_huggingface_counter,
    ".model": _build_sentencepiece_counter,
}
