"""Locate tokenizer files and split text at safe token boundaries."""

import os
import re
from collections.abc import Iterator
from pathlib import Path

from tokenizers import Tokenizer

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Characters that most tokenizers never merge with a preceding letter or digit.
SEPARATORS = " \n，。"


def resolve_vocabulary_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in `directory`, which defaults to `$TOKENIZER_DIR`.

    The file is only needed on the driver, where operators read it and broadcast its contents.
    """
    return Path(directory or os.environ[TOKENIZER_DIR_ENV_VAR], name)


def get_safe_separators(tokenizer: Tokenizer) -> str:
    """Return the separators that end a word for this tokenizer and appear in no added token."""
    if tokenizer.pre_tokenizer is None:
        return ""
    added_chars = "".join(
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )

    def ends_word(sample: str) -> bool:
        _, (_, first_end) = tokenizer.pre_tokenizer.pre_tokenize_str(sample)[0]
        return first_end == 1

    return "".join(
        separator
        for separator in SEPARATORS
        if separator not in added_chars
        and ends_word(f"a{separator}a")
        and ends_word(f"1{separator}1")
    )


def split_at_separators(text: str, separators: str, chunk_size: int) -> Iterator[str]:
    """Split text into chunks, each ending at the first boundary from `chunk_size` characters on.

    A boundary lies between a word and a separator; a span without one is not split. Empty text
    yields a single empty chunk.
    """
    start = 0
    if separators:
        boundary = re.compile(rf"[^\W_](?=[{re.escape(separators)}])")
        while match := boundary.search(text, start + chunk_size - 1):
            yield text[start : match.end()]
            start = match.end()
    yield text[start:]
