"""Count tokens by batch encoding in an Arrow UDF that returns only lengths."""

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from crashlens.llm.documents import get_utf8_column
from crashlens.llm.tasks import Columns, with_arrow_columns, bounded_slices
from crashlens.llm.vocabularies import (
    SEPARATORS,
    get_safe_separators,
    split_at_separators,
)

BatchLengths = Callable[[list[str]], list[int]]

# Tokenizers may treat the start of a text specially, so every chunk after the first is prefixed
# with this placeholder. Its token count is then subtracted.
_PLACEHOLDER_CHAR = "a"
_SENTENCEPIECE_SPACE = "▁"


def count_tokens(
    docs: DataFrame,
    vocabulary: str | Path,
    piece_chars: int = 256,
    batch_bytes: int = 1 << 18,
) -> DataFrame:
    """Add `n_bytes` (UTF-8) and `n_tokens`, without added special tokens, truncation or padding.

    `vocabulary` is a SentencePiece `.model` or a tokenizers `.json` file. Texts are split into
    chunks of about `piece_chars` characters at boundaries no token can cross, so the counts match
    those of the full texts. Chunks are encoded `batch_bytes` at a time, whether they come from one
    long text or many short ones.

    A null or empty text has 0 bytes and 0 tokens. Each row is counted independently.
    """
    path = Path(vocabulary)
    if path.suffix not in _LOADERS:
        raise ValueError(f"{path.name} is neither a .model nor a .json vocabulary")
    counter = _TokenCounter(path.suffix, path.read_bytes(), piece_chars, batch_bytes)
    return with_arrow_columns(
        docs, counter, "n_bytes long, n_tokens long", get_utf8_column(docs)
    )


@dataclass
class _TokenCounter:
    suffix: str
    content: bytes
    piece_chars: int
    batch_bytes: int

    @cached_property
    def _tokenizer(self) -> tuple[BatchLengths, str]:
        return _LOADERS[self.suffix](self.content)

    def __call__(self, texts: pa.Array) -> Columns:
        count_batch_tokens, separators = self._tokenizer
        chunks, first_chunk_indices = [], []
        for text in texts.to_pylist():
            text = text.decode(errors="replace")
            first_chunk, *remaining_chunks = split_at_separators(
                text, separators, self.piece_chars
            )
            first_chunk_indices.append(len(chunks))
            chunks += [
                first_chunk,
                *(_PLACEHOLDER_CHAR + chunk for chunk in remaining_chunks),
            ]

        token_counts = np.full(len(chunks), -count_batch_tokens([_PLACEHOLDER_CHAR])[0])
        token_counts[first_chunk_indices] = 0
        for batch_slice in bounded_slices(
            [len(chunk.encode()) for chunk in chunks], self.batch_bytes
        ):
            token_counts[batch_slice] += count_batch_tokens(chunks[batch_slice])
        return pc.binary_length(texts), np.add.reduceat(
            token_counts, first_chunk_indices
        )


def _load_sentencepiece(content: bytes) -> tuple[BatchLengths, str]:
    processor = SentencePieceProcessor(model_proto=content)
    pieces = processor.id_to_piece(list(range(processor.vocab_size())))
    continuation_chars = {
        character
        for piece in pieces
        for character in re.findall(
            r"(?<=\w)\W", piece.replace(_SENTENCEPIECE_SPACE, " ")
        )
    }
    separators = set(SEPARATORS) - continuation_chars
    if processor.unk_id() in processor.encode(SEPARATORS):
        # Consecutive unknown characters merge into one token, so only whitespace is a safe boundary.
        separators &= set(" \n")

    def count_batch_tokens(texts: list[str]) -> list[int]:
        return list(map(len, processor.encode(texts, num_threads=1)))

    return count_batch_tokens, "".join(separators)


def _load_tokenizers(content: bytes) -> tuple[BatchLengths, str]:
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def count_batch_tokens(texts: list[str]) -> list[int]:
        return list(
            map(len, tokenizer.encode_batch_fast(texts, add_special_tokens=False))
        )

    return count_batch_tokens, get_safe_separators(tokenizer)


_LOADERS = {".model": _load_sentencepiece, ".json": _load_tokenizers}
