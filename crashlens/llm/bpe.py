"""Byte-pair encoding and decoding of documents with bounded-lookahead streaming transducers.

Vocabularies are byte-level BPE files from the tokenizers library, and results match that library's
output. Token IDs are stored as an array or, if `packed`, as one binary value of little-endian
unsigned 32-bit integers, the format that training data loaders memory-map.
"""

import json
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import islice
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType
from tokenizers import Tokenizer

from crashlens.llm.documents import get_utf8_column
from crashlens.llm.tasks import Columns, with_arrow_columns
from crashlens.llm.transducers import MergeTransducer, TextTransducer, token_to_bytes
from crashlens.llm.vocabularies import get_safe_separators, split_at_separators

TOKEN_ID_DTYPE = np.dtype("<u4")

_DECODED_DDL = "decoded string"
_CHUNK_SIZE = 1 << 13
_WORD_CACHE_SIZE = 500_000
_MAX_CACHED_WORD_CHARS = 32
# From U+0300 (combining marks), normalization and character classes depend on the Unicode version.
_NON_LATIN_PATTERN = re.compile(r"[^\x00-\u02ff]")


def encode(df: DataFrame, vocab_path: str | Path, packed: bool = False) -> DataFrame:
    """Add `n_tokens` and `token_ids` columns, without inserting special tokens or truncating.

    Special tokens already in the text are encoded as their IDs. Null or empty text produces no
    tokens. Rows are processed independently, with no shuffle.
    """
    codec = _Codec.load(vocab_path, packed)
    return with_arrow_columns(
        df, codec.encode, codec.encoded_schema, get_utf8_column(df)
    )


def decode(
    encoded_df: DataFrame, vocab_path: str | Path, readable: bool = False
) -> DataFrame:
    """Decode packed or array `token_ids` into a `decoded` column; null decodes to an empty string.

    Special tokens are preserved. If the vocabulary defines no decoder, the output is the raw token
    strings joined by spaces; set `readable` to reconstruct the words instead.
    """
    packed = isinstance(encoded_df.schema["token_ids"].dataType, BinaryType)
    codec = _Codec.load(vocab_path, packed, readable)
    return with_arrow_columns(
        encoded_df, codec.decode, _DECODED_DDL, F.col("token_ids")
    )


def round_trip(
    df: DataFrame, vocab_path: str | Path, packed: bool = False, readable: bool = False
) -> DataFrame:
    """Apply `encode` and `decode` in a single pass."""
    codec = _Codec.load(vocab_path, packed, readable)
    return with_arrow_columns(
        df,
        codec.round_trip,
        f"{codec.encoded_schema}, {_DECODED_DDL}",
        get_utf8_column(df),
    )


@dataclass
class _Codec:
    content: bytes
    packed: bool
    readable: bool

    @classmethod
    def load(
        cls, vocab_path: str | Path, packed: bool, readable: bool = False
    ) -> "_Codec":
        content = Path(vocab_path).read_bytes()
        config = json.loads(content)
        model = config["model"]
        pre_tokenizers = _get_pipeline_steps(config["pre_tokenizer"])
        unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        is_byte_level = any(step["type"] == "ByteLevel" for step in pre_tokenizers)
        if (
            "merges" not in model
            or not is_byte_level
            or any(map(model.get, unsupported_options))
        ):
            raise ValueError(f"{vocab_path} is not a plain byte-level BPE vocabulary")
        return cls(content, packed, readable)

    @property
    def encoded_schema(self) -> str:
        return f"n_tokens long, token_ids {'binary' if self.packed else 'array<int>'}"

    def encode(self, texts: pa.Array) -> Columns:
        return self._columns(list(map(self._encode, texts.to_pylist())))

    def decode(self, token_ids: pa.Array) -> Columns:
        if self.packed:
            rows = [
                np.frombuffer(ids or b"", TOKEN_ID_DTYPE)
                for ids in token_ids.to_pylist()
            ]
        else:
            rows = [
                ids.values.drop_null().to_numpy() for ids in token_ids.fill_null([])
            ]
        return [list(map(self._decode, rows))]

    def round_trip(self, texts: pa.Array) -> Columns:
        rows = list(map(self._encode, texts.to_pylist()))
        return *self._columns(rows), list(map(self._decode, rows))

    def _columns(self, rows: list[np.ndarray]) -> Columns:
        token_ids = [
            ids.tobytes() if self.packed else ids.astype(np.int32) for ids in rows
        ]
        return list(map(len, rows)), token_ids

    def _encode(self, text: bytes) -> np.ndarray:
        get_ids = self._word_ids.__getitem__
        chunks = self._splitter.words(text.decode(errors="replace"))
        return np.frombuffer(
            b"".join([b"".join(map(get_ids, words)) for words in chunks]),
            TOKEN_ID_DTYPE,
        )

    def _decode(self, ids: np.ndarray) -> str:
        decoder = self._decoder
        parts = [
            decoder.feed(ids[start : start + _CHUNK_SIZE])
            for start in range(0, len(ids), _CHUNK_SIZE)
        ]
        return "".join(parts) + decoder.end_text()

    @cached_property
    def _splitter(self) -> "_WordSplitter":
        return _WordSplitter(json.loads(self.content))

    @cached_property
    def _word_ids(self) -> "_WordIds":
        model = json.loads(self.content)["model"]
        rules = (
            rule.split() if isinstance(rule, str) else rule for rule in model["merges"]
        )
        merges = list(map(tuple, rules))
        word_suffix = model.get("end_of_word_suffix") or ""
        return _WordIds(MergeTransducer(model["vocab"], merges, word_suffix))

    @cached_property
    def _decoder(self) -> TextTransducer:
        config = json.loads(self.content)
        word_suffix = (config["model"].get("end_of_word_suffix") or "").encode()
        as_words = self.readable or config["decoder"] is not None
        separator = b" " if word_suffix or not as_words else b""

        def decode_token(token: str) -> bytes:
            if not as_words:
                return token.encode() + separator
            raw = token_to_bytes(token)
            return (
                raw.removesuffix(word_suffix) + separator
                if raw.endswith(word_suffix)
                else raw
            )

        bytes_by_id = {
            id_: decode_token(token) for token, id_ in config["model"]["vocab"].items()
        }
        for token in config["added_tokens"]:
            bytes_by_id[token["id"]] = token["content"].encode() + separator
        return TextTransducer(bytes_by_id, separator)


class _WordIds(dict):
    """Map words to packed token IDs, with a bounded cache for short words."""

    def __init__(self, transducer: MergeTransducer):
        self._transducer = transducer

    def __missing__(self, word: str | int) -> bytes:
        if isinstance(word, int):
            return pack("<I", word)
        ids = self._transducer.feed(word.encode()) + self._transducer.end_word()
        packed = pack(f"<{len(ids)}I", *ids)
        if len(word) <= _MAX_CACHED_WORD_CHARS:
            if len(self) >= _WORD_CACHE_SIZE:
                # Frequent words tend to be cached early, so evict the newest entries.
                for recent_word in list(islice(reversed(self), _WORD_CACHE_SIZE // 8)):
                    del self[recent_word]
            self[word] = packed
        return packed


class _WordSplitter:
    """Normalize and pre-tokenize text into words. BPE merges never cross word boundaries."""

    def __init__(self, config: dict):
        self._special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        config_without_merges = config | {
            "model": {"type": "BPE", "vocab": {}, "merges": []}
        }
        self._rules = Tokenizer.from_str(json.dumps(config_without_merges))
        self._separators = get_safe_separators(self._rules)
        self._latin_steps = _latin_steps(config)

    def words(self, text: str) -> Iterator[list[str] | list[int]]:
        """Yield words in chunks of a few thousand; special tokens are yielded as IDs."""
        for index, part in enumerate(self._specials.split(text)):
            if index % 2:
                yield [self._special_ids[part]]
            elif part:
                yield from map(
                    self._split,
                    split_at_separators(part, self._separators, _CHUNK_SIZE),
                )

    def _split(self, chunk: str) -> list[str]:
        if self._latin_steps and not _NON_LATIN_PATTERN.search(chunk):
            for step in self._latin_steps:
                chunk = step(chunk)
            return chunk
        if self._rules.normalizer is not None:
            chunk = self._rules.normalizer.normalize_str(chunk)
        pre_tokens = self._rules.pre_tokenizer.pre_tokenize_str(chunk)
        return [token_to_bytes(pre_token).decode() for pre_token, _ in pre_tokens]


def _latin_steps(config: dict) -> list[Callable]:
    """Return normalization and pre-tokenization as string operations, or [] if unsupported.

    On Latin text this fast path matches the library's steps, which track offsets and are much
    slower.
    """
    steps: list[Callable] = []
    for step in _get_pipeline_steps(config["normalizer"]):
        match step:
            case {"type": "Lowercase"}:
                steps.append(str.lower)
            case {"type": "Replace", "pattern": {"Regex": pattern}, "content": " "}:
                steps.append(partial(regex.compile(pattern).sub, " "))
            case {"type": step_type} if step_type != "NFC":
                return []
    match _get_pipeline_steps(config["pre_tokenizer"]):
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return [*steps, regex.compile(pattern).findall]
    return []


def _get_pipeline_steps(config: dict | None) -> list[dict]:
    if config is None:
        return []
    return config.get("normalizers") or config.get("pretokenizers") or [config]
