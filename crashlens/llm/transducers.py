"""Streaming byte-pair encoding (BPE) state machines: bytes to token ids, and token ids to text."""

import codecs
import sys
from collections.abc import Sequence
from itertools import repeat

import numpy as np

# Byte-level vocabularies map these bytes to the same code points, and the rest to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = sorted(set(range(256)).difference(_PRINTABLE_BYTES))
_UNICODE_TO_BYTE = {
    0x100 + offset: byte for offset, byte in enumerate(_NON_PRINTABLE_BYTES)
}
_BYTE_TO_UNICODE = {byte: code_point for code_point, byte in _UNICODE_TO_BYTE.items()}

_NO_MERGE = sys.maxsize


def token_to_bytes(token: str) -> bytes:
    """Convert a token from a byte-level vocabulary to its raw bytes."""
    return token.translate(_UNICODE_TO_BYTE).encode("latin-1")


def compute_lookahead(merges: Sequence[tuple[str, str]]) -> int:
    """Return how many trailing bytes of a word prefix can be re-tokenized by later input.

    The unstable region starts at the unread bytes. It extends left over a token only if a merge
    could join that token to the first unstable token, which then has that token as its prefix.
    Merges apply in rank order, so a single pass finds the longest such chain. This requires every
    token to be created before another merge uses it, which holds for trained merge lists.
    """
    lookaheads: dict[str, int] = {}
    used: set[str] = set()
    for left, right in merges:
        if left + right in used:
            raise ValueError(
                f"{left + right!r} is used before its merge: no lookahead suffices"
            )
        used.update((left, right))
        right_lookahead = max(
            lookaheads.get(right[:end], 0) for end in range(1, len(right) + 1)
        )
        lookaheads[left] = max(lookaheads.get(left, 0), len(left) + right_lookahead)
    return max(lookaheads.values(), default=0)


class MergeTransducer:
    """Streaming BPE encoder for a word's bytes that buffers at most twice the lookahead."""

    def __init__(
        self,
        vocab: dict[str, int],
        merges: Sequence[tuple[str, str]],
        word_suffix: str = "",
    ):
        alphabet = [chr(_BYTE_TO_UNICODE.get(byte, byte)) for byte in range(256)]
        self._inner_ids = [vocab.get(char) for char in alphabet]
        self._final_ids = [vocab.get(char + word_suffix) for char in alphabet]
        self._ranks = {
            (vocab[left], vocab[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        self._merged = [vocab[left + right] for left, right in merges]
        self._sizes = {token_id: len(token) for token, token_id in vocab.items()}
        # Add one byte because the last byte read may turn out to be the end of the word.
        self.lookahead = compute_lookahead(merges) + 1
        self.held = b""

    def feed(self, data: bytes) -> list[int]:
        """Consume more bytes of the word and return the tokens that later input cannot change."""
        stable_ids: list[int] = []
        offset = 0
        while len(data) - offset > (free_bytes := 2 * self.lookahead - len(self.held)):
            self.held += data[offset : offset + free_bytes]
            offset += free_bytes
            for token_id in self._merge([self._inner_ids[byte] for byte in self.held]):
                if len(self.held) - self._sizes[token_id] < self.lookahead:
                    break
                stable_ids.append(token_id)
                self.held = self.held[self._sizes[token_id] :]
        self.held += data[offset:]
        return stable_ids

    def end_word(self) -> list[int]:
        """Flush the word's remaining tokens and reset the buffer."""
        remaining, self.held = self.held, b""
        symbols = [self._inner_ids[byte] for byte in remaining]
        if remaining:
            symbols[-1] = self._final_ids[remaining[-1]]
        return self._merge(symbols)

    def _merge(self, symbols: list[int]) -> list[int]:
        get_rank = self._ranks.get
        ranks = list(map(get_rank, zip(symbols, symbols[1:]), repeat(_NO_MERGE)))
        while ranks and (best_rank := min(ranks)) != _NO_MERGE:
            index = ranks.index(best_rank)
            symbols[index] = merged_id = self._merged[best_rank]
            del symbols[index + 1], ranks[index]
            if index:
                ranks[index - 1] = get_rank((symbols[index - 1], merged_id), _NO_MERGE)
            if index < len(ranks):
                ranks[index] = get_rank((merged_id, symbols[index + 1]), _NO_MERGE)
        return symbols


class TextTransducer:
    """Streaming decoder from token ids to text.

    Buffers bytes that cannot be emitted yet: an incomplete multi-byte character, or a trailing
    `separator`, which is emitted between tokens but not after the last one. Invalid UTF-8 is
    replaced with U+FFFD.
    """

    def __init__(self, token_bytes: dict[int, bytes], separator: bytes = b""):
        bytes_by_id = [
            token_bytes.get(token_id, b"") for token_id in range(max(token_bytes) + 2)
        ]
        self._spellings = np.array(bytes_by_id, object)
        self._separator = separator
        self.held = b""

    def feed(self, ids: np.ndarray) -> str:
        """Consume more token ids and return any newly completed text. Unknown ids are skipped."""
        data = self.held + b"".join(self._spellings.take(ids, mode="clip").tolist())
        text, consumed = codecs.utf_8_decode(
            data.removesuffix(self._separator), "replace", False
        )
        self.held = data[consumed:]
        return text

    def end_text(self) -> str:
        """Flush the remaining text and reset the buffer."""
        remaining, self.held = self.held, b""
        return remaining.removesuffix(self._separator).decode(errors="replace")
