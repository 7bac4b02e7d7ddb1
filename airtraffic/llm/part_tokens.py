"""Token ids of text parts, each distinct part encoded once and remembered."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa

from .text_cuts import Lists, cut, joinable

#: Text parts whose ids a worker keeps at most (some 200 MB); beyond that it starts afresh.
MAX_PARTS = 1_000_000
_JOINED = 64


def byte_values() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies: printable Latin-1
    characters for themselves, all other bytes in order from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class PartTokenizer:
    """Remembers the ids of text parts. Subclasses encode whole texts and know each token's bytes."""

    def __init__(self, token_bytes: list[bytes], max_parts: int) -> None:
        self.token_bytes, self.vocabulary = token_bytes, len(token_bytes)
        self.sizes = np.fromiter(map(len, token_bytes), np.int64, len(token_bytes))
        self._max_parts = max_parts
        self._forget()

    def _forget(self) -> None:
        self._known: dict[bytes, int] = {}
        self._unsound: set[bytes] = set()
        self._ids = Lists()

    def _encode(self, texts: list[str]) -> list[list[int]]:
        raise NotImplementedError

    def ids(self, parts: np.ndarray, index: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The ids of distinct parts in a row, or of those at ``index``, and how many each has."""
        parts = parts.tolist()
        if len(self._known) > self._max_parts:
            self._forget()
        known = self._known
        if new := [p for p in parts if p not in known]:
            self._learn(new)
        numbers = np.fromiter(map(known.__getitem__, parts), np.int64, len(parts))
        return self._ids.take(numbers if index is None else numbers[index])

    def sound(self, parts: np.ndarray) -> np.ndarray:
        """Whether the tokens of each part, seen by ``ids`` just before, have the part's bytes."""
        return np.fromiter((p not in self._unsound for p in parts), bool, len(parts)) if self._unsound else np.ones(len(parts), bool)

    def _learn(self, new: list[bytes]) -> None:
        join = joinable(new)
        together, alone = [new[i] for i in np.flatnonzero(join)], [new[i] for i in np.flatnonzero(~join)]
        ids, _ = self._flat([b"".join(together[i : i + _JOINED]) for i in range(0, len(together), _JOINED)])
        if b"".join(map(self.token_bytes.__getitem__, ids.tolist())) == b"".join(together):
            ends = np.cumsum(np.fromiter(map(len, together), np.int64, len(together)))
            after = np.searchsorted(np.cumsum(self.sizes[ids]), ends) + 1
            self._keep(together, ids, np.diff(after, prepend=0))
        else:  # some part doesn't come back from its tokens, so ends can't be told from their bytes
            alone = new
        ids, counts = self._flat(alone)
        self._keep(alone, ids, counts)
        ends = np.cumsum(counts).tolist()
        for part, x, y in zip(alone, [0, *ends], ends):
            if b"".join(map(self.token_bytes.__getitem__, ids[x:y].tolist())) != part:
                self._unsound.add(part)

    def _flat(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        found = [np.array(ids, np.int32) for ids in self._encode([t.decode() for t in texts])]
        return np.concatenate([np.empty(0, np.int32), *found]), np.fromiter(map(len, found), np.int64, len(found))

    def _keep(self, parts: list[bytes], ids: np.ndarray, counts: np.ndarray) -> None:
        self._known.update(zip(parts, range(self._ids.n, self._ids.n + len(parts)), strict=True))
        self._ids.add(ids, counts)


class ByteTokenizer(PartTokenizer):
    """A byte-level tokenizer file. With ``plain_specials``, special tokens' strings count as ordinary text."""

    def __init__(self, path: str, plain_specials: bool = False, max_parts: int = MAX_PARTS) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a task per core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = plain_specials
        of, token_bytes = byte_values(), [b""] * self._tokenizer.get_vocab_size(with_added_tokens=True)
        for token, i in self._tokenizer.get_vocab(with_added_tokens=True).items():
            token_bytes[i] = bytes(of[c] for c in token) if all(c in of for c in token) else token.encode()
        super().__init__(token_bytes, max_parts)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in a row, and each text's end among them."""
        found = cut(texts, at_punctuation=True)
        coded = found.parts.dictionary_encode()
        ids, counts = self.ids(coded.dictionary.to_numpy(zero_copy_only=False), coded.indices.to_numpy(zero_copy_only=False))
        return ids, np.append(0, np.cumsum(counts))[found.ends]


class PieceTokenizer(PartTokenizer):
    """A sentence-piece model file that puts a space before a text, for parts that begin with one."""

    def __init__(self, path: str, max_parts: int = MAX_PARTS) -> None:
        from sentencepiece import SentencePieceProcessor

        self._model = m = SentencePieceProcessor(model_file=path)
        pieces = [m.id_to_piece(i) for i in range(m.vocab_size())]
        if any("▁" in p.lstrip("▁") for p in pieces):
            raise ValueError(f"{path} has pieces with a space after a letter: texts can't be cut before spaces")
        super().__init__([bytes([int(p[3:5], 16)]) if m.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)], max_parts)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return self._model.encode([t[1:] for t in texts], num_threads=1) if texts else []


@lru_cache(maxsize=1)
def byte_tokenizer(path: str) -> ByteTokenizer:
    """This process's tokenizer for a file; later tasks of the same worker go on using it."""
    return ByteTokenizer(path)
