"""Token ids of whole texts from a tokenizer file, looked up word by word.

Tokenizers that drop white space and case encode each word between spaces on its own, so a
text's ids are those of its words in a row. Words repeat far more often than texts: a batch's
distinct words are looked up once, and each Python worker keeps the ids of the words that it
has seen, also from one task to the next.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words whose ids a worker keeps at most (some 100 MB); beyond that it starts afresh.
MAX_WORDS = 500_000
#: Words of plain letters encoded together.
_JOINED = 64
#: Special tokens begin so; their case matters.
_SPECIAL = "<|"
#: Letters before this one have one lower-case form and nothing to normalise.
_LATIN_END = "İ"


class WordTokenizer:
    """Token ids of texts, for tokenizers that drop white space and case."""

    def __init__(self, path: str, max_words: int = MAX_WORDS) -> None:
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self._whole = Tokenizer.from_file(path)
        self._letters = Tokenizer(self._whole.model)  # for words of Latin letters, which need no splitting
        self._letters.normalizer = normalizers.Lowercase()
        parts = [pre_tokenizers.Split(" ", "removed"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        self._letters.pre_tokenizer = pre_tokenizers.Sequence(parts)
        suffix = self._whole.model.end_of_word_suffix
        self._ends_word = np.zeros(self._whole.get_vocab_size(), bool)
        self._ends_word[[i for token, i in self._whole.get_vocab().items() if suffix and token.endswith(suffix)]] = True
        self._max_words = max_words
        self._ids: dict[str, bytes] = {}

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in a row, and where each text's begin (one more than there are texts)."""
        lower = pc.if_else(pc.match_substring(texts, _SPECIAL), texts, pc.ascii_lower(texts))
        split = pc.ascii_split_whitespace(lower)
        words = split.flatten().dictionary_encode()
        found = self._lookup(words.dictionary.to_numpy(zero_copy_only=False).tolist())
        n_ids = np.fromiter(map(len, found), np.int64, len(found)) // 4
        ids, starts = np.frombuffer(b"".join(found), "<u4"), np.cumsum(n_ids) - n_ids
        at = words.indices.to_numpy(zero_copy_only=False)
        ends = np.concatenate([[0], np.cumsum(n_ids[at])])
        each = np.repeat(starts[at] - ends[:-1], n_ids[at]) + np.arange(ends[-1])
        return ids[each], ends[np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False))])]

    def _lookup(self, words: list[str]) -> list[bytes]:
        if len(self._ids) > self._max_words:
            self._ids = {}
        ids = self._ids
        new = [w for w in words if w not in ids]
        # a full stop or comma is split from the letter before it, but not from the dot of a lowered İ
        marked = [w for w in new if w[-1:] in (".", ",") and w[:-1].isalpha() and _LATIN_END not in w]
        self._learn({w[:-1] for w in marked} | {w[-1] for w in marked} | set(new).difference(marked))
        for w in marked:
            ids[w] = ids[w[:-1]] + ids[w[-1]]
        return [ids[w] for w in words]

    def _learn(self, words: set[str]) -> None:
        new = [w for w in words if w not in self._ids]
        letters = [w for w in new if w.isalpha() and max(w) < _LATIN_END]
        groups = [" ".join(letters[i : i + _JOINED]) for i in range(0, len(letters), _JOINED)]
        ids = np.concatenate([np.empty(0, "<u4"), *self._encode(self._letters, groups)])
        ends = ((np.flatnonzero(self._ends_word[ids]) + 1) * 4).tolist()
        if len(ends) == len(letters):  # otherwise the tokenizer doesn't mark words' ends
            data = ids.tobytes()
            self._ids.update(zip(letters, (data[x:y] for x, y in zip([0, *ends], ends)), strict=True))
            new = list(set(new).difference(letters))
        self._ids.update(zip(new, (i.tobytes() for i in self._encode(self._whole, new)), strict=True))

    @staticmethod
    def _encode(tokenizer, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """This process's tokenizer for a file; later tasks of the same worker go on using it."""
    return WordTokenizer(path)
