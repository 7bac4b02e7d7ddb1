"""Ids looked up word by word against those of whole texts."""

import pyarrow as pa

from airtraffic.llm.packing import default_tokenizer
from airtraffic.llm.tokens import WordTokenizer

from .test_token_files import plain, scraps


def test_words_are_encoded_as_in_their_text():
    encoder = WordTokenizer(default_tokenizer(), max_words=2000)
    for seed in range(10):
        texts = [*scraps(seed, 500), "HİLALİ. İ, aİ.b", "Σίσυφος. ΟΔΟΣ, ß. don't."]
        ids, starts = encoder.encode(pa.array(texts))
        assert [ids[a:b].tolist() for a, b in zip(starts, starts[1:])] == plain(default_tokenizer(), texts)
