"""Batch encoding of texts to token ids, using a tokenizer file from the `tokenizers` library."""

import os
import string
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from hourmart.llm.words import WordCache, split_words

TOKEN_ID_DTYPE = np.dtype("<u4")
WORDS_PER_CALL = 48
SEPARATOR = "~"

# Used to detect whether a tokenizer splits words on whitespace and punctuation.
PROBE_TEXT = " It's  42\tcafés,\r\n\u0130 \u0301x " + " ".join(
    f"ab{c}cd" for c in string.punctuation
)


class TextEncoder:
    """Encodes texts to token ids without adding special tokens. A null text yields no ids.

    If the tokenizer drops whitespace and encodes words independently, each distinct word is
    encoded once and cached, which is several times faster.
    """

    def __init__(self, tokenizer_file: str):
        # Disable tokenizer parallelism, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        reserved_chars = set("".join(token.content for token in added_tokens))
        self._marks = "".join(sorted(set(string.punctuation) - reserved_chars)).encode()
        self._word_ids = WordCache(self._encode_words)
        self._separator = self._encode(SEPARATOR)
        self._is_wordwise = (
            bool(self._separator)
            and reserved_chars.isdisjoint(string.whitespace)
            and self._by_word(pa.array([PROBE_TEXT]))[0].tobytes()
            == self._encode(PROBE_TEXT)
        )

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        return self._by_word(texts) if self._is_wordwise else self._by_text(texts)

    def _by_text(self, texts: pa.Array) -> list[np.ndarray]:
        return [
            np.frombuffer(self._encode(text or ""), TOKEN_ID_DTYPE)
            for text in texts.to_pylist()
        ]

    def _by_word(self, texts: pa.Array) -> list[np.ndarray]:
        words = split_words(texts, self._marks)
        encoded_words = pa.array(
            self._word_ids(words.vocabulary), pa.large_binary()
        ).take(words.codes)
        _, offsets_buffer, data_buffer = encoded_words.buffers()
        token_offsets = (
            np.frombuffer(offsets_buffer, np.int64)[words.offsets]
            // TOKEN_ID_DTYPE.itemsize
        )
        ids = np.frombuffer(data_buffer or b"", TOKEN_ID_DTYPE, token_offsets[-1])
        return [ids[start:end] for start, end in pairwise(token_offsets.tolist())]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        batch_starts = range(0, len(words), WORDS_PER_CALL)
        return list(
            chain(
                *(
                    self._encode_some(words[i : i + WORDS_PER_CALL])
                    for i in batch_starts
                )
            )
        )

    def _encode_some(self, words: list[str]) -> list[bytes]:
        """Encode `words` in one call and split the result on the separator.

        Falls back to one call per word if a word's encoding collides with the separator.
        """
        parts = self._encode(f" {SEPARATOR} ".join(words)).split(self._separator)
        return parts if len(parts) == len(words) else list(map(self._encode, words))

    def _encode(self, text: str) -> bytes:
        (encoded,) = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoded.ids, TOKEN_ID_DTYPE).tobytes()
