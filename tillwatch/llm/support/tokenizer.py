"""A tokenizer of the `tokenizers` library, for use inside tasks."""

import os
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tillwatch.llm.support.arrays import sizes_to_bounds, to_binary
from tillwatch.llm.support.token_cache import TokenCache
from tillwatch.llm.support.words import Words

_WORDS_PER_CALL = 256
_WORD_SEPARATOR = b" ~ "


class TextTokenizer:
    """Is broadcast as its JSON `definition`. What a process builds from that goes when it drops the broadcast."""

    def __init__(self, definition: str):
        self._definition = definition

    def by_text(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of each text, as a ragged array."""
        encoded = _encode(
            self._tokenizer, texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        )
        return np.concatenate(encoded), sizes_to_bounds(list(map(len, encoded)))

    def by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of each text's words, one word after the other."""
        words = Words(texts, fold_case=False, split_stops=True)
        return self._cache.ids(words.vocabulary, words.codes, words.bounds)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # A task has one core, and a text must not be cut or filled up by settings that the file may bring.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _cache(self) -> TokenCache:
        return TokenCache(partial(_encode_words, self._tokenizer))


def _encode_words(tokenizer: Tokenizer, words: list[bytes]) -> list[bytes]:
    """A call costs more than a word, so many words share one, with a marker after each.

    If the words themselves give the marker's id, the count shows it, and they are encoded one by one.
    """
    encoded = []
    marker_id = _encode(tokenizer, [_WORD_SEPARATOR])[0]
    for first in range(0, len(words), _WORDS_PER_CALL):
        some = words[first : first + _WORDS_PER_CALL]
        ids = _encode(tokenizer, [_WORD_SEPARATOR.join([*some, b""])])[0]
        markers = np.flatnonzero(ids == marker_id[0]) if len(marker_id) == 1 else []
        if len(markers) == len(some):
            bounds = np.append(0, markers - np.arange(len(some)))
            encoded.extend(
                to_binary(np.delete(ids, markers), bounds).to_numpy(
                    zero_copy_only=False
                )
            )
        else:
            encoded.extend(ids.tobytes() for ids in _encode(tokenizer, some))
    return encoded


def _encode(tokenizer: Tokenizer, texts: list[bytes]) -> list[np.ndarray]:
    calls = (
        tokenizer.encode_batch_fast(
            [text.decode(errors="replace")], add_special_tokens=False
        )
        for text in texts
    )
    return [np.array(tokens.ids, "<i4") for (tokens,) in calls]
