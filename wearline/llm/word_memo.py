"""Cache tokenisation results per word, since most words in a corpus are repeats."""

from collections.abc import Callable

import numpy as np

from wearline.llm.texts import Spans, TextBatch

_MAX_WORDS = 500_000
_MAX_WORD_BYTES = 64


class WordCache(dict):
    """Memoises ``compute`` per word. The cache is cleared when full, and very long words are never cached."""

    def __init__(self, compute: Callable[[str], object]):
        super().__init__()
        self._compute = compute

    def __missing__(self, word: bytes) -> object:
        result = self._compute(word.decode())
        if len(self) >= _MAX_WORDS:
            self.clear()
        if len(word) <= _MAX_WORD_BYTES:
            self[word] = result
        return result

    def look_up(self, batch: TextBatch, words: Spans) -> tuple[list, np.ndarray]:
        """Return the results for the distinct words in a batch, and each word's index into those results."""
        codes, distinct_words = batch.encode(words)
        return (
            list(map(self.__getitem__, distinct_words.to_numpy(zero_copy_only=False))),
            codes,
        )
