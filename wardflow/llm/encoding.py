"""Token ids of whole texts, with words already seen taken from a table instead of encoded again."""

from __future__ import annotations

import os
from array import array
from unicodedata import is_normalized

from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from wardflow.llm.caches import kept

TOKENIZER_FILE = "word_bpe_49k.json"
LONGEST_KEPT, MOST_KEPT = 40, 1_000_000


class _ByteLetters(dict):
    """Character -> the letters that stand for its UTF-8 bytes in the vocabulary, for str.translate."""

    def __missing__(self, code: int) -> str:
        self[code] = BYTES.pre_tokenize_str(chr(code))[0][0]
        return self[code]


BYTES = ByteLevel(add_prefix_space=False, use_regex=False)
LETTERS = _ByteLetters()


class WordTable(dict):
    """Word -> its token ids as 32-bit integers; unknown words are encoded on demand."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__({"": b""})
        self.tokenizer = tokenizer

    def __missing__(self, word: str) -> bytes:
        if (low := word.lower()).isalpha() and "\u03a3" not in word and is_normalized("NFC", low):
            # One run of letters: only the merges remain to be done. (Sigma's lower case depends on its place.)
            ids = [t.id for t in self.tokenizer.model.tokenize(low.translate(LETTERS))]
        elif word[-1] in ".,;:!?" and word[:-1].lower().isalpha():
            return self._keep(word, self[word[:-1]] + self[word[-1]])
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        return self._keep(word, array("I", ids).tobytes())

    def _keep(self, word: str, packed: bytes) -> bytes:
        if len(word) <= LONGEST_KEPT and len(self) < MOST_KEPT:
            self[word] = packed
        return packed

    def encode(self, text: str | None) -> bytes:
        """Ids of the whole text. The tokenizer never joins characters across white space, so
        encoding word by word gives the ids of the whole."""
        return b"".join(map(self.__getitem__, (text or "").replace("\n", " ").split(" ")))


def share_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Send a tokenizer file (a few MB, whatever the corpus size) to the executors.

    The default is the word-level vocabulary in the folder that TOKENIZER_DIR names.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def word_table(shared: Broadcast) -> WordTable:
    """This worker's table for a shared tokenizer, kept between tasks."""
    return kept(("tokenizer", hash(shared.value)), lambda: WordTable(Tokenizer.from_str(shared.value)))
