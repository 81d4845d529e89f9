"""Whole texts as token ids, for tokenizers whose words do not depend on their neighbours.

The word-level BPE file drops white space, so a text's ids are those of its words in a row.
Every distinct word is encoded once per worker by the tokenizers library and looked up after.
Ordinary words go straight to the library's model, as for them its normalising is lower case and
its splitting is ``_PIECES``; their pieces are kept as words, so "Word", "word," and "word" share
one encoding.
"""

from __future__ import annotations

import functools
import os
import re
from array import array

import numpy as np
import regex
from tokenizers import Tokenizer

from examlens.llm.byte_pairs import byte_symbols
from examlens.llm.known_words import ENTRY_BYTES, KnownWords
from examlens.llm.workers import Vocabulary

# Python splits words at these separators, the tokenizer does not.
_SEPARATORS = re.compile("[\x1c-\x1f]").search
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+").findall
# Latin letters, digits and punctuation, for which lower case works letter by letter and nothing composes.
_ORDINARY = re.compile("[!-~¡-¬®-įĲ-ň\u014a-\u017e]+").fullmatch
_SYMBOLS = str.maketrans({chr(byte): symbol for symbol, byte in byte_symbols().items()})


class WordEncoder(KnownWords):
    """Ids of each word as little-endian unsigned 32-bit integers in a byte string.

    The memory has room for about ``most`` short words, or fewer long ones.
    """

    def __init__(self, content: bytes, most: int = 600_000):
        super().__init__(most * ENTRY_BYTES)
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.library = Tokenizer.from_str(content.decode())
        self.added = [t.content for t in self.library.get_added_tokens_decoder().values()]
        self.tokenize = self.library.model.tokenize

    def _encode(self, text: str) -> bytes:
        return np.array(self.library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if not _ORDINARY(word):
            ids = self._encode(word)
        elif (lower := word.lower()) != word:
            ids = self[lower]
        elif not word.isalpha() and len(pieces := _PIECES(word)) > 1:
            ids = b"".join(map(self.__getitem__, pieces))
        else:
            symbols = word if word.isascii() else word.encode().decode("latin-1").translate(_SYMBOLS)
            ids = array("I", [token.id for token in self.tokenize(symbols)]).tobytes()
        return self.keep(word, ids)

    def encode(self, text: str) -> bytes:
        """Ids of one whole text; one with added tokens or rare separators goes to the library whole."""
        if _SEPARATORS(text) or any(token in text for token in self.added):
            return self._encode(text)
        self.make_room()
        return b"".join(map(self.__getitem__, text.split()))


@functools.lru_cache(maxsize=2)
def word_encoder(vocabulary: Vocabulary) -> WordEncoder:
    return WordEncoder(vocabulary.content)
