"""Token ids of whole texts, with the public ``tokenizers`` library, one distinct word at a time.

Texts repeat their words, and for a vocabulary that drops white space a text's ids are the
ids of its words in order.  ``WordEncoder`` therefore asks the library for each distinct word
once per worker process and joins the answers.  Texts that this does not hold for (rare control
characters that only some libraries call white space) go to the library whole, and so does every
text when the vocabulary keeps white space.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

VOCABULARY = "word_bpe_49k.json"
ID_BYTES = 4
#: Words remembered per worker process, about 170 MB; later ones are encoded each time they occur.
MAX_WORDS = 1_000_000
#: Python's ``split`` cuts at these, the library's patterns don't.
_SPLIT_ONLY_IN_PYTHON = re.compile("[\x1c-\x1f]")
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_SYMBOLS = re.escape("!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~")
#: Letters, then symbols: most words.  Their two runs can be merged without the splitting step.
_PLAIN = re.compile(f"([{_LETTERS}]*)([{_SYMBOLS}]*)")
_PROBE = "one,  Été... \nTHREE four) 5 #$x "


def default_vocabulary() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


class _WordIds(dict):
    """Ids by word; an unknown word is encoded on first use and kept while there is room."""

    def __init__(self, library: Tokenizer, max_words: int):
        super().__init__()
        self.library, self.max_words = library, max_words
        added = [re.escape(t.content) for t in library.get_added_tokens_decoder().values()]
        self.added = re.compile("|".join(added) or r"(?!)")
        self.inner = self._inner_form()

    def _inner_form(self) -> dict[int, str] | None:
        """How the library writes each plain character before merging; None if it can't be told."""
        table = {}
        for code in range(33, 256):
            if _PLAIN.fullmatch(chr(code)):
                pieces = self._pieces(chr(code))
                if len(pieces) != 1:
                    return None
                table[code] = pieces[0]
        same = all(self._pieces(w) == [x.translate(table) for x in _PLAIN.fullmatch(w).groups() if x]
                   for w in ("Été...", "abc,", "xyz", "#$"))
        return table if same else None

    def _pieces(self, word: str) -> list[str]:
        if self.library.normalizer is None or self.library.pre_tokenizer is None:
            return []
        return [p for p, _ in self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(word))]

    def whole(self, text: str) -> bytes:
        return np.asarray(self.library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        plain = _PLAIN.fullmatch(word) if self.inner else None
        if not plain or self.added.search(word):
            ids = self.whole(word)
        elif plain[1] and plain[2]:
            ids = self[plain[1].lower()] + self[plain[2]]
        elif word != word.lower():
            ids = self[word.lower()]
        else:
            merged = self.library.model.tokenize(word.translate(self.inner))
            ids = b"".join([t.id.to_bytes(ID_BYTES, "little") for t in merged])
        if len(self) < self.max_words:
            self[word] = ids
        return ids


class WordEncoder:
    """Encodes and decodes exactly as the library does with ``add_special_tokens=False``."""

    def __init__(self, path: str, max_words: int = MAX_WORDS):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        self.words = _WordIds(self.library, max_words)
        self.tokens = [self.library.id_to_token(i) for i in range(self.library.get_vocab_size())]
        self.joins_plainly = self.library.decoder is None and None not in self.tokens
        self.by_word = self.words.whole(_PROBE) == b"".join(map(self.words.__getitem__, _PROBE.split()))

    def encode(self, text: str | None) -> bytes:
        """The ids as little-endian unsigned 32-bit integers; a null text has none."""
        if not text:
            return b""
        if not self.by_word or _SPLIT_ONLY_IN_PYTHON.search(text):
            return self.words.whole(text)
        return b"".join(map(self.words.__getitem__, text.split()))

    def decode(self, ids: bytes) -> str:
        """As the library's ``decode`` with ``skip_special_tokens=False``."""
        numbers = np.frombuffer(ids, "<u4").tolist()
        if self.joins_plainly:
            return " ".join(map(self.tokens.__getitem__, numbers))
        return self.library.decode(numbers, skip_special_tokens=False)


_encoder = lru_cache(maxsize=2)(WordEncoder)


def encoder(path: str, max_words: int = MAX_WORDS) -> WordEncoder:
    """One encoder per worker process, vocabulary file and bound; it stays in memory for later tasks."""
    return _encoder(path, max_words)
