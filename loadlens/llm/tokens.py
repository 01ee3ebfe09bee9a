"""Token ids of texts, by a vocabulary file of the ``tokenizers`` library.

The encoder serves BPE vocabularies with word ends, whose tokens never cross
white space. Such a tokenizer gives a text the ids of its space-separated words
one after another, so each word is encoded once and then remembered.
"""

from __future__ import annotations

import json
import os
import unicodedata
from functools import lru_cache

import numpy as np

MOST_WORDS = 600_000
LONGEST_WORD = 64
END = b"\xff"  # stands for a word's end; no UTF-8 text has this byte


def word_vocabulary() -> str:
    """Path of the word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _byte_alphabet() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class WordEncoder(dict):
    """Ids of words as packed little-endian unsigned 32-bit integers.

    New words in Latin letters go through the merges alone, which ``tiktoken``
    applies several times faster; any other word, and any that may hold a
    special token, goes through ``tokenizers`` itself. Both give the same ids.
    The memory starts afresh at ``MOST_WORDS`` entries and leaves out words
    over ``LONGEST_WORD`` characters, which bounds it for any input.
    """

    def __init__(self, path: str):
        import regex
        import tiktoken
        from tokenizers import Tokenizer

        super().__init__()
        with open(path, encoding="utf-8") as file:
            text = file.read()
        spec = json.loads(text)
        suffix = spec["model"]["end_of_word_suffix"]
        if not suffix:
            raise ValueError(f"{path} has no word ends, so its tokens may cross white space")
        self._tokenizer = Tokenizer.from_str(text)
        byte = _byte_alphabet()
        ranks = {}
        for token, number in spec["model"]["vocab"].items():
            ends = token.endswith(suffix)
            ranks[bytes(byte[c] for c in (token[:-len(suffix)] if ends else token)) + END * ends] = number
        self._merge = tiktoken.Encoding("words", pat_str=r"\S+", mergeable_ranks=ranks,
                                        special_tokens={})._core_bpe.encode_single_piece
        self._parts = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self._latin = regex.compile(r"[!-;=-~¡-ɏ]*").fullmatch

    def __missing__(self, word: str) -> bytes:
        if word[-1:] in (",", ".") and word[-2:-1].isalpha():
            packed = self[word[:-1]] + self[word[-1]]
        else:
            packed = np.array(self._encode_word(word), dtype="<u4").tobytes()
        if len(word) <= LONGEST_WORD:
            if len(self) >= MOST_WORDS:
                self.clear()
            self[word] = packed
        return packed

    def _encode_word(self, word: str) -> list[int]:
        if word.isascii() and word.isalpha():
            return self._merge(word.lower().encode() + END)
        if self._latin(word):
            parts = self._parts(unicodedata.normalize("NFC", word).lower())
            return [i for part in parts for i in self._merge(part.encode() + END)]
        return self._tokenizer.encode(word, add_special_tokens=False).ids

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text; none for null."""
        if not text:
            return b""
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """One encoder per vocabulary and Python process."""
    return WordEncoder(path)
