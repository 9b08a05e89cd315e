"""Token ids of whole texts from a public word-level BPE tokenizer file."""

from __future__ import annotations

import json
import os
import string
import unicodedata

import numpy as np
import tiktoken
from pyspark.sql import SparkSession

WORDS_CACHED = 500_000
PUNCTUATION = string.punctuation.encode()
PLAIN = frozenset(b"abcdefghijklmnopqrstuvwxyz0123456789")


def tokenizer_file(path: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file: ``path`` itself, or ``name`` in the folder ``path`` or ``TOKENIZER_DIR``."""
    path = path or os.environ["TOKENIZER_DIR"]
    return os.path.join(path, name) if os.path.isdir(path) else path


def share_tokenizer(spark: SparkSession, path: str | None = None):
    """Read a tokenizer file on the driver and broadcast its text, a few MB of fixed size."""
    with open(tokenizer_file(path), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


END = b"\x01"  # marks the end of a word in the byte-pair ranks


def _bytes_of_characters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: itself if printable, else counted from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {**{chr(b): b for b in shown}, **{chr(256 + i): b for i, b in enumerate(hidden)}}


class LetterWords:
    """Encodes words of letters with the merges of a vocabulary whose words end in ``</w>``.

    It gives the same ids as the tokenizer that the vocabulary comes from, several times
    faster: the merges become byte-pair ranks in which the end of a word is a byte of its own.
    """

    def __init__(self, model: dict):
        characters, vocab = _bytes_of_characters(), model["vocab"]
        ranks = {bytes([b]): b for b in range(256)}
        ids = [0] * 256

        def add(token: str) -> None:
            ends = token.endswith("</w>")
            key = bytes(characters[c] for c in (token[:-4] if ends else token)) + END * ends
            if ranks.setdefault(key, len(ids)) == len(ids):
                ids.append(0)
            ids[ranks[key]] = vocab[token]

        for character in characters:
            add(character)
            add(character + "</w>")
        for merge in model["merges"]:
            add("".join(merge if isinstance(merge, list) else merge.split(" ")))
        self.encoding = tiktoken.Encoding("words", pat_str="[^ ]+", mergeable_ranks=ranks, special_tokens={})
        self.ids = np.array(ids, "<u4")
        self.ends = np.array([key.endswith(END) for key in ranks])

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, and where those of each word end."""
        end = END.decode()
        found = np.array(self.encoding.encode_ordinary("".join([f"{word}{end} " for word in words])), np.int64)
        return self.ids[found], np.flatnonzero(self.ends[found]) + 1


def letters_only(word: str) -> str | None:
    """The word in lower case if it has only letters that need no other normalisation."""
    if not word.isascii():
        if "\u03a3" in word or not unicodedata.is_normalized("NFC", word):  # a final sigma has its own lower case
            return None
        word = word.lower()
    return word if word.isalpha() else None


class WordEncoder:
    """Encodes texts word by word and remembers the ids of words that it has seen.

    It suits tokenizers that fold case, drop white space, never join characters across
    it, and mark the ends of words. Texts with special tokens go through the tokenizer as a whole.
    """

    _by_definition: dict[int, WordEncoder] = {}

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.letter_words = LetterWords(json.loads(definition)["model"])
        self.special = [token.content.encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[bytes, bytes] = {}

    @classmethod
    def of(cls, definition: str) -> WordEncoder:
        """The encoder of this worker process, kept from task to task."""
        key = hash(definition)
        if key not in cls._by_definition:
            cls._by_definition.clear()
            cls._by_definition[key] = cls(definition)
        return cls._by_definition[key]

    def _learn(self, words: set[bytes]) -> None:
        if len(self.known) > WORDS_CACHED:
            self.known = {}
        # Signs after a last ASCII letter or digit are encoded on their own, so fewer words are new.
        cut = {}
        for word in words:
            stem = word.rstrip(PUNCTUATION)
            if len(stem) < len(word) and stem and stem[-1] in PLAIN:
                cut[word] = stem, word[len(stem):]
        plain, texts, other = [], [], []
        for word in (words - cut.keys()).union(*cut.values()) - self.known.keys():
            text = word.decode()
            lowered = letters_only(text)
            if lowered is None:
                other.append(word)
            else:
                plain.append(word)
                texts.append(lowered)
        if plain:
            self._remember(plain, *self.letter_words.encode(texts))
        for start in range(0, len(other), 20_000):
            part = other[start:start + 20_000]
            encoded = self.tokenizer.encode([w.decode() for w in part], is_pretokenized=True, add_special_tokens=False)
            ends = np.searchsorted(np.array(encoded.word_ids, np.int64), np.arange(1, len(part) + 1))
            self._remember(part, np.array(encoded.ids, "<u4"), ends)
        for word, (stem, signs) in cut.items():
            self.known[word] = self.known[stem] + self.known[signs]

    def _remember(self, words: list[bytes], ids: np.ndarray, ends: np.ndarray) -> None:
        data, ends = ids.tobytes(), (ends * 4).tolist()
        self.known.update(zip(words, [data[a:b] for a, b in zip([0, *ends], ends)]))

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit integers."""
        special = {i for i, text in enumerate(texts) if b"<|" in text and any(token in text for token in self.special)}
        words = [[] if i in special else text.lower().split() for i, text in enumerate(texts)]
        seen = set().union(*words)
        if not self.known.keys() >= seen:
            self._learn(seen if len(self.known) > WORDS_CACHED else seen - self.known.keys())
        out = [b"".join(map(self.known.__getitem__, w)) for w in words]
        for i in special:
            out[i] = np.array(self.tokenizer.encode(texts[i].decode(), add_special_tokens=False).ids, "<u4").tobytes()
        return out
