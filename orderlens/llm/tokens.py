"""Token ids of whole texts, with each word tokenised once per worker."""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

VOCABULARY = "word_bpe_49k.json"

# Words of Latin script in composed form: lower case and normal form are plain here.
PLAIN = re.compile(r"[!-~À-ÖØ-öø-į]+")
PART = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-į]+|[0-9]|[^a-zß-öø-į0-9]+")
CHUNK = re.compile(r"[^ \t\n\r]+")


def _byte_letters() -> dict[int, str]:
    """The printable letter that byte-level vocabularies use for each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordEncoder(dict):
    """Ids of text between white space, as little-endian 32-bit numbers.

    For vocabularies that drop white space, so that the ids of a text are
    those of its words in a row.  Keeps at most `most_words` words.

    The name of a special token in a text gives that token's id, as the
    tokenizer does by default.  With `special_as_text` it is ordinary text,
    so that no text can contain a special id.
    """

    def __init__(self, path: str, most_words: int = 800_000, special_as_text: bool = False):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = special_as_text
        special = [] if special_as_text else [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        self.letters = _byte_letters()
        self.parts: dict[str, bytes] = {}
        self.most_words = most_words

    def _part(self, part: str) -> bytes:
        ids = self.parts.get(part)
        if ids is None:
            letters = part.encode().decode("latin-1").translate(self.letters)
            ids = np.array([t.id for t in self.tokenizer.model.tokenize(letters)], dtype="<u4").tobytes()
            self.parts[part] = ids
        return ids

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= self.most_words:
            self.clear()
        if len(self.parts) >= self.most_words:
            self.parts.clear()
        if PLAIN.fullmatch(chunk) and not self.special.search(chunk):
            ids = b"".join(map(self._part, PART.findall(chunk.lower())))
        else:
            ids = np.array(self.tokenizer.encode(chunk, add_special_tokens=False).ids, dtype="<u4").tobytes()
        self[chunk] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        return b"".join(map(self.__getitem__, CHUNK.findall(text or "")))


@lru_cache(maxsize=2)
def word_encoder(path: str, special_as_text: bool = False) -> WordEncoder:
    """The encoder of this worker process for a vocabulary file."""
    return WordEncoder(path, special_as_text=special_as_text)


def vocabulary_path(tokenizer_dir: str | None = None) -> str:
    """The vocabulary file in `tokenizer_dir`, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
