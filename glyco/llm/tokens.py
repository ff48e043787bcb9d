"""Token ids of texts from a tokenizer file.

Byte-level BPE never merges across the pieces its split pattern yields. A
worker therefore asks the library's model once per distinct piece and looks
repeated ones up, which makes a corpus several times cheaper to encode. Texts
with characters outside Latin-1, whose letters the pattern here doesn't list,
texts that contain an added token such as an end mark, and tokenizers of
another kind are encoded whole by the library.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache

from tokenizers import Tokenizer

DEFAULT_FILE = "byte_bpe_50k.json"
#: Pieces remembered per worker (about 200 bytes each) before starting afresh.
REMEMBERED = 1_200_000

#: Letters, numbers and white space of Latin-1, and the split pattern over them.
LETTER, NUMBER, SPACE = "A-Za-zªµºÀ-ÖØ-öø-ÿ", "0-9²³¹¼-¾", "\t-\r \x85\xa0"
PIECE = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{LETTER}]+| ?[{NUMBER}]+| ?[^{SPACE}{LETTER}{NUMBER}]+"
                   rf"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")


def byte_alphabet() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return {b: chr(b if b in plain else next(others)) for b in range(256)}


class Encoder:
    """Encodes texts to unsigned 32-bit ids, as bytes in the machine's order."""

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            kind = json.load(f)
        split = kind.get("pre_tokenizer") or {}
        self.by_piece = (kind["model"]["type"] == "BPE" and not kind.get("normalizer")
                         and split.get("type") == "ByteLevel" and split.get("use_regex", True)
                         and not split.get("add_prefix_space"))
        self.added = [t["content"] for t in kind.get("added_tokens") or []]
        self.model, self.alphabet = self.tokenizer.model, byte_alphabet()
        self.known: dict[str, bytes] = {}

    def _learn(self, piece: str) -> bytes:
        written = piece.encode().decode("latin-1").translate(self.alphabet)
        ids = self.known[piece] = array("I", [t.id for t in self.model.tokenize(written)]).tobytes()
        return ids

    def encode(self, text: str | None) -> bytes:
        """Ids of ``text``; none for a null or empty one."""
        if not text:
            return b""
        if self.by_piece and not any(t in text for t in self.added):
            try:
                text.encode("latin-1")
            except UnicodeEncodeError:
                pass
            else:
                if len(self.known) > REMEMBERED:
                    self.known.clear()
                known = self.known.get
                return b"".join([known(p) or self._learn(p) for p in PIECE.findall(text)])
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


@lru_cache(maxsize=2)
def encoder(path: str | None = None) -> Encoder:
    """This worker's encoder for the tokenizer at ``path``.

    Without a path, the byte-level tokenizer in the folder that the
    environment variable TOKENIZER_DIR names on the worker.
    """
    return Encoder(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
