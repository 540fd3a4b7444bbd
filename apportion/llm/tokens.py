"""Token ids of whole texts with a tokenizer file, using the tokenizers library.

A byte-level BPE never joins a token across the border between a character and a
single white space after it.  Texts are therefore cut there and each distinct
piece is encoded once and remembered.  Texts with runs of white space, where that
rule doesn't hold, texts that spell out a special token, and texts for other kinds of
tokenizers are encoded whole.
Either way the ids are those of encoding the whole text.
"""

from __future__ import annotations

import os
import re
from array import array

#: Pieces that one Python worker remembers at least, of those met last (about 200 bytes each).
REMEMBERED = 600_000

# \x1c-\x1f and \x85 are white space to only one of Python and the tokenizer
_RUNS = re.compile(r"\s\s|\A\s|\s\Z|[\0\x1c-\x1f\x85]")
_PAIRS = ("  ", "\n\n", " \n", "\n ")
_encoders: dict[str, "Encoder"] = {}


def _plain(text: str) -> bool:
    """Whether single spaces and line breaks between other characters are the only white space."""
    if text.replace("\n", "").isprintable():  # else there may be white space of other kinds
        return not (any(pair in text for pair in _PAIRS) or text[0] in " \n" or text[-1] in " \n")
    return not _RUNS.search(text)


class _Pieces(dict):
    """Ids of pieces of text.  Of two generations, the older one goes when the younger one is full."""

    def __init__(self, encoder: "Encoder"):
        self.encoder, self.older = encoder, {}

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.get(piece)
        if ids is None:
            ids = self.encoder.piece(piece)
        if len(self) >= REMEMBERED:
            self.older = dict(self)
            self.clear()
        self[piece] = ids
        return ids


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids.

    A special token that a text spells out gets its own id, as the library does by
    default, or with ``special_as_text`` the ids of its letters.
    """

    def __init__(self, path: str, special_as_text: bool = False):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = special_as_text
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        kind = self.tokenizer.pre_tokenizer
        self.byte_level = isinstance(kind, ByteLevel) and kind.use_regex and not kind.add_prefix_space \
            and self.tokenizer.normalizer is None
        self.tokenize = self.tokenizer.model.tokenize
        # in the model's alphabet, bytes that aren't printable stand for themselves from code point 256 on
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        self.alphabet = {b: 256 + k for k, b in enumerate(b for b in range(256) if b not in printable)}
        self.space = chr(self.alphabet[ord(" ")])
        self.marks = {mark: self._whole(mark) for mark in ",."}
        self.pieces = _Pieces(self)

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def piece(self, piece: str) -> bytes:
        """A word, with or without a comma or full stop after it, goes straight to the model."""
        if not piece.removeprefix(" ").isalpha():
            if piece[-1:] in self.marks and piece[:-1].removeprefix(" ").isalpha():
                return self.pieces[piece[:-1]] + self.marks[piece[-1]]
            return self._whole(piece)
        if piece.isascii():
            word = piece.replace(" ", self.space)
        else:
            word = piece.encode().decode("latin-1").translate(self.alphabet)
        return array("I", [t.id for t in self.tokenize(word)]).tobytes()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; a missing text has none."""
        find = self.pieces.__getitem__
        return [b"" if not text
                else self._whole(text) if not self.byte_level or not _plain(text) or any(t in text for t in self.special)
                else b"".join(map(find, text.replace("\n", "\0\n\0").replace(" ", "\0 ").split("\0")))
                for text in texts]


def encoder(path: str) -> Encoder:
    """The encoder of this process for a tokenizer file."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]


def default_tokenizer() -> str:
    """``byte_bpe_50k.json`` in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
