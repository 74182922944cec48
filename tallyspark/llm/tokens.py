"""Token ids of whole texts, encoding each distinct word once per Python worker.

Byte-level vocabularies never merge across the start of white space or from a
letter to a following mark, so a text can be cut there and the ids of its pieces
joined. Words repeat, which makes this many times faster than whole texts.
"""

from __future__ import annotations

import os
import re
from functools import cache
from struct import pack

VOCABULARY = "byte_bpe_50k.json"
#: Words that a worker remembers, about 250 bytes each; when full, it starts anew.
REMEMBERED = 800_000

_MARKS = ".,;:!?#*$%&|<>()\""
# White space as Unicode has it; Python's \s also holds the separators 1C-1F.
_PIECES = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")

# Byte-level vocabularies write each byte as one letter: printable ones as themselves, the rest from 256 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_LETTERS = {byte: 256 + k for k, byte in enumerate(b for b in range(256) if b not in _PRINTABLE)}

_SPACE_LETTER = chr(_BYTE_LETTERS[0x20])


def vocabulary_path(path: str | None = None) -> str:
    """The given tokenizer file, or the default one in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


class _Pieces(dict):
    """Ids of pieces of text, worked out when they are first asked for.

    A piece begins with its white space. One that letters make up, after a space or a line
    feed and before marks, is put together from parts that other pieces share.
    """

    def __init__(self, tokenizer):
        super().__init__({"": b""})
        self._whole, self._letters = tokenizer, tokenizer.model.tokenize
        self._bytes = [pack("<I", k) for k in range(tokenizer.get_vocab_size())]

    def __missing__(self, piece: str) -> bytes:
        stem = piece.rstrip(_MARKS)
        marks = piece[len(stem):]
        if stem[:1] == "\n" and stem[1:].isalpha():
            return self["\n"] + self[stem[1:]] + self[marks]
        word = stem.removeprefix(" ")
        if not word.isalpha():
            ids = self._whole.encode(piece, add_special_tokens=False).ids
        elif marks:
            return self[stem] + self[marks]
        else:
            # Letters with at most one space are one word of the vocabulary's merges.
            letters = word if word.isascii() else word.encode().decode("latin-1").translate(_BYTE_LETTERS)
            ids = [token.id for token in self._letters(letters if word is stem else _SPACE_LETTER + letters)]
        found = self[piece] = b"".join([self._bytes[k] for k in ids])
        return found


class _NotPlain(Exception):
    """A text has white space other than single spaces and line feeds between its words."""


class _Words(dict):
    """Ids of words that follow a space, or begin with the line feed that they follow."""

    def __init__(self, pieces: _Pieces):
        super().__init__()
        self._pieces = pieces

    def __missing__(self, word: str) -> bytes:
        own = word.removeprefix("\n")
        if not own or own[0].isspace() or own[-1].isspace():
            raise _NotPlain
        found = self[word] = self._pieces[word if own is not word else " " + word]
        return found


class WordEncoder:
    """Ids of texts as little-endian unsigned 32-bit numbers."""

    def __init__(self, content: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(content)
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        self._forget()

    def _forget(self) -> None:
        self._pieces = _Pieces(self._tokenizer)
        self._words = _Words(self._pieces)

    def _ids(self, text: str) -> bytes:
        # Every word but the first follows a space, or a line feed that it then keeps.
        first, *words = text.replace("\n", " \n").split(" ")
        try:
            if not first or first[-1].isspace():
                raise _NotPlain
            return self._pieces[first] + b"".join(map(self._words.__getitem__, words))
        except _NotPlain:
            return b"".join(map(self._pieces.__getitem__, _PIECES.findall(text)))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text, a null counting as an empty one."""
        if len(self._words) + len(self._pieces) > REMEMBERED:
            self._forget()
        return [self._ids(text) if text else b"" for text in texts]


@cache
def encoder(content: str) -> WordEncoder:
    """The worker's encoder for a tokenizer file with this content."""
    return WordEncoder(content)
