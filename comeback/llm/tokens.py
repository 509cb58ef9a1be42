"""Fast exact encoding of whole texts with a tokenizer of the ``tokenizers`` library.

Byte-pair encoding treats each word by itself, and a corpus repeats its words,
so an encoder remembers the ids of the pieces it has seen and asks the library
only for new ones.
"""

from __future__ import annotations

import functools
import re
import string
from array import array
from collections import ChainMap
from collections.abc import Iterator

import numpy as np
from tokenizers import Tokenizer

# White space as tokenizers see it (Python's \s also holds the separators 1C to 1F).
# A piece starts with white space and ends before the next; no token spans two pieces.
PIECE = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")

# Where a text may be cut: after a word, before white space.
CUT = re.compile(r"(?<=[\S\x1c-\x1f])(?=[^\S\x1c-\x1f])")
STRETCH = 1 << 20
JOINED = 200
NOTHING = "\0"


class Encoder:
    """Encodes texts as bytes: their ids as little-endian unsigned 32-bit integers.

    Right for tokenizers that split at white space and between letters and
    punctuation before merging, as byte-level BPE and BPE with word ends do. A
    special token written out in a text becomes that token, as the library has it.
    """

    def __init__(self, definition: str, max_pieces: int = 1_000_000):
        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.lowers = '"Lowercase"' in definition  # then a capital at the start of a sentence makes no new word
        self.max_pieces = max_pieces
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each whole text. Texts are taken about STRETCH characters at a time, long ones in parts."""
        found: list[list[bytes]] = [[] for _ in texts]
        owners, parts, size = [], [], 0
        for owner, text in enumerate(texts):
            for part in _stretches(text):
                owners.append(owner)
                parts.append(part)
                size += len(part)
                if size >= STRETCH:
                    self._encode_parts(parts, owners, found)
                    owners, parts, size = [], [], 0
        self._encode_parts(parts, owners, found)
        return [b"".join(ids) for ids in found]

    def _encode_parts(self, parts: list[str], owners: list[int], found: list[list[bytes]]) -> None:
        for owner, ids in zip(owners, self._encode_split(parts)):
            found[owner].append(ids)

    def _encode_split(self, texts: list[str]) -> list[bytes]:
        if any(token in text for token in self.special for text in texts):
            rest = iter(self._encode_split([text for text in texts if not any(token in text for token in self.special)]))
            return [self._encode_whole(text) if any(token in text for token in self.special) else next(rest) for text in texts]
        split = [_pieces(text) for text in texts]
        ids = [list(map(self.known.get, pieces)) for pieces in split]
        new = {piece for pieces, found in zip(split, ids) if None in found for piece, known in zip(pieces, found) if known is None}
        if new:
            fresh = self._encode_new(list(new))
            for i, pieces in enumerate(split):
                if None in ids[i]:
                    ids[i] = [known if known is not None else fresh[piece] for piece, known in zip(pieces, ids[i])]
            # The first pieces seen are mostly the frequent ones. Half the room is left to words alone, which cost most to encode.
            if len(self.known) < self.max_pieces // 2:
                self.known.update(fresh)
        return [b"".join(found) for found in ids]

    def _encode_whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _encode_new(self, pieces: list[str]) -> dict[str, bytes]:
        """Ids of pieces not met before. Punctuation that closes a word has tokens of its own, so the word may be known."""
        parts = [_closing(piece) for piece in pieces]
        if self.lowers:
            parts = [(stem.lower() if stem.isascii() else stem, mark) for stem, mark in parts]
        words = {part for both in parts for part in both}.difference(self.known)
        fresh = dict(zip(words, self._encode_apart([_written(word) for word in words])))
        if len(self.known) < self.max_pieces:
            self.known.update(fresh)
        ids = ChainMap(fresh, self.known)
        return {piece: ids[stem] + ids[mark] if mark != NOTHING else ids[stem] for piece, (stem, mark) in zip(pieces, parts)}

    def _encode_apart(self, words: list[str]) -> list[bytes]:
        """Ids of each word by itself. The library takes many at a time, with a special token between them as a border."""
        if not self.special:
            return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        border, found = self.tokenizer.token_to_id(self.special[0]), []
        groups = [words[i : i + JOINED] for i in range(0, len(words), JOINED)]
        for e in self.tokenizer.encode_batch_fast([self.special[0].join(group) for group in groups], add_special_tokens=False):
            ids = np.array(e.ids, "<u4")
            data, start = ids.tobytes(), 0
            for end in np.flatnonzero(ids == border).tolist():
                found.append(data[4 * start : 4 * end])
                start = end + 1
            found.append(data[4 * start :])
        return found


def _closing(piece: str) -> tuple[str, str]:
    """The piece up to its last letter and the punctuation after it; the whole piece and NOTHING if there is none."""
    stem = piece.rstrip(string.punctuation)
    return (stem, "\0" + piece[len(stem) :]) if len(stem) < len(piece) and stem[-1:].isalpha() else (piece, NOTHING)


def _stretches(text: str) -> Iterator[str]:
    start = 0
    while len(text) - start > STRETCH and (cut := CUT.search(text, start + STRETCH)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def _pieces(text: str) -> list[str]:
    """Split before single spaces and line ends; ``_written`` gives a piece's characters back.

    Splitting inside a run of white space could change tokens. Such runs leave
    an empty piece or a lone line end; the text is then split by ``PIECE``
    instead, which keeps each run whole.
    """
    pieces = text.replace("\n", " \n").split(" ")
    pieces[0] = "\0" + pieces[0]
    if "" in pieces or "\n" in pieces or any(mark in text for mark in RARE_MARKS):
        return ["\0" + piece for piece in PIECE.findall(text)]
    return pieces


# White space other than the space and the line end, and the mark of pieces that bring their own.
RARE_MARKS = ["\0", *(c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \n\x1c\x1d\x1e\x1f")]


def _written(piece: str) -> str:
    if piece[:1] == "\0":
        return piece[1:]
    return piece if piece[:1] == "\n" else " " + piece


@functools.lru_cache(maxsize=2)
def encoder(definition: str) -> Encoder:
    """The encoder of this Python process; it keeps what it learnt from one task to the next."""
    return Encoder(definition)
