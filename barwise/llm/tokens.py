"""Token ids of whole texts by a public byte-level BPE vocabulary of the ``tokenizers`` library.

Most words of a corpus repeat, so a text is first cut into pieces at places where the vocabulary's own
splitting rule always cuts, and each distinct piece of a slice is encoded once. The ids equal those of
``Tokenizer.encode(text, add_special_tokens=False)``, where the name of an added token, as ``<|endoftext|>``,
is that one token.
"""

from __future__ import annotations

import os
import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from barwise.llm.texts import IS_SPACE

VOCABULARY = "byte_bpe_50k.json"
END_ID = 0
CACHED_PIECES = 1_000_000

_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True
_PLAIN = np.zeros(256, bool)  # visible ASCII: never white space, never part of a longer character
_PLAIN[0x21:0x7F] = True


def load_vocabulary(path: str | None = None) -> str:
    """The text of a tokenizer file; by default the byte-level one in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


def _byte_letters() -> dict[int, str]:
    """Byte-level BPE writes each byte as one visible character: itself, or the next free one from 256 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return {b: chr(b if b in visible else next(hidden)) for b in range(256)}


def piece_starts(raw: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Cuts that never change the ids: texts' starts; white space after a visible character; after an ASCII
    letter, any other ASCII character; a visible character after a single tab or line break."""
    cut = np.zeros(len(raw) + 1, bool)
    if len(raw) > 1:
        left, right = raw[:-1], raw[1:]
        visible = _PLAIN[raw]
        solid = visible.copy()
        solid[1:] |= (right >= 0x80) & (left == 0xC3)  # accented Latin letters
        space = IS_SPACE[raw]
        letter = _LETTER[raw]
        cut[1:-1] = solid[:-1] & space[1:] | letter[:-1] & visible[1:] & ~letter[1:]
        breaks = space & (raw != 32)
        cut[2:-1] |= solid[:-2] & breaks[1:-1] & visible[2:]
    cut[starts] = True
    return np.flatnonzero(cut[:-1])


class Encoder:
    """Encodes slices of texts; keeps the ids of recent pieces between calls."""

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.model = self.tokenizer.model
        self.added = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        names = sorted((t.encode() for t in self.added), key=len, reverse=True)  # of two at one place the longer counts
        self.names = re.compile(b"|".join(map(re.escape, names))) if names else None
        self.letters = {b: c for b, c in _byte_letters().items() if c != chr(b)}
        self._forget()

    def _forget(self) -> None:
        """No known pieces: their texts, and where in ``table`` each one's ids begin and how many there are."""
        self.known = pa.array([], pa.string())
        self.first, self.size, self.table = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def _cuts(self, raw: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Where pieces start: as ``piece_starts`` says, but each added token's name is a piece of its own."""
        cuts = piece_starts(raw, starts)
        data = raw.tobytes()
        if self.names is None or not self.names.search(data):
            return cuts
        spans = [m.span() for a, b in zip(starts.tolist(), starts[1:].tolist()) for m in self.names.finditer(data, a, b)]
        if not spans:
            return cuts
        begin, end = np.array(spans).T
        before = np.searchsorted(begin, cuts, "left") - 1  # the last name that begins before the cut
        inside = (before >= 0) & (cuts < end[before])
        return np.unique(np.concatenate([cuts[~inside], begin, end[end < len(raw)]]))

    def _piece(self, piece: str) -> list[int]:
        if piece in self.added:
            return [self.added[piece]]
        word = piece[1:] if piece[:1] == " " else piece
        if word.isalpha() and (word.isascii() or max(word) < "ɐ"):  # one piece for the model as it stands
            spelt = piece.encode().decode("latin-1").translate(self.letters)
            return [t.id for t in self.model.tokenize(spelt)]
        return self.tokenizer.encode(piece, add_special_tokens=False).ids

    def _look_up(self, pieces: pa.StringArray) -> np.ndarray:
        """The number of each piece among the known ones; new ones are encoded and added."""
        if len(self.known) > CACHED_PIECES:
            self._forget()
        found = pc.fill_null(pc.index_in(pieces, value_set=self.known), -1).to_numpy().copy()
        new = np.flatnonzero(found < 0)
        if len(new):
            texts = pieces.take(pa.array(new))
            ids = [self._piece(t) for t in texts.to_pylist()]
            size = np.fromiter(map(len, ids), np.int64, len(ids))
            found[new] = len(self.known) + np.arange(len(new))
            self.first = np.append(self.first, len(self.table) + np.cumsum(size) - size)
            self.size = np.append(self.size, size)
            self.table = np.append(self.table, np.fromiter(chain.from_iterable(ids), np.uint32, int(size.sum())))
            self.known = pa.concat_arrays([self.known, texts])
        return found

    def encode(self, raw: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids with END_ID after each text, and the position of each text's first id (one more than texts)."""
        cuts = self._cuts(raw, starts)
        ends = np.append(cuts, len(raw)).astype(np.int32)
        pieces = pa.StringArray.from_buffers(len(cuts), pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(raw))).dictionary_encode()
        which = self._look_up(pieces.dictionary)[np.asarray(pieces.indices)]
        count = self.size[which]
        # each text's closing id takes one more place before the next text's pieces
        text = np.searchsorted(starts[1:], cuts, "right")
        place = np.cumsum(count) - count + text
        total = int(count.sum()) + len(starts) - 1
        ids = np.full(total, END_ID, np.uint32)
        step = np.arange(int(count.sum()))
        before = np.repeat(np.cumsum(count) - count, count)
        ids[np.repeat(place, count) + step - before] = self.table[np.repeat(self.first[which], count) + step - before]
        upto = np.append(0, np.cumsum(count))[np.searchsorted(cuts, starts)]
        return ids, upto + np.arange(len(starts))
