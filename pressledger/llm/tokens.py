"""Encoding text with a public byte-level BPE file, once per distinct word.

A byte-level tokenizer never joins a token across a single space between two
other characters: the space opens the next piece. So a text is cut there, and
the ids of each distinct cut are remembered, which makes the work follow the
number of distinct words instead of the length of the text. The cuts are
encoded by the ``tokenizers`` library's own model.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Tokenizer

from pressledger.llm.spans import byte_set

# The split pattern of the public byte-level BPE files.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

# Words whose ids are remembered per Python worker before the memory is emptied.
REMEMBERED_WORDS = 600_000

_OTHER_SPACE = re.compile(r"[^\S\n ]")
_WORD_GAP = re.compile(r"(?<=\S) (?=\S)")


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


def cut(text: str) -> list[str]:
    """The text in pieces that encode independently; each but the first lost its leading space."""
    if "  " in text or " \n" in text or "\n " in text or text[:1] == " " or text[-1:] == " " or _OTHER_SPACE.search(text):
        return _WORD_GAP.split(text)
    return text.split(" ")


class PieceIds(dict):
    """Token ids of each piece of the split pattern, or with ``starts`` the characters at which its tokens start."""

    def __init__(self, path: str, starts: bool):
        super().__init__()
        with open(path, encoding="utf-8") as file:
            self.tokenizer = Tokenizer.from_str(file.read())
        self.model = self.tokenizer.model
        self.letters = _byte_letters()
        self.starts = starts

    def __missing__(self, piece: str) -> array:
        raw = piece.encode()
        found = self.model.tokenize("".join(map(self.letters.__getitem__, raw)))
        if self.starts:
            # a token has one letter per byte; one that starts inside a character counts from that character
            firsts = accumulate((len(token.value) for token in found[:-1]), initial=0)
            values = [sum(byte & 0xC0 != 0x80 for byte in raw[: first + 1]) - 1 for first in firsts]
        else:
            values = [token.id for token in found]
        self[piece] = entry = array("I", values)
        return entry


class WordIds(dict):
    """Token ids of a word with its leading space, as unsigned 32-bit integers; learned on demand.

    With ``starts``, the characters at which the word's tokens start are remembered instead.
    """

    def __init__(self, path: str, starts: bool = False):
        super().__init__()
        self.pieces = PieceIds(path, starts)
        self.starts = starts
        self.special = [token.content for token in self.pieces.tokenizer.get_added_tokens_decoder().values()]

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
            self.pieces.clear()
        # most words are letters and at most one other character, which is a piece of its own
        if word.isalpha():
            found = self.pieces[" " + word].tobytes()
        elif word[:-1].isalpha() and not self.starts:
            found = self.pieces[" " + word[:-1]].tobytes() + self.pieces[word[-1]].tobytes()
        else:
            found = self.encode(" " + word)
        self[word] = found
        return found

    def encode(self, text: str) -> bytes:
        """Ids or token starts of a text that stands alone."""
        found, at = array("I"), 0
        for piece in PIECES.findall(text):
            values = self.pieces[piece]
            found.extend(array("I", [at + start for start in values]) if self.starts else values)
            at += len(piece)
        return found.tobytes()

    def of_text(self, text: str) -> np.ndarray:
        """Ids or token starts of a whole text.

        Special tokens that are written out in a text are found by the library alone.
        """
        if any(token in text for token in self.special):
            whole = self.pieces.tokenizer.encode(text, add_special_tokens=False)
            return np.array([start for start, _ in whole.offsets] if self.starts else whole.ids, np.uint32)
        first, *words = cut(text)
        parts = [self.encode(first), *map(self.__getitem__, words)]
        found = np.frombuffer(b"".join(parts), np.uint32)
        if not self.starts:
            return found
        lengths = np.array([len(first), *(len(word) + 1 for word in words)])
        return found + np.repeat(np.cumsum(lengths) - lengths, [len(part) // 4 for part in parts])


# Segments whose ids are remembered per Python worker: at least this many of the last used, at most twice as many.
REMEMBERED_SEGMENTS = 300_000

_BLANK = byte_set(b" \t\n\x0b\x0c\r\x1c\x1d\x1e\x1f")
# UTF-8 starts of white space outside ASCII, with the bytes that may follow; more than are white space does no harm.
_WIDE_BLANKS = {0xC2: (0x85, 0xA0), 0xE1: (0x9A,), 0xE2: (0x80, 0x81), 0xE3: (0x80,)}


def segments(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where the texts of a slice can be cut: at their starts and before each single space between two words."""
    blank = _BLANK[data]
    for lead, seconds in _WIDE_BLANKS.items():
        at = np.flatnonzero(data[:-1] == lead)
        at = at[np.isin(data[at + 1], seconds)]
        for i in range(2 if lead == 0xC2 else 3):
            blank[np.minimum(at + i, len(data) - 1)] = True
    cut = data == ord(" ")
    cut[1:] &= ~blank[:-1]
    cut[:-1] &= ~blank[1:]
    # a space at the edge of a text stays with its neighbour
    edges = np.concatenate((bounds[:-1], bounds[1:] - 1))
    cut[edges[(edges >= 0) & (edges < len(data))]] = False
    return np.sort(np.concatenate((bounds[:-1], np.flatnonzero(cut))))


class SegmentIds:
    """Token ids of many texts at once; each distinct segment of a slice is looked up once.

    The ids of segments are remembered for as long as the Python worker lives. When
    memory is full, those not used lately are forgotten.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            self.tokenizer = Tokenizer.from_str(file.read())
        self.model = self.tokenizer.model
        self.letters = _byte_letters()
        self.special = [token.content.encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.recent: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def ids(self, segment: bytes) -> bytes:
        """Ids of one segment, as unsigned 32-bit integers."""
        found = self.recent.get(segment)
        if found is None:
            found = self.older.get(segment)
            if found is None:
                found = self._encode(segment)
            if len(self.recent) >= REMEMBERED_SEGMENTS:
                self.older, self.recent = self.recent, {}
            self.recent[segment] = found
        return found

    def _encode(self, segment: bytes) -> bytes:
        text = segment.decode()
        word = text.removeprefix(" ")
        # most words are letters and at most one other character, which is a piece of its own
        if not word.isalpha():
            if word[:-1].isalpha():
                last = word[-1].encode()
                return self.ids(segment[: -len(last)]) + self.ids(last)
            pieces = PIECES.findall(text)
            if len(pieces) > 1:
                return b"".join([self.ids(piece.encode()) for piece in pieces])
        if text.isascii() and word.isalpha():
            letters = text.replace(" ", self.letters[32])
        else:
            letters = "".join(map(self.letters.__getitem__, segment))
        return array("I", [token.id for token in self.model.tokenize(letters)]).tobytes()

    def of_slice(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a slice, one after the other, and how many each text has."""
        whole = data.tobytes()
        if any(token in whole for token in self.special):
            # special tokens that are written out in a text are found by the library alone
            found = [self.tokenizer.encode(whole[a:b].decode(), add_special_tokens=False).ids for a, b in zip(bounds, bounds[1:])]
            return np.array([i for ids in found for i in ids], np.uint32), np.array([len(ids) for ids in found])
        starts = segments(data, bounds)
        offsets = np.append(starts, len(data)).astype(np.int32)
        words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(whole)]).dictionary_encode()
        _, cuts, letters = words.dictionary.buffers()
        cuts, letters = np.frombuffer(cuts, np.int32)[: len(words.dictionary) + 1].tolist(), letters.to_pybytes()
        known = [self.ids(letters[a:b]) for a, b in zip(cuts, cuts[1:])]
        # 32 bits suffice for places within a slice, and halve the memory of the widest arrays
        size = np.array([len(ids) // 4 for ids in known], np.int32)
        values = np.frombuffer(b"".join(known), np.uint32)
        word = words.indices.to_numpy()
        ends = np.cumsum(size[word], dtype=np.int32)
        place = np.repeat((np.cumsum(size, dtype=np.int32) - size)[word] - ends + size[word], size[word])
        place += np.arange(ends[-1], dtype=np.int32)
        # a text's segments start at its first byte; an empty text has one empty segment
        first = np.searchsorted(starts, bounds[:-1], "left")
        empty = np.diff(bounds) == 0
        first += np.where(empty, np.arange(len(first)) - np.searchsorted(bounds[:-1], bounds[:-1], "left"), 0)
        return values[place], np.diff(np.append(0, ends)[np.append(np.maximum.accumulate(first), len(word))])


@cache
def segment_ids(path: str) -> SegmentIds:
    """The tokenizer of a file and what it remembers, one per Python worker."""
    return SegmentIds(path)
