"""Pre-tokens: the pieces of text that a byte-pair tokenizer encodes one by one.

Few distinct words make up most of a corpus, so each worker keeps the ids of
the white-space-separated chunks it has met in one table and turns a text into
ids with array lookups. Only chunks that are new to it are cut and encoded.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from itertools import chain

import numpy as np

#: Chunks a worker remembers before it starts afresh (about 200 bytes each).
REMEMBERED = 300_000
#: Texts encoded together.
TOGETHER = 250

# Latin-1 members of the Unicode classes that tokenizer patterns name.
_CLASSES = {r"\p{L}": "A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\xff", r"\p{N}": "0-9\xb2\xb3\xb9\xbc-\xbe",
            r"\s": "\t-\r \x85\xa0", r"\S": "^\t-\r \x85\xa0"}


def latin_pattern(pattern: str) -> re.Pattern:
    """A tokenizer's split pattern for Latin-1 texts, where plain character
    classes say the same and match faster. Classes must stand in brackets."""
    for name, members in _CLASSES.items():
        pattern = pattern.replace(name, members)
    return re.compile(pattern)


_CONTROLS = bytes([*range(9), 11, 12, *range(14, 32), *range(127, 160)])


def is_plain(text: str) -> bool:
    """Whether every character is below U+0100 and none is a control
    character other than a tab or line end."""
    try:
        raw = text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return len(raw.translate(None, _CONTROLS)) == len(raw)


def byte_characters() -> str:
    """The character that stands for each byte in byte-level vocabularies:
    itself if it is visible in Latin-1, else the next free one from U+0100."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = iter(range(256, 512))
    return "".join(chr(b if b in visible else next(hidden)) for b in range(256))


class Pretokens(dict):
    """Numbers distinct chunks of text in the order they are met, and holds the
    ids of each. ``split`` cuts a chunk into pre-tokens; ``encode`` turns
    pre-tokens, all different, into their ids."""

    def __init__(self, split: Callable[[str], list[str]], encode: Callable[[list[str]], list[list[int]]]):
        self.split, self.encode = split, encode
        self.restart()

    def restart(self) -> None:
        self.clear()
        self.new: list[str] = []
        self.flat = np.empty(0, np.uint32)
        self.lengths = np.empty(0, np.int64)
        self.starts = np.empty(0, np.int64)

    def __missing__(self, chunk: str) -> int:
        self[chunk] = number = len(self)
        self.new.append(chunk)
        return number

    def numbers(self, chunks: list[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, chunks), np.int32, len(chunks))

    def _hold(self, numbers: list[int], lengths: np.ndarray, flat: np.ndarray) -> None:
        self.starts[numbers] = np.cumsum(lengths) - lengths + len(self.flat)
        self.lengths[numbers] = lengths
        self.flat = np.concatenate((self.flat, flat))

    def settle(self) -> None:
        """Find the ids of the chunks met since the last call. A chunk of
        several pre-tokens joins theirs, which are held as chunks too."""
        first = len(self) - len(self.new)
        single, several, parts, counts = [], [], [], []
        for number, chunk in enumerate(self.new[:], first):
            cut = self.split(chunk)
            if len(cut) == 1 and cut[0] == chunk:
                single.append(number)
            else:
                several.append(number)
                counts.append(len(cut))
                parts += [self[token] for token in cut]
        single += range(first + len(single) + len(several), len(self))
        more = np.zeros(len(self) - len(self.starts), np.int64)
        self.starts, self.lengths = np.concatenate((self.starts, more)), np.concatenate((self.lengths, more))
        if single:
            found = self.encode([self.new[i - first] for i in single])
            self._hold(single, np.fromiter(map(len, found), np.int64, len(found)), np.fromiter(chain.from_iterable(found), np.uint32))
        if several:
            numbers = np.array(parts, np.int64)
            ends = np.concatenate(([0], np.cumsum(self.lengths[numbers])))
            cuts = np.concatenate(([0], np.cumsum(counts)))
            self._hold(several, np.diff(ends[cuts]), self.ids(numbers))
        self.new = []

    def ids(self, numbers: np.ndarray) -> np.ndarray:
        """The ids of a sequence of pre-tokens, joined."""
        lengths = self.lengths[numbers]
        ends = np.cumsum(lengths)
        shift = np.repeat(self.starts[numbers] - ends + lengths, lengths)
        return self.flat[shift + np.arange(len(shift))]
