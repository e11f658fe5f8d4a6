"""Encoding texts through their distinct words.

Byte-level tokenizers never join text across the start of a word, so a text's
ids are its words' ids in a row.  The words of many texts are cut and compared
as slices of one buffer; only distinct ones are encoded, and every worker
remembers the ids of those that it met.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

#: Bytes of words that a worker remembers before it starts anew.
KNOWN_BYTES = 64 << 20
#: What a remembered word costs beside its own bytes, roughly.
_WORD_COST = 150

# Classes of bytes: ASCII white space, marks, digits and letters, and first bytes
# of characters that are never white space.
_SPACE, _MARK, _DIGIT, _LETTER, _FIRST = 1, 2, 3, 4, 5
_CLASS = np.zeros(256, np.uint8)
_CLASS[[0x20, *range(0x09, 0x0E)]] = _SPACE
_CLASS[0x21:0x7F] = _MARK
_CLASS[0x30:0x3A] = _DIGIT
_CLASS[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = _LETTER
_CLASS[[*range(0xC3, 0xE1), *range(0xE4, 0xF5)]] = _FIRST


def within(count: np.ndarray) -> np.ndarray:
    """0, 1, ... within each of the given counts."""
    return np.arange(int(count.sum())) - np.repeat(np.cumsum(count) - count, count)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each begins and the last
    ends; null is the empty text."""
    column = texts.cast(pa.large_string()).fill_null("")
    at = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    return data[at[0] : at[-1]], at - at[0]


def word_starts(data: np.ndarray) -> np.ndarray:
    """Marks bytes at which a word begins, with the space before it, or at
    which punctuation after a word does.  Where other white space than ASCII's
    may be involved nothing is marked, so that words there stay whole."""
    kind = _CLASS[data]
    this, following = kind[:-1], kind[1:]
    # The last white space before a word stands apart from what precedes it,
    # and joins the word only if it is a space.
    last = (this == _SPACE) & (following >= _MARK)
    marks = np.append(last, False)[: len(data)]
    marks[1:] |= last & (data[:-1] != 0x20) | (this == _LETTER) & ((following == _SPACE) | (following == _MARK))
    return marks


class WordEncoder:
    """Encodes texts with ``encode``, which gets distinct words and returns
    the ids of all of them in a row and how many each has."""

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        self.encode_words = encode
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.size = 0
        self.ids, self.begin = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's begin and the
        last one's end."""
        data, at = utf8(texts)
        marks = word_starts(data)
        marks[at[at < len(data)]] = True
        starts = np.flatnonzero(marks)
        cuts = pa.py_buffer(np.append(starts, len(data)))
        words = pa.LargeStringArray.from_buffers(len(starts), cuts, pa.py_buffer(data)).dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        if new := [w for w in distinct if w not in self.known]:
            ids, count = self.encode_words(new)
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.size += sum(map(len, new)) + _WORD_COST * len(new)
            self.begin = np.concatenate((self.begin, self.begin[-1] + np.cumsum(count)))
            self.ids = np.concatenate((self.ids, ids))
        place = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))
        word = place[words.indices.to_numpy()]
        begin = self.begin[word]
        count = self.begin[word + 1] - begin
        ends = np.concatenate(([0], np.cumsum(count)))
        ids = self.ids[np.repeat(begin - ends[:-1], count) + np.arange(ends[-1])]
        if self.size > KNOWN_BYTES:
            self._forget()
        return ids, ends[np.searchsorted(starts, at)]


def column_groups(column: pa.Array, size: int = 1 << 21) -> Iterator[pa.Array]:
    """Successive slices of a text column, of about ``size`` bytes or one text."""
    _, at = utf8(column)
    done = 0
    while done < len(column):
        end = max(done + 1, int(np.searchsorted(at, at[done] + size, "right")) - 1)
        yield column[done:end]
        done = end


def text_groups(column: pa.Array, size: int = 1 << 22) -> Iterator[list[str]]:
    """The texts of a column, about ``size`` characters at a time; null is
    the empty text."""
    held, chars = [], 0
    for value in column:
        held.append(value.as_py() or "")
        chars += len(held[-1])
        if chars >= size:
            yield held
            held, chars = [], 0
    if held:
        yield held
