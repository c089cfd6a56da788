"""A full-text index over word numbers: suffix order, Burrows-Wheeler transform, wavelet matrix, sampled positions."""

from __future__ import annotations

import numpy as np


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order. Zeros separate pieces; each counts as a symbol of its own, in text order."""
    n, separators = len(text), text == 0
    rank = np.where(separators, np.cumsum(separators) - 1, text.astype(np.int64) + int(separators.sum()))
    width = 1
    while True:
        behind = np.full(n, -1, np.int64)
        behind[: n - width] = rank[width:]
        key = rank * (max(n, int(rank.max())) + 2) + behind + 1
        order = np.argsort(key, kind="stable")
        new = np.empty(n, np.int64)
        new[order] = np.cumsum(np.r_[0, key[order][1:] != key[order][:-1]])
        if new[order[-1]] == n - 1:
            return order
        rank, width = new, width * 2


class WordIndex:
    """Finds word sequences in `text`, an array of word numbers from 1 in which zeros part the pieces.

    `text` must end with a zero. No match crosses a zero.
    """

    def __init__(self, text: np.ndarray, symbols: int, sample_every: int = 8):
        order = suffix_order(text)
        last = text[order - 1]  # the word before each suffix; the zero at the end stands before the first
        self.first_row = np.searchsorted(text[order], np.arange(symbols + 1))
        self._build_wavelets(last, symbols)
        starts = np.r_[True, text[:-1] == 0]
        since = np.arange(len(text)) - np.maximum.accumulate(np.where(starts, np.arange(len(text)), 0))
        sampled = (since % sample_every == 0)[order]
        self.is_sampled, self.positions = sampled, order[sampled].astype(np.int64)
        self.sample_number = np.cumsum(sampled) - 1
        self.last = last

    def _build_wavelets(self, last: np.ndarray, symbols: int) -> None:
        self.levels, self.zeros = [], []
        row, start = last, np.zeros(symbols, np.int64)
        for bit in reversed(range(max(symbols - 1, 1).bit_length())):
            ones = (row >> bit) & 1
            before = np.zeros(len(row) + 1, np.int32)
            np.cumsum(ones, out=before[1:])
            zeros = len(row) - int(before[-1])
            up = (np.arange(symbols) >> bit) & 1
            start = np.where(up, zeros + before[start], start - before[start])
            self.levels.append((bit, before))
            self.zeros.append(zeros)
            row = np.concatenate([row[ones == 0], row[ones == 1]])
        self.start = start

    def rank(self, words: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """How often each word stands before the suffixes in front of the given row."""
        at = rows
        for (bit, before), zeros in zip(self.levels, self.zeros, strict=True):
            ones = before[at]
            at = np.where((words >> bit) & 1, zeros + ones, at - ones)
        return at - self.start[words]

    def search(self, words: np.ndarray, ends: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Backward search of many phrases at once: numbers of those that occur, and their row ranges.

        Phrase i is the stretch of `words` that ends before `ends[i]` and has `lengths[i]` words.
        """
        found = np.arange(len(ends))
        low, high = np.zeros(len(ends), np.int64), np.full(len(ends), len(self.last), np.int64)
        for back in range(1, int(lengths.max(initial=0)) + 1):
            going = np.flatnonzero(lengths[found] >= back)
            if not len(going):
                break
            word = words[ends[found[going]] - back]
            low[going] = self.first_row[word] + self.rank(word, low[going])
            high[going] = self.first_row[word] + self.rank(word, high[going])
            alive = low < high
            found, low, high = found[alive], low[alive], high[alive]
        return found, low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffix rows: step back to the nearest sampled position. Pieces' starts are always sampled."""
        out, at, walking, steps = np.empty(len(rows), np.int64), rows.copy(), np.arange(len(rows)), 0
        while len(walking):
            done = self.is_sampled[at]
            out[walking[done]] = self.positions[self.sample_number[at[done]]] + steps
            at, walking = at[~done], walking[~done]
            words = self.last[at]
            at = self.first_row[words] + self.rank(words, at)
            steps += 1
        return out
