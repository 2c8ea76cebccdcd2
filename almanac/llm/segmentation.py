"""Sums over all segmentations of words into pieces of a fixed vocabulary."""

from __future__ import annotations

from itertools import chain

import ahocorasick
import numpy as np
from sentencepiece import SentencePieceProcessor

WORD_START = "▁"
#: Sums are brought back into range after so many characters of a word.
RESCALED = 32
#: Probability of a character that no piece covers, in any language.
UNKNOWN = 1e-9
#: Each character multiplies probabilities by this much, which keeps them in range.
SCALE = 30.0

_vocabularies: dict[str, Vocabulary] = {}


class Lattice:
    """All pieces found in a list of words. Positions count through the words one after
    another; each word has one position before its first character and one after each."""

    def __init__(self, vocabulary: Vocabulary, words: list[str]):
        marked = [WORD_START + w for w in words]
        lengths = np.fromiter(map(len, marked), np.int64, len(marked)) + 1
        self.last = np.cumsum(lengths) - 1
        self.first = self.last - lengths + 1
        self.lengths = lengths - 1
        found = np.fromiter(chain.from_iterable(vocabulary.automaton.iter("\n".join(marked))), np.int64).reshape(-1, 2)
        self.piece, self.end = found[:, 1], found[:, 0] + 1
        self.start = self.end - vocabulary.length[self.piece]
        depth = np.arange(lengths.sum()) - np.repeat(self.first, lengths)
        order = np.argsort(depth[self.end], kind="stable")
        self.by_end = np.split(order, np.searchsorted(depth[self.end][order], np.arange(1, lengths.max(initial=1))))[1:]
        self.at = np.split(np.argsort(depth, kind="stable"), np.cumsum(np.bincount(depth)))[1:-1]

    def forward(self, probability: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each position and language, the summed probability of all ways to reach it,
        divided by a factor that keeps it in range, and the log of that factor."""
        alpha = np.zeros((self.last[-1] + 1, probability.shape[1]))
        factor = np.zeros_like(alpha)
        alpha[self.first] = 1
        for depth, (at, pieces) in enumerate(zip(self.at, self.by_end, strict=True), 1):
            start, end = self.start[pieces], self.end[pieces]
            one, ways = alpha[at - 1] * (UNKNOWN * SCALE), alpha[start] * probability[self.piece[pieces]]
            if depth > RESCALED:
                factor[at] = factor[at - 1] + (np.log(alpha[at - 1]) if depth % RESCALED == 1 else 0)
                one *= np.exp(factor[at - 1] - factor[at])
                ways *= np.exp(factor[start] - factor[end])
            alpha[at] = one
            _add(alpha, end, ways)
        return alpha, factor

    def backward(self, probability: np.ndarray, factor: np.ndarray) -> np.ndarray:
        """For each position and language, the summed probability of all ways from it to its
        word's end, multiplied by the position's factor and divided by the end's."""
        beta = np.zeros((self.last[-1] + 1, probability.shape[1]))
        beta[self.last] = 1
        for at, pieces in zip(reversed(self.at), reversed(self.by_end), strict=True):
            start, end = self.start[pieces], self.end[pieces]
            beta[at - 1] += beta[at] * (UNKNOWN * SCALE) * np.exp(factor[at - 1] - factor[at])
            _add(beta, start, beta[end] * probability[self.piece[pieces]] * np.exp(factor[start] - factor[end]))
        return beta

    def log_probability(self, probability: np.ndarray) -> np.ndarray:
        """For each word and language, the log of the sum over all its segmentations."""
        alpha, factor = self.forward(probability)
        return np.log(alpha[self.last]) + factor[self.last] - self.lengths[:, None] * np.log(SCALE)


def _add(to: np.ndarray, at: np.ndarray, values: np.ndarray) -> None:
    for k in range(to.shape[1]):
        np.add.at(to[:, k], at, values[:, k])


class Vocabulary:
    """The pieces of a sentencepiece model and an automaton that finds them in words."""

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        self.pieces = [
            model.id_to_piece(i)
            for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
        ]
        self.length = np.array([len(p) for p in self.pieces])
        self.automaton = ahocorasick.Automaton()
        for i, piece in enumerate(self.pieces):
            self.automaton.add_word(piece, i)
        self.automaton.make_automaton()

    @classmethod
    def shared(cls, path: str) -> Vocabulary:
        """One vocabulary for each file and Python worker, kept between tasks."""
        if path not in _vocabularies:
            _vocabularies[path] = cls(path)
        return _vocabularies[path]

    def scaled(self, probability: np.ndarray) -> np.ndarray:
        return probability * (SCALE ** self.length)[:, None]

    def lattice(self, words: list[str]) -> Lattice:
        return Lattice(self, words)


def bare(word: str) -> str:
    """A word without the punctuation around it; empty if it has no letter."""
    word = word.strip(".,;:!?\"'()[]{}<>|-_*#/")
    return word if any(map(str.isalpha, word)) else ""
