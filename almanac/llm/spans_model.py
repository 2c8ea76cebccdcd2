"""A semi-Markov conditional random field over short stretches of text.

A stretch is cut into segments: entities of up to ``LONGEST`` tokens with a kind, and single
tokens outside. Features describe a whole segment, such as its groups of digits, so
boundaries and kinds are chosen together by dynamic programming."""

from __future__ import annotations

import re
from array import array
from collections import defaultdict
from collections.abc import Iterator

import numpy as np

from almanac.llm.personal_patterns import Span, digits_of, luhn

LONGEST = 16
ROUNDS = 4
STEP = 0.3
_TOKEN = re.compile(r"[^\W\d_]{1,64}|[0-9]{1,64}|[^\s]")
Weights = dict[tuple[int, str], float]


def segment_features(text: str, start: int, end: int) -> list[str]:
    """What the field knows of a segment as a whole and of its borders."""
    span = text[start:end]
    groups = re.findall("[0-9]+", span)
    digits = digits_of(span)
    shape = re.sub("[0-9]+", "9", re.sub(r"[^\W\d_]+", "a", span))
    before, after = text[max(0, start - 1) : start], text[end : end + 1]
    checked = len(digits) > 11 and luhn(digits)
    return [
        "any",
        f"shape {shape if len(shape) < 16 else 'long'}",
        f"digits {min(len(digits), 20)} check {checked} letters {'a' in shape}",
        f"groups {'-'.join(str(len(g)) for g in groups) if len(groups) < 6 else 'many'} letters {'a' in shape}",
        f"at {span.count('@')} point after it {'.' in span.partition('@')[2]}",
        f"bytes {len(groups) == 4 and all(len(g) < 4 and int(g) < 256 for g in groups)} points {min(span.count('.'), 4)}",
        f"glued {before.isalnum() or before in ('@', '+', '.', '-') and before != ''} {after.isalnum() or after == '@'}",
    ]


def possible_kinds(span: str) -> list[int]:
    """Kinds that a segment can have: an address needs its at sign or four numbers, a card 12
    to 19 digits and a phone 7 to 15."""
    count = len(digits_of(span))
    fits = (span.count("@") == 1, count >= 4 and len(re.findall("[0-9]+", span)) == 4, 12 <= count <= 19, 7 <= count <= 15 and "@" not in span)
    return [kind for kind, fit in enumerate(fits) if fit]


def token_borders(text: str) -> tuple[array, array]:
    """Where the tokens of a text start and end."""
    starts, ends = array("q"), array("q")
    for m in _TOKEN.finditer(text):
        starts.append(m.start())
        ends.append(m.end())
    return starts, ends


def segments(text: str, starts: array, ends: array) -> Iterator[tuple[int, int, int, list[str]]]:
    """All segments by their first token: token indexes, kind and features."""
    for i, start in enumerate(starts):
        for j in range(i, min(i + LONGEST, len(starts))):
            kinds = possible_kinds(text[start : ends[j]])
            if j == i:
                kinds = [-1, *kinds]
            if kinds:
                features = segment_features(text, start, ends[j])
                for kind in kinds:
                    yield i, j + 1, kind, features


def score_of(kind: int, features: list[str], weights: Weights) -> float:
    return sum(weights.get((kind, f), 0.0) for f in features)


class Stretch:
    """A stretch of text with all its segments."""

    def __init__(self, text: str):
        self.starts, self.ends = token_borders(text)
        self.segments = list(segments(text, self.starts, self.ends))

    def scores(self, weights: Weights) -> list[float]:
        return [score_of(kind, features, weights) for _, _, kind, features in self.segments]


def decode(text: str, weights: Weights) -> list[Span]:
    """The entities of the segmentation with the highest score. Segments are scored as they
    come up and not kept, so the text can be long."""
    starts, ends = token_borders(text)
    n = len(starts)
    best, length, kinds = array("d", [0.0]) + array("d", [-np.inf]) * n, array("b", [0]) * (n + 1), array("b", [-1]) * (n + 1)
    for i, j, kind, features in segments(text, starts, ends):
        score = best[i] + score_of(kind, features, weights)
        if score > best[j]:
            best[j], length[j], kinds[j] = score, j - i, kind
    found, at = [], n
    while at:
        i = at - length[at]
        if kinds[at] >= 0:
            found.append((starts[i], kinds[at], ends[at - 1]))
        at = i
    return found[::-1]


def train(examples: list[tuple[str, list[Span]]]) -> Weights:
    """Maximise the likelihood of labelled stretches by gradient steps. Labelled spans that
    don't fall on token borders leave their example out."""
    weights: Weights = defaultdict(float)
    ready = []
    for text, spans in examples:
        stretch = Stretch(text)
        starts, ends = {s: i for i, s in enumerate(stretch.starts)}, {e: i + 1 for i, e in enumerate(stretch.ends)}
        if all(s in starts and e in ends and ends[e] - starts[s] <= LONGEST for s, _, e in spans):
            gold = {(starts[s], ends[e], kind) for s, kind, e in spans}
            inside = {t for i, j, _ in gold for t in range(i, j)}
            ready.append((stretch, gold | {(t, t + 1, -1) for t in range(len(stretch.starts)) if t not in inside}))
    for nth in range(ROUNDS):
        for stretch, gold in ready:
            scores, n = stretch.scores(weights), len(stretch.starts)
            ahead, behind = np.full(n + 1, -np.inf), np.full(n + 1, -np.inf)
            ahead[0] = behind[n] = 0
            for (i, j, _, _), score in zip(stretch.segments, scores, strict=True):
                ahead[j] = np.logaddexp(ahead[j], ahead[i] + score)
            for (i, j, _, _), score in zip(reversed(stretch.segments), reversed(scores), strict=True):
                behind[i] = np.logaddexp(behind[i], behind[j] + score)
            for (i, j, kind, features), score in zip(stretch.segments, scores, strict=True):
                change = ((i, j, kind) in gold) - np.exp(ahead[i] + score + behind[j] - ahead[n])
                if abs(change) > 1e-3:
                    for f in features:
                        weights[kind, f] += STEP / (1 + nth) * float(change)
    return dict(weights)
