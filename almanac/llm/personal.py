"""Find personal data in whole texts: by fixed forms, and by a trained span model that also
knows other ways to write the same kinds of data."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from heapq import nsmallest

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.llm.personal_patterns import KINDS, Span, pattern_spans
from almanac.llm.spans_model import Weights, decode, train
from almanac.session import read_table

#: Most stretches of text with each kind of data, and most with none, that train the model,
#: chosen by a hash of their text.
TRAINING_STRETCHES = 400
#: Characters on each side of a digit or at sign that can belong to the same data.
REACH = 40
#: Longer stretches train the model in parts of this size; they are searched as a whole.
LONGEST_EXAMPLE = 400
_SIGNS = re.compile(r"[0-9@]+")


def stretches(text: str, longest: int) -> Iterator[tuple[int, int]]:
    """Where digits and at signs stand, with the rest of their words; neighbours are joined
    if only a space, bracket or mark lies between them, up to ``longest`` characters."""
    start = end = -1
    for m in _SIGNS.finditer(text):
        if m.start() < end:
            continue
        left, right = m.start(), m.end()
        while left > max(end, m.start() - REACH, 0) and not text[left - 1].isspace():
            left -= 1
        while right < min(len(text), m.end() + REACH) and not text[right].isspace():
            right += 1
        if start >= 0 and left - end <= 1 and right - start <= longest:
            end = right
            continue
        if start >= 0:
            yield start, end
        start, end = left, right
    if start >= 0:
        yield start, end


def variants(text: str, spans: list[Span]) -> list[tuple[str, list[Span]]]:
    """A labelled stretch, and the same data written otherwise: a phone number without its
    country code, and a card number in groups of four."""
    out = [(text, spans)]
    if len(spans) == 1:
        (start, kind, end) = spans[0]
        told = text[start:end]
        if kind == 3 and (own := re.sub(r"^\+[0-9]+[ -]", "", told)) != told:
            out.append((text[:start] + own + text[end:], [(start, kind, start + len(own))]))
        if kind == 2 and len(told) == 16 and told.isdigit():
            own = ".".join(told[i : i + 4] for i in range(0, 16, 4))
            out.append((text[:start] + own + text[end:], [(start, kind, start + len(own))]))
    return out


def fit(documents: DataFrame, most: int = TRAINING_STRETCHES) -> Weights:
    """Train the span model on different stretches from all texts, labelled by the fixed
    forms: at most ``most`` with each kind of data and as many with none, so a kind that is
    rare among other numbers is learnt too."""

    def collect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # No more than the first of each kind can be chosen, so the rest stay here.
        first: dict[int, dict[str, int]] = {kind: {} for kind in range(-1, len(KINDS))}
        for batch in batches:
            for stretch in {t[a:b] for t in batch["text"] for a, b in stretches(t, LONGEST_EXAMPLE)}:
                order = xxhash.xxh64_intdigest(stretch.encode()) >> 1
                for kind in {kind for _, kind, _ in pattern_spans(stretch)} or {-1}:
                    first[kind][stretch] = order
            first = {kind: dict(nsmallest(most, own.items(), key=_by_hash)) for kind, own in first.items()}
        rows = [(kind, order, stretch) for kind, own in first.items() for stretch, order in own.items()]
        yield pd.DataFrame(rows, columns=["kind", "order", "stretch"])

    texts = documents.where(F.col("text").rlike("[0-9@]")).select("text")
    found = texts.mapInPandas(collect, "kind int, order long, stretch string").distinct().checkpoint()
    chosen: dict[str, int] = {}
    for kind in range(-1, len(KINDS)):
        rows = found.where(F.col("kind") == kind).orderBy("order", "stretch").limit(most)
        chosen |= {r["stretch"]: r["order"] for r in rows.collect()}
    # Kinds alternate in the order of the hashes, as training goes through them one by one.
    return train([v for stretch, _ in sorted(chosen.items(), key=_by_hash) for v in variants(stretch, pattern_spans(stretch))])


def _by_hash(item: tuple[str, int]) -> tuple[int, str]:
    return item[1], item[0]


def personal_spans(text: str, weights: Weights) -> tuple[list[Span], list[Span]]:
    """The spans with a fixed form, and those together with what the model adds beside them."""
    base = pattern_spans(text)
    every, at = list(base), 0
    for start, end in stretches(text, len(text)):
        for a, kind, b in decode(text[start:end], weights):
            while at < len(base) and base[at][2] <= a + start:
                at += 1
            near = base[at : bisect_left(base, (b + start,), at)]
            if all(s[2] <= a + start for s in near):
                every.append((a + start, kind, b + start))
    return base, sorted(every)


def find_personal(documents: DataFrame, weights: Weights) -> DataFrame:
    """doc_id, base and spans of every row with a doc_id: arrays of (start, kind, end) in code
    points, sorted. Null and empty texts have none. Only texts with a digit or an at sign go
    to Python."""
    span = "array<struct<start: int, kind: string, end: int>>"

    @F.pandas_udf(f"base {span}, spans {span}")
    def find(texts: pd.Series) -> pd.DataFrame:
        named = lambda spans: [{"start": a, "kind": KINDS[k], "end": b} for a, k, b in spans]
        both = [([], []) if t is None else personal_spans(t, weights) for t in texts]
        return pd.DataFrame({"base": [named(b) for b, _ in both], "spans": [named(s) for _, s in both]})

    suspect = F.when(F.col("text").rlike("[0-9@]"), F.col("text"))
    found = documents.where("doc_id is not null").select("doc_id", find(suspect).alias("found"))
    return found.select("doc_id", "found.base", "found.spans")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document, with counts of each kind of fixed form."""
    documents = read_table(spark, tables_dir, "documents")
    found = find_personal(documents, fit(documents))
    listed = lambda c: F.array_join(F.transform(c, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))
