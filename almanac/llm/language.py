"""Language identification with unigram piece models.

Each language has a probability for every piece of a fixed public vocabulary. A text's
score is the sum over all ways to cut it into pieces. No piece crosses white space, so that
sum is a product over words, and a word's factor is worked out once for all its uses."""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.llm.segmentation import Vocabulary, bare
from almanac.llm.tokens import tokenizer_file
from almanac.llm.worker_memory import RecentWords, hand_back, in_groups, kept, let_go
from almanac.session import read_table

UNDETERMINED = "und"
#: About so many documents of each language, chosen by a hash of their ids, train the model.
TRAINING_DOCUMENTS = 400
ROUNDS = 3
#: Pieces that a language never uses count as seen so often.
UNSEEN = 0.05
#: Bytes that a Python worker's cache of word scores takes at most, roughly, and each word's share.
CACHE_BYTES, _WORD_BYTES = 48 << 20, 250
#: Characters of the texts, and words, that are scored at once.
_CHARACTERS_AT_ONCE, _WORDS_AT_ONCE = 1_000_000, 4_000


@dataclass
class LanguageModel:
    """Piece probabilities: one row for each piece of the vocabulary, one column for each
    language. Its size depends on those two alone."""

    path: str
    languages: list[str]
    probability: np.ndarray
    name: str = field(default_factory=lambda: uuid.uuid4().hex)

    def score_words(self, words: list[str]) -> np.ndarray:
        """Log probability of each word in each language, 0 for words without letters."""
        cut = [bare(w) for w in words]
        total = np.zeros((len(words), len(self.languages)))
        if found := dict.fromkeys(filter(None, cut)):
            vocabulary = Vocabulary.shared(self.path)
            scores = vocabulary.lattice(list(found)).log_probability(vocabulary.scaled(self.probability))
            row = dict(zip(found, range(len(found)), strict=True))
            total[[i for i, w in enumerate(cut) if w]] = scores[[row[w] for w in cut if w]]
        return total

    def score_texts(self, texts: list[str]) -> np.ndarray:
        """Log probability of each whole text, which must hold a word, in each language."""
        scores = kept(f"scores of {self.name}", lambda: RecentWords(self._packed_scores, CACHE_BYTES // _WORD_BYTES))
        totals = [np.zeros((0, len(self.languages)))]
        for group in in_groups(texts, _CHARACTERS_AT_ONCE):
            words = pc.utf8_split_whitespace(pc.utf8_lower(pa.array(group, pa.large_string())))
            coded = words.flatten().dictionary_encode()
            table = np.frombuffer(b"".join(scores(coded.dictionary.to_pylist()))).reshape(-1, len(self.languages))
            starts = words.offsets.to_numpy()[:-1] - words.offsets[0].as_py()
            totals.append(np.add.reduceat(table[coded.indices.to_numpy()], starts))
        return np.concatenate(totals)

    def _packed_scores(self, words: list[str]) -> Iterator[bytes]:
        for at in range(0, len(words), _WORDS_AT_ONCE):
            yield from map(np.ndarray.tobytes, self.score_words(words[at : at + _WORDS_AT_ONCE]))

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its share of the probability; ``und``
        with score 0 for texts that are null or have no letter."""
        readable = [t is not None and any(map(str.isalpha, t)) for t in texts]
        language, score = [UNDETERMINED] * len(texts), np.zeros(len(texts))
        at = np.flatnonzero(readable) if self.languages else []
        if len(at):
            total = self.score_texts([texts[i] for i in at])
            likelihood = np.exp(total - total.max(axis=1, keepdims=True))
            score[at] = 1 / likelihood.sum(axis=1)
            for i, best in zip(at, total.argmax(axis=1), strict=True):
                language[i] = self.languages[best]
        return language, score


def fit(labelled: DataFrame, vocabulary_path: str, documents: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Learn piece probabilities by expectation maximisation from rows of doc_id, text and
    lang; rows with a null text or lang are left out.

    ``documents`` bounds the sample for each language: a document is used if the hash of its
    id lies below the language's rate, so every run uses the same ones. Executors work out
    the expected piece counts; the driver gets one sum for each piece and language."""
    rows = labelled.where("text is not null and lang is not null")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(counts)
    vocabulary = Vocabulary.shared(vocabulary_path)
    probability = np.full((len(vocabulary.pieces), len(languages)), 1 / len(vocabulary.pieces))
    if not languages:
        return LanguageModel(vocabulary_path, [], probability)
    rates = F.create_map(*chain.from_iterable((F.lit(k), F.lit(documents / n)) for k, n in counts.items()))
    share = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003
    words = (
        rows.where(share < rates[F.col("lang")])
        .select("lang", F.explode(F.split(F.lower("text"), r"\s+")).alias("word"))
        .groupBy("lang", "word")
        .agg(F.count("*").alias("n"))
        .checkpoint()
    )
    for _ in range(ROUNDS):
        sums = words.mapInPandas(_expected_counts(vocabulary_path, languages, probability), "piece int, lang int, n double")
        seen = np.full(probability.shape, UNSEEN)
        for piece, lang, n in sums.groupBy("piece", "lang").agg(F.sum("n").alias("n")).toPandas().itertuples(index=False):
            seen[piece, lang] += n
        probability = seen / seen.sum(axis=0)
    return LanguageModel(vocabulary_path, languages, probability)


def _expected_counts(path: str, languages: list[str], probability: np.ndarray):
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        let_go()
        vocabulary = Vocabulary.shared(path)
        scaled = vocabulary.scaled(probability)
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                k = languages.index(lang)
                uses = Counter()
                for word, n in zip(rows["word"], rows["n"], strict=True):
                    if own := bare(word):
                        uses[own] += n
                if not uses:
                    continue
                own, lattice = scaled[:, [k]], vocabulary.lattice(list(uses))
                alpha, factor = lattice.forward(own)
                alpha, beta, factor = alpha[:, 0], lattice.backward(own, factor)[:, 0], factor[:, 0]
                weight = np.repeat(np.array(list(uses.values())) / alpha[lattice.last], lattice.lengths + 1)
                share = alpha[lattice.start] * own[lattice.piece, 0] * beta[lattice.end] * weight[lattice.end]
                share *= np.exp(factor[lattice.start] - factor[lattice.end])
                total = np.bincount(lattice.piece, share, len(own))
                used = np.flatnonzero(total)
                yield pd.DataFrame({"piece": used, "lang": k, "n": total[used]})

    return count


def guess(text: str, model: LanguageModel) -> Column:
    """A struct of lang_pred and score (0 to 1) for the whole text in column ``text``. Texts
    that are null or without letters get ``und`` and 0, as do all if the model has learnt no
    language."""

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        language, score = model.predict(texts.tolist())
        hand_back()
        return pd.DataFrame({"lang_pred": pd.Series(language, dtype=object), "score": score})

    return predict(text)


def held_out() -> F.Column:
    """Whether a document is kept out of training, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def fitted(documents: DataFrame) -> LanguageModel:
    """A model learnt from the labelled documents that aren't held out."""
    return fit(documents.where(~held_out()), tokenizer_file("piece_bpe_32k.model"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of every document with a model of those that aren't held out."""
    documents = read_table(spark, tables_dir, "documents")
    guessed = documents.select("doc_id", held_out().alias("held_out"), guess("text", fitted(documents)).alias("guess"))
    return guessed.select("doc_id", "held_out", "guess.lang_pred", "guess.score")
