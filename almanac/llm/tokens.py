"""Token ids of whole texts from a public vocabulary file, word by word."""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from almanac.llm.worker_memory import RecentWords, in_groups, kept

#: Bytes that a Python worker's cache of words takes at most, roughly. New words push out those
#: that haven't occurred for long, so the ids never depend on this number.
CACHE_BYTES = 128 << 20
#: What a word takes in it, with its ids.
_WORD_BYTES = 190
#: Texts of so many characters are encoded at once for each byte of the cache, since encoding
#: takes a multiple of them in memory; a longer text is on its own.
_CHARACTERS_A_BYTE = 1 / 32
_MARKS = ".,"
#: Letters and perhaps a mark, which the tokenizer always takes apart. One capital is left out, since
#: it becomes a letter and an accent, which the tokenizer joins to the mark.
_MARKED = r"^\p{L}+[.,]?$"
_DOTTED_CAPITAL = "İ"
#: Plain words that are encoded as one text.
_WORDS_AT_ONCE = 500


def tokenizer_file(name: str) -> str:
    """The path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class _Sequences:
    """Sequences of ids, one after another."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        self.ids, self.lengths, self.ends = ids, lengths, np.cumsum(lengths)

    def joined(self, chosen: np.ndarray, size: int) -> _Sequences:
        """New sequences, each made of the next ``size`` of the ``chosen`` ones."""
        lengths = self.lengths[chosen]
        ends = np.cumsum(lengths)
        moved = np.repeat(self.ends[chosen] - ends, lengths)
        return _Sequences(self.ids[np.arange(len(moved)) + moved], lengths.reshape(-1, size).sum(axis=1))


class WordEncoder:
    """Ids of texts for vocabularies whose tokens never cross a space or line feed and
    drop both, so that a text's ids are its words' ids one after another. Each distinct word is
    looked up once for many texts, and an upper-case or marked form reuses its plain word."""

    def __init__(self, path: str, cache_bytes: int = CACHE_BYTES):
        self.tokenizer = Tokenizer.from_file(path)
        self.word_ids = RecentWords(self._work_out, cache_bytes // _WORD_BYTES)
        self.characters_at_once = int(cache_bytes * _CHARACTERS_A_BYTE)

    @classmethod
    def shared(cls, path: str, cache_bytes: int = CACHE_BYTES) -> WordEncoder:
        """One encoder for each file, size and Python worker, kept between tasks."""
        return kept(f"{cache_bytes} bytes of words of {path}", lambda: cls(path, cache_bytes))

    def _work_out(self, words: list[str]) -> list[bytes]:
        plain = [word for word in words if word.isalpha() and _DOTTED_CAPITAL not in word]
        found = {}
        for at in range(0, len(plain), _WORDS_AT_ONCE):
            found.update(self._plain_ids(plain[at : at + _WORDS_AT_ONCE]))
        found.update(self._single_ids([word for word in words if word not in found]))
        return [found[word] for word in words]

    def _single_ids(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        encoded = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return ((word, array("I", e.ids).tobytes()) for word, e in zip(words, encoded, strict=True))

    def _plain_ids(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """The ids of words of letters, which cost less as one text."""
        text = self.tokenizer.encode(" ".join(words), add_special_tokens=False)
        ids, owners = array("I", text.ids).tobytes(), np.array(text.word_ids)
        cuts = [0, *(4 * (np.flatnonzero(np.diff(owners)) + 1)).tolist(), len(ids)]
        if len(cuts) != len(words) + 1:  # the tokenizer sees other words here
            return self._single_ids(words)
        return ((word, ids[start:end]) for word, start, end in zip(words, cuts[:-1], cuts[1:], strict=True))

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        for group in in_groups(texts, self.characters_at_once):
            yield from self._encode(group)

    def _encode(self, texts: list[str]) -> Iterator[bytes]:
        split = pc.split_pattern(pc.replace_substring(pa.array(texts, pa.large_string()), "\n", " "), " ")
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary
        marked = pc.and_not(pc.match_substring_regex(words, _MARKED), pc.match_substring(words, _DOTTED_CAPITAL))
        stems = pc.if_else(marked, pc.utf8_rtrim(words, _MARKS), words)
        stems = pc.if_else(pc.and_(marked, pc.string_is_ascii(stems)), pc.ascii_lower(stems), stems).dictionary_encode()
        ids = self.word_ids([*stems.dictionary.to_pylist(), *_MARKS, ""])
        # Each word is its stem and a mark, or nothing in the mark's place.
        marks = np.full(len(words), len(ids) - 1)
        for i, mark in enumerate(_MARKS):
            marks[pc.and_(marked, pc.ends_with(words, mark)).to_numpy(zero_copy_only=False)] = len(ids) - 1 - len(_MARKS) + i
        known = _Sequences(np.frombuffer(b"".join(ids), "<u4"), np.fromiter(map(len, ids), np.int64, len(ids)) // 4)
        known = known.joined(np.stack([stems.indices.to_numpy(), marks], axis=1).ravel(), 2)
        found = known.joined(coded.indices.to_numpy(), 1)
        ends = np.concatenate([[0], found.ends])[split.offsets.to_numpy() - split.offsets[0].as_py()]
        for start, end in zip(ends[:-1], ends[1:], strict=True):
            yield found.ids[start:end].tobytes()
