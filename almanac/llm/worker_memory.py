"""What Python workers keep between tasks."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import pyarrow as pa

Kept = TypeVar("Kept")
_kept: dict[str, object] = {}


def kept(name: str, make: Callable[[], Kept]) -> Kept:
    """The value made under ``name`` by an earlier task of this worker, or a new one. Making
    one lets go of the others, so caches of jobs that follow each other don't add up."""
    if name not in _kept:
        let_go()
        _kept[name] = make()
    return _kept[name]


def let_go() -> None:
    """Free what earlier tasks of this worker have kept, for a job that needs the room."""
    _kept.clear()
    gc.collect()
    hand_back()


def hand_back() -> None:
    """Return freed memory to the system. Allocators hold on to it otherwise, while an idle worker
    shares its executor's memory with busy ones."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # where the C library has it
        trim(0)


class RecentWords:
    """Values of words, each worked out when it is first needed. About ``most`` words are kept;
    those that haven't been needed for long make room for new ones and are worked out again."""

    def __init__(self, work_out: Callable[[list[str]], Iterable[bytes]], most: int):
        self.work_out, self.most = work_out, most
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def __call__(self, words: list[str]) -> list[bytes]:
        """The value of each of ``words``, no word twice."""
        if 2 * (len(self.recent) + len(words)) > self.most:
            self.older, self.recent = self.recent, {}
        recent, older = self.recent, self.older
        new = [word for word in words if word not in recent]
        recent.update((word, older[word]) for word in new if word in older)
        new = [word for word in new if word not in recent]
        recent.update(zip(new, self.work_out(new), strict=True))
        return [recent[word] for word in words]


def in_groups(texts: Iterable[str], characters: int) -> Iterator[list[str]]:
    """``texts`` in lists of so many characters at most; a longer text is on its own."""
    group, size = [], 0
    for text in texts:
        if group and size + len(text) > characters:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group
