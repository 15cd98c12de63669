"""What a Python worker keeps from task to task: one tool, and results for words within a bound of bytes."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from sys import getsizeof
from typing import Any

# A worker forgets remembered words beyond this size.
REMEMBERED_BYTES = 128 << 20
# The same where stages follow each other in one job: an executor then has more workers, beside a heap that has grown.
STAGE_BYTES = REMEMBERED_BYTES // 2
# What a dictionary needs for one entry, at most.
ENTRY_BYTES = 100

_kept: tuple[tuple, Any] | None = None


def keep_tool(make: Callable, *arguments: Any) -> Any:
    """``make(*arguments)``, made once for successive tasks; the tool that was kept before is released."""
    global _kept
    if _kept is None or _kept[0] != (make, arguments):
        _kept = None
        _kept = (make, arguments), make(*arguments)
    return _kept[1]


def release_tool(but: Callable | None = None) -> None:
    """Free the kept tool before other work, unless ``but`` made it."""
    global _kept
    if _kept is not None and _kept[0][0] is not but:
        _kept = None


class WordMemory(dict):
    """Results by word.  Call ``make_room`` between batches: beyond the bound it forgets the words that came last.

    Common words come early, so the first half of the bound stays theirs, and the
    many rare ones that follow make room.
    """

    def __init__(self, limit: int | None = None, beside: int = 0) -> None:
        """``beside``: bytes that the owner keeps for each word outside this dictionary."""
        super().__init__()
        self._limit, self._entry, self.bytes = limit or REMEMBERED_BYTES, ENTRY_BYTES + beside, 0

    def _size(self, word: str, result: Any) -> int:
        return getsizeof(word) + getsizeof(result) + self._entry

    def remember(self, words: Iterable[str], results: Iterable[Any]) -> None:
        for word, result in zip(words, results):
            self[word] = result
            self.bytes += self._size(word, result)

    def __missing__(self, word: str) -> Any:
        """Work the result out, in memories that can."""
        result = self[word] = self.compute(word)
        self.bytes += self._size(word, result)
        return result

    def compute(self, word: str) -> Any:
        raise KeyError(word)

    def make_room(self) -> None:
        if self.bytes <= self._limit:
            return
        first, self.bytes = {}, 0
        for word, result in self.items():
            if self.bytes + self._size(word, result) > self._limit // 2:
                break
            first[word] = result
            self.bytes += self._size(word, result)
        self.clear()
        self.update(first)
