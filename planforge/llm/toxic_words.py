"""What the words of a text show of its toxicity, as numbers for a model to learn from.

Workers load this module alone, without the machine learning library.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np

from planforge.llm.worker_memory import STAGE_BYTES, WordMemory

# Common English insults.
INSULTS = """
    ass asshole bastard bitch bullshit clown coward crap creep cretin cunt dick dimwit disgusting dumb dumbass
    failure fool freak fuck fucking garbage hate idiot idiotic imbecile jerk kill liar loser lunatic moron moronic
    nasty nazi pathetic pig prick psycho retard retarded scum scumbag shit shitty shut slut stupid suck sucks trash
    ugly vermin whore worthless
""".split()
# "You" and "your" in English, French, German and Spanish.
SECOND_PERSON = "you your yours yourself u ur tu te toi ton ta tes vous votre vos du dich dir dein deine ihr euch ti tú tus vosotros usted ustedes".split()
# Lengths of the learned beginnings of words.
BEGINNINGS = (4, 5)
# Words between an insult and a "you" that count as near.
NEAR = 5

_INSULT, _LEARNED, _YOU, _CAPITALS, _OBFUSCATED, _PUNCTUATED, _DIGITS, _LONG = (1 << i for i in range(8))
_LETTERS = re.compile(r"[^\W\d_]+")
# Letters with digits or signs among them, such as st*pid or 1d1ot.
_MASKED = re.compile(r"[^\W\d_]+[\d*@$#!|]+[^\W_]+|[\d@$]+[^\W\d_]+[\d*@$#!|]*[^\W\d_]*")
_SIGNS = re.compile(r"[!?*#$%&@]{2,}")
N_FEATURES = 13


class WordMarks(WordMemory):
    """What each word shows, as bits."""

    def __init__(self, beginnings: Iterable[str]) -> None:
        super().__init__(STAGE_BYTES)
        self._beginnings = frozenset(beginnings)
        self._insults, self._you = frozenset(INSULTS), frozenset(SECOND_PERSON)

    def compute(self, word: str) -> int:
        marks = _CAPITALS * (len(word) > 1 and word.isupper())
        marks |= _OBFUSCATED * bool(_MASKED.search(word)) | _PUNCTUATED * bool(_SIGNS.search(word))
        marks |= _DIGITS * any(c.isdigit() for c in word) | _LONG * (len(word) > 20)
        for part in _LETTERS.findall(word.lower()):
            marks |= _INSULT * (part in self._insults) | _YOU * (part in self._you)
            marks |= _LEARNED * any(len(part) >= n and part[:n] in self._beginnings for n in BEGINNINGS)
        return marks

    def features(self, text: str) -> np.ndarray:
        """Shares of words with each mark, insults and learned words in all and near a "you", the length."""
        self.make_room()
        words = text.split()
        found = np.zeros(N_FEATURES)
        if words:
            marks = np.fromiter(map(self.__getitem__, words), np.uint8, len(words))
            found[:8] = [np.count_nonzero(marks & (1 << bit)) / len(words) for bit in range(8)]
            toxic = np.flatnonzero(marks & (_INSULT | _LEARNED))
            you = np.flatnonzero(marks & _YOU)
            near = np.searchsorted(you, toxic + NEAR, "right") > np.searchsorted(you, toxic - NEAR)
            found[8:] = len(toxic), len(toxic) / len(words), near.sum(), near.sum() / len(words), np.log1p(len(words))
        return found
