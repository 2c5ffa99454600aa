"""License texts in documents, found by templates with optional and replaceable regions.

Each template is compiled into an automaton over words. It accepts a run of
words if all mandatory wording stands there exactly and in order.
"""

from __future__ import annotations

import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from marquee.llm.license_templates import TEMPLATES
from marquee.llm.textarrays import add_columns
from marquee.session import read_table

#: Phrases that name a license, and its label.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
#: Lower-cases A-Z and turns all but digits, letters and bytes beyond ASCII into spaces.
_PLAIN = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())
#: Score of a document that only names a license.
NAMED = 0.5


class Automaton:
    """A template as numbered states: the words that lead on, and states that may be skipped to."""

    def __init__(self, template: str):
        self.steps: list[dict[bytes | None, int]] = [{}]
        self.skips: list[list[int]] = [[]]
        opened = []
        for part in re.findall(r"<<optional>>|<<end>>|<<any \d+>>|[^\s<]+", template):
            last = len(self.steps) - 1
            if part == "<<optional>>":
                self._state()
                self.skips[last].append(last + 1)
                opened.append(last)
            elif part == "<<end>>":
                self._state()
                self.skips[last].append(last + 1)
                self.skips[opened.pop()].append(last + 1)
            elif part.startswith("<<any"):
                end = last + int(part[6:-2])
                for state in range(last, end):
                    self.steps[state][None] = self._state()
                    self.skips[state].append(end)
            else:
                self.steps[last][part.encode()] = self._state()
        self.final = len(self.steps) - 1
        self.starts = {word for state in self._reach({0}) for word in self.steps[state]}

    def _state(self) -> int:
        self.steps.append({})
        self.skips.append([])
        return len(self.steps) - 1

    def _reach(self, states: set[int]) -> set[int]:
        todo = list(states)
        while todo:
            for state in self.skips[todo.pop()]:
                if state not in states:
                    states.add(state)
                    todo.append(state)
        return states

    def match(self, words: list[bytes], start: int) -> int | None:
        """The end of the longest accepted run of words from ``start``."""
        states, end = self._reach({0}), None
        for place in range(start, len(words) + 1):
            if self.final in states:
                end = place
            if place == len(words) or not states:
                break
            word = words[place]
            states = self._reach({s[w] for s in map(self.steps.__getitem__, states) for w in (word, None) if w in s})
        return end


@lru_cache(maxsize=1)
def _automata() -> dict[str, Automaton]:
    return {label: Automaton(text) for label, text in TEMPLATES.items()}


@lru_cache(maxsize=1)
def _starts() -> set[bytes]:
    """All words that a template can begin with."""
    return set().union(*(automaton.starts for automaton in _automata().values()))


def _places(phrase: bytes, line: bytes) -> list[int]:
    """Numbers of the words at which ``phrase`` stands in words joined and framed by spaces."""
    out, at, seen, done = [], line.find(b" " + phrase + b" "), 0, 0
    while at >= 0:
        seen += line.count(b" ", done, at)
        done = at
        out.append(seen)
        at = line.find(b" " + phrase + b" ", at + 1)
    return out


def scan_text(text: bytes) -> tuple:
    """Word count, places of license names, labels and score of one text."""
    words = text.translate(_PLAIN).split(b" ")
    words = [w for w in words if w] if b"" in words else words
    line = b" " + b" ".join(words) + b" "
    found = {label: _places(phrase.encode(), line) for phrase, label in PHRASES.items()}
    places = [p for each in found.values() for p in each]
    base = sorted(label for label, each in found.items() if each)
    full, begins = set(), {word: _places(word, line) for word in _starts() if b" " + word + b" " in line}
    for label, automaton in _automata().items():
        if any(automaton.match(words, p) is not None for word in automaton.starts & begins.keys() for p in begins[word]):
            full.add(label)
    score = 1.0 if full else NAMED if base else 0.0
    bounds = (min(places), max(places)) if places else (None, None)
    return len(words), len(places), *bounds, ",".join(base), ",".join(sorted({*base, *full})), score


SCHEMA = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"


def _scan(texts: pa.Array) -> list[pa.Array]:
    rows = [scan_text((x or "").encode()) for x in texts.to_pylist()]
    kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
    return [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)]


def scan_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the licenses that each whole text names or holds.

    ``n_base`` counts the places where the name of a license stands, from
    ``first_word`` to ``last_word``. ``labels`` adds the templates whose
    mandatory wording stands in the text. ``score`` is 1 if one does, 0.5 if a
    license is only named, else 0. A null text is empty: no words, null places.
    Input columns named like a new one are replaced.
    """
    return add_columns(docs, text, SCHEMA, _scan)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses of every document."""
    return scan_licenses(read_table(spark, folder, "documents").select("doc_id", "text")).drop("text")
