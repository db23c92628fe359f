"""License texts: templates with optional and replaceable regions, matched as token automata.

Template markup: ``[[ ... ]]`` is optional wording and may nest, ``{{n}}`` stands for up
to n words of any kind, such as a name or a year.  All other words are
mandatory and must follow each other exactly.  A template compiles to an
automaton over words; a text is scanned for every place where it accepts.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from tidewater.llm.license_texts import LICENSES, MENTIONS, NOTICES
from tidewater.llm.work import map_rows

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({c: c + 32 for c in range(65, 91)})

#: Short phrases whose places are counted, by label.
PHRASES = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}

#: Whole licenses, notices and mentions in the markup above, by label.
TEMPLATES = LICENSES | NOTICES | MENTIONS


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").translate(LOWER))


@dataclass
class Automaton:
    """States are numbers; ``step`` maps a state's next words, ``free`` those that any word leads to."""
    label: str
    step: list[dict[str, set[int]]] = field(default_factory=lambda: [{}])
    free: list[set[int]] = field(default_factory=lambda: [set()])
    skip: list[set[int]] = field(default_factory=lambda: [set()])
    accept: int = 0

    def state(self) -> int:
        self.step.append({})
        self.free.append(set())
        self.skip.append(set())
        return len(self.step) - 1

    def reach(self, states: set[int]) -> set[int]:
        """``states`` with all that optional regions let follow at once."""
        found, todo = set(states), list(states)
        while todo:
            for s in self.skip[todo.pop()] - found:
                found.add(s)
                todo.append(s)
        return found

    def first_words(self) -> tuple[set[str], bool]:
        start = self.reach({0})
        return {w for s in start for w in self.step[s]}, any(self.free[s] for s in start)

    def match(self, words: list[str], at: int) -> int | None:
        """End of the shortest match that starts at word ``at``; None without one."""
        states = self.reach({0})
        for i in range(at, len(words)):
            states = self.reach({t for s in states for t in self.step[s].get(words[i], set()) | self.free[s]})
            if self.accept in states:
                return i + 1
            if not states:
                break
        return None


def compile_template(label: str, template: str) -> Automaton:
    """Turn template markup into an automaton; raises ValueError on unbalanced regions or no mandatory word."""
    made, here, opened, fixed = Automaton(label), 0, [], False
    for part in re.findall(r"\[\[|\]\]|\{\{\d+\}\}|[^\s\[\]{}]+", template):
        if part == "[[":
            opened.append(here)
        elif part == "]]":
            if not opened:
                raise ValueError(f"{label}: optional region closed but not opened")
            made.skip[opened.pop()].add(here)
        elif part.startswith("{{"):
            begin, ends = here, [here]
            for _ in range(int(part[2:-2])):
                there = made.state()
                made.free[here].add(there)
                here = there
                ends.append(here)
            here = made.state()
            for end in ends if begin != here else ():
                made.skip[end].add(here)
        else:
            for word in words_of(part):
                there = made.state()
                made.step[here].setdefault(word, set()).add(there)
                here, fixed = there, fixed or not opened
    if opened or not fixed:
        raise ValueError(f"{label}: " + ("optional region not closed" if opened else "no mandatory word"))
    made.accept = here
    return made


class LicenseMatcher:
    """Scans texts for phrases, whose places count, and for whole templates."""

    def __init__(self, phrases: dict[str, str] = PHRASES, templates: dict[str, str] = TEMPLATES) -> None:
        self.by_word: dict[str, list[tuple[Automaton, bool]]] = defaultdict(list)
        for source, counted in ((phrases, True), (templates, False)):
            for label, template in source.items():
                # A template that opens with replaceable words is found from its first fixed word on.
                automaton = compile_template(label, re.sub(r"^(\s*\{\{\d+\}\})+", "", template))
                for word in automaton.first_words()[0]:
                    self.by_word[word].append((automaton, counted))

    def scan(self, text: str | None) -> tuple[int, list[int], set[str], set[str], float]:
        """Word count, starts of phrases, phrase labels, all labels, share of words in matches."""
        words = words_of(text)
        starts, base, labels, covered, done = [], set(), set(), 0, 0
        for i in [i for i, w in enumerate(words) if w in self.by_word]:
            for automaton, counted in self.by_word[words[i]]:
                end = automaton.match(words, i)
                if end is not None:
                    labels.add(automaton.label)
                    covered += max(0, end - max(i, done))
                    done = max(done, end)
                    if counted:
                        starts.append(i)
                        base.add(automaton.label)
        return len(words), starts, base, labels, covered / len(words) if words else 0.0


def license_report(docs: DataFrame) -> DataFrame:
    """Per document: phrase places, labels, and ``score``, the share of its words inside matches.

    A null or empty text has no words, no labels and score 0.
    """
    matcher = LicenseMatcher()

    def each(rows: dict[str, list]) -> dict[str, list]:
        found = [matcher.scan(t) for t in rows["text"]]
        return {
            "doc_id": rows["doc_id"], "n_words": [f[0] for f in found], "n_base": [len(f[1]) for f in found],
            "first_word": [min(f[1], default=None) for f in found], "last_word": [max(f[1], default=None) for f in found],
            "base_labels": [",".join(sorted(f[2])) for f in found], "labels": [",".join(sorted(f[3])) for f in found],
            "score": [f[4] for f in found]}

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_rows(docs.select("doc_id", "text"), each,
                    f"doc_id {kind}, n_words long, n_base long, first_word long, last_word long, "
                    "base_labels string, labels string, score double")
