"""Token automata compiled from templates written in SPDX license list markup.

- ``<<beginOptional>>...<<endOptional>>`` may be omitted as a whole. Regions can be nested.
- ``<<var;name="...";match="one|other way">>`` matches one of its literal alternatives.
- With ``match=".+"`` it matches one or more words. With ``.*`` or no ``match`` it matches zero or
  more words.
- With a pattern of letters, digits and their character classes, such as ``[0-9]+``, it matches a
  single word. Any other pattern is rejected because it cannot be evaluated word by word.

All other text is mandatory and must match word for word. Case, whitespace and ASCII punctuation
are ignored.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from string import ascii_lowercase, digits

# Lowercases A-Z and maps non-alphanumeric ASCII characters to spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte) in ascii_lowercase + digits else 0x20
    for byte in bytes(range(256)).lower()
)
_TAG = re.compile(r"<<(beginOptional|endOptional|var)\b(.*?)>>", re.DOTALL)
_MATCH = re.compile(r'match="([^"]*)"')
_ALTERNATIVES = re.compile(r"[\w |-]+")
_WORD_PATTERN = re.compile(r"(?:[A-Za-z0-9|()+*?]|\\d|\[[A-Za-z0-9-]+\]|\{[0-9,]+\})+")
# Sentinels for states that match any word or no literal word. Neither can collide with a real word.
_ANY, _NOTHING = b"*", b""


def split_words(text: bytes) -> list[bytes]:
    """Split UTF-8 text into runs of digits, letters and non-ASCII characters, lowercasing A-Z."""
    return text.translate(_NORMALIZATION_TABLE).split()


class TokenAutomaton:
    """A linear NFA whose states consume one word or skip ahead through epsilon transitions.

    Wildcard states loop on themselves, so a replaceable region has no maximum length.
    """

    def __init__(self, markup: str):
        self._reads: list[bytes] = []
        self._skips: dict[int, list[int]] = defaultdict(list)
        self._patterns: dict[int, re.Pattern[bytes]] = {}
        self.mandatory: set[bytes] = set()
        open_regions: list[int] = []
        parts = [*_TAG.split(markup), "", ""]
        for literal, tag, attributes in zip(
            parts[::3], parts[1::3], parts[2::3], strict=True
        ):
            words = self._read(literal)
            if not open_regions:
                self.mandatory.update(words)
            if tag == "var":
                self._replaceable(attributes)
            elif tag == "beginOptional":
                open_regions.append(len(self._reads))
            elif tag == "endOptional":
                if not open_regions:
                    raise ValueError(
                        f"an optional region ends that never began: {markup!r}"
                    )
                self._skip_here([open_regions.pop()])
        if open_regions or not self.mandatory:
            raise ValueError(
                f"a template needs closed regions and mandatory words: {markup!r}"
            )
        self._accept = len(self._reads)
        self._reads.append(_NOTHING)
        self._reach: dict[int, set[int]] = {}
        for state in reversed(range(len(self._reads))):
            self._reach[state] = {state}.union(
                *(self._reach[dst] for dst in self._skips[state])
            )
        self._openers = {self._reads[state] for state in self._reach[0]}
        self._opens_anywhere = not self._reach[0].isdisjoint(self._patterns)

    def _read(self, literal: str) -> list[bytes]:
        words = split_words(literal.encode())
        self._reads += words
        return words

    def _skip_here(self, states: list[int]) -> None:
        for state in states:
            if state < len(self._reads):
                self._skips[state].append(len(self._reads))

    def _replaceable(self, attributes: str) -> None:
        start, exits = len(self._reads), []
        match = match_attr[1] if (match_attr := _MATCH.search(attributes)) else ".*"
        if _ALTERNATIVES.fullmatch(match):
            for alternative in match.split("|"):
                self._skip_here([start])
                self._read(alternative)
                exits.append(len(self._reads))
                self._reads.append(_NOTHING)
        elif match in (".+", ".*"):
            if match == ".+":
                self._read_fitting(match)
            exits.append(len(self._reads))
            self._reads.append(_ANY)
        elif _WORD_PATTERN.fullmatch(match):
            self._read_fitting(match)
        else:
            raise ValueError(
                f"a replaceable region cannot be held to the pattern {match!r}"
            )
        self._skip_here(exits)

    def _read_fitting(self, regex: str) -> None:
        state = len(self._reads)
        pattern = re.compile(regex.encode(), re.IGNORECASE)
        self._patterns[state] = pattern
        self._reads.append(_NOTHING)
        if pattern.fullmatch(b""):
            self._skip_here([state])

    def find(self, words: list[bytes]) -> Iterator[tuple[int, int]]:
        """Return the start index and word count of every match, in a single pass over the words.

        When paths reach the same state, the one that matched the most literal template words is
        kept. As a result, a match includes any optional regions that are present, and every
        occurrence of a literal phrase is found, including overlapping ones.
        """
        paths: dict[int, tuple[int, int]] = {}
        best_by_start: dict[int, tuple[int, int]] = {}
        for position, word in enumerate(words):
            if word in self._openers or self._opens_anywhere:
                paths = dict.fromkeys(self._reach[0], (0, position)) | paths
            if paths:
                paths = self._advance(paths, word)
                if self._accept in paths:
                    literal_count, start = paths[self._accept]
                    if literal_count > best_by_start.get(start, (0, 0))[0]:
                        best_by_start[start] = literal_count, position + 1 - start
        return ((start, length) for start, (_, length) in best_by_start.items())

    def _advance(
        self, paths: dict[int, tuple[int, int]], word: bytes
    ) -> dict[int, tuple[int, int]]:
        next_paths: dict[int, tuple[int, int]] = {}
        for state, (literal_count, start) in paths.items():
            expected = self._reads[state]
            pattern = self._patterns.get(state)
            if expected in (word, _ANY) or (pattern and pattern.fullmatch(word)):
                path = literal_count + (expected == word), start
                for next_state in self._reach[state if expected == _ANY else state + 1]:
                    next_paths[next_state] = max(path, next_paths.get(next_state, path))
        return next_paths
