"""Aho-Corasick matching of a weighted lexicon against text normalized to remove obfuscation."""

import re
import unicodedata
from collections.abc import Iterable

import ahocorasick

from hireloom.llm.batches import iter_text_chunks

# Cyrillic, Greek and other homoglyphs mapped to their Latin equivalents, uppercase first.
_HOMOGLYPHS = {
    **dict(zip("АВЕКМНОРСТУХЅІЈ", "abekmhopctyxsij", strict=True)),
    **dict(zip("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "abezhikmnoptyx", strict=True)),
    **dict(zip("авекмнорстухѕіјһԁԛԝ", "abekmhopctyxsijhdqw", strict=True)),
    **dict(zip("αβεηικνορτυχω", "abenikvoptuxw", strict=True)),
    **dict(zip("øđıłɑɡ", "odilag", strict=True)),
}

# Leetspeak digits mapped to letters. "1" can mean "i" or "l", so both normalize to "i".
_LEET_SUBSTITUTIONS = dict(zip("0134578l", "oieastbi", strict=True))

# Symbols treated as leetspeak when followed by a letter, and as punctuation otherwise.
_LEET_SYMBOLS = str.maketrans("@$!", "asi")
_LEET_SYMBOL_PATTERN = re.compile(r"[@$!](?<![^\w@$!]!)(?<![@$!]{2})[@$!]?(?=\w)")

# A trailing wildcard makes a term match by prefix.
WILDCARD = "*"


class CharacterFoldingTable(dict):
    """A translation table that computes and caches each character's normalized form on first lookup."""

    def __missing__(self, code_point: int) -> str:
        self[code_point] = "".join(
            map(_fold_character, unicodedata.normalize("NFKD", chr(code_point)))
        )
        return self[code_point]

    def words(self, text: str) -> list[str]:
        """Split text into words, normalizing case, accents, invisible characters, homoglyphs and leetspeak."""
        normalized = _LEET_SYMBOL_PATTERN.sub(
            lambda match: match[0].translate(_LEET_SYMBOLS), f" {text}".translate(self)
        )
        for code_point in _LEET_SYMBOLS:
            normalized = normalized.replace(chr(code_point), " ")
        return normalized.split()


class TermMatcher:
    """Matches any number of terms (words or phrases) in a single pass.

    Terms match on word boundaries to avoid false positives on substrings. Matches inside an exception
    phrase are ignored. If several terms normalize to the same text, the last one takes precedence.
    """

    def __init__(self, terms: Iterable[str], exceptions: Iterable[str] = ()):
        self._folding = CharacterFoldingTable()
        self._automaton = ahocorasick.Automaton()
        for term_idx, phrase in [
            *enumerate(terms),
            *((None, phrase) for phrase in exceptions),
        ]:
            if words := self._folding.words(phrase):
                pattern = (
                    f" {' '.join(words)}{'' if phrase.endswith(WILDCARD) else ' '}"
                )
                self._automaton.add_word(pattern, (term_idx, len(pattern)))
        self._automaton.make_automaton()

    def fold(self, text: bytes) -> tuple[str, int]:
        """Return the normalized text, with a single space around each word, and the word count."""
        normalized_chunks, word_count = [], 0
        for chunk in iter_text_chunks(text):
            if words := self._folding.words(chunk.decode(errors="replace")):
                normalized_chunks.append(" ".join(words))
                word_count += len(words)
        return " ".join(["", *normalized_chunks, ""]), word_count

    def find(self, normalized: str) -> list[tuple[int, int, int]]:
        """Return the term index and inclusive start and end offsets of each match not covered by an exception."""
        if not len(self._automaton):
            return []
        matches, min_exception_start = [], len(normalized)
        hits = [
            (end, term_idx is None, end - size + 1, term_idx)
            for end, (term_idx, size) in self._automaton.iter(normalized)
        ]
        # Iterate in reverse so that every exception seen so far ends at or after the end of the current match.
        for end, is_exception, start, term_idx in sorted(hits, reverse=True):
            if is_exception:
                min_exception_start = min(min_exception_start, start)
            elif start < min_exception_start:
                matches.append((term_idx, start, end))
        return matches[::-1]


def _fold_character(character: str) -> str:
    if unicodedata.category(character) in ("Mn", "Me", "Cf"):
        return ""
    if not character.isalnum():
        return character if ord(character) in _LEET_SYMBOLS else " "
    letters = (
        _HOMOGLYPHS.get(letter, letter)
        for letter in _HOMOGLYPHS.get(character, character).casefold()
    )
    return "".join(_LEET_SUBSTITUTIONS.get(letter, letter) for letter in letters)
