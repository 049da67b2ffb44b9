"""Weighted pattern grammar for scoring clauses: (insult or threat), then target, negation and reported speech.

Each path through the first stage matches one attack in the clause. The remaining transducers scale that path's
weight by the attack's context, so a clause's score is the sum of its context-adjusted attack weights.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import cache

from tradewind.llm.transducers import Arc, WeightedSymbols, Transducer

WORD = "word"
INSULT = "insult"
THREAT = "threat"
INTENT = "intent"
HARM = "harm"
TARGET = "target"
REFLEXIVE = "reflexive"
NEGATOR = "negator"
REPORT = "report"
QUOTE = "quote"
PAUSE = "pause"
SPEAKER, CONTRAST = "speaker", "contrast"

# English words grouped by their role in the grammar.
ENGLISH_ROLES = {
    INTENT: "will i'll we'll gonna going shall should must deserve deserves hope want",
    HARM: "beat burn choke destroy die hang hurt kill murder punch shoot stab strangle",
    TARGET: "you you're your ya him her them he's she's they're",
    REFLEXIVE: "yourself yourselves",
    SPEAKER: "i i've we we've",
    NEGATOR: "aren't didn't doesn't don't hardly isn't never no nobody not wasn't weren't won't wouldn't",
    REPORT: "according accused alleged called calls claimed claims quoted reported said says shouted told wrote",
    QUOTE: '" “ ” « »',
    PAUSE: ", :",
    CONTRAST: "but however yet",
}
# Common English insults. Insults in other languages are learned from labelled documents.
ENGLISH_INSULTS = "asshole bastard cretin dumbass idiot idiots imbecile jerk loser losers moron morons scum scumbag"

STEM_LENGTH = 5

# Maximum number of words between the parts of a pattern.
_MAX_WORD_GAP = 3
# Base weights of targeted and untargeted attacks, followed by the discount factors for their context.
_TARGETED_WEIGHTS = {INSULT: 2.0, THREAT: 3.0}
_UNTARGETED_WEIGHTS = {INSULT: 1.0, THREAT: 0.1}
_NEGATION_WEIGHT = 0.1
_REPORTED_SPEECH_WEIGHT = 0.15

_WORD_PATTERN = re.compile(r"\w+(?:'\w+)?")
_TOKEN_PATTERN = re.compile(rf'{_WORD_PATTERN.pattern}|[,:"“”«».!?;\n]')
_CLAUSE_DELIMITERS = frozenset(".!?;\n")


def extract_words(text: bytes) -> list[str]:
    return _WORD_PATTERN.findall(_normalize_text(text))


@dataclass(frozen=True)
class Lexicon:
    """Maps words to weighted grammar symbols.

    Attributes:
        insults: the confidence, from 0 to 1, that each word is an insult.
        stems: the same confidence by word prefix, used as a fallback for words not in ``insults``.
        roles: the symbol for each word that has another role in the grammar.
    """

    insults: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(ENGLISH_INSULTS.split(), 1.0)
    )
    stems: Mapping[str, float] = field(default_factory=dict)
    roles: Mapping[str, str] = field(
        default_factory=lambda: {
            word: role
            for role, words in ENGLISH_ROLES.items()
            for word in words.split()
        }
    )

    def readings(self, word: str) -> WeightedSymbols:
        """Return a word's weighted symbols. An insult keeps its base symbol so paths can match another attack."""
        base_reading = (self.roles.get(word, WORD), 1.0)
        insult_weight = self._insulting(word)
        return (
            [base_reading, (INSULT, insult_weight)] if insult_weight else [base_reading]
        )

    def triggers(self, words: set[str]) -> set[str]:
        """Return the insults and harm verbs in ``words``. Every pattern requires at least one."""
        matches = words & self.insults.keys() | {
            word for word in words & self.roles.keys() if self.roles[word] == HARM
        }
        return (
            matches | {word for word in words if word[:STEM_LENGTH] in self.stems}
            if self.stems
            else matches
        )

    def _insulting(self, word: str) -> float:
        return self.insults.get(word) or self.stems.get(word[:STEM_LENGTH], 0.0)


def score_clauses(text: bytes, lexicon: Lexicon) -> tuple[list[float], int]:
    """Return the weights of the clauses that match the grammar, and the text's word count."""
    words = extract_words(text)
    triggers = lexicon.triggers(set(words))
    clauses = (
        (
            clause
            for clause in _split_clauses(text, lexicon)
            if not triggers.isdisjoint(clause)
        )
        if triggers
        else ()
    )
    weights = (grammar().weigh(map(lexicon.readings, clause)) for clause in clauses)
    return [weight for weight in weights if weight], len(words)


@cache
def grammar() -> Transducer:
    attack = Transducer(["before"], _insult_arcs, _final_weight).union(
        Transducer(["before"], _threat_arcs, _final_weight)
    )
    target = Transducer(
        [(None, 0)], _target_arcs, lambda state: _UNTARGETED_WEIGHTS.get(state[0], 1.0)
    )
    negation = Transducer([0], _negation_arcs)
    speech = Transducer([(False, False, False)], _reported_speech_arcs)
    return attack.compose(target).compose(negation).compose(speech)


def _final_weight(state: str | int) -> float:
    return float(state == "done")


def _insult_arcs(state: str, symbol: str) -> Iterator[Arc]:
    """Accept symbol sequences that contain exactly one insult."""
    if symbol != INSULT:
        yield Arc(state, symbol)
    elif state == "before":
        yield Arc("done", INSULT)


def _threat_arcs(state: str | int, symbol: str) -> Iterator[Arc]:
    """Match a harm verb that closely follows an intent word or forms a self-harm command.

    An integer state is the number of words still allowed between the intent word and the verb.
    """
    if symbol == INSULT:
        return
    if state in ("before", "done"):
        yield Arc(state, symbol)
    if state == "before" and symbol == INTENT:
        yield Arc(_MAX_WORD_GAP, symbol)
    elif state == "before" and symbol == HARM:
        yield Arc("command", THREAT)
    elif state == "command" and symbol == REFLEXIVE:
        yield Arc("done", TARGET)
    elif isinstance(state, int) and symbol == HARM:
        yield Arc("done", THREAT)
    elif isinstance(state, int) and state and symbol not in (INTENT, PAUSE, CONTRAST):
        yield Arc(state - 1, symbol)


def _target_arcs(state: tuple[str | None, int], symbol: str) -> Iterator[Arc]:
    """Weight an attack by whether a target is nearby. The state is (pending attack or target, remaining word gap)."""
    pending_symbol, remaining_gap = state
    if symbol in _TARGETED_WEIGHTS and pending_symbol == TARGET:
        yield Arc((None, 0), symbol, _TARGETED_WEIGHTS[symbol])
    elif symbol == TARGET and pending_symbol in _TARGETED_WEIGHTS:
        yield Arc((None, 0), symbol, _TARGETED_WEIGHTS[pending_symbol])
    elif symbol == TARGET or symbol in _TARGETED_WEIGHTS:
        yield Arc((symbol, _MAX_WORD_GAP), symbol)
    elif remaining_gap:
        yield Arc((pending_symbol, remaining_gap - 1), symbol)
    else:
        yield Arc((None, 0), symbol, _UNTARGETED_WEIGHTS.get(pending_symbol, 1.0))


def _negation_arcs(scope: int, symbol: str) -> Iterator[Arc]:
    """Discount an attack shortly after a negation. A pause, a contrast or a second negation ends its scope."""
    if symbol in (NEGATOR, PAUSE, CONTRAST):
        yield Arc(_MAX_WORD_GAP if symbol == NEGATOR and not scope else 0, symbol)
    else:
        yield Arc(
            max(scope - 1, 0),
            symbol,
            _NEGATION_WEIGHT if scope and symbol in _TARGETED_WEIGHTS else 1.0,
        )


def _reported_speech_arcs(state: tuple[bool, bool, bool], symbol: str) -> Iterator[Arc]:
    """Discount an attack inside quotes, or between a reporting verb and the next contrast word.

    First-person reporting ("I said") does not count, since the attack is still the author's own.
    """
    in_report, in_quote, after_speaker = state
    next_in_report = (in_report and symbol != CONTRAST) or (
        symbol == REPORT and not after_speaker
    )
    next_state = (next_in_report, in_quote != (symbol == QUOTE), symbol == SPEAKER)
    yield Arc(
        next_state,
        symbol,
        (
            _REPORTED_SPEECH_WEIGHT
            if (in_report or in_quote) and symbol in _TARGETED_WEIGHTS
            else 1.0
        ),
    )


def _split_clauses(text: bytes, lexicon: Lexicon) -> Iterator[list[str]]:
    """Split text on sentence punctuation and newlines. An open quote carries across clauses but not lines."""
    clause, in_quote = [], False
    for token in _TOKEN_PATTERN.findall(_normalize_text(text)):
        if token in _CLAUSE_DELIMITERS:
            yield clause
            in_quote = in_quote and token != "\n"
            clause = ['"'] if in_quote else []
        else:
            clause.append(token)
            in_quote ^= lexicon.roles.get(token) == QUOTE
    yield clause


def _normalize_text(text: bytes) -> str:
    return text.decode(errors="replace").casefold().replace("’", "'")
