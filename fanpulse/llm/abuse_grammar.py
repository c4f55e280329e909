"""A weighted finite-state grammar for scoring abusive clauses.

Words are mapped to symbols. Five small transducers each rewrite and weight the symbols, and are composed into one
transducer that scores a clause in a single pass. Weights are multiplied along the cascade and summed over a
clause's hits.
"""

import math
from collections.abc import Callable, Hashable, Iterable, Sequence
from enum import IntEnum
from typing import NamedTuple


class Symbol(IntEnum):
    WORD = 0
    TARGET = 1
    NEGATION = 2
    REPORT = 3
    OPEN_QUOTE = 4
    CLOSE_QUOTE = 5
    INTENT = 6
    VIOLENCE = 7
    INSULT = 8
    CLAUSE_END = 9
    # Emitted by the insult and threat transducers and weighted by the downstream ones.
    HIT = 10


# The seed lexicon available before training, in English, German, French and Spanish. Words that mean something
# else in another of these languages, such as "die" and "du", are excluded.
SEED_WORDS = {
    Symbol.INSULT: "asshole bastard bitch cretin dumbass idiot idiots imbecile jerk moron morons scumbag stupid "
    "arschloch dummkopf trottel abruti connard crétin imbécile estúpido gilipollas idiota imbécil",
    Symbol.VIOLENCE: "beat hurt kill murder punch shoot stab strangle "
    "erschießen töten umbringen frapper tuer golpear matar",
    Symbol.INTENT: "going gonna i'll shall we'll will werde werden allons vais vamos voy",
    Symbol.TARGET: "you you're your yourself bist dein deine dich dir euch toi tu vous tú usted",
    Symbol.NEGATION: "ain't aren't don't isn't never no not wasn't won't kein keine nicht niemals jamais pas nunca",
    Symbol.REPORT: "called claimed quoted said says shouted told wrote nannte sagte schrieb dit écrit dijo escribió",
    Symbol.CLAUSE_END: "but however aber sondern mais pero",
}
# Number of words in scope after a negation or intent word.
SCOPE_WINDOW = 3


class Transducer(NamedTuple):
    """A weighted transducer whose `step` maps (state, input symbol) to (next state, output symbol, weight)."""

    start: Hashable
    step: Callable[[Hashable, Symbol], tuple[Hashable, Symbol, float]]
    final_weight: Callable[[Hashable], float] = lambda state: 1.0


def _insult_transition(
    after_insult: bool, symbol: Symbol
) -> tuple[bool, Symbol, float]:
    """Emit a hit for an insult, with a higher weight if it directly follows another."""
    if symbol == Symbol.INSULT:
        return True, Symbol.HIT, 1.25 if after_insult else 1.0
    return False, symbol, 1.0


def _threat_transition(scope: int, symbol: Symbol) -> tuple[int, Symbol, float]:
    """Emit a hit for a violent word, weighted high in the scope of an intent word and near zero otherwise."""
    if symbol == Symbol.VIOLENCE:
        return 0, Symbol.HIT, 1.5 if scope else 0.05
    return SCOPE_WINDOW if symbol == Symbol.INTENT else max(scope - 1, 0), symbol, 1.0


def _target_transition(is_aimed: bool, symbol: Symbol) -> tuple[bool, Symbol, float]:
    """Track whether the clause addresses someone, which determines the final weight."""
    return is_aimed or symbol == Symbol.TARGET, symbol, 1.0


def _negation_transition(scope: int, symbol: Symbol) -> tuple[int, Symbol, float]:
    """Down-weight hits in the scope of a negation."""
    weight = 0.1 if scope and symbol == Symbol.HIT else 1.0
    return (
        SCOPE_WINDOW if symbol == Symbol.NEGATION else max(scope - 1, 0),
        symbol,
        weight,
    )


def _reported_speech_transition(
    is_reported: bool, symbol: Symbol
) -> tuple[bool, Symbol, float]:
    """Down-weight hits inside quotes or after a reporting verb, since they are attributed to someone else."""
    weight = 0.2 if is_reported and symbol == Symbol.HIT else 1.0
    starts_reported_speech = symbol in (Symbol.REPORT, Symbol.OPEN_QUOTE)
    return (
        starts_reported_speech or is_reported and symbol != Symbol.CLOSE_QUOTE,
        symbol,
        weight,
    )


CASCADE = (
    Transducer(False, _insult_transition),
    Transducer(0, _threat_transition),
    Transducer(False, _target_transition, lambda is_aimed: 2.0 if is_aimed else 1.0),
    Transducer(0, _negation_transition),
    Transducer(False, _reported_speech_transition),
)


class Grammar:
    """A cascade of transducers, each feeding the next, composed into a transition table of reachable states."""

    def __init__(self, cascade: Sequence[Transducer] = CASCADE):
        states = [tuple(transducer.start for transducer in cascade)]
        self._arcs: list[list[tuple[int, float]]] = []
        for state in states:
            self._arcs.append([])
            for symbol in Symbol:
                next_state, weight = (), 1.0
                for transducer, substate in zip(cascade, state):
                    substate, symbol, step_weight = transducer.step(substate, symbol)
                    next_state = (*next_state, substate)
                    weight = weight * step_weight
                if next_state not in states:
                    states.append(next_state)
                self._arcs[-1].append(
                    (states.index(next_state), weight if symbol == Symbol.HIT else 0.0)
                )
        self._final = [
            math.prod(
                transducer.final_weight(substate)
                for transducer, substate in zip(cascade, state)
            )
            for state in states
        ]

    def score(self, clause: Iterable[tuple[Symbol, float]]) -> float:
        """Score a clause, given each word's symbol and lexicon weight."""
        state, total = 0, 0.0
        for symbol, word_weight in clause:
            state, weight = self._arcs[state][symbol]
            total += weight * word_weight
        return total * self._final[state]
