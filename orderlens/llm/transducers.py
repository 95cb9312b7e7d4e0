"""Finite-state transducers over word classes, and the clauses that they match."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from dataclasses import dataclass
from functools import reduce

INSULT, THREAT, TARGET, NEGATION, REPORT, OTHER, END = range(7)
CORES = {INSULT: "insult", THREAT: "threat"}
REACH = 4  # words between which a negation or a target still belongs to an insult or threat

State = Hashable
Symbol = Hashable


@dataclass(frozen=True)
class Transducer:
    """Reads one symbol at a time; step gives the next state and the symbol to write."""

    start: State
    step: Callable[[State, Symbol], tuple[State, Symbol]]

    def then(self, other: Transducer) -> Transducer:
        """The composition: `other` reads what this one writes."""

        def step(states: tuple, symbol: Symbol) -> tuple[State, Symbol]:
            first, written = self.step(states[0], symbol)
            second, result = other.step(states[1], written)
            return (first, second), result

        return Transducer((self.start, other.start), step)

    def table(self, symbols: range) -> list[list[tuple[int, Symbol]]]:
        """All reachable states as rows of (next row, written symbol), one per input symbol."""
        number, rows = {self.start: 0}, []
        waiting = [self.start]
        for state in waiting:
            row = []
            for symbol in symbols:
                following, written = self.step(state, symbol)
                if following not in number:
                    number[following] = len(number)
                    waiting.append(following)
                row.append((number[following], written))
            rows.append(row)
        return rows


def _name_core(state: State, symbol: Symbol) -> tuple[State, Symbol]:
    return state, CORES.get(symbol, symbol)


def _negate(left: int, symbol: Symbol) -> tuple[State, Symbol]:
    """The state counts the words that a negation still reaches."""
    if symbol in (END, NEGATION):
        return (REACH if symbol == NEGATION else 0), symbol
    return max(left - 1, 0), f"negated {symbol}" if left and isinstance(symbol, str) else symbol


def _report(said: bool, symbol: Symbol) -> tuple[State, Symbol]:
    """All that follows a verb of saying is reported, up to the end of the clause."""
    if symbol in (END, REPORT):
        return symbol == REPORT, symbol
    return said, f"reported {symbol}" if said and isinstance(symbol, str) else symbol


def _aim(state: tuple[int, int], symbol: Symbol) -> tuple[State, Symbol]:
    """Counts the words that the last target, and the last insult or threat, still reach."""
    target, core = state
    passed = max(target - 1, 0), max(core - 1, 0)
    if symbol == END:
        return (0, 0), symbol
    if symbol == TARGET:
        return (REACH, passed[1]), TARGET if core else OTHER
    if isinstance(symbol, str):
        return (passed[0], REACH), f"{symbol} at target" if target else symbol
    return passed, symbol


def _match(clause: str, symbol: Symbol) -> tuple[State, Symbol]:
    """Holds an insult or threat until the next one or the end: a target or a verb of saying may follow it."""
    if symbol == END or isinstance(symbol, str):
        return ("" if symbol == END else symbol), clause
    if clause and symbol == TARGET and not clause.endswith(" at target"):
        clause += " at target"
    if clause and symbol == REPORT and not clause.startswith("reported "):
        clause = f"reported {clause}"
    return clause, ""


def clause_table() -> list[list[tuple[int, str]]]:
    """The composed machine: reads word classes and writes the name of each matched clause."""
    parts = [Transducer(None, _name_core), Transducer(0, _negate), Transducer(False, _report), Transducer((0, 0), _aim), Transducer("", _match)]
    return reduce(Transducer.then, parts).table(range(END + 1))
