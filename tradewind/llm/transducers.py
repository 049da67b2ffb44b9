"""Weighted finite-state transducers that emit one output symbol per input symbol.

Weights are multiplied along a path and summed across paths (Mohri, Pereira and Riley, 2002).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

State = Hashable
# The candidate (symbol, weight) pairs for one input position.
WeightedSymbols = Sequence[tuple[str, float]]


class Arc(NamedTuple):
    target: State
    output: str
    weight: float = 1.0


@dataclass(frozen=True)
class Transducer:
    """``arcs`` returns a state's transitions for an input symbol, and ``final`` returns its final weight."""

    starts: Sequence[State]
    arcs: Callable[[State, str], Iterable[Arc]]
    final: Callable[[State], float] = lambda state: 1.0

    def union(self, other: Transducer) -> Transducer:
        """Return a transducer that contains the paths of both operands."""
        operands = (self, other)

        def get_arcs(state: tuple[int, State], symbol: str) -> Iterator[Arc]:
            index, inner_state = state
            return (
                arc._replace(target=(index, arc.target))
                for arc in operands[index].arcs(inner_state, symbol)
            )

        starts = [
            (index, start) for index in (0, 1) for start in operands[index].starts
        ]
        return Transducer(
            starts, get_arcs, lambda state: operands[state[0]].final(state[1])
        )

    def compose(self, other: Transducer) -> Transducer:
        """Return the composition that feeds this transducer's output into ``other``. Arcs are built lazily."""

        @cache
        def get_arcs(state: tuple[State, State], symbol: str) -> list[Arc]:
            return [
                Arc(
                    (first.target, second.target),
                    second.output,
                    first.weight * second.weight,
                )
                for first in self.arcs(state[0], symbol)
                for second in other.arcs(state[1], first.output)
            ]

        starts = [(first, second) for first in self.starts for second in other.starts]
        return Transducer(
            starts, get_arcs, lambda state: self.final(state[0]) * other.final(state[1])
        )

    def weigh(self, positions: Iterable[WeightedSymbols]) -> float:
        """Sum the weights of all accepting paths over all candidate symbols, using the forward algorithm."""
        state_weights = dict.fromkeys(self.starts, 1.0)
        for candidates in positions:
            next_weights: dict[State, float] = defaultdict(float)
            for state, forward_weight in state_weights.items():
                for symbol, weight in candidates:
                    for arc in self.arcs(state, symbol):
                        next_weights[arc.target] += forward_weight * weight * arc.weight
            state_weights = next_weights
        return sum(
            weight * self.final(state) for state, weight in state_weights.items()
        )
