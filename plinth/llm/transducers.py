"""Composition and table-driven execution of deterministic weighted finite-state transducers."""

from collections.abc import Callable, Hashable, Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np

State = Hashable
Symbol = Hashable


class Arc(NamedTuple):
    state: State
    output: Symbol
    weight: float = 1.0


class Transducer(NamedTuple):
    """A start state and a transition function that maps each (state, symbol) pair to exactly one arc."""

    start: State
    arc: Callable[[State, Symbol], Arc]


class TransitionTables(NamedTuple):
    """A transducer's reachable arcs, indexed by state id and symbol id. State 0 is the start state."""

    successors: list[list[int]]
    outputs: list[list[Symbol]]
    weights: np.ndarray

    def states(self, symbol_ids: np.ndarray) -> np.ndarray:
        """Run the transducer over `symbol_ids` and return the state before each symbol is consumed."""
        successors = self.successors
        state_ids = accumulate(
            symbol_ids.tolist(),
            lambda state, symbol: successors[state][symbol],
            initial=0,
        )
        return np.fromiter(state_ids, np.int64, len(symbol_ids))


def compose(*transducers: Transducer) -> Transducer:
    """Compose transducers so that each one consumes the previous one's output. Arc weights are multiplied."""

    def transition(states: tuple[State, ...], symbol: Symbol) -> Arc:
        next_states, weight = [], 1.0
        for transducer, state in zip(transducers, states):
            state, symbol, arc_weight = transducer.arc(state, symbol)
            next_states.append(state)
            weight *= arc_weight
        return Arc(tuple(next_states), symbol, weight)

    return Transducer(tuple(transducer.start for transducer in transducers), transition)


def tabulate(transducer: Transducer, symbols: Sequence[Symbol]) -> TransitionTables:
    state_ids = {transducer.start: 0}
    queue = [transducer.start]
    rows = []
    for state in queue:
        rows.append([transducer.arc(state, symbol) for symbol in symbols])
        for arc in rows[-1]:
            if arc.state not in state_ids:
                state_ids[arc.state] = len(queue)
                queue.append(arc.state)
    return TransitionTables(
        [[state_ids[arc.state] for arc in row] for row in rows],
        [[arc.output for arc in row] for row in rows],
        np.array([[arc.weight for arc in row] for row in rows]),
    )
