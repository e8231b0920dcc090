"""Deterministic weighted finite-state transducers, whose weights multiply along a path."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Sequence
from typing import NamedTuple


class Arc(NamedTuple):
    """A transition with its next state, output symbols and weight."""

    state: Hashable
    output: tuple[str, ...] = ()
    weight: float = 1.0


class Transducer(NamedTuple):
    """A start state and a transition function that maps a state and input symbol to an arc."""

    start: Hashable
    step: Callable[[Hashable, str], Arc]


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Return a transducer that feeds the output of ``first`` into ``second``."""

    def step(states: Hashable, symbol: str) -> Arc:
        first_state, second_state = states
        first_state, first_output, weight = first.step(first_state, symbol)
        output = ()
        for intermediate_symbol in first_output:
            second_state, second_output, second_weight = second.step(
                second_state, intermediate_symbol
            )
            output = output + second_output
            weight = weight * second_weight
        return Arc((first_state, second_state), output, weight)

    return Transducer((first.start, second.start), step)


def tabulate(transducer: Transducer, alphabet: Sequence[str]) -> list[list[tuple]]:
    """Build the transition table for all reachable states.

    Arcs are stored as plain tuples, indexed by state ID and then symbol index. The start state has ID 0.
    """
    states = [transducer.start]
    state_ids = {transducer.start: 0}
    table = []
    interned_arcs = {}
    for state in states:
        arcs = [transducer.step(state, symbol) for symbol in alphabet]
        for arc in arcs:
            if arc.state not in state_ids:
                state_ids[arc.state] = len(states)
                states.append(arc.state)
        arc_tuples = ((state_ids[arc.state], arc.output, arc.weight) for arc in arcs)
        table.append([interned_arcs.setdefault(arc, arc) for arc in arc_tuples])
    return table
