"""Suffix automaton construction and vectorised greedy longest-match parsing of text batches."""

from __future__ import annotations

from itertools import accumulate

import numpy as np

LANE_SYMBOLS = 1024
WARMUP_SYMBOLS = 96


def build_suffix_automaton(text: bytes) -> np.ndarray:
    """Build the suffix automaton of ``text`` and return its (state, byte, next state) edges.

    The paths from state 0 match exactly the substrings of ``text``. There are fewer than three
    edges per input byte (Blumer et al., 1985).
    """
    edges: list[dict[int, int]] = [{}]
    links, lengths, last = [-1], [0], 0

    def add_state(out_edges: dict[int, int], link: int, length: int) -> int:
        edges.append(out_edges)
        links.append(link)
        lengths.append(length)
        return len(edges) - 1

    for byte in text:
        state, last = last, add_state({}, 0, lengths[last] + 1)
        while state >= 0 and byte not in edges[state]:
            edges[state][byte] = last
            state = links[state]
        if state < 0:
            continue
        target = links[last] = edges[state][byte]
        if lengths[target] > lengths[state] + 1:
            clone = add_state(dict(edges[target]), links[target], lengths[state] + 1)
            links[target] = links[last] = clone
            while state >= 0 and edges[state][byte] == target:
                edges[state][byte] = clone
                state = links[state]
    rows = [
        (state, *edge)
        for state, out_edges in enumerate(edges)
        for edge in out_edges.items()
    ]
    return np.array(rows, np.int32).reshape(-1, 3)


def _build_transition_table(edges: np.ndarray) -> tuple[np.ndarray, bytes]:
    """Return the greedy parser's flat transition table and its byte-to-column mapping.

    Each entry is twice the next state's row offset, with the low bit set if the transition starts
    a phrase. Where the automaton has no edge, the parser starts a new phrase and consumes the byte
    from the initial state.
    """
    states, edge_bytes, targets = edges.T
    byte_to_column = np.zeros(256, np.uint8)
    alphabet = np.unique(edge_bytes)
    byte_to_column[alphabet] = 1 + np.arange(len(alphabet))
    width, is_initial = len(alphabet) + 1, states == 0
    restart_row = np.ones(width, np.int32)
    restart_row[byte_to_column[edge_bytes[is_initial]]] += (
        2 * width * targets[is_initial]
    )
    table = np.tile(restart_row, targets.max(initial=0) + 1)
    table[states * width + byte_to_column[edge_bytes]] = (
        2 * width * targets + is_initial
    )
    return table, byte_to_column.tobytes()


def as_lanes(stream: np.ndarray) -> np.ndarray:
    """Split a byte stream into equal-length lanes, one per column, zero-padding the last."""
    padded = np.pad(stream, (0, -len(stream) % LANE_SYMBOLS))
    return np.ascontiguousarray(padded.reshape(-1, LANE_SYMBOLS).T)


def phrase_starts(lanes: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Return a flag per byte of the stream in ``lanes``: 1 where the greedy parse starts a phrase.

    A byte outside the automaton's alphabet forms its own phrase. All lanes are parsed in lockstep.
    Parses from different offsets converge quickly, so warming up on the end of the previous lane
    almost always gives the correct start state. Lanes where it does not are reparsed sequentially.
    """
    table, column_map = _build_transition_table(edges)
    symbols = np.frombuffer(lanes.tobytes().translate(column_map), np.uint8).reshape(
        lanes.shape
    )
    start_states = np.zeros(lanes.shape[1], np.int32)
    for row in symbols[-WARMUP_SYMBOLS:, :-1]:
        start_states[1:] = table.take(start_states[1:] + row) >> 1

    states = start_states
    start_flags = np.empty(lanes.shape, np.uint8)
    for step, row in enumerate(symbols):
        transitions = table.take(states + row)
        start_flags[step], states = transitions & 1, transitions >> 1

    lookup = memoryview(table)
    for lane in range(1, len(states)):
        if start_states[lane] != states[lane - 1]:
            _, *reparsed = accumulate(
                symbols[:, lane].tolist(),
                lambda transition, symbol: lookup[(transition >> 1) + symbol],
                initial=int(states[lane - 1]) << 1,
            )
            start_flags[:, lane], states[lane] = (
                np.array(reparsed) & 1,
                reparsed[-1] >> 1,
            )
    return start_flags.T.ravel()
