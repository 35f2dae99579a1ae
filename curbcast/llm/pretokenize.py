r"""Vectorized pre-tokenization: split texts into the pieces that byte-level BPE encodes independently.

The pieces are equivalent to the matches of this regex::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

A small finite-state machine is used instead of the regex. Each character class defines a state transition function.
Function composition is associative, so a parallel prefix scan computes the state after every character at once.
"""

from __future__ import annotations

from enum import IntEnum
from functools import cache
from itertools import product

import numpy as np

from curbcast.llm.characters import WHITE_SPACE, CharacterBatch, is_letter, is_number

# EDGE is a sentinel before and after each text. The last four classes are the letters used in contractions.
_Class = IntEnum(
    "_Class", "EDGE SPACE WHITE NUMBER OTHER QUOTE LETTER STMD RV E L", start=0
)
# Tracks the input consumed for the current piece. The state is CLOSED after a contraction or a text boundary.
_State = IntEnum(
    "_State",
    "CLOSED SPACE WHITE NUMBERS OTHERS LETTERS QUOTE QUOTE_RV QUOTE_L",
    start=0,
)

_NAMED_CHARACTERS = {
    " ": _Class.SPACE,
    "'": _Class.QUOTE,
    "stmd": _Class.STMD,
    "rv": _Class.RV,
}
_NAMED_CHARACTERS |= {"e": _Class.E, "l": _Class.L}
_RUN_STATES = {
    _Class.EDGE: _State.CLOSED,
    _Class.SPACE: _State.SPACE,
    _Class.WHITE: _State.WHITE,
    _Class.NUMBER: _State.NUMBERS,
    _Class.OTHER: _State.OTHERS,
}
_CONTRACTIONS = {
    (_State.QUOTE, _Class.STMD): _State.CLOSED,
    (_State.QUOTE, _Class.RV): _State.QUOTE_RV,
    (_State.QUOTE, _Class.L): _State.QUOTE_L,
    (_State.QUOTE_RV, _Class.E): _State.CLOSED,
    (_State.QUOTE_L, _Class.L): _State.CLOSED,
}


def piece_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each piece's byte offset in concatenated UTF-8 texts, plus the end offset. Pieces never span texts."""
    characters = CharacterBatch.of(data, offsets)
    classes = np.insert(
        _class_table()[characters.code_points], characters.text_offsets, _Class.EDGE
    )
    prev_states = _scan_states(classes)[:-2].astype(np.uint16)
    current_classes = classes[1:-1]
    next_classes = classes[2:]
    is_piece_start = _piece_start_table().take(
        (prev_states * len(_Class) + current_classes) * len(_Class) + next_classes
    )
    return characters.byte_offsets[
        np.append(is_piece_start[current_classes != _Class.EDGE], True)
    ]


def _scan_states(classes: np.ndarray) -> np.ndarray:
    """Compute the state after each character with a doubling prefix scan.

    The scan stops once all composed functions are constant, since earlier characters can no longer affect the result.
    """
    functions, composition_table = _transition_functions()
    is_constant = (functions == functions[:, :1]).all(axis=1)
    function_ids = classes.astype(np.uint16)
    stride = 1
    while not is_constant.take(function_ids).all():
        function_ids[stride:] = composition_table.take(
            function_ids[:-stride] * len(functions) + function_ids[stride:]
        )
        stride *= 2
    return functions[:, _State.CLOSED].take(function_ids)


def _next_state(state: _State, char_class: _Class) -> _State:
    if char_class == _Class.QUOTE:
        return (
            _State.OTHERS
            if state in (_State.SPACE, _State.OTHERS, _State.QUOTE)
            else _State.QUOTE
        )
    return _RUN_STATES.get(
        char_class, _CONTRACTIONS.get((state, char_class), _State.LETTERS)
    )


def _begins_piece(state: _State, char_class: _Class, next_class: _Class) -> bool:
    if char_class in (_Class.SPACE, _Class.WHITE):
        precedes_non_whitespace = next_class not in (
            _Class.SPACE,
            _Class.WHITE,
            _Class.EDGE,
        )
        return precedes_non_whitespace or state not in (_State.SPACE, _State.WHITE)
    if state == _State.SPACE:
        return False
    if char_class == _Class.NUMBER:
        return state != _State.NUMBERS
    if char_class in (_Class.OTHER, _Class.QUOTE):
        return state not in (_State.OTHERS, _State.QUOTE)
    if state == _State.QUOTE:
        next_state = _CONTRACTIONS.get((state, char_class))
        return _State.CLOSED not in (
            next_state,
            _CONTRACTIONS.get((next_state, next_class)),
        )
    return state not in (_State.LETTERS, _State.QUOTE_RV, _State.QUOTE_L)


@cache
def _piece_start_table() -> np.ndarray:
    return np.array([_begins_piece(*case) for case in product(_State, _Class, _Class)])


@cache
def _transition_functions() -> tuple[np.ndarray, np.ndarray]:
    """Return all reachable transition functions, single-class ones first, and their composition table."""
    base_functions = [
        tuple(_next_state(state, char_class) for state in _State)
        for char_class in _Class
    ]
    functions = list(base_functions)
    for first in functions:
        compositions = dict.fromkeys(
            _compose(first, second) for second in base_functions
        )
        functions.extend(
            [function for function in compositions if function not in functions]
        )
    composition_table = [
        functions.index(_compose(first, second))
        for first, second in product(functions, repeat=2)
    ]
    return np.array(functions, np.uint8), np.array(composition_table, np.uint16)


def _compose(
    first: tuple[_State, ...], second: tuple[_State, ...]
) -> tuple[_State, ...]:
    return tuple(second[state] for state in first)


@cache
def _class_table() -> np.ndarray:
    classes = np.select(
        [is_letter(), is_number()], [_Class.LETTER, _Class.NUMBER], _Class.OTHER
    ).astype(np.uint8)
    classes[WHITE_SPACE] = _Class.WHITE
    for characters, char_class in _NAMED_CHARACTERS.items():
        classes[list(map(ord, characters))] = char_class
    return classes
