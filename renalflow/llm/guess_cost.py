"""Estimate credential strength, based on Wheeler, "zxcvbn" (USENIX Security 2016).

A cost is the base-10 logarithm of the number of guesses, so segment costs are additive.
"""

import re
from collections import deque
from collections.abc import Iterator, Mapping
from functools import lru_cache
from itertools import groupby
from math import inf, log10
from typing import NamedTuple

# Common passwords and placeholders, the most common first.
COMMON_WORDS = """
password admin secret test example changeme qwerty letmein welcome default root user login pass
token key api your here my the none null true false redacted placeholder dummy sample todo
iloveyou monkey dragon football baseball master shadow sunshine princess superman hunter trustno
""".split()

WORD_LENGTHS = range(2, 21)
REPEAT_PERIODS = range(1, 13)
MIN_WALK_KEYS = 3
MAX_COST = 100.0

# Each additional segment multiplies the guess count by the number of pattern types.
SEGMENT_JOIN_COST = log10(5)

# Maximum length of a word, date or keyboard walk; also covers the shortest repeat of any period.
_LOOK_BACK = 24

_LEET_TRANSLATION = str.maketrans("@4310$5!7", "aaeiossit")
_KEY_ROWS = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
_SHIFTED_KEY_ROWS = ("!@#$%^&*()_+", "QWERTYUIOP{}", 'ASDFGHJKL:"', "ZXCVBNM<>?")
_KEYS = {
    key: (row, column)
    for rows in (_KEY_ROWS, _SHIFTED_KEY_ROWS)
    for row, keys in enumerate(rows)
    for column, key in enumerate(keys)
}
_KEY_STEPS = {(0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0)}

_YEAR = r"(?:19|20)?\d\d"
_MONTH = "(?:0?[1-9]|1[0-2])"
_DAY = r"(?:0?[1-9]|[12]\d|3[01])"
_DATE = re.compile(
    rf"{_YEAR}([-./_]?){_MONTH}\1{_DAY}"
    rf"|{_DAY}([-./_]?){_MONTH}\2{_YEAR}"
    rf"|{_MONTH}([-./_]?){_DAY}\3{_YEAR}",
    re.ASCII,
)
_FULL_YEAR = re.compile(r"(?:19|20)\d\d", re.ASCII)


class Segment(NamedTuple):
    pattern: str
    start: int
    end: int
    cost: float


def guess_cost(value: str, ranks: Mapping[str, int]) -> float:
    """Return the minimum segmentation cost of `value`, capped at MAX_COST.

    The search stops early once every prefix that a later segment could extend reaches the cap.
    """
    recent_costs = deque([0.0], maxlen=_LOOK_BACK + 1)
    for cost, _ in _min_cost_prefixes(value, ranks):
        recent_costs.append(cost)
        if min(recent_costs) >= MAX_COST:
            break
    return min(recent_costs[-1], MAX_COST)


def min_cost_segmentation(value: str, ranks: Mapping[str, int]) -> list[Segment]:
    """Split `value` into words, dates, repeats, keyboard walks and brute-force spans at least cost.

    `ranks` maps lower-case words to their 1-based frequency rank.
    """
    last_segments = [segment for _, segment in _min_cost_prefixes(value, ranks)]
    segments, end = [], len(value)
    while end:
        segments.append(last_segments[end - 1])
        end = segments[-1].start
    return segments[::-1]


def _min_cost_prefixes(
    value: str, ranks: Mapping[str, int]
) -> Iterator[tuple[float, Segment]]:
    """Yield the cost and last segment of each prefix's minimum-cost segmentation.

    Brute-force cost is additive per character, so only its best start position is tracked, which
    keeps the running time linear in the input length.
    """
    prefix_costs = [0.0]
    brute_force = Segment("brute force", 0, 0, inf)
    for index, matches in enumerate(matches_by_end(value, ranks)):
        if prefix_costs[index] < prefix_costs[brute_force.start] + brute_force.cost:
            brute_force = brute_force._replace(start=index, cost=0.0)
        brute_force = brute_force._replace(
            end=index + 1, cost=brute_force.cost + brute_force_cost(value[index])
        )
        cost, segment = min(
            (prefix_costs[candidate.start] + candidate.cost, candidate)
            for candidate in [*matches, brute_force]
        )
        prefix_costs.append(cost + SEGMENT_JOIN_COST)
        yield cost, segment


def matches_by_end(value: str, ranks: Mapping[str, int]) -> Iterator[list[Segment]]:
    """Yield the word, date, keyboard walk and repeat matches ending at each character."""

    @lru_cache(maxsize=256)
    def find_suffix_matches(window: str) -> list[tuple[str, int, float]]:
        return [
            (pattern, len(suffix), cost)
            for suffix in (window[start:] for start in range(len(window) - 1))
            for pattern, cost in _pattern_costs(suffix, ranks).items()
            if cost < inf
        ]

    @lru_cache(maxsize=256)
    def repeat_unit_cost(unit: str) -> float:
        return min(brute_force_cost(unit), *_pattern_costs(unit, ranks).values())

    run_lengths = dict.fromkeys(REPEAT_PERIODS, 0)
    for end, character in enumerate(value, 1):
        matches = list(find_suffix_matches(value[max(end - _LOOK_BACK, 0) : end]))
        for period in REPEAT_PERIODS[: end - 1]:
            run_lengths[period] = (
                run_lengths[period] + 1 if character == value[end - 1 - period] else 0
            )
            if (n_repeats := run_lengths[period] // period + 1) > 1:
                cost = repeat_unit_cost(value[end - period : end]) + log10(n_repeats)
                matches.append(("repeat", n_repeats * period, cost))
        yield [
            Segment(pattern, end - length, end, cost)
            for pattern, length, cost in matches
        ]


def brute_force_cost(token: str) -> float:
    return sum(log10(10 if c.isdigit() else 26 if c.islower() else 60) for c in token)


def _pattern_costs(token: str, ranks: Mapping[str, int]) -> dict[str, float]:
    return {
        "word": _word_cost(token, ranks),
        "date": _date_cost(token),
        "walk": _walk_cost(token),
    }


def _word_cost(token: str, ranks: Mapping[str, int]) -> float:
    lower = token.lower()
    rank = ranks.get(lower) or 4 * ranks.get(lower.translate(_LEET_TRANSLATION), 0)
    if not rank:
        return inf
    n_case_variants = (
        1
        if token == lower
        else 2 if token.isupper() or token[1:].islower() else 2 ** len(token)
    )
    return log10(rank * n_case_variants)


def _date_cost(token: str) -> float:
    if _FULL_YEAR.fullmatch(token):
        return log10(200)
    if _DATE.fullmatch(token):
        return log10(100 * 365 * (1 if token.isdigit() else 4))
    return inf


def _walk_cost(token: str) -> float:
    """Estimate a keyboard walk's cost from its start key, length, straight runs and shifts."""
    if len(token) < MIN_WALK_KEYS or not all(map(_key_step, token, token[1:])):
        return inf
    n_straight_runs = len(list(groupby(map(_key_step, token, token[1:]))))
    n_shift_changes = len(list(groupby(key in "".join(_KEY_ROWS) for key in token))) - 1
    return log10(
        len(_KEYS)
        * len(token) ** (1 + n_shift_changes)
        * (2 * len(_KEY_STEPS)) ** n_straight_runs
    )


def _key_step(first: str, second: str) -> tuple[int, int] | None:
    """Return the (row, column) offset between two keys, or None if they are not adjacent."""
    if first not in _KEYS or second not in _KEYS:
        return None
    offset = (_KEYS[second][0] - _KEYS[first][0], _KEYS[second][1] - _KEYS[first][1])
    return offset if offset in _KEY_STEPS else None
