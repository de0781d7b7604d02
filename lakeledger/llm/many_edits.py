"""Edit distances of many pairs of lines at once.

The columns of the edit table are kept as bits, 64 rows to a word (Myers 1999,
Hyyrö 2003), and each step moves all pairs one column on.  Words that no path
with the allowed edits can reach are left out (Ukkonen 1985), and so are pairs
as soon as they have too many edits.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

#: Words of the tables that hold where each character occurs, for the pairs compared together.
TABLE_WORDS = 2_000_000
#: Columns after which pairs with too many edits are left out.
COLUMNS = 32
_ONE, _TOP, _ALL = np.uint64(1), np.uint64(63), ~np.uint64(0)


class Coded(NamedTuple):
    """Lines as numbers: all characters, numbered from 0 on, and where each line starts and how long it is."""

    code: np.ndarray
    start: np.ndarray
    length: np.ndarray
    letters: int


def code_points(lines: list[str]) -> Coded:
    length = np.fromiter(map(len, lines), np.int64, len(lines))
    code = np.frombuffer("".join(lines).encode("utf-32-le", "surrogatepass"), np.uint32)
    used = np.zeros(0x110000, bool)
    used[code] = True
    return Coded((np.cumsum(used, dtype=np.int32) - np.int32(1))[code], np.cumsum(length) - length, length, int(used.sum()))


def _characters(lines: Coded, own: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Characters of some lines one after the other, with the number of the line and the place in it of each."""
    length = lines.length[own]
    line = np.repeat(np.arange(len(own)), length)
    place = np.arange(len(line)) - np.repeat(np.cumsum(length) - length, length)
    return lines.code[lines.start[own][line] + place], line, place


def within_edits(lines: Coded, a: np.ndarray, b: np.ndarray, allowed: np.ndarray) -> np.ndarray:
    """Whether lines ``a`` and ``b``, given by position, are ``allowed`` edits apart at most, pair by pair; none is empty."""
    found = np.zeros(len(a), bool)
    longer = lines.length[a] >= lines.length[b]
    a, b = np.where(longer, a, b), np.where(longer, b, a)
    order = np.argsort(lines.length[a], kind="stable")
    order = order[(lines.length[a] - lines.length[b])[order] <= allowed[order]]
    while len(order):
        # The longest pairs come first, and set how many fit; much shorter ones would take as many steps.
        longest = int(lines.length[a[order[-1]]])
        first = max(0, len(order) - max(1, TABLE_WORDS // ((longest // 64 + 2) * lines.letters)))
        first = max(first, int(np.searchsorted(lines.length[a[order]], longest * 4 // 5)))
        order, own = order[:first], order[first:]
        own = own[np.argsort(lines.length[b[own]], kind="stable")]
        found[own] = _near(lines, a[own], b[own], allowed[own])
    return found


def _next_column(up: np.ndarray, down: np.ndarray, same: np.ndarray, free: np.ndarray) -> np.ndarray:
    """Moves the words of a column, from the first row down, one column on; returns how the last row changes.

    ``same`` tells where the character of the column occurs; ``free`` is memory to work in.
    """
    across, vertical, more, less, more_below, less_below = free
    more.fill(1)
    less.fill(0)
    for u, d, right_up in zip(up, down, same):
        np.bitwise_or(right_up, d, out=vertical)
        right_up |= less
        np.bitwise_and(right_up, u, out=across)
        across += u
        across ^= u
        across |= right_up
        np.bitwise_or(across, u, out=right_up)
        np.invert(right_up, out=right_up)
        right_up |= d
        across &= u  # where the distance falls to the right
        np.right_shift(right_up, _TOP, out=more_below)
        np.right_shift(across, _TOP, out=less_below)
        right_up <<= _ONE
        right_up |= more
        across <<= _ONE
        across |= less
        np.bitwise_and(right_up, vertical, out=d)
        np.bitwise_or(right_up, vertical, out=u)
        np.invert(u, out=u)
        u |= across
        more, more_below, less, less_below = more_below, more, less_below, less
    return more.view(np.int64) - less.view(np.int64)


def _at_row(row: np.ndarray, bottom: np.ndarray, up: np.ndarray, down: np.ndarray, first: int) -> np.ndarray:
    """Distances at a ``row`` of each pair, from those in the last row of the words, which begin with word ``first``."""
    distance = bottom.copy()
    for w in range(len(up)):
        above = np.clip(row - 64 * (first + w), 0, 64)
        below = np.where(above < 64, _ALL << np.minimum(above, 63).astype(np.uint64), np.uint64(0))
        distance -= np.bitwise_count(up[w] & below).astype(np.int64)
        distance += np.bitwise_count(down[w] & below)
    return distance


def _least(end: np.ndarray, bottom: np.ndarray, up: np.ndarray, down: np.ndarray, first: int) -> np.ndarray:
    """Edits that each pair has at least; only from row ``end`` on may the rest be equal."""
    least, value = np.full(len(end), np.iinfo(np.int64).max), bottom.copy()
    for w in range(len(up) - 1, -1, -1):
        ups, downs = (np.bitwise_count(np.ascontiguousarray(x[w]).view(np.uint16)).reshape(-1, 4).astype(np.int64) for x in (up, down))
        for part in range(3, -1, -1):
            low = 64 * (first + w) + 16 * part
            np.minimum(least, value - ups[:, part] + np.maximum(np.maximum(end - low - 16, low - end), 0), out=least)
            value += downs[:, part] - ups[:, part]
    return least


def _near(lines: Coded, a: np.ndarray, b: np.ndarray, allowed: np.ndarray) -> np.ndarray:
    """Whether pairs are near; no ``a`` is shorter than its ``b``, and ``b`` ascends in length."""
    near, pair = np.zeros(len(a), bool), np.arange(len(a))
    rows, columns, start = lines.length[a], lines.length[b], lines.start[b]
    words = -(-int(rows.max()) // 64)
    char, line, place = _characters(lines, a)
    where = np.zeros(words * len(a) * lines.letters, np.uint64)
    np.add.at(where, (place // 64 * len(a) + line) * lines.letters + char, _ONE << (place % 64).astype(np.uint64))
    where, table = where.reshape(words, -1), pair * lines.letters
    up, down = np.full((words, len(a)), _ALL), np.zeros((words, len(a)), np.uint64)
    free = np.empty((words + 6, len(a)), np.uint64)
    last, bottom, j = 0, np.full(len(a), 64), 0
    while len(pair):
        # A path that leaves the diagonals between start and end must come back to them.
        below, above = int((allowed + rows - columns).max()) // 2, int((allowed - rows + columns).max()) // 2
        ends = np.searchsorted(columns, np.arange(j, j + COLUMNS + 2))
        for s, e in zip(ends[1:-1], ends[2:]):
            j += 1
            first, needed = max(0, j - above - 1) // 64, min(words - 1, (j + below - 1) // 64)
            bottom += 64 * max(0, needed - last)
            last = max(needed, last)
            own = slice(first, last + 1), slice(s, None)
            char = lines.code.take(start[s:] + (j - 1), mode="clip") + table[s:]
            same = free[6 : 7 + last - first, : len(char)]
            for w, found in enumerate(same, first):
                where[w].take(char, out=found, mode="clip")
            bottom[s:] += _next_column(up[own], down[own], same, free[:6, : len(char)])
            if e > s:
                own = slice(first, last + 1), slice(s, e)
                near[pair[s:e]] = _at_row(rows[s:e], bottom[s:e], up[own], down[own], first) <= allowed[s:e]
        own = slice(first, last + 1), slice(e, None)
        end = (rows - columns)[e:] + j
        least = _least(end, bottom[e:], up[own], down[own], first)
        if first == 0:
            least = np.minimum(least, end + j)
        rest = e + np.flatnonzero(least <= allowed[e:])
        if 5 * len(rest) < 4 * len(pair):
            pair, rows, columns, start, table, allowed, bottom = (
                x[rest] for x in (pair, rows, columns, start, table, allowed, bottom)
            )
            up, down = up[:, rest], down[:, rest]
    return near
