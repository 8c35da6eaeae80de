"""Fixed-length similarity sketches of sets, filled in rounds of hashed bin placement.

In each round every element of a set falls into one hashed bin with a hashed
value; a bin keeps the smallest value of the first round that reached it. A set
is done as soon as all its bins are full, and from round `bins` on each round
serves one bin of its own, so every bin fills after `2 * bins` rounds at most.
Two sets agree in a bin with a probability equal to their Jaccard similarity, and
the share of agreeing bins concentrates around it as with independent hashes,
at a cost of about |set| + bins * log(bins) steps in place of |set| * bins.
"""

from __future__ import annotations

import numpy as np

from ridelens.llm.rolling import mix

_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def similarity_sketches(elements: np.ndarray, owners: np.ndarray, sets: int, bins: int) -> np.ndarray:
    """Sketches of `sets` sets as a (sets, bins) array; `elements[i]` belongs to set `owners[i]`.

    `owners` must be sorted. Every set must have an element.
    """
    table = np.full(sets * bins, _EMPTY, np.uint64)
    active = np.arange(sets)
    for turn in range(2 * bins):
        salt = mix(np.array([turn + 1], np.uint64))[0]
        values = mix(elements ^ salt)
        if turn < bins:
            places = ((values >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64)
        else:
            places = np.full(len(elements), turn - bins)
        places += owners * bins
        values = mix(values + np.uint64(turn))
        free = table[places] == _EMPTY
        places, values = places[free], values[free]
        np.minimum.at(table, places, values)
        full = (table.reshape(sets, bins)[active] != _EMPTY).all(axis=1)
        if full.any():
            active = active[~full]
            if not len(active):
                break
            keep = np.zeros(sets, bool)
            keep[active] = True
            left = keep[owners]
            elements, owners = elements[left], owners[left]
    return table.reshape(sets, bins)


def band_keys(sketches: np.ndarray, rows: int) -> np.ndarray:
    """One hash for each run of `rows` neighbouring bins: a (sets, bins // rows) array."""
    bands = sketches.shape[1] // rows
    keys = np.zeros((len(sketches), bands), np.uint64)
    for row in range(rows):
        keys = mix(keys * np.uint64(31) + sketches[:, row : bands * rows : rows])
    return mix(keys + np.arange(bands, dtype=np.uint64))
