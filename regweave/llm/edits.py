"""Edit distances of many pairs of texts at once."""

from __future__ import annotations

import numpy as np

# Characters of one text of each pair that are compared at a time; more at once leave the processor's cache.
CHARACTERS = 500_000
# Edits that are looked for first, as most copies differ in few characters.
FEW = 8


def _letters(texts: list[str], pad: int, rows: int, backwards: bool = False) -> np.ndarray:
    """One column of code points for each text, with ``pad`` empty rows before it, or after it where it runs backwards."""
    lengths = np.array([len(t) for t in texts])
    table = np.zeros((len(texts), rows), np.uint32)
    table[:, pad:][np.arange(rows - pad) < lengths[:, None]] = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.ascontiguousarray((table[:, ::-1] if backwards else table).T)


def _within(a: list[str], b: list[str], most: int) -> np.ndarray:
    """The edit distance of each ``a[i]`` and ``b[i]``, or ``most + 1`` where it is larger.

    Cells ``(i, j)`` of the usual table with equal ``i + j`` depend on earlier ones only, so
    they are computed at once, for all pairs, and only where ``i - j`` is within ``most``.
    Such a line of cells holds every second difference; the other half belongs to the line before.
    """
    n_a, n_b = (np.array([len(t) for t in side]) for side in (a, b))
    pad = most + 2
    rows = int(max(n_a.max(), n_b.max())) + 2 * pad
    left, right = _letters(a, pad, rows), _letters(b, pad, rows, backwards=True)
    total = n_a + n_b
    # Numbers above ``most`` are all alike; they are set back before they leave their range.
    far, kind = most + 1, np.uint8 if most < 200 else np.uint32
    cells = [np.full((most + 1, len(a)), far, kind), np.full((most, len(a)), far, kind)]
    ends = set(total.tolist())
    cells[most % 2][most // 2] = 0
    found = np.where(total == 0, 0, most + 1)
    pair = np.arange(len(a))
    for step in range(1, int(total.max()) + 1):
        odd = (step + most) % 2
        own, other = cells[odd], cells[1 - odd]
        i, j = (step + odd - most) // 2 - 1 + pad, (step - odd + most) // 2 - 1 + pad
        own += (left[i:i + len(own)] != right[rows - 1 - j:rows - 1 - j + len(own)]).view(np.uint8)
        beside = other + kind(1)
        if odd:
            np.minimum(own, beside[:-1], out=own)
            np.minimum(own, beside[1:], out=own)
        else:
            np.minimum(own[1:], beside, out=own[1:])
            np.minimum(own[:-1], beside, out=own[:-1])
        if step in ends:
            ended = np.flatnonzero(total == step)
            place = (n_a - n_b)[ended] + most
            inside = (place >= 0) & (place <= 2 * most)
            found[pair[ended[inside]]] = np.minimum(own[place[inside] // 2, ended[inside]], most + 1)
        if step % 32 == 0:
            for half in cells:
                np.minimum(half, kind(far), out=half)
            going = (total > step) & (np.minimum(own.min(0), other.min(0, initial=far)) <= most)
            if not going.any():
                break
            if going.mean() < 0.7:
                left, right, cells = left[:, going], right[:, going], [c[:, going] for c in cells]
                n_a, n_b, total, pair = n_a[going], n_b[going], total[going], pair[going]
    return found


def edit_distances(a: list[str], b: list[str], most: np.ndarray) -> np.ndarray:
    """The edit distance of each ``a[i]`` and ``b[i]`` in code points, or ``most[i] + 1`` where it is larger."""
    lengths = np.array([max(len(x), len(y)) for x, y in zip(a, b)], np.int64)
    found = most + 1
    band, left = FEW, np.argsort(lengths, kind="stable")
    while len(left):
        first = 0
        while first < len(left):
            # Lengths rise, so the last text of a run is its longest.
            last = first + 1
            while last < len(left) and lengths[left[last]] * (last + 1 - first) <= CHARACTERS and last - first < 2000:
                last += 1
            run = left[first:last]
            reach = int(min(band, most[run].max()))
            edits = _within([a[i] for i in run], [b[i] for i in run], reach)
            found[run] = np.where(edits <= reach, np.minimum(edits, most[run] + 1), found[run])
            first = last
        left = left[(found[left] > most[left]) & (most[left] > band)]
        band *= 4
    return found
