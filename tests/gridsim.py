"""Plain-Python computations over small grids, used to check the Spark jobs."""

from __future__ import annotations

from collections import Counter, deque

OFFSETS = [(dx, dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1) if (dx, dy) != (0, 0)]


def counts(cells: set) -> Counter:
    c = Counter()
    for x, y in cells:
        for dx, dy in OFFSETS:
            c[(x + dx, y + dy)] += 0
            c[(x + dx, y + dy)] += 1
        c[(x, y)] += 0
    return c


def step(cells: set, birth=(3,), survive=(2, 3)) -> set:
    c = counts(cells)
    return {p for p, n in c.items() if (n in survive if p in cells else n in birth)}


def run(cells: set, passes: int, birth=(3,), survive=(2, 3)) -> list[set]:
    out = [set(cells)]
    for _ in range(passes):
        out.append(step(out[-1], birth, survive))
    return out


def clusters(cells: set) -> dict:
    label = {}
    for start in sorted(cells):
        if start in label:
            continue
        seen, queue = {start}, deque([start])
        while queue:
            x, y = queue.popleft()
            for dx, dy in OFFSETS:
                q = (x + dx, y + dy)
                if q in cells and q not in seen:
                    seen.add(q)
                    queue.append(q)
        root = min(seen)
        for p in seen:
            label[p] = (root, len(seen))
    return label
