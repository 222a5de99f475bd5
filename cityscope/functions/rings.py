"""Ring stitching for OSM area relations: way segments to closed rings, holes to outers."""

from __future__ import annotations

import numpy as np


def stitch_rings(segments: list[tuple[list[int], np.ndarray]]) -> list[tuple[list[int], np.ndarray]] | None:
    """Join way segments that share end nodes into closed rings.

    Each segment is ``(node_ids, coords)`` with ``coords`` an ``(n, 2)`` array of
    (lon, lat). Segments may run in either direction. Returns the closed
    rings, or None when some segment cannot be closed into a ring of at
    least four points.
    """
    remaining = [(list(ids), np.asarray(xy, dtype=float)) for ids, xy in segments if len(ids) > 0]
    rings = []
    while remaining:
        ids, xy = remaining.pop(0)
        while ids[0] != ids[-1]:
            for i, (sid, sxy) in enumerate(remaining):
                if sid[0] == ids[-1]:
                    ids, xy = ids + sid[1:], np.vstack([xy, sxy[1:]])
                elif sid[-1] == ids[-1]:
                    ids, xy = ids + sid[::-1][1:], np.vstack([xy, sxy[::-1][1:]])
                elif sid[-1] == ids[0]:
                    ids, xy = sid + ids[1:], np.vstack([sxy, xy[1:]])
                elif sid[0] == ids[0]:
                    ids, xy = sid[::-1] + ids[1:], np.vstack([sxy[::-1], xy[1:]])
                else:
                    continue
                remaining.pop(i)
                break
            else:
                return None
        if len(ids) < 4:
            return None
        rings.append((ids, xy))
    return rings


def ring_contains(ring: np.ndarray, x: float, y: float) -> bool:
    """Even-odd test of a point against a closed ring of (x, y)."""
    x1, y1 = ring[:-1, 0], ring[:-1, 1]
    x2, y2 = ring[1:, 0], ring[1:, 1]
    straddle = (y1 > y) != (y2 > y)
    with np.errstate(divide="ignore", invalid="ignore"):
        cross = x < x1 + (y - y1) * (x2 - x1) / (y2 - y1)
    return bool(np.count_nonzero(straddle & cross) % 2)


def ring_area(ring: np.ndarray) -> float:
    """Area of a closed ring of (x, y), whichever way it runs."""
    x, y = ring[:, 0] - ring[0, 0], ring[:, 1] - ring[0, 1]
    return abs(float(np.sum(x[:-1] * y[1:] - x[1:] * y[:-1]))) / 2


def assemble_polygons(outers: list[np.ndarray], inners: list[np.ndarray]) -> list[list[np.ndarray]] | None:
    """Polygons (outer ring first) with each inner ring under the smallest outer that holds it.

    Returns None when an inner ring lies in no outer ring.
    """
    polygons = [[o] for o in outers]
    by_size = sorted(polygons, key=lambda polygon: ring_area(polygon[0]))
    for inner in inners:
        x, y = inner[0]
        for poly in by_size:
            if ring_contains(poly[0], x, y):
                poly.append(inner)
                break
        else:
            return None
    return polygons
