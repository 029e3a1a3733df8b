"""Keys under which fingerprints within a few differing bits are sure to meet."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column
from pyspark.sql import functions as F

BITS = 64


def _field(fingerprint: Column, low: int, width: int) -> Column:
    return F.shiftrightunsigned(fingerprint, low).bitwiseAND(F.lit((1 << width) - 1))


def meeting_keys(fingerprint: Column, radius: int, rows: int, per_key: int) -> Column:
    """Array of (part, key) structs; two fingerprints within ``radius`` bits share one.

    Cut into ``radius + s`` blocks, two such fingerprints agree in ``s`` whole blocks at
    least, so every choice of ``s`` blocks gives a key. ``s`` is the smallest number whose
    keys are long enough to leave about ``per_key`` of ``rows`` rows under a key, and no more
    bits are used than that takes. Shorter keys only bring more rows together, so no pair is
    lost at any size.
    """
    wanted = max(0, (max(rows, 1) // per_key).bit_length() - 1)
    for shared in range(1, 5):
        blocks = radius + shared
        edges = [BITS * i // blocks for i in range(blocks + 1)]
        narrowest = shared * (BITS // blocks)
        if narrowest >= wanted:
            break
    keys = []
    for part, chosen in enumerate(combinations(range(blocks), shared)):
        key, left = F.lit(0).cast("long"), wanted
        for i in chosen:
            width = min(left, edges[i + 1] - edges[i])
            if width:
                key = F.shiftleft(key, width).bitwiseOR(_field(fingerprint, edges[i], width))
                left -= width
        keys.append(F.struct(F.lit(part).alias("part"), key.alias("key")))
    return F.array(*keys)
