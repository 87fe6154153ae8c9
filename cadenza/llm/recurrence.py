"""Which names recur anywhere in a corpus whose documents are dealt to parts.

Names are 64-bit hashes, so all tasks agree on them without a common dictionary. A part sends each of its names once to the
shard that counts it, and gets back which of them occur more than once. So a name that all documents share reaches its
shard once for each part.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard


def in_order(table: pa.Table) -> pa.Table:
    """The documents of a part in an order that depends on them alone: Spark may deliver them in another one each time."""
    return table.take(pc.sort_indices(table, [("doc_id", "ascending"), ("text", "ascending")]))


def pack(values: np.ndarray) -> bytes:
    """Ascending numbers below 2**32, compressed."""
    return zstandard.compress(np.diff(values, prepend=0).astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 3)


def unpack(packed: bytes) -> np.ndarray:
    raw = np.frombuffer(zstandard.decompress(packed), np.uint8)
    return np.cumsum(np.ascontiguousarray(raw.reshape(4, -1).T).view("<u4").ravel().astype(np.int64))


SENT = "shard long, part long, base long, names binary"
FOUND = "part long, base long, found binary"


def as_table(rows: list[tuple], names: list[str]) -> pa.Table:
    kinds = [pa.binary() if name in ("names", "found") else pa.int64() for name in names]
    return pa.table([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names)


def sent(names: np.ndarray, part: int, shards: int) -> tuple[list[tuple], np.ndarray]:
    """Rows with the distinct names for each shard, and which of the distinct names each name is.

    The lowest bit of a sent name says that it occurs more than once in this part.
    """
    distinct, which, counts = np.unique(names | np.uint64(1), return_inverse=True, return_counts=True)
    distinct = distinct ^ (counts == 1).astype(np.uint64)
    shard = ((distinct >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)
    cuts = np.append(np.flatnonzero(np.diff(shard, prepend=-1)), len(shard))
    return [(int(shard[a]), part, a, distinct[a:b].tobytes()) for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())], which


def repeated(table: pa.Table) -> pa.Table:
    """For each part the places, in its list of distinct names, of those that occur more than once in the corpus."""
    parts, bases, packs = (table[name].to_pylist() for name in ("part", "base", "names"))
    if table["shard"][0].as_py() < 0:
        return as_table(list(zip(parts, bases, packs)), ["part", "base", "found"])
    sizes = np.array([len(p) // 8 for p in packs])
    names = np.frombuffer(b"".join(packs), np.uint64)
    order = np.argsort(names)
    same = names[order][1:] | np.uint64(1)
    same = same == (names[order][:-1] | np.uint64(1))
    shared = names & np.uint64(1) == 1
    shared[order[1:][same]] = shared[order[:-1][same]] = True
    ends, rows = np.cumsum(sizes), []
    for part, base, a, b in zip(parts, bases, (ends - sizes).tolist(), ends.tolist()):
        found = np.flatnonzero(shared[a:b])
        if len(found):
            rows.append((part, 0, pack(found + base)))
    return as_table(rows, ["part", "base", "found"])


def shared_names(found: pa.Table, which: np.ndarray) -> np.ndarray:
    """Which names are shared, by the places that the shards sent back."""
    shared = np.zeros(int(which.max(initial=-1)) + 1, bool)
    for base, packed in zip(found["base"].to_pylist(), found["found"].to_pylist()):
        if base >= 0:
            shared[unpack(packed)] = True
    return shared[which]
