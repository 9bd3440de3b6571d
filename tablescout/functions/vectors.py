"""Vector expressions and the NumPy block scorer used by the retrieval operators.

Distances are cosine distances ``1 - q.d / (|q| |d|)`` computed in double from float input,
clamped at 0 and rounded half up to 6 decimals exactly as Spark's ``round`` does; ties are
broken by the corpus key in code-point order. Every path through the retrieval operators
applies the same rounding and tie-break, so local and global top-k agree.
"""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

DISTANCE_DECIMALS = 6
_SCALE = 10 ** DISTANCE_DECIMALS
_STEP = Decimal(1).scaleb(-DISTANCE_DECIMALS)


def is_zero_vector(v: Column) -> Column:
    """True when every element is 0 (an empty array counts as zero); no lambda, so it runs
    as native array code."""
    return F.coalesce((F.array_max(v) == 0) & (F.array_min(v) == 0), F.lit(True))


def usable_vector(v: Column, dim: int | None = None) -> Column:
    """Not NULL, no NULL element, not all zero, and of length ``dim`` when given."""
    cond = v.isNotNull() & (F.size(F.array_compact(v)) == F.size(v)) & ~is_zero_vector(v)
    if dim is not None:
        cond = cond & (F.size(v) == dim)
    return cond


def unit_rows(matrix: np.ndarray, out: np.ndarray | None = None) -> np.ndarray:
    """Rows scaled to unit length, in double; ``out`` may be ``matrix`` itself."""
    m = matrix.astype(np.float64, copy=False)
    norms = np.sqrt(np.einsum("ij,ij->i", m, m))
    return np.divide(m, norms[:, None], out=out)


def round_distance(d: np.ndarray) -> np.ndarray:
    """Clamp at 0 and round half up to 6 decimals."""
    return round_half_up(np.maximum(d, 0.0))


def round_half_up(d: np.ndarray) -> np.ndarray:
    """Round numbers from 0 on half up to 6 decimals, matching Spark's decimal rounding.

    Values within a hair of a half step are rounded through their shortest decimal text,
    which is what Spark rounds; the rest take the fast floating-point path.
    """
    scaled = d * _SCALE
    out = np.floor(scaled + 0.5) / _SCALE
    frac = scaled - np.floor(scaled)
    near = np.abs(frac - 0.5) < 1e-6
    if near.any():
        idx = np.nonzero(near)[0]
        out[idx] = [float(Decimal(repr(float(x))).quantize(_STEP, rounding=ROUND_HALF_UP))
                    for x in d[idx]]
    return out


def stack_vectors(values) -> np.ndarray:
    """A 2-D float array from a sequence of equal-length vectors."""
    if len(values) == 0:
        return np.zeros((0, 0), dtype=np.float64)
    return np.stack(values, dtype=np.float64, casting="unsafe")


#: Queries scored at once.
QUERY_CHUNK = 128
#: A query with more than this many times ``k`` rows about as near as its ``k``-th is looked at alone.
MANY_TIES = 16
#: Pairs of vectors that are copied at once to be scored in double.
EXACT_PAIRS = 2048


def block_top_k(q_keys: np.ndarray, q_unit: np.ndarray, c_keys: np.ndarray,
                c_unit: np.ndarray, k: int, exclude_self: bool = False,
                max_cells: int = 4_000_000) -> pd.DataFrame:
    """Exact top-``k`` corpus rows for each query of one block.

    Returns ``qkey, ckey, distance`` with at most ``k`` rows per query, ordered by rounded
    distance then corpus key. All pairs are first scored in single precision, over those elements
    that some query of a chunk uses; only rows that may be among the best are then scored in double.
    No more than ``max_cells`` scores are held at once.
    """
    q_keys, q_unit = _finite_rows(q_keys, q_unit)
    c_keys, c_unit = _finite_rows(c_keys, c_unit)
    nq, nc = len(q_keys), len(c_keys)
    if nq == 0 or nc == 0:
        return pd.DataFrame({"qkey": q_keys[:0], "ckey": c_keys[:0],
                             "distance": np.zeros(0)})
    # queries that use the same elements stand together, so that a chunk uses few
    order = _by_used_elements(q_unit)
    q_keys = q_keys[order]
    columns = np.ascontiguousarray(c_unit.T, dtype=np.float32)
    places = pd.factorize(c_keys, sort=True)[0]
    places[places < 0] = nc  # null keys come last
    own = pd.DataFrame({"key": q_keys, "q": np.arange(nq)}).merge(
        pd.DataFrame({"key": c_keys, "c": np.arange(nc)}), on="key").sort_values("q") \
        if exclude_self else None
    chunk = max(1, min(QUERY_CHUNK, max_cells // nc))
    out, found, held = [], [], 0
    for begin in range(0, nq, chunk):
        part = q_unit[order[begin:begin + chunk]]
        used = np.flatnonzero(part.any(axis=0))
        scores = part[:, used].astype(np.float32) @ columns[used]
        if own is not None:
            at = slice(*np.searchsorted(own["q"], [begin, begin + chunk]))
            scores[own["q"].to_numpy()[at] - begin, own["c"].to_numpy()[at]] = -np.inf
        # rows that could tie the k-th after rounding, and the error of single precision
        rows, cols = _best_cells(scores, min(k, nc), 2.0 / _SCALE + (len(used) + 4) * 2.0 ** -22)
        many = np.flatnonzero(np.bincount(rows, minlength=len(part)) > MANY_TIES * k)
        if len(many):
            starts, ends = np.searchsorted(rows, many), np.searchsorted(rows, many, "right")
            kept = [_nearest(part[row], c_unit, cols[start:end], places, k)
                    for row, start, end in zip(many, starts, ends)]
            few = ~np.isin(rows, many)
            rows = np.concatenate([rows[few], np.repeat(many, [len(some) for some in kept])])
            cols = np.concatenate([cols[few], *kept])
        exact = np.concatenate([
            np.einsum("ij,ij->i", part[rows[at:at + EXACT_PAIRS]], c_unit[cols[at:at + EXACT_PAIRS]])
            for at in range(0, max(1, len(rows)), EXACT_PAIRS)])
        found.append((rows + begin, cols, round_distance(1.0 - exact)))
        held += len(rows)
        if held > max_cells // 4 or begin + chunk >= nq:
            q, c, distance = map(np.concatenate, zip(*found))
            ranked = np.lexsort((places[c], distance, q))
            first = np.searchsorted(q[ranked], q[ranked])
            best = ranked[np.arange(len(ranked)) - first < k]
            out.append(pd.DataFrame({"qkey": q_keys[q[best]], "ckey": c_keys[c[best]],
                                     "distance": distance[best]}))
            found, held = [], 0
    return pd.concat(out, ignore_index=True)


def _nearest(query: np.ndarray, c_unit: np.ndarray, cols: np.ndarray, places: np.ndarray,
             k: int) -> np.ndarray:
    """Those of ``cols`` that are among the ``k`` nearest, if keys in order of ``places`` break ties."""
    used = np.flatnonzero(query)
    distance = round_distance(1.0 - c_unit[np.ix_(cols, used)] @ query[used])
    last = np.partition(distance, k - 1)[k - 1]
    ties = cols[distance == last]
    if len(ties) > k:
        ties = ties[np.argpartition(places[ties], k - 1)[:k]]
    return np.concatenate([cols[distance < last], ties])


def _finite_rows(keys: np.ndarray, matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows that have a distance to others: those without NaN or infinite elements."""
    finite = np.isfinite(matrix).all(axis=1)
    return (keys, matrix) if finite.all() else (keys[finite], matrix[finite])


def _by_used_elements(matrix: np.ndarray) -> np.ndarray:
    """An order of the rows that brings those with the same non-zero elements together, the rarest
    elements counting most."""
    used = matrix != 0
    bits = np.packbits(used[:, np.argsort(used.sum(axis=0), kind="stable")], axis=1)
    return np.lexsort(bits.T[::-1])


def _best_cells(scores: np.ndarray, k: int, margin: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows, in order, and columns of all scores that are at most ``margin`` below their row's ``k``-th highest,
    and maybe some lower ones.

    Columns are taken in groups. The ``k``-th highest of the groups' maxima is no higher than the
    ``k``-th highest score, and only groups that reach it are looked at one by one.
    """
    n = scores.shape[1]
    size = min(64, max(1, n // (16 * k)))
    groups = n // size
    grouped = scores[:, :groups * size].reshape(len(scores), size, groups)
    highest = grouped.max(axis=1)
    least = np.partition(highest, groups - k, axis=1)[:, groups - k] - np.float32(margin)
    row, group = np.nonzero(highest >= least[:, None])
    inside, member = np.nonzero(grouped[row, :, group] >= least[row, None])
    rest_row, rest = np.nonzero(scores[:, groups * size:] >= least[:, None])
    rows = np.concatenate([row[inside], rest_row])
    cols = np.concatenate([member * groups + group[inside], rest + groups * size])
    real = scores[rows, cols] > -np.inf
    rows, cols = rows[real], cols[real]
    order = np.argsort(rows, kind="stable")
    return rows[order], cols[order]
