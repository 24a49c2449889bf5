"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

The codebooks are fitted by Lloyd's rounds over all vectors. Not every part is compared with every
entry: the parts of a block of vectors lie in balls that know their members' sum and count, built
from the middle out. Anchors are spread over the parts, each taking the parts nearest to it; their
balls are joined in pairs upwards until one holds all, and split downwards into small ones. Each
round hands the list of possible entries down these balls. A ball keeps only entries that can be
the nearest for some member, and once a single one is left, the ball joins it as a whole. The
balls are built once and stored; a round only reads them and sends back one sum for each entry.

All components are integers and the bounds leave room for rounding, so the result is exactly that
of comparing everything.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staysort.session import stored

#: Components are multiplied by this and rounded down.
SCALE = 256
#: Beyond it, squared distances could exceed 64 bits.
LARGEST_COMPONENT = 1 << 22
#: About as many components make a block, which takes some 50 MB while its balls are built.
COMPONENTS_PER_BLOCK = 1 << 19
#: Balls with fewer members are not split.
LEAST_SPLIT = 25
_BLOCK = "ids binary, parts binary, balls binary"


def _ball_type(width: int) -> np.dtype:
    return np.dtype([
        ("depth", "i4"), ("parent", "i4"), ("part", "i4"), ("start", "i4"), ("stop", "i4"), ("leaf", "?"),
        ("radius", "f8"), ("center", "f8", width), ("sum", "i8", width),
    ])


def _norm(differences: np.ndarray) -> np.ndarray:
    return np.sqrt((differences.astype(np.float64) ** 2).sum(-1))


def _anchors(sizes: np.ndarray) -> np.ndarray:
    """How many anchors to spread over so many points; each costs a look at all of them."""
    return np.ceil(np.cbrt(sizes)).astype(np.int64)


def spread_anchors(points: np.ndarray, starts: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Divide groups of points among anchors; returns the anchor number of each point in its group.

    Group i begins at starts[i] and gets up to wanted[i] anchors. A new anchor is the point
    farthest from its own one. It takes the points that are nearer to it; those within half the
    distance between the two anchors can't be, and aren't looked at.
    """
    sizes = np.diff(starts, append=len(points))
    group = np.repeat(np.arange(len(starts)), sizes)
    anchors = np.zeros((len(starts), int(wanted.max())), np.int64)
    anchors[:, 0] = starts
    owner, distance = np.zeros(len(points), np.int64), _norm(points - points[starts][group])
    for n in range(1, anchors.shape[1]):
        farthest = np.maximum.reduceat(distance, starts)
        growing = (farthest > 0) & (wanted > n)
        if not growing.any():
            break
        at = np.flatnonzero(distance == np.where(growing, farthest, -1)[group])
        at = at[np.diff(group[at], prepend=-1) > 0]
        anchors[group[at], n] = at
        half = np.full((len(starts), n), np.inf)
        half[group[at]] = _norm(points[anchors[group[at], :n]] - points[at][:, None]) / 2
        open_to = np.flatnonzero(distance > half[group, owner])
        nearer = _norm(points[open_to] - points[anchors[group[open_to], n]])
        taken = nearer < distance[open_to]
        owner[open_to[taken]], distance[open_to[taken]] = n, nearer[taken]
    return owner


def _join_balls(center: np.ndarray, radius: np.ndarray, count: np.ndarray) -> list[tuple[int, int]]:
    """Pairs of balls to join, the pair with the smallest common ball first; pair i is ball n + i."""
    center, radius, count = center.copy(), radius.copy(), count.astype(np.float64)
    names = list(range(len(center)))
    common = _norm(center[:, None] - center) + radius[:, None] + radius
    np.fill_diagonal(common, np.inf)
    pairs = []
    for n in range(len(center), 2 * len(center) - 1):
        a, b = divmod(int(common.argmin()), len(center))
        pairs.append((names[a], names[b]))
        middle = (center[a] * count[a] + center[b] * count[b]) / (count[a] + count[b])
        radius[a] = max(_norm(middle - center[a]) + radius[a], _norm(middle - center[b]) + radius[b])
        center[a], count[a], names[a] = middle, count[a] + count[b], n
        common[b], common[:, b] = np.inf, np.inf
        common[a] = np.where(np.isinf(common[a]), np.inf, _norm(center - middle) + radius + radius[a])
        common[:, a] = common[a]
    return pairs


def _measure(points: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sum, center and radius of the points from each start to the next."""
    sizes = np.diff(starts, append=len(points))
    sums = np.add.reduceat(points, starts, axis=0)
    center = sums / sizes[:, None]
    return sums, center, np.maximum.reduceat(_norm(points - np.repeat(center, sizes, axis=0)), starts)


def build_balls(parts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Balls over the vectors' `parts` (vectors x positions x width), position by position.

    Returns the row number of each part in ball order, the parts in that order, and the balls,
    parents first; the members of a ball lie between its start and stop.
    """
    rows, positions, width = parts.shape
    points = parts.transpose(1, 0, 2).reshape(-1, width)
    row = np.tile(np.arange(rows), positions)
    owner = spread_anchors(points, np.arange(positions) * rows, np.full(positions, _anchors(np.array(rows))))
    position = np.repeat(np.arange(positions), rows)

    def bounds(*keys: np.ndarray) -> np.ndarray:
        changed = np.logical_or.reduce([np.diff(key, prepend=-1) != 0 for key in keys])
        return np.flatnonzero(changed)

    order = np.lexsort((owner, position))
    points, row, owner = points[order], row[order], owner[order]
    starts = bounds(position, owner)
    _, center, radius = _measure(points, starts)
    sizes = np.diff(starts, append=len(points))
    # Upwards: join the anchors' balls, and lay them side by side in the order of this tree.
    made, rank = [], np.zeros(len(starts), np.int64)
    for p in range(positions):
        own = np.flatnonzero(position[starts] == p)
        pairs = _join_balls(center[own], radius[own], sizes[own])
        members = [[i] for i in range(len(own))]
        for a, b in pairs:
            members.append(members[a] + members[b])
        rank[own[members[-1]]] = np.arange(len(own)) + own[0]
        place = {i: n for n, i in enumerate(members[-1])}
        made += [(p, int(own[0]) + place[m[0]], int(own[0]) + place[m[-1]] + 1) for m in members[len(own) :]]
    order = np.lexsort((np.arange(len(points)), np.repeat(rank, sizes)))
    points, row, group = points[order], row[order], np.repeat(rank, sizes)[order]
    starts = np.append(bounds(group), len(points))
    found = [(p, starts[a], starts[b]) for p, a, b in made]
    # Downwards: spread anchors over every ball that is still large, and so on.
    starts = starts[:-1]
    while True:
        stops = np.append(starts[1:], len(points))
        found += zip(position[starts].tolist(), starts.tolist(), stops.tolist(), strict=True)
        sizes = stops - starts
        wanted = np.where(sizes > LEAST_SPLIT, _anchors(sizes), 1)
        owner = spread_anchors(points, starts, wanted)
        if not owner.any():
            break
        group = np.repeat(np.arange(len(starts)), sizes)
        order = np.lexsort((owner, group))
        points, row, owner = points[order], row[order], owner[order]
        starts = bounds(group, owner)
    return row, points, _as_tree(np.array(sorted(set(found), key=lambda b: (b[1], -b[2])), np.int64), points)


def _as_tree(ranges: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Balls from nested ranges (position, start, stop), the outer ones first."""
    balls = np.zeros(len(ranges), _ball_type(points.shape[1]))
    balls["part"], balls["start"], balls["stop"] = ranges.T
    above: list[int] = []
    for i, (start, stop) in enumerate(ranges[:, 1:].tolist()):
        while above and ranges[above[-1], 2] <= start:
            above.pop()
        balls["parent"][i], balls["depth"][i] = above[-1] if above else -1, len(above)
        above.append(i)
    balls["leaf"] = True
    balls["leaf"][balls["parent"][balls["parent"] >= 0]] = False
    total = np.concatenate([np.zeros((1, points.shape[1]), np.int64), np.cumsum(points, axis=0)])
    balls["sum"] = total[balls["stop"]] - total[balls["start"]]
    balls["center"] = balls["sum"] / (balls["stop"] - balls["start"])[:, None]
    leaves = np.flatnonzero(balls["leaf"])
    balls["radius"][leaves] = _measure(points, balls["start"][leaves])[2]
    order = np.argsort(balls["depth"], kind="stable")
    levels = np.flatnonzero(np.diff(balls["depth"][order], prepend=-1))
    for inner in np.split(order, levels[1:])[:0:-1]:
        # A ball reaches as far as the farthest ball inside it.
        outer = balls["parent"][inner]
        reach = _norm(balls["center"][inner] - balls["center"][outer]) + balls["radius"][inner]
        np.maximum.at(balls["radius"], outer, reach)
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    balls["parent"] = np.where(balls["parent"] >= 0, place[balls["parent"]], -1)
    return balls[order]


def nearest_entries(
    points: np.ndarray, balls: np.ndarray, codebooks: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Find the nearest entry for all points: for whole balls where one entry owns them, else singly.

    Returns the owned balls and their entries, then the other points and theirs.
    """
    possible = np.ones((len(balls), codebooks.shape[1]), bool)
    settled = np.zeros(len(balls), bool)
    owned = []
    apart_by = _norm(codebooks[:, :, None] - codebooks[:, None])
    levels = np.searchsorted(balls["depth"], np.arange(balls["depth"][-1] + 2))
    for first, last in zip(levels, levels[1:]):
        at = np.arange(first, last)
        parent = balls["parent"][at]
        settled[at] = (parent >= 0) & settled[parent]
        at, parent = at[~settled[at]], parent[~settled[at]]
        inherited = np.where((parent >= 0)[:, None], possible[parent], True)
        distance = np.where(inherited, _norm(balls["center"][at][:, None] - codebooks[balls["part"][at]]), np.inf)
        nearest, least = distance.argmin(1), distance.min(1)
        # An entry is out if all members are on the nearest one's side of the plane between the two.
        apart = apart_by[balls["part"][at], nearest]
        room = 2 * balls["radius"][at][:, None] * apart + 1e-6 * (1 + least[:, None] ** 2 + apart**2)
        possible[at] = inherited & (distance**2 - least[:, None] ** 2 <= room)
        alone = at[possible[at].sum(1) == 1]
        settled[alone] = True
        owned.append(alone)
    balls_owned = np.concatenate(owned)
    contested = np.flatnonzero(balls["leaf"] & ~settled)
    # One row for each member of a contested ball and each entry possible for it.
    ball, entry = np.nonzero(possible[contested])
    sizes = (balls["stop"] - balls["start"])[contested][ball]
    ends = np.cumsum(sizes)
    point = np.repeat(balls["start"][contested][ball] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)
    flat = np.repeat(balls["part"][contested][ball] * codebooks.shape[1] + entry, sizes)
    distance = ((points[point] - codebooks.reshape(-1, points.shape[1])[flat]) ** 2).sum(-1)
    # The entry stands in the low bits, so that the lowest of equally near ones wins.
    best = np.full(len(points), np.iinfo(np.int64).max)
    np.minimum.at(best, point, distance * 256 + np.repeat(entry, sizes))
    single = np.flatnonzero(best != np.iinfo(np.int64).max)
    return balls_owned, possible[balls_owned].argmax(1), single, best[single] % 256


class _Block:
    """A stored block of vectors: its parts in ball order, their row numbers and the balls."""

    def __init__(self, ids: bytes, parts: bytes, balls: bytes, codebooks: np.ndarray):
        width = codebooks.shape[2]
        self.row = np.frombuffer(ids, np.int32)
        self.points = np.frombuffer(parts, np.int32).reshape(-1, width).astype(np.int64)
        self.balls = np.frombuffer(balls, _ball_type(width))
        self.codebooks = codebooks
        self.found = nearest_entries(self.points, self.balls, codebooks)

    def add_to(self, sums: np.ndarray, counts: np.ndarray) -> None:
        """Add every part to the sum of its entry, owned balls as a whole."""
        balls, ball_entry, point, entry = self.found
        own = self.balls[balls]
        np.add.at(sums, (own["part"], ball_entry), own["sum"])
        np.add.at(counts, (own["part"], ball_entry), own["stop"] - own["start"])
        part = point // (len(self.points) // len(sums))
        np.add.at(sums, (part, entry), self.points[point])
        np.add.at(counts, (part, entry), 1)

    def codes(self) -> tuple[np.ndarray, np.ndarray]:
        """(rows x positions) entry numbers, and the squared distances summed over positions."""
        balls, ball_entry, point, entry = self.found
        start, stop = self.balls["start"][balls], self.balls["stop"][balls]
        chosen = np.empty(len(self.points), np.int64)
        at = np.argsort(start)
        inside = np.ones(len(self.points), bool)
        inside[point] = False
        chosen[inside] = np.repeat(ball_entry[at], (stop - start)[at])
        chosen[point] = entry
        positions = len(self.codebooks)
        rows = len(self.points) // positions
        part = np.repeat(np.arange(positions), rows)
        errors = ((self.points - self.codebooks[part, chosen]) ** 2).sum(-1)
        codes, error = np.empty((rows, positions), np.uint8), np.zeros(rows, np.int64)
        codes[self.row, part] = chosen
        np.add.at(error, self.row, errors)
        return codes, error


def _update(codebooks: np.ndarray, blocks: DataFrame) -> np.ndarray:
    """One round: each entry becomes the rounded-down mean of its parts; unused ones stay."""
    positions, entries, width = codebooks.shape

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(codebooks.shape, np.int64), np.zeros((positions, entries), np.int64)
        for batch in batches:
            for ids, parts, balls in zip(*batch.columns, strict=True):
                _Block(ids.as_py(), parts.as_py(), balls.as_py(), codebooks).add_to(sums, counts)
        at = np.flatnonzero(counts)
        made = [pa.array(at), pa.array(counts.reshape(-1)[at])]
        made.append(pa.ListArray.from_arrays(np.arange(len(at) + 1, dtype=np.int32) * width, sums.reshape(-1, width)[at].reshape(-1)))
        yield pa.RecordBatch.from_arrays(made, ["entry", "n", "sums"])

    partial = blocks.select("ids", "parts", "balls").mapInArrow(total, "entry long, n long, sums array<long>")
    each = [F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(width)]
    new = codebooks.reshape(-1, width).copy()
    for entry, n, *sums in partial.groupBy("entry").agg(F.sum("n"), *each).collect():
        new[entry] = [s // n for s in sums]
    return new.reshape(codebooks.shape)


def compress_vectors(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", positions: int = 16, entries: int = 64, rounds: int = 2
) -> tuple[DataFrame, np.ndarray]:
    """Replace `vector` by `code` and `error`; also returns the codebooks.

    Components become floor(256 * x). A vector is cut into `positions` equal consecutive parts,
    each position with a codebook of its own. It starts with the parts of the vectors that have
    the `entries` (at most 256) smallest keys and is refined in `rounds` rounds over all vectors.
    `code` has two hex digits for each position, the number of the nearest entry (the lowest of
    equally near ones), and `error` is the squared distance to these entries.

    Vectors that are null or hold a null or non-finite component are left out; the other columns
    of the rest stay, except for ones named code or error. All vectors need one length, divisible
    by `positions`, and components within 16,384; anything else is an error. Without any vector
    the result has no rows. Equal vectors and keys are no trouble: of equal keys, the smaller
    vector comes first.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    kept = [c for c in vectors.columns if c.lower() not in (vector.lower(), "code", "error")]
    row = F.struct(*kept) if kept else F.struct(F.lit(0).alias("row"))
    usable = vectors.where(F.col(vector).isNotNull() & F.forall(vector, finite)).select(
        row.alias("row"), F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("vector")
    )
    first = usable.orderBy(F.col("key").asc_nulls_last(), "vector").select("vector").limit(entries).collect()
    size = len(first[0]["vector"]) if first else positions
    if size % positions or not size or entries > 256:
        raise ValueError(f"vectors of {size} components can't be cut into {positions} parts with {entries} entries each")
    width = size // positions

    def whole(values: np.ndarray) -> np.ndarray:
        scaled = np.floor(values * SCALE)
        if len(values) % size or (np.abs(scaled) > LARGEST_COMPONENT).any():
            raise ValueError(f"all vectors need {size} components within {LARGEST_COMPONENT // SCALE}")
        return scaled.astype(np.int64).reshape(-1, positions, width)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = max(1, COMPONENTS_PER_BLOCK // size)
        for batch in batches:
            for at in range(0, batch.num_rows, step):
                part = batch.slice(at, step)
                lengths = np.diff(part["vector"].offsets.to_numpy())
                if (lengths != size).any():
                    raise ValueError(f"all vectors need {size} components")
                ids, points, balls = build_balls(whole(part["vector"].flatten().to_numpy()))
                rows = pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), part["row"])
                made = [ids.astype(np.int32).tobytes(), points.astype(np.int32).tobytes(), balls.tobytes()]
                yield pa.RecordBatch.from_arrays([rows, *[pa.array([m], pa.binary()) for m in made]], ["rows", "ids", "parts", "balls"])

    row_type = usable.schema["row"].dataType.simpleString()
    blocks = usable.select("row", "vector").mapInArrow(build, f"rows array<{row_type}>, {_BLOCK}")
    blocks = stored(blocks, "vector_blocks")
    codebooks = whole(np.array([row["vector"] for row in first], np.float64).reshape(-1)).transpose(1, 0, 2).copy()
    for _ in range(rounds if first else 0):
        codebooks = _update(codebooks, blocks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, ids, parts, balls in zip(*batch.columns, strict=True):
                codes, error = _Block(ids.as_py(), parts.as_py(), balls.as_py(), codebooks).codes()
                digits, each = codes.tobytes().hex(), 2 * positions
                names = [digits[i : i + each] for i in range(0, len(digits), each)]
                yield pa.RecordBatch.from_arrays([rows.values, pa.array(names), pa.array(error)], ["row", "code", "error"])

    coded = blocks.mapInArrow(encode, f"row {row_type}, code string, error long")
    return coded.select(*[F.col("row").getField(c).alias(c) for c in kept], "code", "error"), codebooks


def codebook_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components in order of position, entry and component, joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.reshape(-1).tolist())).encode()).hexdigest()
