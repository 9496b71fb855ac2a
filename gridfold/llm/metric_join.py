"""Near duplicates among embeddings: an exact range join in cells around pivots.

Vectors are compared by their angle, which is a metric.  Every vector belongs
to the cell of its nearest pivot and is copied to just those other cells that,
by the triangle inequality, may hold a vector within the radius.  Each cell
then finds its links alone.

Two kinds of cells serve two kinds of data.  A *core* is a ball of half the
radius around a dense spot: all its vectors are linked with each other, which
takes no comparison, so very large groups of copies cost a count.  The other
cells hold what lies apart.  A cell of many rows is dealt into several.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridfold.llm.common import stored
from gridfold.operators.graph import connected_components
from gridfold.session import work_dir
from gridfold.sources.tables import table

SAMPLE = 4096         # vectors that pivots are chosen from, about
DENSE = 8             # of them within half the radius make a core
HOME_BYTES = 64 << 20  # of vectors that a cell holds in memory, at most
CELLS = 2 << 20       # similarities computed at once
SLACK = 1e-6          # radians added to every bound, for rounding


def padded(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """The components of each row, followed by zeros up to ``width``; a null component is NaN."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    values = lists.flatten().to_numpy(zero_copy_only=False)
    starts = np.cumsum(sizes) - sizes
    out = np.zeros((len(lists), width), values.dtype)
    out[np.repeat(np.arange(len(sizes)), sizes), np.arange(len(values)) - np.repeat(starts, sizes)] = values
    return out


def unit_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows scaled to length one, in double precision, and which rows are finite and not zero."""
    out = vectors.astype(np.float64)
    top = np.abs(out).max(axis=1, initial=0)
    valid = np.isfinite(top) & (top > 0)
    out[~valid] = 0
    out[valid] /= top[valid, None]  # no square overflows
    out[valid] /= np.linalg.norm(out[valid], axis=1, keepdims=True)
    return out, valid


def angles(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(a @ b.T, -1, 1))


def choose_pivots(sample: np.ndarray, radius: float, cells: int) -> tuple[np.ndarray, int]:
    """Centres of dense spots, then ``cells`` vectors of what is left; and the number of the former."""
    near = angles(sample, sample) <= radius / 2
    counts, left, cores = near.sum(axis=1), np.ones(len(sample), bool), []
    while len(sample) and counts.max() >= DENSE:
        ball = near[counts.argmax()] & left
        centre = sample[ball].sum(axis=0)
        cores.append(centre / np.linalg.norm(centre))
        left &= ~ball
        counts = np.where(left, counts - near[:, ball].sum(axis=1), 0)
    apart = sample[left][:cells] if left.any() else sample[:1]
    return np.concatenate([np.reshape(cores, (-1, sample.shape[1])), apart]), len(cores)


@dataclass
class Cells:
    """Where vectors belong and where copies of them must go."""

    pivots: np.ndarray
    cores: int        # the first pivots, of half the radius
    radius: float

    def home(self, units: np.ndarray, whole: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's pivot and its angle to it; padded vectors belong to no core."""
        far = angles(units, self.pivots)
        rows = np.arange(len(units))
        loose = self.cores + far[:, self.cores:].argmin(axis=1)
        home = loose
        if self.cores:
            core = far[:, :self.cores].argmin(axis=1)
            home = np.where(whole & (far[rows, core] <= self.radius / 2 - SLACK), core, loose)
        return home, far[rows, home]

    def measure(self, stats: list, rows: int) -> None:
        """Learn each pivot's extent and deal cells of more than ``rows`` vectors into several."""
        n = len(self.pivots)
        self.count, self.reach, self.first = np.zeros(n, np.int64), np.full(n, -np.inf), np.zeros(n, np.int64)
        for s in stats:
            self.count[s.home], self.reach[s.home], self.first[s.home] = s.n, s.reach, s.first
        parts = np.maximum(1, -(-self.count // rows))
        self.parts, self.offset = parts, np.cumsum(parts) - parts
        self.pivot = np.repeat(np.arange(n), parts)  # of each cell
        cell = np.arange(len(self.pivot))
        core = self.pivot < self.cores
        ahead = (cell[None] - cell[:, None]) % len(cell)
        turn = (2 * ahead < len(cell)) | ((2 * ahead == len(cell)) & (cell[:, None] < cell[None]))
        # hosts[i, j]: pairs between cells i and j are compared in j
        self.hosts = np.where(core[:, None] == core[None], turn, core[None] & ~core[:, None])
        self.hosts &= ~(core[:, None] & (self.pivot[:, None] == self.pivot[None]))
        np.fill_diagonal(self.hosts, False)

    def own(self, home: np.ndarray, row: np.ndarray) -> np.ndarray:
        """The cell of each vector: its pivot's, or one of its pivot's cells by row."""
        return self.offset[home] + row % self.parts[home]

    def guests(self, units: np.ndarray, home: np.ndarray, angle: np.ndarray, own: np.ndarray) -> np.ndarray:
        """Which other cells each vector is copied to."""
        far = angles(units, self.pivots)
        near = far <= self.reach + self.radius + SLACK
        loose = home >= self.cores
        near[loose, self.cores:] &= far[loose, self.cores:] <= (angle[loose] + 2 * self.radius + SLACK)[:, None]
        return near[:, self.pivot] & self.hosts[own]


class CellLinks:
    """Links of one cell's vectors with each other and with copies from other cells."""

    def __init__(self, threshold: float, rows: np.ndarray, vectors: np.ndarray, sizes: np.ndarray, linked: bool):
        self.threshold, self.rows, self.vectors, self.sizes = threshold, rows, vectors, sizes
        self.short = vectors.astype(np.float32)
        self.doubt = max(1e-5, vectors.shape[1] * 1e-7)  # rounding of short sums
        self.links = np.zeros(len(rows), np.int64)
        self.root = np.arange(len(rows))
        if linked:
            self.root[:] = 0
        else:
            step = self.step()
            for at in range(0, len(rows), step):
                i, j = self._hits(vectors[at:at + step], sizes[at:at + step], at)
                later = j > i + at
                i, j = i[later] + at, j[later]
                self.links += np.bincount(i, minlength=len(rows)) + np.bincount(j, minlength=len(rows))
                self._unite(i, j)

    def step(self) -> int:
        return max(1, CELLS // max(1, len(self.rows)))

    def _hits(self, vectors: np.ndarray, sizes: np.ndarray, start: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Linked pairs of ``vectors`` and the cell's own from ``start`` on; doubtful ones are computed in double."""
        close = vectors.astype(np.float32) @ self.short[start:].T
        i, j = np.nonzero(close >= self.threshold - self.doubt)
        check = np.flatnonzero(close[i, j] < self.threshold + self.doubt)
        exact = np.einsum("ij,ij->i", vectors[i[check]], self.vectors[start + j[check]])
        keep = sizes[i] == self.sizes[start + j]
        keep[check] &= exact >= self.threshold
        return i[keep], j[keep] + start

    def _unite(self, i: np.ndarray, j: np.ndarray) -> None:
        pairs = np.stack([self.root[i], self.root[j]])
        pairs = np.unique(np.sort(pairs[:, pairs[0] != pairs[1]], axis=0), axis=1)
        root = self.root
        for a, b in pairs.T.tolist():
            while root[a] != a:
                a = root[a]
            while root[b] != b:
                b = root[b]
            root[max(a, b)] = min(a, b)
        while pairs.size and (root[root] != root).any():
            root[:] = root[root]

    def add(self, rows: np.ndarray, vectors: np.ndarray, sizes: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Compare copies from other cells; gives their counts and one link of each."""
        for at in range(0, len(rows), self.step()):
            part = slice(at, at + self.step())
            i, j = self._hits(vectors[part], sizes[part])
            if len(i):
                self.links += np.bincount(j, minlength=len(self.links))
                found, first, n = np.unique(i, return_index=True, return_counts=True)
                self._unite(np.repeat(j[first], n), j)
                yield link_batch(rows[part][found], n, self.rows[j[first]])

    def own(self, inside: int, first: int) -> Iterator[pa.RecordBatch]:
        """The cell's own vectors that have links; ``inside`` others of a core are linked without a comparison."""
        links = self.links + inside
        found = np.flatnonzero(links)
        if len(found):
            to = np.full(len(found), first) if inside else self.rows[self.root[found]]
            yield link_batch(self.rows[found], links[found], to)


def link_batch(rows: np.ndarray, links: np.ndarray, to: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([pa.array(rows), pa.array(links), pa.array(to)], names=["row", "links", "to"])


def linked_vectors(df: DataFrame, key: str = "vec_id", vector: str = "embedding",
                   threshold: float = 0.9) -> DataFrame:
    """Link all pairs of vectors with a cosine of at least ``threshold``, in double precision.

    Returns one row for each row of ``df``: ``key``, n_links (other rows linked
    directly), component_id (smallest key reachable by links, its own included)
    and kept (whether that is the row's own).  Null, empty and zero vectors and
    those with null or non-finite components link with nothing, and neither do
    vectors of different lengths.  Repeated rows are rows of their own, linked
    by their equal vectors.  A null key is above all others.

    Pivots come from a bounded sample; the result does not depend on them.  On
    vectors without any structure the triangle inequality spares few copies, and
    the work grows with the square of the rows outside of cores.
    """
    spark, radius = df.sparkSession, math.acos(threshold)
    source = df.select(F.col(key).alias("key"), F.col(vector).alias("vector"))
    if source.schema["vector"].dataType.elementType.simpleString() != "float":
        source = source.withColumn("vector", F.col("vector").cast("array<double>"))
    total, width = source.agg(F.count("*"), F.max(F.size("vector"))).first()
    width = max(1, width or 0)
    rows = int(min(max(4096, 30 * math.sqrt(total)), max(1, HOME_BYTES // (12 * width))))
    drawn = source.where("vector is not null").select("vector").sample(min(1.0, SAMPLE / max(1, total)), seed=42)
    sample, valid = unit_vectors(padded(drawn.limit(2 * SAMPLE).toArrow()["vector"], width))
    sample = sample[valid] if valid.any() else np.eye(1, width)
    cells = Cells(*choose_pivots(sample, radius, -(-total // rows) + 1), radius)
    id_type = df.schema[key].dataType.simpleString()

    kind = source.schema["vector"].dataType.elementType.simpleString()

    def unpacked(vectors: pa.Array) -> np.ndarray:
        flat = np.frombuffer(b"".join(vectors.to_pylist()), np.float32 if kind == "float" else np.float64)
        return unit_vectors(flat.reshape(-1, width))[0]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, size = padded(batch["vector"], width), batch["vector"].value_lengths().fill_null(0)
            units, valid = unit_vectors(vectors)
            home, angle = cells.home(units, size.to_numpy() == width)
            packed = pa.array([v.tobytes() if ok else None for v, ok in zip(vectors, valid)], pa.binary())
            yield pa.record_batch([batch["row"], batch["key"], size, pa.array(home, mask=~valid),
                                   pa.array(angle, mask=~valid), packed],
                                  names=["row", "key", "size", "home", "angle", "vector"])

    placed = stored(source.select(F.monotonically_increasing_id().alias("row"), "key", "vector").mapInArrow(
        place, f"row long, key {id_type}, size int, home long, angle double, vector binary"), "placed_vectors")
    valid_rows = placed.where("home is not null")
    cells.measure(valid_rows.groupBy("home").agg(F.count("*").alias("n"), F.max("angle").alias("reach"),
                                                 F.min("row").alias("first")).collect(), rows)  # one row a pivot
    shared = spark.sparkContext.broadcast(cells)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = shared.value
        for whole in batches:
            for at in range(0, len(whole), 1000):
                batch = whole.slice(at, 1000)
                units = unpacked(batch["vector"])
                home, row = batch["home"].to_numpy(), batch["row"].to_numpy()
                own = cells.own(home, row)
                i, cell = np.nonzero(cells.guests(units, home, batch["angle"].to_numpy(), own))
                i = np.concatenate([np.arange(len(batch)), i])
                sent = batch.select(["row", "size", "vector"]).take(pa.array(i))
                yield pa.record_batch([pa.array(np.concatenate([own, cell]).astype(np.int32)),
                                       pa.array(np.arange(len(i)) >= len(batch)), *sent.columns],
                                      names=["cell", "guest", "row", "size", "vector"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, homes, links, cell = shared.value, [], None, None

        def start() -> CellLinks:
            row, unit, size = (np.concatenate(part) for part in zip(*homes))
            return CellLinks(threshold, row, unit, size, cells.pivot[cell] < cells.cores)

        def finish() -> Iterator[pa.RecordBatch]:
            pivot = cells.pivot[cell]
            inside = cells.count[pivot] - 1 if pivot < cells.cores else 0
            yield from (links or start()).own(int(inside), int(cells.first[pivot]))

        for batch in batches:
            units = unpacked(batch["vector"])
            row, size = batch["row"].to_numpy(), batch["size"].to_numpy()
            group = 2 * batch["cell"].to_numpy().astype(np.int64) + batch["guest"].to_numpy(zero_copy_only=False)
            edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(group)]
            for a, b in zip(edges, edges[1:]):
                if a == b:
                    continue
                now, guest = divmod(int(group[a]), 2)
                if now != cell:
                    if homes:
                        yield from finish()
                    cell, homes, links = now, [], None
                if not guest:
                    homes.append((row[a:b], units[a:b], size[a:b]))
                elif homes:  # a cell without vectors of its own has no links
                    links = links or start()
                    yield from links.add(row[a:b], units[a:b], size[a:b])
        if homes:
            yield from finish()

    found = stored(valid_rows.mapInArrow(route, "cell int, guest boolean, row long, size int, vector binary")
                   .repartitionById(len(cells.pivot), "cell").sortWithinPartitions("cell", "guest")
                   .mapInArrow(compare, "row long, links long, to long"), "vector_links")
    joined = connected_components(found, "row", "to", work_dir(spark, "vector_components", fresh=True))
    counts = found.groupBy("row").agg(F.sum("links").alias("n_links"))
    ids = placed.select("row", "key")
    members = stored(joined.join(ids, F.col("node") == F.col("row")).select("row", "component", "key"),
                     "vector_members")
    firsts = stored(members.groupBy("component").agg(F.min("key").alias("component_id")), "vector_groups")
    named = members.select("row", "component").join(firsts, "component").join(counts, "row", "left")
    own = F.coalesce("component_id", "key")
    return (ids.join(named, "row", "left")
               .select(F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                       own.alias("component_id"), F.col("key").eqNullSafe(own).alias("kept")))


def embedding_groups(spark: SparkSession, base: str) -> DataFrame:
    """Near duplicates among the vectors of the embeddings table."""
    return linked_vectors(table(spark, base, "embeddings"))
