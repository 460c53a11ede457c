"""Vector compression: each part of a vector becomes the number of its nearest codebook entry.

The nearest entry is looked up by grid cell. For a box of the grid, an entry whose least
distance to the box exceeds another's largest one can't be nearest anywhere inside, so
each cell remembers the few entries that can, and only those are measured.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsight.llm.corpus import stored

# Steps per unit that components are rounded down to, and the largest size they may have after that.
STEPS, LARGEST = 256, 1 << 27
# Cells that a task remembers for a part, at most about.
CELLS = 1 << 15


def whole_vectors(vectors: DataFrame, parts: int, id_col: str, vector_col: str, *keep: str) -> DataFrame:
    """Rows ``(id, vector, *keep)`` with components as whole numbers, all vectors of the most common length."""
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    good = vectors.where(F.coalesce(finite, F.lit(False)) & (F.size(vector_col) > 0))
    lengths = good.groupBy(F.size(vector_col).alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = lengths["size"] if lengths else parts
    step = lambda x: F.floor(F.greatest(F.least(x.cast("double") * STEPS, F.lit(LARGEST)), F.lit(-LARGEST))).cast("int")
    vector = F.concat(F.transform(vector_col, step), F.array_repeat(F.lit(0), -size % parts))
    return good.where(F.size(vector_col) == size).select(F.col(id_col).alias("id"), vector.alias("vector"), *keep)


class Codebook:
    """Entries of one part, with the cells seen so far."""

    def __init__(self, entries: np.ndarray) -> None:
        self.entries = entries
        self.width = max(1, int(entries.std()) // 2) if entries.size else 1
        self.cells: dict[bytes, np.ndarray] = {}

    def _possible(self, cells: np.ndarray) -> np.ndarray:
        """For each cell, the entries that can be nearest somewhere in it, ascending; the last one fills the row up."""
        low = (cells * self.width)[:, None]
        high = low + self.width - 1
        least = (np.maximum(np.maximum(low - self.entries, self.entries - high), 0) ** 2).sum(axis=2)
        most = (np.maximum(abs(self.entries - low), abs(high - self.entries)) ** 2).sum(axis=2)
        possible = least <= most.min(axis=1, keepdims=True)
        order, n = np.argsort(~possible, axis=1, kind="stable"), possible.sum(axis=1, keepdims=True)
        return np.take_along_axis(order, np.minimum(np.arange(n.max()), n - 1), axis=1)

    def nearest(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of each row's nearest entry, the lower of equal ones, and its squared distance."""
        cells, cell = np.unique(rows // self.width, axis=0, return_inverse=True)
        if len(self.cells) > CELLS:
            self.cells.clear()
        keys = [c.tobytes() for c in cells]
        new = [n for n, key in enumerate(keys) if key not in self.cells]
        if new:
            self.cells.update(zip([keys[n] for n in new], self._possible(cells[new])))
        held = [self.cells[key] for key in keys]
        wide = max(map(len, held))
        possible = np.array([np.pad(h, (0, wide - len(h)), mode="edge") for h in held])[cell.ravel()]
        distance = ((rows[:, None] - self.entries[possible]) ** 2).sum(axis=2)
        best = distance.argmin(axis=1)[:, None]
        return np.take_along_axis(possible, best, 1)[:, 0], np.take_along_axis(distance, best, 1)[:, 0]


def _assigned(batches: Iterator[pa.RecordBatch], books: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Each batch with its vectors as ``(row, part, position)``, codes and squared distances by row and part."""
    known = [Codebook(book) for book in books]
    for batch in batches:
        if len(batch):
            rows = batch.column("vector").flatten().to_numpy().astype(np.int64).reshape(len(batch), len(books), -1)
            found = [book.nearest(rows[:, part]) for part, book in enumerate(known)]
            yield batch, rows, *(np.stack(x, axis=1) for x in zip(*found))


def _updated(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry as the mean, rounded down, of the parts nearest to it."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, times = np.zeros_like(books), np.zeros(books.shape[:2], np.int64)
        part = np.arange(len(books))
        for _, rows, codes, _ in _assigned(batches, books):
            np.add.at(sums, (part, codes), rows)
            np.add.at(times, (part, codes), 1)
        place = np.flatnonzero(np.repeat(times, books.shape[2]))
        yield pa.record_batch({"place": pa.array(place), "total": pa.array(sums.ravel()[place]), "n": pa.array(np.repeat(times, books.shape[2])[place])})

    found = vectors.select("vector").mapInArrow(add_up, "place long, total long, n long").groupBy("place").agg(F.sum("total"), F.sum("n"))
    books = books.copy()
    for place, total, n in found.collect():  # as many rows as the codebooks have components
        books.ravel()[place] = total // n
    return books


def fit_codebooks(vectors: DataFrame, parts: int, entries: int, rounds: int) -> np.ndarray:
    """Codebooks ``(part, entry, position)`` of ``vectors`` from :func:`whole_vectors`, started from the smallest ids."""
    first = vectors.orderBy(F.asc_nulls_last("id"), "vector").limit(entries).select("vector").collect()
    if not first:
        return np.zeros((parts, 0, 1), np.int64)
    books = np.array([r[0] for r in first], np.int64).reshape(len(first), parts, -1).swapaxes(0, 1).copy()
    for _ in range(rounds):
        books = _updated(vectors, books)
    return books


def compress(
    vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, id_col: str = "vec_id", vector_col: str = "embedding", keep: tuple[str, ...] = ()
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, ``(id_col, code, error, *keep)``, and the codebooks.

    ``code`` has a byte per part and ``error`` is the squared distance between the vector
    and its code, in steps of 1/256. Vectors that are null, empty or hold null or
    non-finite components are left out, as are those not as long as the most common
    length. A length that doesn't divide by ``parts`` is filled up with zeros. Components
    beyond 524,288 count as that. Null ids come last in the order that starts the
    codebooks; repeated rows count one by one. With fewer vectors than ``entries`` (256
    at most) each is an entry; an empty table gives no rows and no entries.
    """
    whole = stored(whole_vectors(vectors, parts, id_col, vector_col, *(F.col(c).alias(f"keep{n}") for n, c in enumerate(keep))), "vectors")
    books = fit_codebooks(whole, parts, entries, rounds)
    kept = [f"keep{n}" for n in range(len(keep))]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, codes, errors in _assigned(batches, books):
            code = pa.array([c.tobytes() for c in codes.astype(np.uint8)], pa.binary())
            yield pa.record_batch([batch.column("id"), code, pa.array(errors.sum(axis=1)), *map(batch.column, kept)], ["id", "code", "error", *kept])

    types = {f.name: f.dataType.simpleString() for f in whole.schema}
    coded = whole.mapInArrow(encode, ", ".join([f"id {types['id']}", "code binary", "error long", *(f"{c} {types[c]}" for c in kept)]))
    return coded.select(F.col("id").alias(id_col), "code", "error", *(F.col(k).alias(c) for k, c in zip(kept, keep))), books
