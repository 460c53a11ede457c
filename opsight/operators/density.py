"""Density clusters (DBSCAN) over several features at once.

Each group's space is cut into cells so small that all rows of a cell are neighbours.
A cell with enough rows then consists of cores without a look at any distance, and all
cores of a cell belong together, so clusters are connected cells. Distances are taken
only for rows of thin cells, and between near cells that no chain of plain links joins.
"""

from __future__ import annotations

import itertools
import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsight.session import stored

# Distances that differ from the limit by less may count either way.
TOLERANCE = 1e-9


def _length(parts: list[Column]) -> Column:
    return F.sqrt(reduce(lambda a, b: a + b, [p * p for p in parts]))


def _near_cells(cells: DataFrame, group: str, dims: int) -> DataFrame:
    """``(group, cell, other)`` for each two cells that may hold neighbours, and for each
    cell with itself."""
    reach = math.isqrt(dims) + 1
    steps = [s for s in itertools.product(range(-reach, reach + 1), repeat=dims) if sum(max(abs(n) - 1, 0) ** 2 for n in s) <= dims]
    step = F.explode(F.array(*[F.array(*[F.lit(n) for n in s]) for s in steps]))
    tried = cells.select(group, "cell", step.alias("_step")).select(group, "cell", F.zip_with("cell", "_step", lambda a, b: a + b).alias("other"))
    return tried.join(cells.select(group, F.col("cell").alias("other")), [group, "other"])


def _linked_cells(cores: DataFrame, near: DataFrame, group: str, dims: int, side: float, eps: float) -> DataFrame:
    """``(group, cell, other)`` of near cells with two cores at most ``eps`` apart.

    Cores are boxed ever more finely. Two boxes link their cells if a core of one is near
    a core of the other, and are dropped if even their nearest sides are too far apart;
    only what is left is boxed again. So no two crowded cells are compared row by row.
    """
    keys, found = [group, "cell", "other"], []
    left = near.filter("cell < other").select(*keys, F.col("cell").alias("in_a"), F.col("other").alias("in_b"))
    while side > TOLERANCE and not left.isEmpty():
        side /= 2
        open_cells = left.select(group, "cell").unionAll(left.select(group, F.col("other").alias("cell"))).distinct()
        bounds = [f(F.col("x")[i]).alias(f"{name}{i}") for name, f in (("lo", F.min), ("hi", F.max)) for i in range(dims)]
        boxes = cores.join(open_cells, [group, "cell"], "left_semi").groupBy(
            group, "cell", F.transform("x", lambda v: F.floor(v / F.lit(side))).alias("box")
        ).agg(F.any_value("x").alias("one"), *bounds)
        boxes = boxes.withColumn("within", F.transform("box", lambda n: F.shiftright(n, 1)))
        a = boxes.select(group, "cell", F.col("within").alias("in_a"), F.struct(*boxes.columns[2:]).alias("a"))
        b = boxes.select(group, F.col("cell").alias("other"), F.col("within").alias("in_b"), F.struct(*boxes.columns[2:]).alias("b"))
        gaps = [F.greatest(F.lit(0.0), F.col(f"a.lo{i}") - F.col(f"b.hi{i}"), F.col(f"b.lo{i}") - F.col(f"a.hi{i}")) for i in range(dims)]
        apart = [F.col("a.one")[i] - F.col("b.one")[i] for i in range(dims)]
        pairs = left.join(a, [group, "cell", "in_a"]).join(b, [group, "other", "in_b"]).filter(_length(gaps) <= eps)
        pairs = stored(pairs.select(*keys, F.col("a.box").alias("in_a"), F.col("b.box").alias("in_b"), (_length(apart) <= eps).alias("linked")), "density")
        found.append(pairs.filter("linked").select(*keys).distinct())
        left = stored(pairs.drop("linked").join(found[-1], keys, "left_anti"), "density")
    return reduce(DataFrame.unionAll, found) if found else left.select(*keys)


def _roots(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the links ``(a, b)``, a < b, that reaches a smaller
    one; ``root`` is the smallest it reaches.

    Every node points to its smallest neighbour, pointers are followed to their ends, and
    the ends are linked anew, until no links are left.
    """
    roots = None
    while not links.isEmpty():
        up = links.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("root"))
        moved = True
        while moved:
            further = up.select(F.col("node").alias("root"), F.col("root").alias("_next"))
            up = stored(up.join(further, "root", "left").select("node", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_moved")), "density")
            moved = not up.filter("_moved").isEmpty()
            up = up.drop("_moved")

        def top(df: DataFrame, column: str) -> DataFrame:
            ends = up.select(F.col("node").alias(column), F.col("root").alias("_end"))
            return df.join(ends, column, "left").withColumn(column, F.coalesce("_end", column)).drop("_end")

        roots = up if roots is None else top(roots, "root").unionByName(up.join(roots, "node", "left_anti"))
        ends = top(top(links, "a"), "b")
        links = stored(ends.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).filter("a < b").distinct(), "density")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")) if roots is None else roots


def _plainly_joined(cells: DataFrame, near: DataFrame, group: str, dims: int, eps: float) -> tuple[DataFrame, DataFrame]:
    """What one core of each cell, its ``one``, tells about near cells: the roots of the cells
    that are linked by those cores (see ``_roots``), and the near cells whose link is still
    open, ``(group, cell, other)``.

    Two cells that reach the same root are in one cluster already, so their own link makes
    no difference. In crowded space that settles nearly all of them.
    """
    keys = [group, "cell", "other"]
    there = cells.select(group, F.col("cell").alias("other"), F.col("one").alias("_two"))
    apart = _length([F.col("one")[i] - F.col("_two")[i] for i in range(dims)])
    pairs = near.filter("cell < other").join(cells.select(group, "cell", "one"), [group, "cell"]).join(there, [group, "other"])
    pairs = stored(pairs.select(*keys, (apart <= eps).alias("linked")), "density")
    node = lambda cell: F.struct(F.col(group), F.col(cell).alias("cell"))
    roots = stored(_roots(pairs.filter("linked").select(node("cell").alias("a"), node("other").alias("b"))), "density")
    left = pairs.filter("not linked").select(*keys)
    for cell in ("cell", "other"):
        ends = roots.select(F.col("node.cell").alias(cell), F.col(f"node.{group}").alias(group), F.col("root.cell").alias(f"_{cell}"))
        left = left.join(ends, [group, cell], "left").withColumn(f"_{cell}", F.coalesce(f"_{cell}", cell))
    return roots, stored(left.filter("_cell != _other").select(*keys), "density")


def density_clusters(rows: DataFrame, group: str, ids: list[str], features: list[str], eps: float, min_pts: int) -> DataFrame:
    """``(group, ids, is_core, cluster)`` for each row; ``group`` and ``ids`` identify a row.

    Neighbours are rows of the same group at most ``eps`` apart (Euclidean distance), the
    row itself included. Cores have at least ``min_pts`` neighbours; cores that are
    neighbours share a cluster, also through chains of cores. Clusters are numbered from 1
    in each group, by their first core in the order of ``ids``. Other rows take the
    smallest cluster among their neighbouring cores, null if there is none. Rows with a
    null or non-finite feature are no neighbours of any row.
    """
    dims, keys, here = len(features), [group, *ids], [group, "cell"]
    side = eps / math.sqrt(dims)
    placed = reduce(lambda a, b: a & b, [F.coalesce(F.abs(F.col(f).cast("double")) < float("inf"), F.lit(False)) for f in features])
    x = F.when(placed, F.array(*[F.col(f).cast("double") for f in features]))
    every = stored(rows.select(*keys, x.alias("x")).withColumn("cell", F.transform("x", lambda v: F.floor(v / F.lit(side)))), "density")
    at = every.filter("x is not null")
    cells = stored(at.groupBy(*here).agg(F.count("*").alias("_n")), "density")
    near = stored(_near_cells(cells, group, dims), "density")

    def meetings(asking: DataFrame, others: DataFrame) -> DataFrame:
        """Each asking row with each of the others that is its neighbour."""
        there = others.select(group, F.col("cell").alias("other"), F.col("x").alias("_y"))
        apart = _length([F.col("x")[i] - F.col("_y")[i] for i in range(dims)])
        return asking.join(near, here).join(there, [group, "other"]).filter(apart <= eps)

    thin = at.join(cells.filter(F.col("_n") < min_pts), here).drop("_n")
    counts = meetings(thin, at).groupBy(*keys).agg((F.count("*") >= min_pts).alias("is_core"))
    crowded = at.join(cells.filter(F.col("_n") >= min_pts), here, "left_semi").withColumn("is_core", F.lit(True))
    marked = stored(crowded.unionByName(thin.join(counts, keys)), "density")
    cores = marked.filter("is_core").drop("is_core")

    first = stored(cores.groupBy(*here).agg(F.min(F.struct(*ids)).alias("_first"), F.any_value("x").alias("one")), "density")
    known, left = _plainly_joined(first, near, group, dims, eps)
    links = _linked_cells(cores, left, group, dims, side, eps)
    node = lambda cell: F.struct(F.col(group), F.col(cell).alias("cell"))
    known = known.select(F.col("root").alias("a"), F.col("node").alias("b"))
    roots = _roots(known.unionAll(links.select(node("cell").alias("a"), node("other").alias("b"))))
    joined = first.withColumn("node", node("cell")).join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    order = Window.partitionBy(group).orderBy("_first")
    numbers = joined.groupBy(group, "root").agg(F.min("_first").alias("_first")).select("root", F.row_number().over(order).alias("cluster"))
    clusters = stored(joined.join(numbers, "root").select(*here, "cluster"), "density")

    edge = marked.filter("not is_core")
    beside = meetings(edge, cores).join(clusters.withColumnRenamed("cell", "other"), [group, "other"]).groupBy(*keys).agg(F.min("cluster").alias("cluster"))
    out = [*keys, "is_core", "cluster"]
    return (
        marked.filter("is_core").join(clusters, here).select(*out)
        .unionByName(edge.join(beside, keys, "left").select(*out))
        .unionByName(every.filter("x is null").select(*keys, F.lit(False).alias("is_core"), F.lit(None).cast("int").alias("cluster")))
    )
