"""Near-duplicate vectors by lattice hashing.

Random projections map each vector to several tables of 16 numbers, two points
of eight dimensions each. Each point is decoded to the nearest point of the E8
lattice, the densest packing of that dimension; the two lattice points are the
vector's home cell. A close neighbour may fall across a cell's border, so every
vector also probes the nearest neighbouring cells. Vectors that meet in any
table are compared by their exact cosine.

With the given cell size, a pair with cosine 0.98 meets in one table with
probability 0.67 and in at least one of eight with 0.9998; two random vectors
meet about once in 20,000 pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations, product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlens.operators.components import connected_components

THRESHOLD = 0.98
TABLES = 8
CELL = 0.6
PROBES = 3  # neighbouring cells probed for each of a table's two points


def _shortest_vectors() -> np.ndarray:
    """The 240 vectors from a lattice point to its nearest neighbours."""
    out = []
    for places in combinations(range(8), 2):
        for signs in product((1.0, -1.0), repeat=2):
            out.append(np.zeros(8))
            out[-1][list(places)] = signs
    out += [np.array(v) for v in product((0.5, -0.5), repeat=8) if np.prod(v) > 0]
    return np.array(out)


NEIGHBOURS = _shortest_vectors()


def _nearest_even(points: np.ndarray) -> np.ndarray:
    """Nearest points with whole coordinates and an even sum."""
    near = np.rint(points)
    odd = np.flatnonzero(near.sum(axis=1) % 2)
    off = points[odd] - near[odd]
    worst = np.abs(off).argmax(axis=1)
    near[odd, worst] += np.where(off[np.arange(len(odd)), worst] >= 0, 1, -1)
    return near


def nearest_e8(points: np.ndarray) -> np.ndarray:
    """Nearest E8 lattice points: whole coordinates or all halves, with an even sum."""
    whole, half = _nearest_even(points), _nearest_even(points - 0.5) + 0.5
    closer = ((points - half) ** 2).sum(axis=1) < ((points - whole) ** 2).sum(axis=1)
    return np.where(closer[:, None], half, whole)


@lru_cache(maxsize=4)
def _projection(size: int) -> np.ndarray:
    """Random orthonormal directions, 16 a table; new ones are drawn when a space has no more."""
    padded, random = max(size, 16), np.random.default_rng(size)
    turns = [np.linalg.qr(random.normal(size=(padded, padded)))[0][:size, : padded // 16 * 16] for _ in range(-(-16 * TABLES // (padded // 16 * 16)))]
    return np.hstack(turns)[:, : 16 * TABLES] * np.sqrt(padded / 8) / CELL


def _cell(first: np.ndarray, second: np.ndarray, table: int) -> np.ndarray:
    """One number for a pair of lattice points; cells that share it only cost a comparison."""
    mixed = np.full(len(first), table + 1, np.uint64)
    for column in np.hstack([2 * first, 2 * second]).astype(np.int64).astype(np.uint64).T:
        mixed = (mixed ^ column) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed.view(np.int64)


def lattice_cells(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Home cells, one column a table, and probed cells of unit vectors, homes included."""
    turned = vectors @ _projection(vectors.shape[1])
    homes, probed = [], []
    for table in range(TABLES):
        points = [turned[:, 16 * table + 8 * k : 16 * table + 8 * k + 8] for k in (0, 1)]
        near = [nearest_e8(p) for p in points]
        homes.append(_cell(*near, table))
        probed.append(homes[-1])
        for k in (0, 1):
            # Distance to the neighbour n is |p-c|^2 - 2(p-c)n + 2: the largest products are nearest.
            best = np.argsort((near[k] - points[k]) @ NEIGHBOURS.T, axis=1)[:, :PROBES]
            for n in range(PROBES):
                moved = list(near)
                moved[k] = near[k] + NEIGHBOURS[best[:, n]]
                probed.append(_cell(*moved, table))
    return np.stack(homes, axis=1), np.stack(probed, axis=1)


def _cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for _, rows in batch.groupby(batch["embedding"].map(len)):
            vectors = np.stack(rows["embedding"].to_numpy()).astype(float)
            homes, probed = lattice_cells(vectors / rows["norm"].to_numpy()[:, None])
            for cells, home in ((homes, True), (probed, False)):
                at = np.repeat(np.arange(len(rows)), cells.shape[1])
                yield pd.DataFrame(
                    {"label": rows["label"].to_numpy()[at], "first": rows["first"].to_numpy()[at], "cell": cells.ravel(), "home": home}
                )


def _dot(x: Column, y: Column) -> Column:
    products = F.zip_with(x, y, lambda a, b: a.cast("double") * b.cast("double"))
    return F.aggregate(products, F.lit(0.0), lambda total, p: total + p)


def near_duplicate_vectors(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row per vector: ``vec_id, n_links, component_id, kept``.

    ``vectors`` has ``vec_id, embedding, label``. Vectors are linked when their
    labels are equal and their cosine is at least ``threshold``. Those that are
    NULL, zero, or hold NULL or non-finite components, and those without a
    label or id, link with nothing. Equal vectors are linked as one, with their
    number. ``component_id`` is the smallest id reachable; ``kept`` marks the
    vector that has it. An empty table gives an empty result.
    """
    rows = vectors.select("vec_id", "embedding", "label").withColumn("norm", F.sqrt(_dot(F.col("embedding"), F.col("embedding"))))
    sound = (F.col("norm") > 0) & (F.col("norm") < float("inf")) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    rows = rows.withColumn("embedding", F.when(sound, F.col("embedding")))
    distinct = (
        rows.filter("embedding is not null")
        .groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("n"), F.first("norm").alias("norm"))
        .checkpoint()
    )
    kinds = {f.name: f.dataType.simpleString() for f in distinct.schema}
    cells = distinct.select("label", "first", "embedding", "norm").mapInPandas(
        _cells, f"label {kinds['label']}, first {kinds['first']}, cell long, home boolean"
    ).checkpoint()
    homes = cells.filter("home").select("label", "cell", F.col("first").alias("x"))
    probes = cells.filter("not home").select("label", "cell", F.col("first").alias("y"))
    met = (
        homes.join(probes, ["label", "cell"]).filter("x != y")
        .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()
    )
    side = lambda name: distinct.select(
        F.col("first").alias(name), F.col("embedding").alias(f"{name}_vector"), F.col("norm").alias(f"{name}_norm"), F.col("n").alias(f"{name}_n")
    )
    cosine = _dot(F.col("a_vector"), F.col("b_vector")) / (F.col("a_norm") * F.col("b_norm"))
    links = met.join(side("a"), "a").join(side("b"), "b").filter(cosine >= threshold).select("a", "b", "a_n", "b_n").checkpoint()
    counts = (
        links.select(F.col("a").alias("first"), F.col("b_n").alias("others"))
        .unionByName(links.select(F.col("b").alias("first"), F.col("a_n").alias("others")))
        .groupBy("first").agg(F.sum("others").alias("others"))
    )
    roots = connected_components(links).withColumnRenamed("node", "first")
    known = (
        distinct.select("label", "embedding", "first", "n").join(counts, "first", "left").join(roots, "first", "left")
        .select(
            "label", "embedding",
            (F.col("n") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("root", "first").alias("component_id"),
        )
    )
    return rows.join(known, ["label", "embedding"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.col("vec_id").eqNullSafe(F.coalesce("component_id", "vec_id")).alias("kept"),
    )
