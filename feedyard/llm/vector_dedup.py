"""Near-duplicate vectors through a forest of random-projection trees.

Each tree splits the vectors again and again at the median of a random direction. Vectors near
a split go to both sides. Vectors are compared only within a leaf, and many trees make up for
pairs that one of them parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.llm.components import components
from feedyard.llm.storage import stored
from feedyard.llm.vectors import matrix, usable


@dataclass
class Split:
    direction: np.ndarray
    middle: float
    low: "Split | int"  # a number is a leaf
    high: "Split | int"


def grow(sample: np.ndarray, trees: int, leaf: int, spill: float, seed: int = 5) -> list:
    """Trees whose leaves hold at most ``leaf`` rows of a sample of unit vectors, if splits can part them."""
    random, leaves = np.random.default_rng(seed), iter(range(1 << 62))

    def node(rows: np.ndarray) -> Split | int:
        if len(rows) > leaf:
            direction = random.standard_normal(rows.shape[1])
            direction /= np.linalg.norm(direction)
            along = rows @ direction
            middle = float(np.median(along))
            low, high = along <= middle + spill, along >= middle - spill
            if max(low.sum(), high.sum()) < 0.9 * len(rows):
                return Split(direction, middle, node(rows[low]), node(rows[high]))
        return next(leaves)

    return [node(sample) for _ in range(trees)]


def leaves(tree: Split | int, rows: np.ndarray, spill: float) -> Iterator[tuple[int, np.ndarray]]:
    """Every leaf with the numbers of the rows that reach it."""
    todo = [(tree, np.arange(len(rows)))]
    while todo:
        tree, own = todo.pop()
        if isinstance(tree, int):
            yield tree, own
        elif len(own):
            along = rows[own] @ tree.direction
            todo += [(tree.low, own[along <= tree.middle + spill]), (tree.high, own[along >= tree.middle - spill])]


def _least_reachable(linked: np.ndarray, ids: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that links reach from each row and each column of a matrix of links."""
    least, other_least = ids.copy(), others.copy()
    across, back = linked, np.ascontiguousarray(linked.T)
    todo, other_todo = linked.any(1), linked.any(0)
    for start in np.flatnonzero(todo):
        if todo[start]:
            todo[start] = False
            rows, columns, ahead = [np.array([start])], [], np.array([start])
            while len(ahead):
                reached = np.flatnonzero(_any(across, ahead) & other_todo)
                other_todo[reached] = False
                ahead = np.flatnonzero(_any(back, reached) & todo)
                todo[ahead] = False
                columns.append(reached)
                rows.append(ahead)
            row, column = np.concatenate(rows), np.concatenate(columns)
            least[row] = other_least[column] = min(ids[row].min(), others[column].min())
    return least, other_least


def _any(linked: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Columns that link with any of ``rows``, without a copy of all these rows at once."""
    found = np.zeros(linked.shape[1], bool)
    for start in range(0, len(rows), 256):
        found |= linked[rows[start:start + 256]].any(0)
    return found


def cell_links(cell: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """Links between two blocks of a leaf (or within one) that no earlier leaf has, summed up by row.

    Returns id, others (copies of the rows linked with it) and least (the smallest id that these
    links reach) for rows with links. A dense cell has millions of links, so they stay one matrix
    of truth values and never become rows.
    """
    leaf, first, second = cell.leaf.iloc[0], cell["first"].iloc[0], cell["second"].iloc[0]
    a, b = (cell, cell) if first == second else (cell[cell.own == first], cell[cell.own == second])
    earlier = sorted({x for own in cell.leaves for x in own if x < leaf})
    places = {x: i for i, x in enumerate(earlier)}

    def marks(rows: pd.DataFrame) -> np.ndarray:
        made = np.zeros((len(rows), len(earlier)), np.float32)
        for i, own in enumerate(rows.leaves):
            made[i, [places[x] for x in own if x < leaf]] = 1
        return made

    if not len(a) or not len(b):
        return pd.DataFrame({"id": cell.id[:0], "others": np.zeros(0, np.int64), "least": cell.id[:0]})
    x, y, ids, others = matrix(a.vector), matrix(b.vector), a.id.to_numpy(), b.id.to_numpy()
    length, other_length = np.linalg.norm(x, axis=1), np.linalg.norm(y, axis=1)
    seen, other_seen, linked = marks(a), marks(b), np.zeros((len(x), len(y)), bool)
    for start in range(0, len(x), 512):
        part = slice(start, start + 512)
        near = (x[part] @ y.T) / length[part, None] / other_length
        linked[part] = near >= cosine
        # The product of matrices may round otherwise than that of two vectors.
        i, j = np.nonzero(np.abs(near - cosine) <= 1e-9)
        for k in range(0, len(i), 10_000):
            row, column = i[k:k + 10_000] + start, j[k:k + 10_000]
            linked[row, column] = (x[row] * y[column]).sum(1) / (length[row] * other_length[column]) >= cosine
        row, column = np.flatnonzero(linked[part].any(1)) + start, np.flatnonzero(linked[part].any(0))
        if earlier and len(row):
            linked[np.ix_(row, column)] &= seen[row] @ other_seen[column].T == 0  # else an earlier leaf has the link
    if first == second:
        np.fill_diagonal(linked, False)
    copies, other_copies = a.copies.to_numpy(np.int64), b.copies.to_numpy(np.int64)
    sums = np.array([other_copies[row].sum() for row in linked], np.int64)
    other_sums = np.array([copies[column].sum() for column in np.ascontiguousarray(linked.T)], np.int64)
    if first == second:
        np.fill_diagonal(linked, sums > 0)  # a row reaches itself, so both sides agree
    least, other_least = _least_reachable(linked, ids, others)
    found = pd.DataFrame({"id": ids, "others": sums, "least": least})
    if first != second:
        found = pd.concat([found, pd.DataFrame({"id": others, "others": other_sums, "least": other_least})])
    return found[found.others > 0]


def near_links(vectors: DataFrame, *, cosine: float = 0.93, trees: int = 6, spill: float = 0.03, leaf_rows: int = 4096,
               sample_rows: int = 20_000, block_rows: int = 4096) -> DataFrame:
    """Links between rows with one label and a cosine of at least ``cosine``, summed up by row.

    ``vectors`` has id, label, vector and copies, all usable. Returns id, others and least, in
    several rows per id: the sum of ``others`` is the number of copies of all rows linked with it, and
    the pairs of id and least connect the same rows as all links do. Splits are fitted on about
    ``sample_rows`` rows; all rows go through the trees. A leaf with more than ``block_rows`` rows of a
    label is compared block by block, so a dense cluster is spread over tasks and stays whole.
    """
    count = vectors.count()
    share = min(1.0, sample_rows / max(count, 1))
    chosen = vectors.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < share * (1 << 30)).select("vector").toPandas()
    id_type = vectors.schema["id"].dataType.simpleString()
    returned = f"id {id_type}, others long, least {id_type}"
    if not len(chosen):
        return vectors.sparkSession.createDataFrame([], returned)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    forest = grow(unit(matrix(chosen.vector)), trees, max(16, int(leaf_rows * share)), spill)

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                reached = [[] for _ in range(len(batch))]
                rows = unit(matrix(batch.vector))
                for tree in forest:
                    for leaf, own in leaves(tree, rows, spill):
                        for i in own.tolist():
                            reached[i].append(leaf)
                yield batch.assign(leaves=reached)

    names = f"id {id_type}, label {vectors.schema['label'].dataType.simpleString()}, vector array<double>, copies long, leaves array<long>"
    routed = stored(vectors.select("id", "label", "vector", "copies").mapInPandas(route, names), "routed").withColumn("leaf", F.explode("leaves"))
    blocks = routed.groupBy("label", "leaf").agg(F.ceil(F.count("*") / block_rows).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    cells = (routed.join(blocks, ["label", "leaf"]).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumns({"first": F.least("own", "other"), "second": F.greatest("own", "other")}))

    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        return cell_links(cell, cosine)

    return cells.drop("blocks", "other").groupBy("label", "leaf", "first", "second").applyInPandas(compare, returned)


def near_duplicates(vectors: DataFrame, *, cosine: float = 0.93) -> DataFrame:
    """Every row of ``vectors`` (id, label, vector) with its links and its component.

    Returns vec_id, n_links (other rows linked directly), component_id (the smallest id that
    links reach) and kept (true for that one). Rows link when labels are equal and the cosine is
    at least ``cosine``. Null labels and vectors that are null, zero or not finite link with
    nothing. Equal vectors are compared once and count as often as they occur.
    """
    rows = vectors.select("id", "label", F.col("vector").cast("array<double>").alias("vector"))
    whole = usable(rows.where(F.col("label").isNotNull()))
    groups = stored(whole.groupBy("label", "vector").agg(F.min("id").alias("first"), F.count("*").alias("copies")), "vectors")
    links = stored(near_links(groups.select(F.col("first").alias("id"), "label", "vector", "copies"), cosine=cosine), "links")
    linked = links.groupBy(F.col("id").alias("first")).agg(F.sum("others").alias("others"))
    members = components(links.select("id", "least")).select(F.col("node").alias("first"), "component")
    facts = (groups.join(linked, "first", "left").join(members, "first", "left")
             .select("label", "vector", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component", "first").alias("component_id")))
    # A vector that takes no part finds no group, and is its own component.
    return (rows.join(facts, ["label", "vector"], "left")
            .select(F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups among all embeddings of a label."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return near_duplicates(vectors.select(F.col("vec_id").alias("id"), "label", F.col("embedding").alias("vector")))
