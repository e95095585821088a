"""Documents whose sets of word n-grams are nearly equal, by a size-aware join.

A set keeps its rarest members as a prefix, long enough that two similar sets share a member of
it. Small sets list every pair of members from a prefix longer by one; similar sets share a
pair, and few others do. Large sets would have too many pairs, so they stand in the inverted
lists of their single prefix members instead. The border is where listing pairs costs more than
reading lists. (After Deng, Tao and Li, Overlap Set Similarity Joins with Theoretical Guarantees.)
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.llm.batches import SpanHash, mix, parts, ranges, utf8
from feedyard.llm.matching import similar_groups
from feedyard.llm.sketches import may_be_similar, sketches
from feedyard.llm.storage import light, stored

_SPACES = np.zeros(256, bool)
_SPACES[[32, *range(9, 14)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
BUFFER = 4_000_000  # members that a task counts at a time
OFTEN = 3  # times a member must stand in a buffer to be reported as frequent
COUNTED = np.uint64((1 << 64) // 256)  # members with a smaller hash are all counted, for the mean list length


def shingle_sets(data: np.ndarray, bounds: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct runs of ``words`` words of every text, and where each set starts.

    Texts are the UTF-8 bytes between ``bounds``. A-Z counts as lower case, and words end at
    ASCII white space. A text with fewer words has one member, all its words; one without words
    has none. Members are sorted by hash.
    """
    space = np.append(_SPACES[data], True)
    edge = np.ones(len(data) + 1, bool)  # where words may start or end
    edge[1:] = space[1:] != space[:-1]
    edge[bounds] = True
    edges = np.flatnonzero(edge)
    inside = ~space[edges[:-1]]
    starts, stops = edges[:-1][inside], edges[1:][inside]
    run = word = SpanHash(_LOWER[data]).whole(starts, stops)
    first = np.searchsorted(starts, bounds)
    count = np.diff(first)
    owner = np.repeat(np.arange(len(count)), count)
    left = first[1:][owner] - np.arange(len(word))  # words from here to the end of the text
    for k in range(1, words):
        more = np.flatnonzero(left > k)
        run = run.copy()
        run[more] = mix(run[more] * np.uint64(0x9E3779B97F4A7C15) + word[more + k])
    whole = (left >= words) | (left == count[owner])
    owner, run = owner[whole], run[whole]
    order = np.lexsort((run, owner))
    owner, run = owner[order], run[order]
    new = np.ones(len(run), bool)
    new[1:] = (run[1:] != run[:-1]) | (owner[1:] != owner[:-1])
    return run[new], np.searchsorted(owner[new], np.arange(len(count) + 1))


def set_keys(members: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One hash per set; equal sets have equal ones."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(members), dtype=np.uint64)))
    return mix(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


def prefix_signatures(members: np.ndarray, bounds: np.ndarray, percent: int, border: int,
                      frequent: np.ndarray, frequency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Signatures at which each set meets all similar ones, and how many each set has.

    Rare members come first, ties by hash, so that common passages seldom stand in a prefix.
    """
    size = np.diff(bounds)
    owner = np.repeat(np.arange(len(size)), size)
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, members), len(frequent) - 1)
        often = np.where(frequent[at] == members, frequency[at], 0)
        members = members[np.lexsort((often, owner))]
    spare = size + (-percent * size) // 100  # members that a similar set may lack
    single = np.where((100 * size >= percent * (border + 1)) & (size > 0), spare + 1, 0)
    made, owners = [mix(members[ranges(bounds[:-1], single)])], [np.repeat(np.arange(len(size)), single)]
    small = (size <= border) & (size > 1)
    for length in np.unique(spare[small]).tolist():
        rows = np.flatnonzero(small & (spare == length))
        i, j = np.triu_indices(length + 2, 1)
        prefix = members[bounds[rows][:, None] + np.arange(length + 2)]
        low, high = np.minimum(prefix[:, i], prefix[:, j]), np.maximum(prefix[:, i], prefix[:, j])
        made.append(mix(mix(low) + high * np.uint64(3)).ravel())
        owners.append(np.repeat(rows, len(i)))
    return np.concatenate(made), np.concatenate(owners)


def pair_border(lengths: np.ndarray, lists: np.ndarray, percent: int) -> int:
    """The largest set for which listing pairs costs less than reading lists.

    There are ``lists[i]`` inverted lists of length ``lengths[i]``, shortest first. With s spare
    members a set lists (s + 1)(s + 2) / 2 pairs, or lists s + 1 members and reads their lists,
    which are those of its rarest members. So pairs win up to s = 2 * mean length.
    """
    places = lengths * lists
    rare = np.clip(places.sum() * (100 - percent) / 100 - (np.cumsum(places) - places), 0, places)
    mean = (lengths * rare).sum() / rare.sum() if rare.sum() else 1.0
    return int((int(2 * min(mean, 10.0)) + 1) * 100 - 1) // max(1, 100 - percent)


def _texts(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return documents.select(documents[id_column].alias("id"), documents[text_column].alias("text"))


def similar_documents(documents: DataFrame, *, words: int = 5, percent: int = 80, most_frequent: int = 200_000,
                      id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every document with its set size and its group: doc_id, n_shingles, component_id.

    Two documents link when their sets of ``words``-word shingles have at least ``percent``
    hundredths of their union in common; component_id is the smallest id that links reach. A
    text that is null or has no words links with nothing. Equal sets are compared once. Rows that
    repeat an id are joined by it, and other columns are left out. The ``most_frequent`` members
    are sent to all tasks; they only decide what is compared first, never what is found.
    """
    texts = _texts(documents, id_column, text_column)
    id_type = texts.schema["id"].dataType.simpleString()

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for part in parts(batch, "text"):
                yield part.column(0), *shingle_sets(*utf8(part.column("text")), words)

    profile_names = ["id", "size", "key", "sketch", "member", "times"]

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each document, and rows that count members."""
        held, seen = [], set()

        def counted() -> pa.RecordBatch:
            values, times = np.unique(np.concatenate(held), return_counts=True)
            known = (times >= OFTEN) | (values < COUNTED)
            return pa.RecordBatch.from_arrays([*[pa.nulls(int(known.sum()), pa.int64())] * 3, pa.nulls(int(known.sum()), pa.list_(pa.int64())),
                                               pa.array(values[known].view(np.int64)), pa.array(times[known])], profile_names)

        for ids, members, bounds in sets(batches):
            keys = set_keys(members, bounds)
            n = len(keys)
            yield pa.RecordBatch.from_arrays([ids, pa.array(np.diff(bounds)), pa.array(keys), sketches(members, bounds),
                                              pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64())], profile_names)
            new = np.array([not (k in seen or seen.add(k)) for k in keys.tolist()], bool)
            held.append(members[np.repeat(new, np.diff(bounds))])
            if sum(map(len, held)) > BUFFER:
                yield counted()
                held, seen = [], set()
        if held:
            yield counted()

    if id_type != "bigint":
        raise TypeError("ids must be of type bigint")
    profiles = stored(texts.mapInArrow(profile, "id long, size long, key long, sketch array<long>, member long, times long"), "profiles")
    counts = profiles.where("times is not null").groupBy("member").agg(F.sum("times").alias("times"))
    lengths = counts.where(F.shiftrightunsigned("member", 56) == 0).groupBy("times").count().orderBy("times").toArrow().to_pandas().astype("float64")
    often = counts.where(F.col("times") >= OFTEN).orderBy(F.desc("times"), "member").limit(most_frequent).toArrow().to_pandas()
    frequent = often.member.to_numpy(np.int64).view(np.uint64)
    order = np.argsort(frequent)
    frequent, frequency = frequent[order], often.times.to_numpy(np.int64)[order]
    border = pair_border(lengths["times"].to_numpy(), lengths["count"].to_numpy(), percent)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Signatures of the sets; a task leaves out copies of sets that it has signed."""
        seen = set()
        for _, members, bounds in sets(batches):
            keys = set_keys(members, bounds)
            new = np.array([not (k in seen or seen.add(k)) for k in keys.tolist()], bool)
            size = np.diff(bounds)
            members, bounds = members[np.repeat(new, size)], np.append(0, np.cumsum(size[new]))
            made, owner = prefix_signatures(members, bounds, percent, border, frequent, frequency)
            yield pa.RecordBatch.from_arrays([pa.array(made.view(np.int64)), pa.array(keys[new][owner]), pa.array(size[new][owner])], ["sig", "node", "size"])
            if len(seen) > BUFFER:
                seen = set()

    known = profiles.where("times is null")
    facts = known.where("size > 0").groupBy(F.col("key").alias("node")).agg(*[F.first(name).alias(name) for name in ("size", "sketch")], F.min("id").alias("least"))
    facts = stored(facts, "sets")

    def near(a, b):
        return may_be_similar(a, b, percent)

    def members_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, members, bounds in sets(batches):
            yield pa.RecordBatch.from_arrays([pa.array(set_keys(members, bounds)), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(members.view(np.int64)))], ["node", "members"])

    side_facts = lambda mark: facts.select(F.col("node").alias(mark), *[F.col(name).alias(f"{mark}_{name}") for name in ("size", "sketch")])
    by = lambda mark: lambda name: F.col(f"{mark}_{name}")

    def exact(pairs: DataFrame) -> DataFrame:
        pairs = pairs.join(side_facts("a"), "a").join(side_facts("b"), "b").where(near(by("a"), by("b"))).select("a", "b")
        pairs = stored(pairs, "candidates")
        nodes = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
        wanted = stored(nodes.join(facts, "node").select(F.col("least").alias("id")).distinct(), "wanted")
        found = stored(texts.join(light(wanted), "id", "left_semi").mapInArrow(members_of, "node long, members array<long>").dropDuplicates(["node"]), "members")
        side = lambda mark: found.select(F.col("node").alias(mark), F.col("members").alias(f"of_{mark}"))
        common = F.size(F.array_intersect("of_a", "of_b"))
        union = F.size("of_a") + F.size("of_b") - common
        return pairs.join(side("a"), "a").join(side("b"), "b").where(100 * common >= percent * union).select("a", "b")

    # Dealt out once by signature, for the count of each signature's sets as well as the join with it.
    signatures = texts.mapInArrow(sign, "sig long, node long, size long").repartition("sig").withColumn("copies", F.lit(1))
    facts_of = lambda nodes: nodes.select("node").join(facts.select("node", "size", "sketch"), "node")
    groups = similar_groups(signatures, facts_of, near, exact, percent=percent)
    named = facts.join(groups, "node", "left").select("node", "least", F.coalesce("component", "node").alias("component"))
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    ids = named.join(least, "component").select(F.col("node").alias("key"), "component_id")
    return known.join(ids, "key", "left").select(F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), words=3, percent=90)
