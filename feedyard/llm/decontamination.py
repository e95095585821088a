"""Find and remove passages of benchmark items in training documents.

The words of all items form one suffix automaton, a graph in which every passage of every item is a
path. Each document streams its words through it. After every word the automaton knows the longest
passage of any item that ends there, so overlapping and partial copies are found in one reading.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Iterator
from functools import reduce

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Words are runs of ASCII digits and letters and of all characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_WORD = re.compile(WORD)
_BYTES = bytes(byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)).lower()
PIECE = 10_000  # words of an item that stay together in one automaton
SHARD = 200_000  # words in an automaton, on average


class Passages:
    """A suffix automaton of word sequences that tells which items share a window of words.

    State 0 is the empty passage. A state stands for passages that end at the same places; ``length``
    is that of the longest one, and ``link`` leads to the longest shorter passages that end at more
    places. Items with fewer than ``window`` words only count as a whole.
    """

    def __init__(self, window: int):
        self.window = window
        self.words: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]

    def _state(self, length: int, following: dict[int, int], link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _follow(self, state: int, word: int) -> int:
        """The state after ``word``, made or split off where the longest passage needs one of its own."""
        target = self.next[state].get(word)
        fresh = None
        if target is None:
            fresh = self._state(self.length[state] + 1, {}, 0)
            while state >= 0 and word not in self.next[state]:
                self.next[state][word] = fresh
                state = self.link[state]
            if state < 0:
                return fresh
            target = self.next[state][word]
        if self.length[target] != self.length[state] + 1:
            whole = target
            target = self._state(self.length[state] + 1, dict(self.next[whole]), self.link[whole])
            self.link[whole] = target
            while state >= 0 and self.next[state].get(word) == whole:
                self.next[state][word] = target
                state = self.link[state]
        if fresh is None:
            return target
        self.link[fresh] = target
        return fresh

    def build(self, items: list[tuple[str, list[str]]]) -> "Passages":
        """Add all items, given as ids and words, then note where their windows end."""
        coded = [(item, [self.words.setdefault(word.encode(), len(self.words)) for word in words]) for item, words in items]
        for _, words in coded:
            state = 0
            for word in words:
                state = self._follow(state, word)
        count = len(self.next)
        self.at_window, self.shorter, self.items = [0] * count, [0] * count, {}
        for state in sorted(range(1, count), key=self.length.__getitem__):
            up = self.link[state]
            if self.length[state] >= self.window:
                self.at_window[state] = state if self.length[up] < self.window else self.at_window[up]
        for item, words in coded:
            state = 0
            for place, word in enumerate(words, 1):
                state = self.next[state][word]
                if place >= self.window:
                    self.items.setdefault(self.at_window[state], set()).add(item)
            if 0 < len(words) < self.window:
                self.items.setdefault(state, set()).add(item)
        # The closest state by links that is a whole short item.
        for state in sorted(range(1, count), key=self.length.__getitem__):
            up = self.link[state]
            self.shorter[state] = up if self.length[up] < self.window and up in self.items else self.shorter[up]
        return self

    def matches(self, text: str) -> list[tuple[int, int, int, set[str]]]:
        """Runs of words that windows of items cover: first word, word after the last, longest passage, items."""
        code = self.words.get
        words = [code(word) for word in text.encode().translate(_BYTES).split()]
        following, link, length, items = self.next, self.link, self.length, self.items
        found, state, size = [], 0, 0
        for place, word in enumerate(words, 1):
            if word is None:
                state = size = 0
                continue
            target = following[state].get(word)
            while target is None and state:
                state = link[state]
                size = length[state]
                target = following[state].get(word)
            if target is None:
                continue
            state, size = target, size + 1
            covered, owners = 0, ()
            if size >= self.window:
                covered, owners = size, items[self.at_window[state]]
            whole = state if size == length[state] < self.window and state in items else self.shorter[state]
            while whole:
                covered, owners = max(covered, length[whole]), items[whole].union(owners)
                whole = self.shorter[whole]
            if covered:
                first, longest = place - covered, covered
                while found and found[-1][1] >= first:
                    earlier = found.pop()
                    first, longest, owners = min(first, earlier[0]), max(longest, earlier[2]), earlier[3].union(owners)
                found.append((first, place, longest, set(owners)))
        return found


def _automata(benchmark: DataFrame, window: int, item_column: str, text_column: str) -> Iterator[Passages]:
    """Automata that hold all items together. Each is built by one task, and long items come in overlapping pieces."""
    words = F.regexp_extract_all(F.translate(benchmark[text_column], UPPER, LOWER), F.lit(WORD), F.lit(0))
    items = benchmark.select(benchmark[item_column].cast("string").alias("item"), words.alias("words")).where("size(words) > 0")
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - window, F.lit(0)), F.lit(PIECE))
    pieces = items.select("item", F.posexplode(starts).alias("piece", "start"), "words")
    pieces = pieces.select("item", "piece", F.slice("words", F.col("start") + 1, PIECE + window - 1).alias("words"))
    total = pieces.agg(F.sum(F.size("words"))).first()[0] or 0
    shards = -(-total // SHARD)

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        passages = Passages(window).build([(item, list(words)) for item, words in zip(rows["item"], rows["words"])])
        return pd.DataFrame({"automaton": [pickle.dumps(passages)]})

    shard = F.pmod(F.xxhash64("item", "piece"), F.lit(max(shards, 1))).alias("shard")
    built = pieces.select("item", "words", shard).groupBy("shard").applyInPandas(build, "automaton binary")
    return (pickle.loads(row.automaton) for row in built.toLocalIterator())


def leaked_passages(documents: DataFrame, benchmark: DataFrame, *, window: int = 10, id_column: str = "doc_id", text_column: str = "text",
                    item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """Runs of words that stand in benchmark items as well, one row each.

    Columns: id, text_hash, first and last (word numbers from 0, end exclusive), start and stop (code
    points), longest (words of the longest passage) and items. A run joins all overlapping or adjacent
    windows of ``window`` words of an item; an item with fewer words is one window. Words are runs of
    letters, digits and characters beyond ASCII, with A-Z in lower case.
    """
    texts = documents.select(documents[id_column].alias("id"), F.xxhash64(documents[text_column]).alias("text_hash"), documents[text_column].alias("text"))
    schema = f"id {texts.schema['id'].dataType.simpleString()}, text_hash long, first int, last int, start int, stop int, longest int, items array<string>"

    def matcher(passages):
        def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            names = ["first", "last", "start", "stop", "longest", "items"]
            types = [pa.int32()] * 5 + [pa.list_(pa.string())]
            for batch in batches:
                rows, found = [], []
                for row, text in enumerate(batch.column("text")):
                    runs = passages.value.matches(text.as_py() or "")
                    if runs:
                        places = [word.span() for word in _WORD.finditer(text.as_py())]
                        rows += [row] * len(runs)
                        found += [(first, last, places[first][0], places[last - 1][1], longest, sorted(items)) for first, last, longest, items in runs]
                at = pa.array(rows, pa.int64())
                columns = [pa.array(column, kind) for column, kind in zip(zip(*found) if found else [[]] * 6, types)]
                yield pa.RecordBatch.from_arrays([batch.column("id").take(at), batch.column("text_hash").take(at), *columns], ["id", "text_hash", *names])
        return match

    context = documents.sparkSession.sparkContext
    found = [texts.mapInArrow(matcher(context.broadcast(passages)), schema) for passages in _automata(benchmark, window, item_column, item_text_column)]
    if not found:
        return documents.sparkSession.createDataFrame([], schema)
    # Rows that repeat an id and its text give the same runs, and automata may share a run.
    by_place = Window.partitionBy("id", "text_hash").orderBy("first", "last")
    reached = F.max("last").over(by_place.rowsBetween(Window.unboundedPreceding, -1))
    runs = reduce(DataFrame.union, found).dropDuplicates().withColumn("opens", F.coalesce(F.col("first") > reached, F.lit(True)).cast("int"))
    return (runs.withColumn("run", F.sum("opens").over(by_place)).groupBy("id", "text_hash", "run")
            .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.min("start").alias("start"), F.max("stop").alias("stop"),
                 F.max("longest").alias("longest"), F.array_distinct(F.flatten(F.collect_list("items"))).alias("items")).drop("run"))


def decontaminated(documents: DataFrame, benchmark: DataFrame, *, window: int = 10, most_covered: int = 50, id_column: str = "doc_id",
                   text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """``documents`` without benchmark passages: doc_id, text, n_words, n_hit, longest, items.

    Passages are those of :func:`leaked_passages`; n_hit words lie in them, longest is the length of
    the longest one, and items are the benchmark items they come from. They are cut out of the text. A
    document of which they cover more than ``most_covered`` hundredths has a null text, to be dropped.

    One row per input row, also for rows that repeat an id. Null and empty texts have no words and stay
    as they are; null and empty items match nothing. Other columns are left out.
    """
    runs = leaked_passages(documents, benchmark, window=window, id_column=id_column, text_column=text_column,
                           item_column=item_column, item_text_column=item_text_column)
    found = runs.groupBy("id", "text_hash").agg(
        F.sum(F.col("last") - F.col("first")).alias("n_hit"), F.max("longest").alias("longest"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"), F.array_sort(F.collect_list(F.struct("start", "stop"))).alias("runs"))
    text = documents[text_column]
    rows = documents.select(documents[id_column].alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("of"),
                            F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("n_words"))
    joined = rows.join(found, rows["doc_id"].eqNullSafe(found["id"]) & (rows["of"] == found["text_hash"]), "left")
    # The text between the end of one run and the start of the next.
    ends = F.concat(F.array(F.lit(0)), F.col("runs.stop"))
    starts = F.concat(F.col("runs.start"), F.array(F.length("text")))
    kept = F.array_join(F.zip_with(ends, starts, lambda end, start: F.substring(F.col("text"), end + 1, start - end)), "")
    clean = F.when(F.col("runs").isNull(), F.col("text")).when(100 * F.col("n_hit") <= most_covered * F.col("n_words"), kept)
    return joined.select("doc_id", clean.alias("text"), "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                         F.coalesce("longest", F.lit(0)).alias("longest"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document stands in the benchmark, and from which items."""
    found = decontaminated(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "longest")
