"""Collocations, spelling variants and benchmark passages against brute force on made-up rows."""

import random
import re
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from feedyard.llm import collocations, decontamination, spelling

WORDS = "river stone lighthouse underground overlooked greenhouse papers seven morning candlelight winterland roadside".split()


def sentence(seed, words, vocabulary=WORDS):
    r = random.Random(seed)
    return " ".join(r.choice(vocabulary) for _ in range(words))


@pytest.fixture(scope="module")
def documents(spark):
    """Made-up texts: null, empty, repeated rows and ids, punctuation, one very long text, clashing columns."""
    rows = [None, "", " \t\n", "River  stone.", ". , ;", "é Übergröße ÜBERGRÖSSE naïvely naively 日本語 " * 12]
    rows += [f"{sentence(i, 40)}. {sentence(i + 100, 15)}\nRiver stone river stone" for i in range(20)]
    rows += [sentence(7, 30_000), rows[6], rows[7]]
    made = [(i if i != 3 else None, text, [None, "en", "de"][i % 3]) for i, text in enumerate(rows)] + [(5, rows[5], "en")]
    return (spark.createDataFrame(made, "doc_id long, text string, lang string")
            .withColumns({"word": F.lit("clash"), "w1": F.lit(1), "id": F.lit(2), "n": F.lit(3), "times": F.lit(None).cast("string"), "items": F.lit("x")}))


def test_collocations_match_the_statement(documents):
    con = duckdb.connect()
    frame = documents.select("doc_id", "text", "lang").toPandas()
    con.register("frame", frame)
    con.sql("CREATE VIEW documents AS SELECT doc_id, text::VARCHAR AS text, lang::VARCHAR AS lang FROM frame")
    want = con.sql(collocations.COLLOCATIONS_SQL).fetchall()
    # The filter decides how much is counted, never the result, even if every bit of it is set.
    for filter_bits in (27, 6):
        got = collocations.collocations(documents, filter_bits=filter_bits).collect()
        assert len(got) > 100
        assert sorted(map(tuple, got)) == sorted(want)


def test_collocations_of_longer_phrases_leave_out_what_they_contain(spark):
    rows = spark.createDataFrame([("a b c d. x a. b y",)] * 10, "text string").withColumn("lang", F.lit("en"))
    found = {r.phrase: r for r in collocations.collocations(rows, longest=4).collect()}
    assert set(found) == {"a b c d", "x a", "b y"}
    assert (found["a b c d"].a, found["a b c d"].n, found["x a"].l, found["x a"].r) == (10, 80, 10, 20)


def test_texts_without_words_have_no_collocations(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert collocations.collocations(empty).isEmpty()
    assert collocations.collocations(spark.createDataFrame([(1, None, None), (2, " . ", "en")], empty.schema)).isEmpty()


def near(a, b):
    """True if one edit turns ``a`` into ``b``, by trying all of them."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("block", [2048, 3])
def test_spelling_variants_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK", block)
    r, words = random.Random(5), defaultdict(int)
    for word in [*WORDS, "aaaaaaa", "aaaaaaaa", "aaaaaaab", "naïvely", "ab" * 400]:
        words[word] += 150
        for _ in range(25):  # deliberately misspelled, some of them twice
            other = word
            for _ in range(r.choice([1, 1, 2])):
                i = r.randrange(len(other))
                other = other[:i] + r.choice(["", "e", other[i] + "e"]) + other[i + 1:]
            words[other] += r.choice([1, 2, 3, 20])
    rows = [(i, f"{word.upper() if word.isascii() else word} " * n) for i, (word, n) in enumerate(words.items())] + [(None, None), (0, "")]
    found = spelling.spelling_variants(spark.createDataFrame(rows, "word long, text string")).collect()
    kept = {word: n for word, n in words.items() if len(word) >= 7 and n >= 2}
    around = {word: [other for other in kept if near(word, other)] for word in kept}
    form = {}
    for word, others in around.items():
        best = min(others, key=lambda other: (-kept[other], other), default=None)
        form[word] = best if best and kept[best] >= 10 * kept[word] else None
    assert {row.word for row in found} == set(kept) and len(found) == len(kept)
    for row in found:
        root = row.word
        while form[root]:
            root = form[root]
        assert (row.form, row.root, row.n, row.n_near, row.form_n) == (form[row.word], root, kept[row.word], len(around[row.word]), kept.get(form[row.word]))


def test_spelling_of_nothing(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).isEmpty()


def windows_hit(text, items, window):
    words = lambda x: [w.translate(str.maketrans(decontamination.UPPER, decontamination.LOWER)) for w in re.findall(decontamination.WORD, x or "")]
    text, hit, found = words(text), set(), set()
    for item, other in items:
        other = words(other)
        size = min(window, len(other))
        parts = {tuple(other[i:i + size]) for i in range(len(other) - size + 1)} if size else set()
        for i in range(len(text) - size + 1):
            if tuple(text[i:i + size]) in parts:
                hit.update(range(i, i + size))
                found.add(str(item))
    return len(text), len(hit), sorted(found)


@pytest.mark.parametrize("piece,shard", [(10_000, 200_000), (7, 30)])
def test_leaks_match_brute_force(spark, documents, monkeypatch, piece, shard):
    monkeypatch.setattr(decontamination, "PIECE", piece)
    monkeypatch.setattr(decontamination, "SHARD", shard)
    few = ["a", "b", "c"]  # so few words that passages overlap and repeat
    items = [(1, None), (2, " - "), (3, "River, STONE"), (4, sentence(1, 40)), (5, sentence(1, 40)), (5, "naively 日本語")]
    items += [(10 + i, sentence(i, size, few)) for i, size in enumerate([3, 4, 5, 9, 14, 30])]
    texts = documents.select("doc_id", "text").union(spark.createDataFrame([(100 + i, sentence(50 + i, 60, [*few, "d"])) for i in range(10)], "doc_id long, text string"))
    benchmark = spark.createDataFrame(items, "item_id long, text string").withColumn("id", F.lit("clash"))
    found = decontamination.decontaminated(texts.withColumn("of", F.lit(1)), benchmark, window=5).collect()
    want = [(row.doc_id, *windows_hit(row.text, items, 5)) for row in texts.collect()]
    assert sorted(((r.doc_id, r.n_words, r.n_hit, list(r["items"])) for r in found), key=repr) == sorted(want, key=repr)


def test_leaked_passages_are_cut_out(spark):
    item = "one two three four five six seven eight nine ten eleven"
    rows = [(1, f"Before it. {item.title()}! After it, more words follow here that stay as they are, and more"), (2, item), (3, "clean"), (4, None)]
    found = decontamination.decontaminated(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(7, item)], "item_id long, text string"))
    got = {row.doc_id: (row.text, row.n_hit, row.longest) for row in found.collect()}
    assert got == {1: ("Before it. ! After it, more words follow here that stay as they are, and more", 11, 11), 2: (None, 11, 11), 3: ("clean", 0, 0), 4: (None, 0, 0)}


def test_no_benchmark_finds_nothing(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.decontaminated(documents, none).where("n_hit > 0").isEmpty()
    assert decontamination.decontaminated(none.withColumnRenamed("item_id", "doc_id"), none).isEmpty()
