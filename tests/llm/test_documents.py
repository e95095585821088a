"""Document operators against brute force on small made-up rows, and on awkward ones."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feedyard.llm import bpe, jaccard_join, language_id, line_dedup, matching, packing, repeats, secret_scan
from feedyard.llm.batches import utf8

WORDS = "the river stone light over under green window paper seven morning table cloud winter road house".split()


def text(seed, words):
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + str(r.randrange(50)) for _ in range(words))


@pytest.fixture(scope="module")
def documents(spark):
    """Made-up texts: null, empty, blank, copies, near copies, a shared passage, a very long one."""
    base, passage = text(1, 120), text(2, 60)
    rows = [None, "", " \n\t", "one", "one two", base, base, base.replace("river", "lake", 1), f"{text(3, 40)}\n{passage}\n{text(4, 40)}",
            f"{passage}\n{text(5, 40)}", text(6, 20_000), "é ñ ß 日本語 " * 30, "İ<|endoftext|>x", "x" * 3000]
    made = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    return made.withColumns({"key": F.lit("clash"), "node": F.lit(1), "id": F.lit(None).cast("string")})


def by_id(df):
    return {row["doc_id"]: row for row in df.collect()}


def test_tokens_equal_the_library(documents):
    tokenizers = pytest.importorskip("tokenizers")
    path = bpe.vocabulary_path()
    library, found = tokenizers.Tokenizer.from_file(path), by_id(bpe.token_digests(documents, path))
    for row in documents.collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        raw = b"".join(i.to_bytes(4, "little") for i in ids)
        assert found[row.doc_id].n_tokens == len(ids)
        assert found[row.doc_id].ids_sha256 == hashlib.sha256(raw).hexdigest()
        assert found[row.doc_id].decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_every_character_and_confusable_words(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path, swap = bpe.vocabulary_path(), str.maketrans("ab", "ba")
    word = "a"
    for _ in range(11):  # a word whose sums modulo a power of two equal those of its opposite
        word += word.translate(swap)
    texts = [f"a{chr(c)}1{chr(c)}{chr(c)}" for c in range(0x110000) if not 0xD800 <= c < 0xE000] + [word, word.translate(swap)]
    ids, bounds = bpe.encoder(path).encode(texts)
    want = tokenizers.Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert [text for text, row, a, b in zip(texts, want, bounds[:-1], bounds[1:]) if row.ids != ids[a:b].tolist()] == []


def test_packing_is_gapless_and_tight(documents):
    rows = packing.pack_documents(documents, bpe.vocabulary_path(), capacity=256).collect()
    sequences = {}
    for row in rows:
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 256
    assert len(sequences) <= -(-sum(row.length for row in rows) // 256) + 1
    assert {row.doc_id for row in rows} == set(range(documents.count()))
    encoder = bpe.encoder(bpe.vocabulary_path())
    for row in documents.collect():
        ids = [*encoder.encode([row.text or ""])[0].tolist(), 0]
        pieces = sorted((p for p in rows if p.doc_id == row.doc_id), key=lambda p: p.piece)
        assert [p.start for p in pieces] == list(range(0, len(ids), 256))
        assert [p.ids_crc32 for p in pieces] == [zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids[p.start:p.start + p.length])) for p in pieces]


def test_repeated_bytes_go(documents):
    length, texts = 200, {row.doc_id: (row.text or "").encode() for row in documents.collect()}
    counts = Counter(t[k:k + length] for t in texts.values() for k in range(len(t) - length + 1))
    found = by_id(repeats.without_repeats(documents))
    for i, data in texts.items():
        gone = set()
        for k in range(len(data) - length + 1):
            if counts[data[k:k + length]] > 1:
                gone.update(range(k, k + length))
        assert bytes(found[i].kept) == bytes(b for k, b in enumerate(data) if k not in gone)
        assert found[i].n_removed == len(gone)


def test_repeated_bytes_beside_a_common_footer(spark, monkeypatch):
    """No task merges all the segments of a footer that thousands of documents end with."""
    count, merge = 9000, repeats.repeated_starts

    def bounded(data, bounds, copies, length):
        assert len(copies) < 8000, "all segments of an anchor in one task"
        return merge(data, bounds, copies, length)

    monkeypatch.setattr(repeats, "repeated_starts", bounded)
    own = lambda i: "".join(hashlib.sha256(f"{i} {k}".encode()).hexdigest() for k in range(3))
    footer, longer = text(9, 40)[:190], text(10, 30)[:100]
    rows = [(i, own(i) + ("<>"[i] + longer if i < 2 else "|") + footer) for i in range(count)]
    found = repeats.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).where("n_removed > 0")
    assert {i: (r.n_removed, r.n_spans, bytes(r.kept).decode()) for i, r in by_id(found).items()} == {i: (290, 1, own(i) + "<>"[i]) for i in range(2)}


def test_similar_documents(documents):
    sets = {}
    for row in documents.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), row.text or ""))
        sets[row.doc_id] = set(zip(*(words[k:] for k in range(5)))) if len(words) >= 5 else {tuple(words)} - {()}
    group = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    found = by_id(jaccard_join.similar_documents(documents))
    assert {i: (r.n_shingles, r.component_id) for i, r in found.items()} == {i: (len(sets[i]), group[i]) for i in sets}


def test_similar_documents_of_many_words(spark):
    """Sets on both sides of sizes from which on only samples are sketched."""
    rows = []
    for words in (1000, 4050):
        long = text(words, words)
        rows += [long, long + " " + text(words + 1, words // 12), long + " " + text(words + 2, words)]
    made = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = by_id(jaccard_join.similar_documents(made, words=3, percent=90))
    assert [found[i].component_id for i in range(6)] == [0, 0, 2, 3, 3, 5]


def test_blocks_of_a_crowded_signature_meet_all_others(spark, monkeypatch):
    monkeypatch.setattr(matching, "BLOCK", 3)
    r = random.Random(4)
    nodes = [(sig, node, r.choice([0, 0, 0, node]), r.randrange(9)) for sig in (1, 2) for node in range(sig * 100, sig * 100 + 25)]
    left = spark.createDataFrame([row[:3] for row in nodes], "sig long, node long, group long")
    facts = spark.createDataFrame([(node, value) for _, node, _, value in nodes], "node long, value long")
    found = matching._close_pairs(left, facts, lambda a, b: F.abs(a("value") - b("value")) <= 1).collect()
    want = [(a[1], b[1]) for a in nodes for b in nodes if a[0] == b[0] and a[1] < b[1] and a[2] != b[2] and abs(a[3] - b[3]) <= 1]
    assert sorted((row.a, row.b) for row in found) == want


def test_lines_that_nearly_repeat(spark):
    line = text(7, 30)
    rows = [(1, f"{line}\nshort\n\n{text(8, 30)}"), (2, f"{line.replace('river', 'rivers', 1)}\nshort\nown"), (3, None), (4, "")]
    found = by_id(line_dedup.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")))
    assert found[1].text == rows[0][1]
    assert found[2].text == "own"
    assert (found[3].text, found[4].text) == (None, "")


def test_shingles_of_lines_are_runs_of_characters():
    lines = ["abcdé😀fgabcdé😀fg", "abc", "", "hello world hello world", "ñññññññ"]
    members, bounds = line_dedup.line_shingles(*utf8(pa.array(lines)))
    assert np.diff(bounds).tolist() == [len({line[i:i + 5] for i in range(len(line) - 4)}) for line in lines]


def test_lines_just_similar_enough(spark):
    """Nearly all pairs of lines that share 80 to 85 hundredths of their shingles are found."""
    shingles, random_, rows = lambda line: {line[k:k + 5] for k in range(len(line) - 4)}, random.Random(11), []
    while len(rows) < 800:
        line = text(random_.random(), 30)
        changed = list(line)
        for at in random_.sample(range(len(line)), 5):
            changed[at] = random_.choice("qxz")
        a, b = shingles(line), shingles("".join(changed))
        if 0.80 <= len(a & b) / len(a | b) <= 0.85:
            rows += [(len(rows), line), (len(rows) + 1, "".join(changed))]
    found = line_dedup.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found.where("n_removed = 1").count() >= 0.97 * 400


def test_secrets_and_redaction(spark):
    # All credentials here are made up for the test.
    rows = [(1, 'é password = "hunter2hunter2" and token=abc'), (2, "AKIA" + "Q" * 16 + " " + "0af3" * 8), (3, None), (4, "\uFDD0 secret:abcdef\uFDD1")]
    found = secret_scan.find_secrets(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {i: [tuple(s) for s in r.spans] for i, r in by_id(found).items()} == {1: [(2, 0, 28)], 2: [(0, 1, 20), (21, 2, 53)], 3: [], 4: [(2, 0, 15)]}
    assert by_id(secret_scan.redact(found))[1].text == 'é [secret]" and token=abc'


def test_secrets_equal_a_plain_search(spark):
    # Credentials and their surroundings are made up for the test.
    r = random.Random(12)
    pieces = ["token", "PassWord", "api_key", "apikey", "=", ":", " ", '"', "'", "AKIA", "QX7" * 6, "0af3" * 6, "abc123", "é", "ghp_", "k" * 36, "\n", "-"]
    texts = ["".join(r.choice(pieces) for _ in range(r.randrange(40))) for _ in range(1500)]
    texts += ["".join(f"é token={i:08d}zz, " for i in range(20_000))]
    rows = spark.createDataFrame([(i // 2, t) for i, t in enumerate(texts)], "doc_id long, text string")  # ids repeat
    want = [(text, sorted((m.start(), k, m.end()) for k, rule in enumerate(secret_scan.RULES)
                          for m in re.finditer(rule.pattern, text) if len(m[rule.group]) >= rule.least)) for text in texts]
    found = secret_scan.find_secrets(rows)
    assert sorted((row.text, [tuple(s) for s in row.spans]) for row in found.collect()) == sorted(want)

    def redacted(text, spans):
        out, at = "", 0
        for start, _, end in spans:
            out += text[at:start] + "[secret]" if start >= at else ""
            at = max(at, end)
        return out + text[at:]

    assert sorted(row.text for row in secret_scan.redact(found).collect()) == sorted(redacted(*row) for row in want)


def test_trigram_queries():
    assert secret_scan.trigram_query("abc[0-9]+d?efg") == [frozenset({"abc", "efg"}), frozenset({"abc", "def", "efg"})]
    assert secret_scan.trigram_query("[0-9a-f]+") == []


def test_languages_on_held_out_documents(spark, data_dir):
    found = language_id.document_languages(spark, os.path.join(data_dir, "sf0.01"))
    truth = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet")).select("doc_id", "lang")
    right = found.where("held_out").join(truth, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_rare_languages_are_learned(spark):
    """300 made-up languages, each with letters of its own, and one far more frequent than the others."""
    word = lambda k, i: "".join(chr(0x4E00 + 8 * k + (i * 5 + j) % 8) for j in range(12))
    rows = [(1000 * k + i, word(k, i), f"l{k:03d}") for k in range(300) for i in range(2000 if k == 0 else 3)]
    made = spark.createDataFrame(rows, "id long, text string, lang string")
    model = language_id.train(made)
    assert len(model.languages) == 300
    tried = language_id.identify(made.where("id % 1000 = 1"), model, id_column="id").collect()
    assert sum(row.lang_pred == f"l{row.doc_id // 1000:03d}" for row in tried) >= 0.9 * 300


def test_languages_without_text_or_labels(spark):
    rows = spark.createDataFrame([(1, None, None), (2, "12 !", None), (3, "word", None)], "id long, text string, lang string")
    found = language_id.identify(rows, language_id.train(rows), id_column="id").collect()
    assert {r.lang_pred for r in found} == {"und"}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    for made in (bpe.token_digests(none, bpe.vocabulary_path()), packing.pack_documents(none, bpe.vocabulary_path()), repeats.without_repeats(none),
                 jaccard_join.similar_documents(none), line_dedup.without_repeated_lines(none), secret_scan.find_secrets(none)):
        assert made.count() == 0


def test_training_holds_the_profiles_once(spark):
    import tracemalloc
    from feedyard.llm.language_id import BUCKETS, train
    rows = [(k, f"{'der die das' if k % 2 else 'the of and'} {k:b}".translate({48: "a", 49: "e"}), "de" if k % 2 else "en") for k in range(1000)]
    labelled = spark.createDataFrame(rows, "id long, text string, lang string")
    train(labelled.limit(10))  # imports and caches aren't counted
    tracemalloc.start()
    try:
        model = train(labelled)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert model.predict(["the end and", "das der"])[0] == ["en", "de"]
    assert peak < 2 * len(rows) * BUCKETS * 8
