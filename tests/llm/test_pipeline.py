"""The way from documents to sequences, on a small made-up table."""

import corpus_pipeline


def test_documents_that_share_an_id_or_have_none(spark, tmp_path):
    texts = ["The river runs under the old stone bridge near our house.", "Seven tables were sold on a cold winter morning in town.",
             "Nobody could say why both windows had been left open.", "Fresh paper arrives by train every second Thursday."]
    rows = [(1, texts[0]), (1, texts[0]), (1, texts[1]), (None, texts[2]), (None, texts[2]), (2, texts[3])]
    made = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    made.write.parquet(str(tmp_path / "documents.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(str(piece.doc_id) for piece in pieces) == ["1", "1", "2", "None"]
    assert len({piece.row_number for piece in pieces}) == 4
