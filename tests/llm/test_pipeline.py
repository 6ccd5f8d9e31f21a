"""The corpus pipeline from start to end."""

import corpus_pipeline
from tarifflow.llm.pieces import load_pieces


def test_pipeline_gives_ids_of_kept_texts(spark, small):
    docs = {r.doc_id: r for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    out = corpus_pipeline.run(spark, small)
    assert out.columns == [*spark.read.parquet(f"{small}/documents.parquet").columns, "piece_ids"]
    rows, pieces = out.collect(), load_pieces()
    assert len(docs) / 3 < len({r.doc_id for r in rows}) <= len(docs)
    for r in rows:
        assert (r.lang, r.source) == (docs[r.doc_id].lang, docs[r.doc_id].source)
        assert list(pieces.encode([r.text or ""])[0]) == r.piece_ids


def test_texts_without_words_have_no_ids():
    assert [ids.tolist() for ids in load_pieces().encode(["", ""])] == [[], []]
