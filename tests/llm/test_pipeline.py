"""The corpus pipeline from a folder of documents to token ids."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tillroll.llm import bpe, queries


def test_ids_of_the_last_stage_decode_to_the_mix(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = corpus_pipeline.run(spark, folder)
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    library.no_truncation()
    tables = spark.sparkContext.broadcast(queries.tokenizer().tables())
    texts = {r.doc_id: r.text for r in queries.documents(spark, folder).select("doc_id", "text").collect()}
    found = rows.select("doc_id", "n_tokens", "ids", bpe.decode_column(F.col("ids"), tables).alias("decoded")).collect()
    assert {r.doc_id for r in found} <= set(texts)
    whole = 0
    for r in found:
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.n_tokens == len(r.ids)
        assert r.decoded == library.decode(r.ids, skip_special_tokens=False)
        whole += ids == r.ids
    # Only the last copy of a document in the mix may be cut.
    assert whole > 0.9 * len(found)


def test_stages_keep_odd_rows_and_columns(spark, make):
    # Made-up rows: nulls, copies and an empty table.
    rows = [(1, "same words here", "a"), (2, "same  words here", "a"), (None, None, None), (4, "", "b"), (5, "other words", None)]
    for docs, kept in ((make(rows), {1, 4, 5}), (make([]), set())):
        for _, stage in corpus_pipeline.STAGES[1:4]:
            docs = stage(spark, docs, "")
            assert docs.columns == ["doc_id", "text", "source"]
        assert {r.doc_id for r in docs.collect()} <= kept
        assert all(r.n_tokens == len(r.ids) for r in corpus_pipeline.encode(spark, docs, "").collect())
