"""The corpus pipeline on a small corpus of made-up texts."""

import os
import random

import corpus_pipeline
from strata.llm.bpe import WordEncoder, read_definition


def test_pipeline_keeps_clean_documents_and_columns_of_any_name(spark, tmp_path):
    rng = random.Random(8)
    words = "a the of river stone light morning walks under green hills and slowly comes home again with bread".split()
    prose = lambda n: " ".join(rng.choice(words) + ("." if rng.random() < 0.1 else "") for _ in range(n)).capitalize()
    junk = lambda: " ".join(rng.choice(["BUY!!", "$$$", "#1", "CLICK>>>", "%%%"]) for _ in range(60))
    texts = {k: prose(80) for k in range(60)} | {k: junk() for k in range(100, 160)}
    passage = prose(30)
    texts |= {200: texts[3], 201: prose(40) + " " + passage + " " + prose(20), 202: prose(60) + " password = hunter2hunter2hunter2 " + prose(9)}
    rows = [(k, t, "en", f"host{k // 100 % 2}", len(t), 1, "b", k, "dotted", "blank") for k, t in texts.items()] + [(300, None, None, None, None, 1, "b", 2, "x", "y")]
    names = "doc_id long, text string, lang string, source string, n_chars long, spans int, base string, token_ids long, `a.b` string, `a b` string"
    spark.createDataFrame(rows, names).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(k, int(k < 100), 0) for k in texts if k < 200 and k % 2]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("q1", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    got = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(range(60)) <= set(got) and not set(range(100, 160)) & set(got)
    assert not {200, 201} & set(got)
    assert (got[5].spans, got[5].base, got[5]["a.b"], got[5]["a b"]) == (1, "b", "dotted", "blank")
    assert "hunter2" not in got[202].decoded and "secret" in got[202].decoded
    encoder = WordEncoder(read_definition(spark, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"))
    assert bytes(got[5].token_ids) == encoder.encode([texts[5]])[0]
