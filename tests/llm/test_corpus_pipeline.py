"""The stages one after the other, over documents made up for the test and over a small table."""

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_takes_effect(spark, tmp_path):
    words = [f"word{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(200)]
    passage = "one two three four five six seven eight nine ten eleven"
    texts = [" ".join(words), " ".join(words), "12 34", None, f"Before. {passage}!", "Write to a.b@example.org now", "clean text stays"]
    rows = [(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame(rows, SCHEMA)
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        left[name] = {r.doc_id: r for r in docs.collect()}
    assert [sorted(v) for v in left.values()] == [[0, 1, 4, 5, 6], [0, 4, 5, 6], [0, 5, 6], [0, 5, 6]]
    assert left["personal_data"][5].text == "Write to [EMAIL] now" and left["personal_data"][5].n_chars == 20
    assert left["personal_data"][6].text == "clean text stays"


def test_run_packs_what_is_left(spark, data_dir):
    got = corpus_pipeline.run(spark, f"{data_dir}/sf0.001")
    assert {"doc_id", "piece", "sequence_id", "offset"} <= set(got.columns) and got.count() > 100


def test_redaction_learns_from_every_text(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(corpus_pipeline.pii, "saved", lambda df: kept.append(sum(r.weight for r in df.collect())) or df)
    corpus_pipeline.redact_personal_data(spark, spark.range(30_000).selectExpr("concat('page ', id) AS text"), "")
    assert kept == [30_000]


def test_redaction_learns_a_form_found_in_one_row_of_many(spark, monkeypatch):
    judges, pii = [], corpus_pipeline.pii
    forms = spark.range(40_001).selectExpr(
        "'secret' AS kind", "double(id = 40000) AS label", "array(double(id % 211), double(id = 40000), double(id)) AS x", "if(id = 40000, 1000D, 1D) AS weight")
    monkeypatch.setattr(pii, "saved", lambda df: forms.selectExpr("*", "explode(array(true, false)) AS fits"))
    monkeypatch.setattr(pii, "redact", lambda docs, judge: judges.append(judge) or docs)
    corpus_pipeline.redact_personal_data(spark, spark.createDataFrame([("",)], "text string"), "")
    chosen = forms.where(judges[0].score(forms.x) >= judges[0].thresholds["secret"])
    assert [r.label for r in chosen.collect()] == [1.0]
