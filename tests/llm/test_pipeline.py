import random

import corpus_pipeline
from lapsewatch.sources.tables import create_local_dataframe
from tests.llm.support import ordered, generate_random_words

DOCUMENT_SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, score string"
)


def write_corpus(spark, corpus_dir, texts, toxic_ids):
    rows = [
        (n, text, None, [None, "a"][n % 3 > 0], 0, "own") for n, text in texts.items()
    ]
    create_local_dataframe(spark, rows, DOCUMENT_SCHEMA).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    labels = [(n, int(n in toxic_ids)) for n in texts if n < 200]
    create_local_dataframe(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


def test_pipeline_applies_all_stages_and_skips_completed_stages_on_rerun(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(1)
    toxic_ids = set(range(0, 220, 5))
    words_by_id = {
        n: generate_random_words(rng, 150) + ["vile"] * (n in toxic_ids)
        for n in range(220)
    }
    texts = {n: " ".join(words) + "\nfooter" for n, words in words_by_id.items()}
    near_duplicate = " ".join(["two", "more", *words_by_id[2]])
    texts |= {300: texts[1], 301: near_duplicate, 302: None, 303: ""}
    corpus_dir = write_corpus(spark, tmp_path, texts, toxic_ids)
    output_dir = f"{tmp_path}/run"
    packed_rows = corpus_pipeline.run(spark, corpus_dir, output_dir).collect()

    stage_dfs = [
        spark.read.parquet(f"{output_dir}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        df.schema == create_local_dataframe(spark, [], DOCUMENT_SCHEMA).schema
        for df in stage_dfs
    )
    non_toxic_ids, deduped_ids, near_deduped_ids, mixed_ids = (
        [row.doc_id for row in df.collect()] for df in stage_dfs
    )
    assert sorted(non_toxic_ids) == sorted(texts.keys() - toxic_ids)
    assert set(non_toxic_ids) - set(deduped_ids) == {300}
    assert [
        row.doc_id for row in stage_dfs[1].where("text LIKE '%footer'").collect()
    ] == [1]
    assert stage_dfs[1].where("n_chars IS DISTINCT FROM length(text)").isEmpty()
    assert set(deduped_ids) - set(near_deduped_ids) == {301}
    assert set(mixed_ids) < set(near_deduped_ids) and len(set(mixed_ids)) < len(
        mixed_ids
    )
    assert sorted(row.doc_id for row in packed_rows if row.piece == 0) == sorted(
        mixed_ids
    )

    def fail_if_called(*_):
        raise AssertionError("a finished stage ran again")

    failing_stages = [(name, fail_if_called) for name, _ in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages)
    assert ordered(
        corpus_pipeline.run(spark, corpus_dir, output_dir).collect()
    ) == ordered(packed_rows)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, {}, set())).count()
        == 0
    )
