from pathlib import Path

from shoplake.llm import simhash
from shoplake.session import shared_work_dir


def test_stages_follow_each_other(spark, sf_dir):
    import corpus_pipeline as P
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in P.STAGES[:3]:
        docs = P.materialize(stage(spark, docs, sf_dir))
        assert docs.columns == columns
        assert 0.5 * before < docs.count() <= before, name
    groups = simhash.near_duplicates(docs)
    assert groups.select("component_id").distinct().count() == groups.count()


def test_run_gives_tokens_and_leaves_one_table(spark, odd_dir):
    import corpus_pipeline as P
    shared = Path(shared_work_dir(spark).removeprefix("file:"))
    before = set(shared.iterdir())
    tokens = P.run(spark, odd_dir)
    assert len(set(shared.iterdir()) - before) == 1
    assert tokens.columns == ["doc_id", "lang", "source", "tokens"]
    assert tokens.where("octet_length(tokens) > 0").count() > 500


def test_empty_tables(spark, odd_dir, tmp_path):
    import corpus_pipeline as P
    for table in ("documents", "labels"):
        spark.read.parquet(f"{odd_dir}/{table}.parquet").limit(0).write.parquet(f"{tmp_path}/{table}.parquet")
    assert P.run(spark, str(tmp_path)).count() == 0
