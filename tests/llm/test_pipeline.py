"""Each stage of the corpus pipeline on made-up documents with odd rows and a column named like one of the operators' own."""

import pytest

import corpus_pipeline
from tests.llm.test_corpus import prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, probability double"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Good prose, junk, an exact and a near copy, nulls, an empty and a very long text, and labels for some."""
    root = str(tmp_path_factory.mktemp("corpus"))
    good = {i: prose(i, 80) + "." for i in range(60)}
    junk = {100 + i: f"!!! {i} $$$ ### " * 20 for i in range(40)}
    near = good[3].split()
    near[40] = "changed"
    texts = good | junk | {200: good[1], 201: " ".join(near), 202: None, 203: "", 204: prose(204, 20_000) + "."}
    rows = [(i, t, None if i % 9 == 0 else "en", "web" if i % 3 else None, len(t or ""), 0.125) for i, t in texts.items()]
    spark.createDataFrame([*rows, rows[5]], SCHEMA).write.parquet(f"{root}/documents.parquet")
    labels = [(i, int(i < 100), 0) for i in (*good, *junk)] + [(None, 1, 0), (5000, 0, 0), (7, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return root


STAGES = dict(corpus_pipeline.STAGES)


@pytest.mark.parametrize("name", list(STAGES)[:-1])
def test_stages_keep_whole_rows(spark, folder, name):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = STAGES[name](spark, docs, folder)
    assert kept.columns == docs.columns
    whole = {tuple(r) for r in docs.collect()}
    kept = [tuple(r) for r in kept.collect()]
    assert kept and set(kept) <= whole
    ids = {r[0] for r in kept}
    expected = {
        "quality classifier": set(range(60)) <= ids and not ids & set(range(100, 140)),
        "exact dedup": ids >= set(range(60)) - {1} and 1 not in ids and 200 in ids and len([r for r in kept if r[0] == 5]) == 1,
        "n-gram Jaccard join": {3, 1} <= ids and not ids & {200, 201},
        "mixing sources to target weights": len(ids) > 50,
    }
    assert expected[name]


@pytest.mark.parametrize("name", STAGES)
def test_stages_take_an_empty_table(spark, folder, name):
    none = spark.createDataFrame([], SCHEMA)
    none.write.mode("overwrite").parquet(f"{folder}/none-{name.replace(' ', '-')}")
    assert STAGES[name](spark, spark.read.parquet(f"{folder}/none-{name.replace(' ', '-')}"), folder).count() == 0


def test_the_pipeline_packs_what_is_kept(spark, folder):
    pieces = corpus_pipeline.run(spark, folder).toPandas()
    assert len(pieces) and not set(pieces.doc_id) & {*range(100, 140), 1, 201}
    assert (pieces.groupby("sequence_id").length.sum() <= 1024).all()
