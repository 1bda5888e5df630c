import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from devicetrail.llm.tables import store
from tests.llm.samples import (
    collect_by_id,
    make_documents_df,
    random_text,
    with_edge_case_rows,
)
from tests.llm.test_toxicity import make_toxic_text, labels

FOOTER = random_text("footer", 12)
ITEM = random_text("item", 30)
ARTICLE = random_text("article", 200).split()
CLEAN_DOCS = {doc_id: f"{random_text(doc_id, 43)}\n{FOOTER}" for doc_id in range(200)}
TOXIC_DOCS = {
    doc_id: f"{make_toxic_text(doc_id)}\n{FOOTER}" for doc_id in range(200, 250)
}
# Documents 301 and 302 are the same article with different line breaks, so they only match at the word level.
OTHER_DOCS = {
    300: CLEAN_DOCS[7],
    301: " ".join(ARTICLE),
    302: f"{' '.join(ARTICLE[:100])}\n{' '.join(ARTICLE[100:])}",
    303: f"{random_text('leak', 50)} {ITEM}",
    304: None,
    305: "",
    306: random_text("long", 20_000),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    documents_df = make_documents_df(spark, CLEAN_DOCS | TOXIC_DOCS | OTHER_DOCS)
    documents_df = documents_df.withColumn("n_chars", length("text").cast("long"))
    tables = {
        "documents": with_edge_case_rows(documents_df).withColumns(
            {"removed": lit(1), "rest": lit(2)}
        ),
        "labels": labels(
            spark, [(doc_id, int(doc_id in TOXIC_DOCS)) for doc_id in range(240)]
        ),
        "benchmark": spark.createDataFrame([(1, ITEM)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


def test_each_stage_drops_only_expected_documents(spark, folder, monkeypatch):
    stage_outputs = []

    def spy_store(df):
        stage_outputs.append(store(df))
        return stage_outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "store", spy_store)
    packed_df = corpus_pipeline.run(spark, folder)

    input_df = spark.read.parquet(f"{folder}/documents.parquet")
    remaining_ids = {*CLEAN_DOCS, *TOXIC_DOCS, *OTHER_DOCS}
    for output_df, dropped_ids in zip(
        stage_outputs[:-1], [TOXIC_DOCS, {300}, {302}, {303}], strict=True
    ):
        remaining_ids -= set(dropped_ids)
        assert (
            collect_by_id(output_df).keys() == remaining_ids
            and output_df.dtypes == input_df.dtypes
        )
    final_docs = collect_by_id(stage_outputs[-2])
    assert (final_docs[0].text, final_docs[1].text, final_docs[304].text) == (
        CLEAN_DOCS[0],
        random_text(1, 43),
        None,
    )
    assert (final_docs[1].n_chars, final_docs[1].removed, final_docs[1].rest) == (
        len(random_text(1, 43)),
        1,
        2,
    )
    assert {row.doc_id for row in packed_df.collect()} == remaining_ids


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_empty_input_returns_no_rows(spark, folder, name, stage):
    assert stage(spark, make_documents_df(spark, []), folder).collect() == []
