import pytest

import corpus_pipeline
from tallyworks.catalog import get_module_jobs
from tallyworks.llm import jobs
from tallyworks.llm.tables import DOCUMENTS, EMBEDDINGS, LABELS, PAGES
from tallyworks.sources.workspace import stage
from tests.helpers import make_dataframe, values
from tests.llm.corpus import (
    documents,
    replace_random_words,
    has_clashing_columns,
    generate_text,
    with_conflicting_columns,
)

FOOTER = "kalo minu tari"


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("no_documents")
    for table in (DOCUMENTS, EMBEDDINGS, LABELS, PAGES):
        make_dataframe(spark, table, []).write.parquet(
            str(data_dir / f"{table.name}.parquet")
        )
    return str(data_dir)


def test_each_stage_processes_output_of_previous_stage(spark, tmp_path):
    clean = {doc_id: generate_text(doc_id, 60) for doc_id in range(80)} | {
        80: generate_text(80, 6000)
    }
    # "blorg" is an insult that is made up for the test.
    toxic = {
        doc_id: f"{generate_text(doc_id, 60)} blorg blorg" for doc_id in range(100, 120)
    }
    unknown_language = {200: None, 201: "", 202: "12345 !!!", 203: "漢字 かな"}
    cross_site_duplicates = dict.fromkeys(range(400, 412), clean[2])
    duplicates = {
        300: clean[0],
        301: replace_random_words(clean[80], 1),
    } | cross_site_duplicates
    texts = (
        {doc_id: f"{text}\n{FOOTER}" for doc_id, text in clean.items()}
        | toxic
        | unknown_language
        | duplicates
    )
    rows = [
        {"doc_id": doc_id, "text": text, "source": f"site{doc_id % 12}"}
        for doc_id, text in texts.items()
    ]
    rows = [
        {**row, "lang": "aa" if row["doc_id"] < 50 else None}
        for row in [*rows, rows[1]]
    ]
    labels = [
        {"doc_id": doc_id, "toxic": int(doc_id in toxic)}
        for doc_id in [*range(60), *range(100, 115)]
    ]
    make_dataframe(spark, LABELS, labels).write.parquet(
        str(tmp_path / "labels.parquet")
    )

    results = [with_conflicting_columns(documents(spark, rows))]
    for _, transform in corpus_pipeline.STAGES:
        results.append(stage(transform(spark, results[-1], str(tmp_path))))
    docs_df, known_language_df, non_toxic_df, cleaned_df, deduplicated_df, packed_df = (
        results
    )

    assert all(
        df.dtypes == docs_df.dtypes and has_clashing_columns(df.first())
        for df in results[:-1]
    )
    assert set(values(known_language_df, "doc_id")) == {*clean, *toxic, *duplicates}
    assert set(values(non_toxic_df, "doc_id")) == {*clean, *duplicates}
    assert set(values(cleaned_df, "doc_id", "text", "n_chars")) == {
        (k, v, len(v)) for k, v in (clean | duplicates).items()
    }
    assert values(deduplicated_df, "doc_id") == list(clean)
    assert values(packed_df.filter("piece = 0"), "doc_id") == list(clean)


def test_pipeline_retains_most_of_sample_corpus(spark, data_root):
    pieces = corpus_pipeline.run(spark, str(data_root / "sf0.001")).collect()
    assert 140 < len({piece.doc_id for piece in pieces}) < 200
    assert all(
        len(piece.token_ids) == 4 * piece.length and piece.offset + piece.length <= 4096
        for piece in pieces
    )


@pytest.mark.parametrize(
    "job",
    [*get_module_jobs(jobs).values(), corpus_pipeline.run],
    ids=lambda job: job.__name__,
)
def test_empty_tables_produce_empty_result(spark, empty_corpus, job):
    assert job(spark, empty_corpus).collect() == []
