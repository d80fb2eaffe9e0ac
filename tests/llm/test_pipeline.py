import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from slipcast.sources.scratch import materialize
from tests.llm.corpora import (
    make_documents_df,
    apply_random_edits,
    sorted_ids,
    edge_case_rows,
    random_words,
    text,
)

# "grumsk" is a made-up word that stands in for a toxic term.
TOXIC = [
    (doc_id, f"{text(60, doc_id)} grumsk grumsk grumsk") for doc_id in range(0, 300, 10)
]
CLEAN = [(doc_id, text(60, doc_id)) for doc_id in range(300) if doc_id % 10]
NEAR_COPY, QUOTING, LEAKING = 1001, 1002, 1003
PLANTED = [
    (1000, text(300, "original")),
    (NEAR_COPY, " ".join(apply_random_edits(random_words(300, "original"), 2, 0))),
    (QUOTING, f"{text(200, 'own')} {text(60, 'original')}"),
    (LEAKING, f"{text(50, 'more')} {text(25, 'item')}"),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    labels = {
        "doc_id": range(200),
        "toxic": [int(doc_id % 10 == 0) for doc_id in range(200)],
    }
    pq.write_table(pa.table(labels), folder / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [text(25, "item")]}),
        folder / "benchmark.parquet",
    )
    return str(folder)


def test_each_stage_processes_previous_stage_output(spark, folder):
    docs_df = make_documents_df(
        spark, TOXIC + CLEAN + PLANTED + edge_case_rows()
    ).withColumn("n_chars", length("text").cast("bigint"))
    results = [materialize(docs_df)]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], folder)))
    (
        input_df,
        non_toxic_df,
        deduplicated_df,
        trimmed_df,
        decontaminated_df,
        tokenized_df,
    ) = results

    assert all(result.dtypes == input_df.dtypes for result in results[:-1])
    assert sorted_ids(input_df.exceptAll(non_toxic_df).collect()) == sorted_ids(TOXIC)
    assert sorted_ids(non_toxic_df.exceptAll(deduplicated_df).collect()) == [
        NEAR_COPY,
        9008,
    ]
    (trimmed_row,) = trimmed_df.exceptAll(deduplicated_df).collect()
    assert (
        trimmed_row.doc_id == QUOTING
        and trimmed_row.n_chars == len(trimmed_row.text)
        and len(trimmed_row.text.split()) < 225
    )
    assert sorted_ids(trimmed_df.exceptAll(decontaminated_df).collect()) == [LEAKING]
    assert sorted_ids(tokenized_df.collect()) == sorted_ids(decontaminated_df.collect())
    assert sorted_ids(tokenized_df.filter("n_tokens = 0").collect()) == [
        9001,
        9002,
        9003,
    ]


def test_empty_corpus_returns_no_rows(spark, folder, no_documents):
    no_documents.write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
