import pyarrow as pa
import pyarrow.parquet as pq

from slipcast import cli
from slipcast.llm import jobs


def test_corpus_job_writes_one_row_per_document(spark, small_folder, tmp_path):
    cli.main(
        ["document_fingerprints", small_folder, "--result", f"{tmp_path}/result"],
        [jobs],
    )
    texts = pq.read_table(f"{small_folder}/documents.parquet")["text"]
    fingerprints = pq.read_table(tmp_path / "result")["fingerprint"]
    assert (
        len(fingerprints) == len(texts)
        and 0.9 < len(fingerprints.unique()) / len(texts.unique()) <= 1
    )


def test_preference_pairs_are_read_from_two_tables(spark, tmp_path):
    # The replies are synthetic.
    for table_name, reply in {"chosen": "yes", "rejected": "no"}.items():
        turn = {"conv_id": 1, "turn": 0, "role": "assistant", "text": reply}
        pq.write_table(pa.Table.from_pylist([turn]), tmp_path / f"{table_name}.parquet")
    (pair,) = jobs.preference_pairs(spark, str(tmp_path)).collect()
    assert pair.prompt == "" and "yes" in pair.chosen and "no" in pair.rejected
