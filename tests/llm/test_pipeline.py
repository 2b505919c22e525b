import pyarrow as pa

import corpus_pipeline
from tests.llm.corpora import create_docs_df, create_df, generate_text, split_words
from tests.support.compare import collect_sorted
from topicmill.sources.scratch import stage_as_parquet

BENCHMARK_ITEM = generate_text("item", 20)


def write_input_tables(spark, input_dir, rows: list[tuple]) -> str:
    create_docs_df(spark, rows).write.parquet(f"{input_dir}/documents.parquet")
    benchmark_df = create_df(
        spark, [(1, BENCHMARK_ITEM)], {"item_id": pa.int64(), "text": pa.string()}
    )
    benchmark_df.write.parquet(f"{input_dir}/benchmark.parquet")
    return str(input_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    texts = {doc_id: generate_text(doc_id, 100) for doc_id in (None, 1, 2, 3, 4)} | {
        5: generate_text(5, 30_000)
    }
    texts[3] += f" {BENCHMARK_ITEM}"
    texts[4] += " Ask nobody@example.org."  # Synthetic email address.
    texts[6] = texts[1] + " Copied."
    low_quality_rows = [(7, None), (8, ""), (9, "Spam spam. " * 50)]
    rows = [
        *(texts | {2: f"Home | Shop | Help\n{texts[2]}"}).items(),
        (1, texts[1]),
        *low_quality_rows,
    ]
    input_dir = write_input_tables(spark, tmp_path, rows)

    docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    outputs = {}
    input_dtypes = docs.dtypes
    for stage_name, stage_fn in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = stage_as_parquet(stage_fn(spark, docs, input_dir))
        outputs[stage_name] = collect_sorted(docs, "doc_id", "text")

    assert dict(outputs["quality_rules"]) == texts
    assert [doc_id for doc_id, _ in outputs["near_duplicates"]] == [None, 1, 2, 3, 4, 5]
    assert [doc_id for doc_id, _ in outputs["decontamination"]] == [None, 1, 2, 4, 5]
    assert split_words(dict(outputs["personal_data"])[4])[-2:] == ["Ask", "[EMAIL]."]
    assert outputs["source_mixing"] == outputs["personal_data"]


def test_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_input_tables(spark, tmp_path, [])).collect()
        == []
    )
