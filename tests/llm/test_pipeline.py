"""End-to-end tests for the corpus pipeline. All toxic terms and benchmark items are synthetic."""

import corpus_pipeline
from reelrank.llm.queries import SCHEMAS
from reelrank.operators.relational import create_local_dataframe
from tests.llm import corpora

BENCHMARK_ITEM = "which of the seven bridges did the old ferryman cross twice"


def write_folder(spark, data_dir, docs, labels, benchmark_items):
    docs.write.parquet(f"{data_dir}/documents.parquet")
    for name, rows in (("labels", labels), ("benchmark", benchmark_items)):
        create_local_dataframe(spark, rows, SCHEMAS[name]).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean = [
        (n, corpora.generate_text(n, 80), f"source{n % 3}") for n in range(100, 220)
    ]
    toxic = [
        (n, f"{corpora.generate_text(n, 80)} zorblat quuxwit") for n in range(300, 340)
    ]
    duplicates = [
        (400, clean[0][1]),
        (401, clean[1][1].replace("a", "A").replace(" ", "\n")),
    ]
    contaminated = [(500, f"{corpora.generate_text(500, 80)} {BENCHMARK_ITEM}")]
    rows = corpora.make_edge_case_rows() + clean + toxic + duplicates + contaminated
    docs = corpora.with_conflicting_columns(corpora.make_documents(spark, rows))
    docs = docs.withColumn("position", docs["source"])
    labels = [(row[0], 1, int(row in toxic)) for row in clean + toxic[:30]]
    data_dir = write_folder(spark, tmp_path, docs, labels, [(1, BENCHMARK_ITEM)])

    columns = docs.columns
    ids_by_stage = [corpora.to_multiset(docs.select("doc_id"))]
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        docs = spark.read.parquet(f"{data_dir}/{name}")
        ids_by_stage.append(corpora.to_multiset(docs.select("doc_id")))

    dropped_ids = [
        {doc_id for (doc_id,) in before - after}
        for before, after in zip(ids_by_stage, ids_by_stage[1:4])
    ]
    assert dropped_ids == [set(range(300, 340)), {2, 3, 6, 2**63 - 1, 400, 401}, {500}]
    assert ids_by_stage[4].keys() <= ids_by_stage[3].keys()
    assert ids_by_stage[4].total() > ids_by_stage[3].total()
    assert ids_by_stage[5] == ids_by_stage[4]
    assert docs.columns == [*columns, "size", "shard", "slot"]
    corpora.assert_conflicting_columns_preserved(docs.collect())


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    data_dir = write_folder(
        spark, tmp_path, create_local_dataframe(spark, [], SCHEMAS["documents"]), [], []
    )
    assert corpus_pipeline.run(spark, data_dir).collect() == []
