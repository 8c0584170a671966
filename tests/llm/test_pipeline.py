"""Test the pipeline end to end on synthetic data, checking the output of each stage."""

from collections import Counter

import corpus_pipeline
from tests.llm.support import documents, replace_words, random_text
from tickerloom.session import create_local_df

SCHEMA = "doc_id long, text string, lang string, source string"


def write_input(spark, input_dir, rows, benchmark_items):
    docs = documents(spark, rows, SCHEMA)
    docs.write.parquet(f"{input_dir}/documents.parquet")
    create_local_df(spark, benchmark_items, "item_id long, text string").write.parquet(
        f"{input_dir}/benchmark.parquet"
    )
    return docs.columns


def test_each_stage_drops_only_expected_rows(spark, tmp_path):
    clean = [
        (n, random_text(n, 100 + n), "en", ["a", "b", "c", None][n % 4])
        for n in range(60)
    ]
    clean += [
        (60, random_text(60, 4000), None, "a"),
        (None, random_text(61, 90), "en", "a"),
    ]
    no_language = [
        (100, None, "en", "a"),
        (101, "", None, None),
        (102, "123 456", "en", "b"),
    ]
    duplicates = [
        (200, clean[3][1], "en", "b"),
        (201, replace_words(clean[4][1], 50), "en", "c"),
        clean[5],
    ]
    contaminated = [(300, f"{random_text(300, 80)} {random_text(999, 10)}", "en", "a")]
    columns = write_input(
        spark,
        tmp_path,
        clean + no_language + duplicates + contaminated,
        [(1, random_text(999, 30))],
    )

    packed = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").collect()

    def count_output_ids(stage):
        stage_df = spark.read.parquet(f"{tmp_path}/out/{stage}")
        assert stage_df.columns == columns
        return Counter(row.doc_id for row in stage_df.collect())

    assert count_output_ids("language_id") == Counter(
        row[0] for row in clean + duplicates + contaminated
    )
    assert count_output_ids("near_dedup") == Counter(
        row[0] for row in clean + contaminated
    )
    assert count_output_ids("decontamination") == Counter(row[0] for row in clean)
    mixed_counts = count_output_ids("mixing")
    assert mixed_counts.keys() <= {row[0] for row in clean} and set(
        mixed_counts.values()
    ) == {1, 2}
    packed_doc_ids = (
        d
        for row in packed
        for d, offset in zip(row.doc_ids, row.doc_offsets)
        if offset == 0
    )
    assert Counter(packed_doc_ids) == mixed_counts


def test_all_stages_handle_empty_input(spark, tmp_path):
    write_input(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
