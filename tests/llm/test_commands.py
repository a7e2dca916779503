"""Test that each corpus CLI command reads Parquet and writes its full output to a new directory."""

import pytest

from meteo_spark.llm.cli import main
from tests.llm.corpus import generate_text, stored


@pytest.fixture
def command(spark, corpus_dir, tmp_path):
    def run(name, table, *options):
        main([name, f"{corpus_dir}/{table}.parquet", str(tmp_path / name), *options])
        return spark.read.parquet(str(tmp_path / name)).collect()

    return run


def test_fetch_returns_archived_pages(command, corpus_dir, tmp_path):
    main(["archive", f"{corpus_dir}/pages.parquet", str(tmp_path / "warc")])
    pages = stored(corpus_dir, "pages")
    fetched = command("fetch", "pages", "--archive", str(tmp_path / "warc"))
    expected = {page_id: page["html"] for page_id, page in pages.items() if page["url"]}
    assert {row.page_id: row.payload.decode() for row in fetched} == expected


def test_extract_language_and_score_add_columns(command):
    assert {row.page_id: row.text for row in command("extract", "pages")}[
        0
    ] == f"Title\n{generate_text(1, 300)}"
    assert all(
        row.lang_pred == row.lang
        for row in command("language", "documents")
        if row.doc_id >= 100
    )
    assert all(row.score < 0 for row in command("score", "documents"))


def test_filter_deduplicate_and_decontaminate_drop_documents(command, corpus_dir):
    def get_dropped_ids(name, *options):
        return stored(corpus_dir, "documents").keys() - {
            row.doc_id for row in command(name, "documents", *options)
        }

    benchmark_args = "--benchmark", f"{corpus_dir}/benchmark.parquet"
    assert get_dropped_ids("filter") == {*range(10), 13}
    assert get_dropped_ids("deduplicate") == {12, 13}
    assert {103, 104} <= get_dropped_ids("decontaminate", *benchmark_args)


def test_resample_mix_and_shard_apply_options(command, corpus_dir):
    assert (
        len(
            command(
                "resample",
                "documents",
                "--target",
                f"{corpus_dir}/benchmark.parquet",
                "--count",
                "9",
            )
        )
        == 9
    )
    assert {
        row.source for row in command("mix", "documents", "--weight", "news", "1")
    } == {"news"}
    assert {row.shard for row in command("shard", "documents", "--shards", "3")} == {
        0,
        1,
        2,
    }


def test_rejects_existing_output_directory(spark, corpus_dir, tmp_path):
    with pytest.raises(SystemExit, match="exists already"):
        main(["filter", f"{corpus_dir}/documents.parquet", str(tmp_path)])
