"""Small synthetic test corpora and simple tokenization helpers."""

import re
import string
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meteo_spark.llm.tables import TABLE_SCHEMAS
from tests.tables import assert_same_rows

# Stop words and syllables for two synthetic languages.
LANGUAGES = {
    "en": (
        "the of and to a in is that".split(),
        "th er on an re he in ed nd ha at en es or nt ea ti st".split(),
    ),
    "de": (
        "der die und in den von zu das".split(),
        "sch ung ei ch ge be ver keit ä ö ü ß au te lich pf".split(),
    ),
}

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed, n_words, lang="en"):
    rng, (stop_words, syllables) = Random(f"{lang}{seed}"), LANGUAGES[lang]

    def generate_word():
        if rng.random() < 0.35:
            return rng.choice(stop_words)
        return "".join(rng.choices(syllables, k=rng.randint(2, 3)))

    return " ".join(
        generate_word() + ("." if rng.random() < 0.08 else "") for _ in range(n_words)
    )


def doc(doc_id, text, lang="en", source="web"):
    return doc_id, text, lang, source, None if text is None else len(text)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text):
    return split_words((text or "").translate(_ASCII_LOWERCASE_TABLE))


def edge_case_documents():
    """Return documents with edge-case text or metadata, followed by regular documents with IDs from 100."""
    edge_case_texts = [
        None,
        None,
        "",
        " \t\r\n\v\f",
        "Word",
        "12 34 ... !!!",
        "naïve café ÉCOLE 日本語 😀 \x00nul\x1f",
        "same line\nsame line\n \n \nsame line\r\nother",
        "again " * 40,
        "x" * 70_000,
        generate_text("long", 60_000),
        generate_text("twin", 50),
        generate_text("twin", 50),
        generate_text("twin", 50).upper(),
    ]
    regular_docs = [
        doc(
            100 + n,
            generate_text(n, 40 + 7 * n, lang),
            lang,
            ("web", "Books", "news", None)[n % 7 % 4],
        )
        for n, lang in enumerate(["en", "en", "de"] * 20)
    ]
    unlabelled_doc = doc(-7, generate_text("unlabelled", 80), None, None)
    return [
        *(doc(doc_id, text) for doc_id, text in enumerate(edge_case_texts)),
        unlabelled_doc,
        *regular_docs,
    ]


def arrow_table(name, rows):
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def table(spark, name, rows):
    return spark.createDataFrame(arrow_table(name, rows)).coalesce(3)


def write_corpus(folder, **tables):
    """Write each corpus table as three Parquet files. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        (folder / f"{name}.parquet").mkdir()
        for part in range(3):
            pq.write_table(
                arrow_table(name, tables.get(name, [])[part::3]),
                folder / f"{name}.parquet/{part}.parquet",
            )
    return str(folder)


def stored(data_dir, name):
    """The rows of a table by their first column."""
    rows = pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    return {next(iter(row.values())): row for row in rows}


def collect_by_id(result):
    rows = result.collect()
    assert len(rows) == len({row[0] for row in rows})
    return {row[0]: row for row in rows}


def assert_matches_sql(result, data_dir, query):
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    expected = connection.sql(query)
    assert result.columns == list(expected.columns)
    assert_same_rows(result.collect(), expected.fetchall())
