"""Check that incremental loads and micro-batches process only new data and leave the rest untouched."""

import pytest

from meteo_spark.plans import history
from meteo_spark.sources.csv_files import delivered_rows, read_inbox_text, list_files
from meteo_spark.streaming import boards
from meteo_spark.streaming.runner import AVAILABLE_NOW
from tests.tables import make_df, messages, reading


def write_inbox_file(inbox, filename, *rain_mm):
    (inbox / "city=AB").mkdir(exist_ok=True)
    (inbox / "city=AB" / filename).write_text(
        "\n".join(["rain (mm)", *map(str, rain_mm)])
    )


def test_loads_only_unprocessed_files(spark, warehouse, tmp_path):
    def load(after_write=lambda: None):
        with history.unfinished_lines(warehouse, str(tmp_path)) as lines:
            history.append_delivery(warehouse, delivered_rows(lines))
            after_write()
        return lines.count(), sorted(
            row.rain_mm for row in history.read_history(warehouse).collect()
        )

    write_inbox_file(tmp_path, "first one.csv", 1, 2)
    assert load() == (3, [1, 2])
    assert load() == (0, [1, 2])
    write_inbox_file(tmp_path, "first one.csv", 3)
    with pytest.raises(ZeroDivisionError):
        load(after_write=lambda: 1 / 0)
    assert load() == (2, [1, 2, 3])
    history.import_history(warehouse, make_df(spark, "observations", []))
    assert load() == (2, [3])


def test_file_id_filter_prunes_other_files(spark, tmp_path):
    write_inbox_file(tmp_path, "plain.csv", 1)
    # Deliberately plain text with a .gz extension, so the read fails if this file is opened.
    write_inbox_file(tmp_path, "broken.csv.gz", 2)
    file_ids = sorted(row.file_id for row in list_files(spark, str(tmp_path)).collect())
    text = read_inbox_text(spark.read, str(tmp_path))
    assert (
        len(file_ids) == 2
        and len(text.filter(text.file_id.isin(file_ids[1:])).collect()) == 2
    )


def test_current_conditions_upsert_rewrites_only_affected_buckets(
    spark, warehouse, tmp_path
):
    def consume(*payloads):
        batch = make_df(spark, "topic_messages", messages(*payloads))
        batch.write.mode("append").parquet(str(tmp_path))
        stream = spark.readStream.schema(batch.schema).parquet(str(tmp_path))
        boards.start_current_conditions(
            stream, warehouse, AVAILABLE_NOW
        ).awaitTermination()
        return set(warehouse.read(boards.CURRENT_CONDITIONS).inputFiles())

    files_before = consume(
        *(reading(f"Town {n}", "2025-01-01 00:00", temp_c=0.0) for n in range(40))
    )
    files_after = consume(reading("Town 7", "2025-01-01 00:15", temp_c=1.0))
    temperatures = dict(
        warehouse.read(boards.CURRENT_CONDITIONS)
        .select("location_name", "temp_c")
        .collect()
    )
    assert len(files_before) > 10 and len(files_before - files_after) == 1
    assert temperatures == {f"Town {n}": float(n == 7) for n in range(40)}
