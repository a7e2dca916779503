"""End-to-end tests for the CLI commands."""

import uuid

import pytest

from meteo_spark.cli import STREAMS, STREAMS_WITH_CITIES, main
from meteo_spark.streaming.views import LIVE_VIEWS
from tests.tables import collect_tuples


@pytest.fixture
def command(spark, tmp_path):
    """Return a function that runs a CLI command against an isolated warehouse."""
    warehouse_args = [
        str(tmp_path / "the warehouse"),
        "--database",
        f"cli_{uuid.uuid4().hex}",
    ]
    return lambda name, *args: main([name, *warehouse_args, *map(str, args)])


@pytest.fixture
def ask(spark, command, tmp_path):
    def run_query(query):
        output = tmp_path / uuid.uuid4().hex
        command("sql", "-e", query, "--output", output)
        return collect_tuples(spark.read.parquet(str(output)))

    return run_query


def test_lists_and_runs_jobs(spark, sample_dir, capsys):
    main(["jobs"])
    assert "List each city's runs of three or more days" in capsys.readouterr().out
    main(["run", "hottest_months", sample_dir])
    assert "max_monthly_temp" in capsys.readouterr().out


def test_loads_files_upserts_corrections_and_runs_report(
    command, ask, tmp_path, capsys
):
    first = tmp_path / "first.csv"
    correction = tmp_path / "inbox" / "city=AA" / "correction.csv"
    first.write_text(
        "time,temperature_2m (°C)\n2000-01-01T00:00,1\n2000-01-01T01:00,3\ncut off\n",
        encoding="utf-8",
    )
    correction.parent.mkdir(parents=True)
    correction.write_text(
        "temperature_2m (°C),time\n8,2000-01-01T01:00\n", encoding="utf-8"
    )

    command("build", "--city", "AA", first, "--quarantine")
    assert ask("SELECT line_text, reason FROM quarantined_lines") == [
        ("cut off", "cell_count")
    ]
    command("build", "--inbox", tmp_path / "inbox", "--mode", "upsert")
    command("watch", tmp_path / "inbox", "--once")
    assert ask("SELECT city, avg_temperature FROM winter") == [("AA", 4.5)]
    command("report", "yearly_avg_temperature")
    assert "|AA  |2000|4.5" in capsys.readouterr().out


def test_import_history_rejects_second_import(command, ask, awkward_dir):
    command("import-history", f"{awkward_dir}/observations.parquet")
    assert ask("SELECT count(DISTINCT city) FROM data") == [(11,)]
    with pytest.raises(SystemExit, match="already"):
        command("import-history", f"{awkward_dir}/observations.parquet")


def test_polls_are_published_and_consumed(spark, command, ask, awkward_dir, tmp_path):
    topic_args = ["--topic-folder", str(tmp_path / "topic")]
    command("live", *topic_args, "--once")
    assert ask("SELECT count(*) FROM raw") == [(0,)]
    main(["publish", f"{awkward_dir}/api_polls.parquet", *topic_args])
    command(
        "live", *topic_args, "--once", "--streams", "live_tables", "current_conditions"
    )
    assert ask("SELECT count(*) FROM raw") == [
        (spark.read.parquet(topic_args[1]).count(),)
    ]
    command("compact")
    assert ask("SELECT count(*) FROM max_wind_compacted") == ask(
        "SELECT count(*) FROM max_wind"
    )
    assert ask("SELECT location_name FROM current_conditions") == [
        ("Lešt",),
        ("Town AA",),
        ("town aa",),
    ]


def test_all_streams_run_concurrently_in_one_warehouse(
    command, ask, awkward_dir, tmp_path
):
    topic_args = ["--topic-folder", str(tmp_path / "topic")]
    main(["publish", f"{awkward_dir}/api_polls.parquet", *topic_args])
    command("import-history", f"{awkward_dir}/observations.parquet")
    command("prepare-live", f"{awkward_dir}/cities.parquet")
    command("live", *topic_args, "--once", "--streams", *STREAMS, *STREAMS_WITH_CITIES)

    names = sorted(
        [
            *LIVE_VIEWS,
            "nowcasts",
            "temperature_anomalies",
            "pressure_alerts",
            "distinct_readings",
        ]
    )
    assert ask(
        " UNION ".join(f"SELECT '{name}' AS name FROM {name}" for name in names)
    ) == [(name,) for name in names]
    assert ask("SELECT DISTINCT origin FROM hourly_history") == [
        ("archive",),
        ("live",),
    ]


def test_reports_accept_options_on_built_warehouse(spark, command, tmp_path):
    def run_report(*args):
        output = tmp_path / uuid.uuid4().hex
        command("report", *args, "--output", output)
        return spark.read.parquet(str(output)).collect()

    lines = ["time,temperature_2m (°C),snowfall (cm)", "2000-01-01T00:00,0,2"]
    lines += [f"2000-07-0{day}T12:00,28.5,1" for day in (1, 2, 3)]
    (tmp_path / "aa.csv").write_text("\n".join(lines), encoding="utf-8")
    command("build", "--city", "AA", tmp_path / "aa.csv")
    assert [
        row.n_days for row in run_report("heat_waves", "--option", "threshold_c=28.5")
    ] == [3]
    for winter_only, total in (("true", 2), ("False", 5)):
        assert (
            run_report("snowfall_by_year", "--option", f"winter_only={winter_only}")[
                0
            ].total_snowfall
            == total
        )


def test_max_files_per_trigger_drains_topic_in_multiple_batches(
    spark, command, ask, awkward_dir, tmp_path
):
    topic_args = ["--topic-folder", str(tmp_path / "topic")]
    for _ in range(2):
        main(["publish", f"{awkward_dir}/api_polls.parquet", *topic_args])
    command(
        "live",
        *topic_args,
        "--once",
        "--topic-option",
        "maxFilesPerTrigger=2",
        "--streams",
        "batched_readings",
    )
    [(n_stored, n_batches)] = ask(
        "SELECT count(*), count(DISTINCT batch_id) FROM batched_readings"
    )
    assert n_stored == spark.read.parquet(topic_args[1]).count() and n_batches > 1
