"""Test the CLI on synthetic traffic with known faults."""

import inspect

import pytest

from relayscope.catalog import JOBS
from relayscope.cli import main
from relayscope.sinks.records import RecordTable
from relayscope.sources.tables import read_table, table_path
from tests.support import assert_same_rows, collect_sorted_rows

FAULTS = [("cid", "device-42"), ("isp", "isp3-province-city"), ("room", "room-1")]
REPORT_COUNT = 200 * 10 * 3


@pytest.fixture(scope="module")
def drill_dir(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("drill"))
    size_args = ["--set", "devices=200", "--set", "minutes=10"]
    main(
        [
            "generate",
            data_dir,
            *size_args,
            "--faulty",
            *(entity for _, entity in FAULTS),
        ]
    )
    return data_dir


def test_list_shows_every_job_with_description(capsys):
    main(["list"])
    stdout = capsys.readouterr().out
    assert all(
        name in stdout and inspect.getdoc(job).splitlines()[0] in stdout
        for name, job in JOBS.items()
    )


def test_run_detects_injected_faults(spark, drill_dir, output):
    main(
        [
            "run",
            "localize_faults",
            drill_dir,
            "--output",
            output,
            "--set",
            "window_minutes=10",
        ]
    )
    history_df = spark.read.parquet(f"{output}/blame_history")
    assert (
        collect_sorted_rows(
            history_df.filter("window_end = TIMESTAMP '2024-01-01 00:10:00Z'"),
            "kind",
            "entity",
        )
        == FAULTS
    )
    assert history_df.filter("window_end >= TIMESTAMP '2024-01-01 00:20:00Z'").isEmpty()


@pytest.mark.parametrize(
    "faulty, blamed",
    [
        (["server-7"], ["server-7"]),
        (["server-7", "isp3-province-city"], ["isp3-province-city", "room-7"]),
    ],
)
def test_server_fault_escalates_to_room_when_all_servers_have_bad_records(
    spark, tmp_path, output, faulty, blamed
):
    main(["generate", str(tmp_path), "--set", "minutes=1", "--faulty", *faulty])
    main(["run", "localize_faults", str(tmp_path), "--result", output])
    assert [
        entity
        for (entity,) in collect_sorted_rows(
            spark.read.parquet(output).select("entity").distinct()
        )
    ] == blamed


def test_sql_can_query_joined_records(spark, drill_dir, output):
    query = "SELECT count(room) AS located, count(DISTINCT room) AS rooms FROM joined_records"
    main(["sql", drill_dir, query, "--result", output])
    assert collect_sorted_rows(spark.read.parquet(output)) == [(REPORT_COUNT, 8)]


def test_live_monitor_end_to_end_with_cell_export_round_trip(
    spark, drill_dir, tmp_path, output
):
    publish, relay, servers = (
        table_path(drill_dir, name)
        for name in ("publish_log", "relay_log", "server_info")
    )
    editions_dir = str(tmp_path / "editions")
    export_dir = str(tmp_path / "copy")
    main(["add-edition", servers, editions_dir])
    source_args = [
        "--publish-dir",
        publish,
        "--relay-dir",
        relay,
        "--servers",
        servers,
        "--editions",
        editions_dir,
    ]
    main(
        [
            "live",
            "monitor",
            *source_args,
            "--output",
            output,
            "--checkpoint",
            str(tmp_path / "progress"),
            "--catch-up",
        ]
    )
    blame_dfs = (
        spark.read.parquet(f"{output}/blamed_{name}")
        for name in ("devices", "servers", "isps", "rooms")
    )
    assert [row[0] for df in blame_dfs for row in collect_sorted_rows(df)] == [
        entity for _, entity in FAULTS
    ]

    query = "SELECT count(*) FROM stored_records UNION ALL SELECT sum(records) FROM live_window"
    main(["live-sql", output, query, "--result", str(tmp_path / "answer")])
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "answer"))) == [
        (REPORT_COUNT,),
        (REPORT_COUNT,),
    ]

    main(["compact-records", f"{output}/records"])
    main(["export-records", f"{output}/records", export_dir])
    main(["run", "export_store_cells", export_dir, "--output", export_dir])
    main(["import-cells", f"{export_dir}/cells", f"{export_dir}/records"])
    records_df = read_table(spark, export_dir, "record_store")
    assert records_df.count() == REPORT_COUNT
    assert_same_rows(RecordTable(spark, f"{export_dir}/records").read(), records_df)


@pytest.mark.parametrize(
    "arguments, complaint",
    [
        (
            ["run", "bad_records", "tables", "--set", "limit=3"],
            "unexpected keyword argument 'limit'",
        ),
        (["run", "bad_records", "tables", "--output", "somewhere"], "use --result"),
        (["live", "monitor", "--output", "somewhere"], "needs --servers"),
        (
            ["live", "silences", "--output", "somewhere"],
            "needs --kafka, or --relay-dir",
        ),
        (
            [
                "live",
                "silences",
                "--output",
                "somewhere",
                "--relay-topics",
                "a,rtmp_publish",
            ],
            "listed for both",
        ),
        (
            [
                "live",
                "silences",
                "--output",
                "x",
                "--kafka",
                "x",
                "--source-option",
                "subscribe=x",
            ],
            "list of their log",
        ),
        (["compact-records", "nowhere"], "holds no record table"),
    ],
)
def test_invalid_arguments_exit_with_error_message(spark, capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        main(arguments)
    assert complaint in capsys.readouterr().err
