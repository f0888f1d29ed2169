"""End-to-end tests for the command-line interface."""

import json
import shlex

import pytest

from tablefollow.catalog import JOBS
from tablefollow.cli import main
from tablefollow.sources.schemas import VOTER_COLUMNS


@pytest.fixture
def run(spark, sample_dir, tmp_path, capsys):
    """Provide a CLI runner for one deployment that returns the exit code and parsed JSON output."""
    connections_path = tmp_path / "connections.toml"
    connections_path.write_text(
        f'[sources.local]\npath = "{sample_dir}"\ntables = ["booth_voter"]\n'
        f'[destinations.local]\npath = "{tmp_path}/warehouse"\n'
    )

    def run_command(command: str) -> tuple[int, list[dict]]:
        argv = [*shlex.split(command), "--control", f"{tmp_path}/control"]
        if argv[0] in ("cycle", "drain", "follow", "backfill", "compact"):
            argv += ["--connections", str(connections_path), "--mode", "local"]
        exit_code = main(argv, spark)
        return exit_code, [
            json.loads(line) for line in capsys.readouterr().out.splitlines()
        ]

    return run_command


def test_table_sync_lifecycle(run):
    assert run("health")[0] == 2
    assert run("cycle booth_voter") == (
        0,
        [{"table": "booth_voter", "rows_synced": 500}],
    )
    assert run("""update booth_voter '{"batch_size": 0}'""")[0] == 2
    assert run("""update booth_voter '{"batch_size": 7}'""")[0] == 0
    run("follow --seconds 0")

    run("cancel booth_voter")
    run("follow --seconds 0")
    assert [(row["table_name"], row["is_followed"]) for row in run("running")[1]] == [
        ("booth_voter", False)
    ]
    assert [row["rows_synced"] for row in run("history booth_voter")[1]] == [7, 500]
    assert [(row["total_rows_synced"], row["overall"]) for row in run("health")[1]] == [
        (507, "ok")
    ]
    assert run("get booth_voter")[1][0]["last_record_id"]
    assert [row["batch_size"] for row in run("list")[1]] == [7]
    assert [run("delete booth_voter")[0] for _ in range(2)] == [0, 2]


def test_compact_writes_all_synced_rows_as_plain_parquet(spark, run):
    commands = ["drain booth_voter", "backfill booth_voter 2026-07-01 2026-07-09"]
    synced_counts = [run(command)[1][0]["rows_synced"] for command in commands]
    (result,) = run("compact booth_voter")[1]
    compacted_df = spark.read.parquet(*result["folders"])
    assert all(synced_counts) and compacted_df.count() == sum(synced_counts)
    assert tuple(compacted_df.columns) == VOTER_COLUMNS
    assert len(result["unused_folders"]) == 2


def test_job_accepts_parameters_and_writes_output(spark, sample_dir, tmp_path):
    output_path = str(tmp_path / "splits")
    argv = [
        "job",
        "approx_split_points",
        sample_dir,
        "ranges=4",
        "--output",
        output_path,
    ]
    assert main(argv, spark) == 0
    assert spark.read.parquet(output_path).count() == 3
    assert main(["job", "approx_split_points", sample_dir, "parts=4"], spark) == 2


def test_lists_all_jobs_with_descriptions(capsys):
    main(["jobs"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == JOBS.keys() and all(descriptions.values())
