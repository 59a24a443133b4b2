"""End-to-end CLI tests, from option parsing to output files under the storage root."""

import json
from pathlib import Path

import pytest

from corate.cli import main as cli
from corate.errors import OptionError
from corate.jobs.options import JobOptions
from corate.queries.ratings_sql import DISPATCHED_JOBS
from tests import odd_tables
from tests.support import run_sql


def test_argument_parsing_matches_dispatch_query(odd_dir):
    dispatched = {
        row[0]: row[1:]
        for row in zip(*run_sql(DISPATCHED_JOBS, odd_dir).to_pydict().values())
    }
    for submission, _, args in odd_tables.job_submissions():
        error_msg = {
            "bad_number": "must be a number",
            "missing_root": "storage root",
        }.get(dispatched[submission][0])
        if error_msg:
            with pytest.raises(OptionError, match=error_msg):
                JobOptions.from_args(args)
        else:
            options = JobOptions.from_args(args)
            assert (
                options.mode,
                options.user_id,
                options.threshold,
                options.result_limit,
            ) == dispatched[submission]


def test_config_keys_and_aliases_match_positional_args():
    expected = JobOptions.from_args(
        ["false", "false", "false", "false", "root", "7", "6", "100"]
    )
    by_name = {
        "factors": False,
        "storage_root": "root",
        "user_id": 7,
        "result_limit": 100,
        "threshold": None,
    }
    by_alias = {
        "use_mllib": "false",
        "bucket_name": "root",
        "user_id": "7",
        "number_of_results": "100",
        "region": "x",
    }
    assert (
        JobOptions.from_config(by_name) == JobOptions.from_config(by_alias) == expected
    )


@pytest.mark.parametrize(
    "argv",
    [
        [],
        ["true"] * 4 + ["", "seven"],
        ["--config", "absent.json"],
        ["check"],
        ["check", "--root", ""],
    ],
)
def test_invalid_options_are_rejected_before_spark_starts(argv, monkeypatch):
    monkeypatch.setattr(cli, "start_session", None)
    with pytest.raises(SystemExit, match="2"):
        cli.main(argv)


def test_queries_are_listed_with_descriptions(capsys):
    cli.main(["queries"])
    assert "user_means Each user's number of ratings" in " ".join(
        capsys.readouterr().out.split()
    )


@pytest.fixture
def root(tmp_path):
    input_dir = tmp_path / "input"
    odd_tables.write_all(input_dir)
    for name, table in {
        "ratings": odd_tables.ratings(),
        "imports": [(800, 1, 9), (800, 2, 2)],
    }.items():
        (input_dir / name).mkdir()
        (input_dir / name / "a.csv").write_text(
            "".join(f"{u},{i},{r}\n" for u, i, r in [("u", "i", "r"), *table])
        )
    return str(tmp_path)


@pytest.fixture
def corate(spark, root, monkeypatch, capsys):
    """Provide a CLI runner that replaces ``ROOT`` with the storage root and returns the command's stdout."""
    monkeypatch.setattr(cli, "start_session", lambda master: spark)

    def run_command(command):
        cli.main([arg.replace("ROOT", root) for arg in command.split()])
        return capsys.readouterr().out.strip()

    return run_command


def test_job_exits_with_error_when_model_is_missing(corate, capsys):
    with pytest.raises(SystemExit, match="1"):
        corate("true false false false ROOT 9")
    assert "run the job that builds it first" in capsys.readouterr().err


def test_neighborhood_model_lifecycle(corate, root, monkeypatch):
    assert "similarity" in corate("true false true false ROOT")
    assert "similarity" in corate("run true false false false ROOT")

    config = {
        "factors": False,
        "storage_root": root,
        "user_id": 9,
        "threshold": 0,
        "result_limit": 30,
    }
    Path(root, "job.json").write_text(json.dumps(config))
    monkeypatch.setattr(cli, "_ROWS_SHOWN", 3)
    stdout = corate("--config ROOT/job.json")
    assert stdout.count("The Show") > 3 and "only showing" not in stdout
    [csv_path] = Path(root, "out", "9").rglob("*.csv")
    assert len(csv_path.read_text().splitlines()) == 31

    assert (
        corate("true false true true ROOT")[:70]
        == corate("true false false true ROOT")[:70]
    )
    assert "|222 " in corate("similar 221 --limit 1 --root ROOT")
    assert list(Path(corate("answer --root ROOT")).glob("*.csv"))
    corate("recommend-all --root ROOT")
    assert "|20 " in corate("show-list 20 --root ROOT")
    assert "similarity" in corate(
        f"import-model {corate('export-model --root ROOT')} --root ROOT"
    )
    assert "suggested_id" in corate("stream suggestions --root ROOT")
    assert "similarity" in corate("refresh --root ROOT")
    assert "v0000000002" in corate("roll-back --root ROOT")
    assert "model_value" in corate("preview --root ROOT")


def test_factor_model_lifecycle(corate, root):
    assert "is_best" in corate("true true true false ROOT")
    assert "improvement_pct" in corate("true true false true ROOT")
    assert "validation_mae" in corate("train first --iterations 1 --root ROOT")
    assert corate("fold-in --root ROOT") == "3 users added"
    assert "The Show" in corate("true true false false ROOT 500")
    assert corate("rank 500 1 2 3 --limit 2 --root ROOT").count("|500 ") == 2
    assert "is_new" in corate("refresh --model factors --root ROOT")
    assert list(Path(corate("answer --model factors --root ROOT")).glob("*.csv"))
    corate("recommend-all --model factors --limit 3 --root ROOT")
    assert corate("show-list 500 --model factors --root ROOT").count("|500 ") == 3


def test_ratings_table_lifecycle(corate, root):
    assert (
        corate("load --root ROOT")
        == f"{len(odd_tables.get_non_null_ratings())} ratings loaded, 5 lines quarantined"
    )
    assert "n_off_scale" in corate("check --root ROOT")
    assert "|-4 " in corate("unseen 9 --root ROOT")
    assert "n_holdout" in corate("evaluate --holdout-rate 0.5 --root ROOT")
    assert "samples/ratings_12/" in corate("sample 12 --root ROOT")
    assert "|inserted|2 " in corate("merge-files --root ROOT")
    assert "updated" in corate("merge-events --root ROOT")
    assert "|a.csv " in corate("stream file_ingest --files-per-batch 1 --root ROOT")
    assert "out/titled/" in corate("full-refresh monday --root ROOT")
    assert "average_rating" in corate("query user_means --root ROOT")
    assert list(Path(root, "reports", "user_means").rglob("*.parquet"))
