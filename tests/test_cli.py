import inspect

import pyarrow.parquet as pq
import pytest

from gatebook import cli
from tests.builders import make_arrow_table, attempt, user, values, write_tables


def test_report_reads_job_output(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        signups=[user(1)],
        login_attempts=[attempt(None), attempt(None, 1, True)],
    )
    common_args = f"--warehouse {data_dir} --as-of 2024-01-31"
    cli.main(
        f"job load_accounts {common_args} --run-name a --signups-path {data_dir}/signups.parquet".split()
    )
    cli.main(
        f"job record_login_attempts {common_args} --run-name b --attempts-path {data_dir}/login_attempts.parquet".split()
    )
    cli.main(
        f"report user_login_summary --data-dir {data_dir} --save-to {tmp_path}/out".split()
    )
    assert values(
        spark.read.parquet(f"{tmp_path}/out"), "user_id", "successes", "failures"
    ) == [(1, 1, 1)]


def test_stream_accepts_source_output_and_checkpoint_paths(spark, tmp_path):
    (tmp_path / "in").mkdir()
    pq.write_table(
        make_arrow_table("login_logs", [attempt(1), attempt(2, 1)]),
        tmp_path / "in" / "part.parquet",
    )
    path_args = f"--logs {tmp_path}/in --output {tmp_path}/out --checkpoint {tmp_path}/checkpoint"
    cli.main(
        f"stream lockouts {path_args} --threshold 2 --window 1m --delay 1h --final".split()
    )
    assert values(spark.read.parquet(f"{tmp_path}/out/lockout_alerts"), "log_id") == [2]


def test_report_parameters_are_cli_options(spark, odd_dir, capsys):
    cli.main(
        f"report lockout_policy_comparison --data-dir {odd_dir} --thresholds 7777 --window-minutes 1 2".split()
    )
    assert capsys.readouterr().out.count("7777") == 2


@pytest.mark.parametrize("job", cli.JOBS, ids=lambda job: job.__name__)
def test_required_job_parameters_are_cli_options(job, capsys):
    with pytest.raises(SystemExit):
        cli.main(["job", job.__name__, "--help"])
    usage = capsys.readouterr().out
    required_params = [
        p.name
        for p in inspect.signature(job).parameters.values()
        if p.default is p.empty
    ]
    assert all(
        f"--{name.replace('_', '-')}" in usage
        for name in required_params
        if name != "spark"
    )
