from firmlake.cli import main, discover_jobs
from firmlake.plans.sql import PARTNER_COUNTS
from tests.support.build import make_zip
from tests.support.compare import assert_matches_sql, assert_rows


def test_end_to_end_from_ingestion_to_rollback(spark, landing, lake, capsys):
    def run_cli(*args):
        assert main([*args, "--root", lake.root]) == 0
        return capsys.readouterr().out

    (landing / "empresas.zip").write_bytes(make_zip("header\n1;ACME;2062;49;10;05"))
    (landing / "socios.zip").write_bytes(make_zip("header\n1;3;ANA;;37\n1;2;IVO;;49"))
    assert run_cli("discover", "--landing", str(landing)).count("|new") == 2
    report = run_cli("refresh", "--landing", str(landing), "--batch-id", "1")
    assert "2 archives consumed" in report
    rule_args = [
        "--size-code",
        "05",
        "--foreign-column",
        "tipo_socio",
        "--foreign-marker",
        "3",
    ]
    run_cli("rebuild", "--batch-id", "2", *rule_args)
    assert_rows(lake.gold.read(), [("1", 2, True, True)])
    run_cli("roll-back", "--as-of", "1")
    assert "|false" in run_cli("sql", "SELECT doc_alvo FROM gold_empresas")

    (landing / "socios.zip").write_bytes(make_zip("header\n1;2;EVA;;49"))
    report = run_cli("bronze", "--landing", str(landing), "--batch-id", "3")
    assert "1 archives consumed" in report
    for stage in ("companies", "partners", "gold"):
        run_cli(stage, "--batch-id", "3")
    assert_rows(lake.gold.read(), [("1", 1, False, False)])
    expired_output = run_cli(
        "expired", "--silver-from", "3", "--bronze-from", "2999-01-01"
    )
    assert (
        "category=socio/batch_id=1" in expired_output
        and "category=empresas" not in expired_output
    )


def test_failed_job_prints_error_and_returns_nonzero_exit_code(spark, lake, capsys):
    assert main(["rebuild", "--root", lake.root]) == 1
    assert "Bronze has no batch of empresas or socio" in capsys.readouterr().err


def test_runs_job_by_name(spark, awkward_register, tmp_path):
    output_path = str(tmp_path / "result")
    assert (
        main(["run", "partner_count", awkward_register, "--output", output_path]) == 0
    )
    assert_matches_sql(
        spark.read.parquet(output_path), awkward_register, PARTNER_COUNTS
    )


def test_lists_all_jobs_with_descriptions(capsys):
    assert main(["jobs"]) == 0
    assert capsys.readouterr().out.splitlines()[::2] == list(discover_jobs())
