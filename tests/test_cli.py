import json

import pytest

from riskloom.cli import main
from riskloom.diabetes import FORM_DEFAULTS, SCHEMAS
from riskloom.plans.end_to_end import Deployment
from riskloom.plans.retention import AuditStore
from riskloom.sources.versioned import VersionedFolder
from tests.support import day, read_json_lines, table, write_export


def test_all_jobs_run_from_cli(spark, tmp_path, capsys):
    root = tmp_path / "site"
    exports = write_export(tmp_path, 80)
    body = json.dumps(FORM_DEFAULTS)
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "one.json").write_text(body)
    (tmp_path / "logs").mkdir()
    log_record = '{"timestamp": "2025-01-02T00:00:00", "n_predictions": 3}'
    (tmp_path / "logs" / "ward.jsonl").write_text(log_record)
    request_rows = [(1, day(3), None, "/predict", "application/json", body)]
    table(spark, SCHEMAS["scoring_requests"], request_rows).write.parquet(
        f"{tmp_path}/requests"
    )

    def run(day_number, command):
        main(
            ["--root", str(root), "--at", day(day_number).isoformat(), *command.split()]
        )

    run(1, f"version-files {exports}")
    run(1, f"restore-files {tmp_path}/restored 1")
    run(1, f"file-status {tmp_path}/restored")
    run(1, f"load-by-header {exports}")
    run(1, f"ingest {exports} --step 60")
    run(1, "training-set january")
    run(1, "profile january")
    run(1, "train january small --features bmi glucose")
    run(1, "runs --dataset january")
    run(1, "register small")
    run(2, "materialize --backfill-from 2024-12-01")
    run(2, "score --all")
    run(2, "daily january")
    run(2, "rescore 2025-01-02")
    run(3, f"bootstrap {exports}")
    run(3, f"answer {tmp_path}/requests")
    run(3, f"score-files {tmp_path}/files --version 1")
    run(3, f"score-stream {tmp_path}/requests")
    run(3, "monitor --baseline january")
    run(3, f"ingest-stream {exports}")
    run(3, f"analyse {tmp_path}/logs")
    run(4, "retain --days 2")

    history = Deployment(spark, str(root)).history.read()
    assert dict(history.groupBy("model_version").count().collect()) == {1: 80, 2: 50}
    assert all("score" in response for response in read_json_lines(root / "responses"))
    assert len(read_json_lines(root / "responses")) == 2
    verdicts = VersionedFolder(spark, f"{root}/request_stream").accumulated("verdicts")
    assert verdicts.first().model_version == 2
    assert len(read_json_lines(root / "monitoring" / "drift_history")) == 2
    assert AuditStore(spark, f"{root}/audit").read().count() == 50
    assert (
        VersionedFolder(spark, f"{root}/export_stream").accumulated("rows").count()
        == 80
    )
    [site] = (
        VersionedFolder(spark, f"{root}/analysis").require().table("sites").collect()
    )
    assert (site.site_name, site.n_predictions) == ("ward.jsonl", 3)
    assert read_json_lines(root / "file_status") == []
    assert (
        VersionedFolder(spark, f"{root}/loaded").require().table("rows").count() == 80
    )
    stdout = capsys.readouterr().out
    assert "acc_test" in stdout and "|logistic_regression|january|" in stdout


def test_missing_dataset_exits_with_one_line_error(spark, tmp_path):
    with pytest.raises(SystemExit, match="^riskloom: no dataset absent is saved in "):
        main(["--root", str(tmp_path), "train", "absent", "run-1"])
