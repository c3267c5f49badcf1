import csv
import json
from pathlib import Path

import pytest

from walletwatch.cli import build_parser, main
from walletwatch.registry import all_jobs
from walletwatch.sources.store import Store


def test_help_describes_every_job():
    help_text = build_parser().format_help()
    assert all(name in help_text and job.__doc__ for name, job in all_jobs().items())


def test_prints_result_to_stdout(spark, small_dir, capsys):
    main(["table_counts", small_dir])
    assert "wallet_transactions" in capsys.readouterr().out


def test_passes_options_to_job_and_saves_result(spark, small_dir, output):
    main(
        [
            "sample_exact",
            small_dir,
            "--size",
            "7",
            "--save",
            output,
            "--save-format",
            "csv",
        ]
    )
    rows = [
        row
        for path in Path(output).glob("*.csv")
        for row in csv.DictReader(path.read_text().splitlines())
    ]
    assert len(rows) == 7 and "transaction_id" in rows[0]


def test_streaming_job_respects_files_per_batch(spark, awkward_dir, output):
    main(
        ["stream_label_join", awkward_dir, "--output", output, "--files-per-batch", "1"]
    )
    assert Store(spark, output).marks["last_batch"] == 1
