"""The command line lists jobs and runs one into a Parquet output."""

import os

from encore import cli
from encore.session import run_folder
from tests.conftest import data_root


def test_lists_every_table_job():
    names = cli.jobs()
    assert {"next_three_songs", "song_bias", "stream_ingest_events", "decode_messages"} <= set(names)


def test_runs_a_job_to_parquet(spark):
    out = f"{run_folder(spark, 'cli_test')}/song_bias"
    cli.main(["song_bias", os.path.join(data_root(), "sf0.001"), "--output", out])
    assert spark.read.parquet(out).columns == ["newsongid", "usercount", "songlistensum",
                                               "songavg", "avgsongdiff"]
