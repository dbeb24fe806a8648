"""Test every tick query with multiple micro-batches in one streaming query, a restart, and periodic compaction."""

import shutil

import pytest

from coinstrata.queries import streams, streams_sql
from coinstrata.streaming import feed, runner
from tests.ahead import running_ahead
from tests.builders import local_path
from tests.compare import assert_same_rows, run_sql

TICK_QUERIES = [
    name
    for name in vars(streams)
    if name.startswith("stream_") and name != "stream_bronze_to_silver"
]


def replay_with_a_restart(lake, archive: str, *jobs: feed.TickJob) -> None:
    """Replay the archive one file per micro-batch, restarting the jobs to process the last file."""
    files = sorted(
        local_path(feed.stage_in_arrival_order(lake.spark, archive)).glob("*.parquet")
    )
    assert len(files) >= 3
    input_dir = local_path(lake.path("inbox"))
    input_dir.mkdir()
    for new_files in (files[:-1], files[-1:]):
        for file in new_files:
            shutil.copy2(file, input_dir)
        runner.await_all(
            *(job(lake, feed.read_ticks(lake.spark, str(input_dir), 1)) for job in jobs)
        )


@pytest.fixture(scope="module")
def results(request, spark, awkward_market):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(feed, "replay", replay_with_a_restart)
        patch.setattr(feed, "TICKS_PER_FILE", 600)
        patch.setattr(runner, "BATCHES_PER_COMPACTION", 2)
        with running_ahead(request, spark, awkward_market) as futures:
            yield futures


@pytest.mark.parametrize("name", TICK_QUERIES)
def test_batching_and_restarts_do_not_change_the_result(results, awkward_market, name):
    assert_same_rows(
        results[name].result(),
        run_sql(awkward_market, getattr(streams_sql, name.upper())),
    )
