"""One-pass replays and group-ordered streams against a literal merge-by-merge replay."""

import os

import pytest

from reelhouse.plans import replay_jobs
from reelhouse.session import read_input
from reelhouse.streaming import jobs as streams
from tests import replay_reference as ref
from tests.oracle import spark_rows

CASES = [
    (replay_jobs.replay_movies_curated_history, lambda f: ref.replay_curated(f, "movies")),
    (replay_jobs.replay_movies_genres_history, lambda f: ref.replay_genres(f)),
    (replay_jobs.replay_series_curated_history, lambda f: ref.replay_curated(f, "series")),
    (replay_jobs.replay_series_seasons_history, lambda f: ref.replay_seasons(f)),
    (replay_jobs.gated_replay_movies_curated, lambda f: ref.replay_curated(f, "movies", gated=True)),
    (streams.stream_movies_curated_upsert,
     lambda f: ref.replay_curated(f, "movies", groups=True, initial="movie_catalog")),
    (streams.stream_genre_links_insert_only, lambda f: ref.replay_genres(f, groups=True, initial="movie_genre_links")),
    (streams.stream_series_seasons_insert_only, lambda f: ref.replay_seasons(f, groups=True)),
]


@pytest.mark.parametrize("job,brute", CASES, ids=[c[0].__name__ for c in CASES])
def test_one_pass_equals_merge_by_merge(spark, small, job, brute):
    assert spark_rows(job(spark, small)) == brute(small)


@pytest.mark.parametrize("job,brute", CASES, ids=[c[0].__name__ for c in CASES])
def test_one_pass_equals_merge_by_merge_on_dirty_rows(spark, data_root, job, brute):
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no dirty table set")
    assert spark_rows(job(spark, folder)) == brute(folder)


def test_a_stopped_replay_goes_on_behind_its_finished_steps(spark, small, scratch, monkeypatch):
    runs, bronze = (read_input(spark, small, t) for t in ("workflow_runs", "movie_records"))

    def fail(*_, **__):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(replay_jobs, "upsert_end_state", fail)
        with pytest.raises(RuntimeError, match="stopped"):
            replay_jobs.replay_curated(runs, bronze, "movies", scratch)
    for step in ("refresh_schedule", "stamp_epochs", "epoch_winners"):
        monkeypatch.setattr(replay_jobs, step, fail)
    assert spark_rows(replay_jobs.replay_curated(runs, bronze, "movies", scratch)) == ref.replay_curated(small, "movies")
