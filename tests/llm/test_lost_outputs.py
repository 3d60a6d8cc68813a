"""Results stay the same when shuffle outputs vanish, as they do with a lost executor."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from threading import Event

import pytest

from tallylake.llm import queries
from tallylake.sources.scratch import run_concurrently

SHUFFLING_QUERIES = (
    queries.near_duplicates,
    queries.substring_dedup,
    queries.toxicity_scores,
    queries.benchmark_contamination,
    queries.quality_scores,
    queries.main_texts,
    queries.license_scan,
)


@contextmanager
def losing_shuffle_outputs(spark):
    """Make Spark forget the first outputs of every second new shuffle. Gives those that it hit."""
    tracker = spark._jsc.sc().env().mapOutputTracker()

    def shuffles():
        return set(map(int, tracker.shuffleStatuses().keys().mkString(" ").split()))

    earlier = shuffles()
    lost = set()
    finished = Event()

    def lose():
        while not finished.wait(0.02):
            for shuffle in shuffles() - earlier - lost:
                if shuffle % 2 and tracker.getNumAvailableOutputs(shuffle):
                    tracker.unregisterAllMapAndMergeOutput(shuffle)
                    lost.add(shuffle)

    with ThreadPoolExecutor(1) as pool:
        losing = pool.submit(lose)
        try:
            yield lost
        finally:
            finished.set()
    losing.result()


def test_results_survive_the_loss_of_shuffle_outputs(spark, sample_folder):
    def rows(query):
        return sorted(query(spark, sample_folder).collect())

    def results():
        return run_concurrently(
            spark, *(partial(rows, query) for query in SHUFFLING_QUERIES)
        )

    def nearly(row):
        return tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )

    unharmed = results()
    with losing_shuffle_outputs(spark) as lost:
        recovered = results()
    assert len(lost) > len(SHUFFLING_QUERIES)
    for query, found, expected in zip(SHUFFLING_QUERIES, recovered, unharmed):
        assert list(map(tuple, found)) == list(map(nearly, expected)), query.__name__
