"""Recovery of failed poll runs: what is stored, what is set aside, and repeated or interrupted calls."""

import pytest
from pyspark.sql import functions as F
from test_storage import _responses

from compare import diff_rows
from stratus.operators.responses import flatten_responses
from stratus.plans import ingest
from stratus.plans.maintenance import maintain
from stratus.plans.recovery import recover_failed_runs
from stratus.schemas import OBSERVATION_NAMES
from stratus.sources.tables import read_responses


@pytest.fixture()
def paths(scratch):
    return f"{scratch}/raw", f"{scratch}/ledger", f"{scratch}/rejects"


def _temperatures(spark, paths):
    return sorted(r.temperature for r in ingest.read_ingested(spark, *paths[:2]).collect())


def test_sound_rows_of_failed_runs_are_saved(spark, paths):
    landed = _responses(spark, [(10, 5.0), (10, 6.0), (11, 50.25), (11, 7.0), (12, -50.5)])
    ingest.backfill(spark, landed, *paths[:2], rejects_path=paths[2])
    assert _temperatures(spark, paths) == [5.0, 6.0]
    reports = sorted(tuple(r)[1:] for r in recover_failed_runs(spark, landed, *paths).collect())
    assert reports == [(1, 1, 0, ["in_range:temperature"], 0), (2, 2, 0, ["in_range:temperature"], 1)]
    assert _temperatures(spark, paths) == [5.0, 6.0, 7.0]
    rejects = ingest.read_rejects(spark, paths[2], paths[1]).collect()
    assert sorted((r.city, r.reject_reason) for r in rejects) == [("City2", "in_range:temperature"), ("City4", "in_range:temperature")]
    # Neither another recovery nor another backfill nor upkeep of the table changes the rows.
    assert recover_failed_runs(spark, landed, *paths).count() == 0
    ingest.backfill(spark, landed, *paths[:2], rejects_path=paths[2])
    maintain(spark, *paths[:2], "2024-02-01")
    assert _temperatures(spark, paths) == [5.0, 6.0, 7.0]


def test_a_recovery_that_was_interrupted_can_be_repeated(spark, scratch, paths):
    landed = _responses(spark, [(10, 5.0), (11, 50.25), (11, 7.0)])
    ingest.backfill(spark, landed, *paths[:2], rejects_path=paths[2])
    ingest.read_ledger(spark, paths[1]).write.parquet(f"{scratch}/before")
    recover_failed_runs(spark, landed, *paths)
    # The ledger as it was when the rows were written, but not yet reported.
    interrupted = paths[0], f"{scratch}/before", paths[2]
    assert _temperatures(spark, interrupted) == [5.0]
    recover_failed_runs(spark, landed, *interrupted)
    assert _temperatures(spark, interrupted) == [5.0, 7.0]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_every_good_response_in_range_is_stored(spark, data_root, paths, tables):
    # Responses of a month land in one run here, so that failed runs hold sound rows too.
    landed = (read_responses(spark, f"{data_root}/{tables}/weather_responses.parquet")
              .withColumn("fetched_at", F.date_trunc("month", "fetched_at")))
    ingest.backfill(spark, landed, *paths[:2], rejects_path=paths[2])
    before = ingest.read_ingested(spark, *paths[:2]).count()
    recover_failed_runs(spark, landed, *paths)
    found = ingest.read_ingested(spark, *paths[:2]).select(*OBSERVATION_NAMES).collect()
    want = flatten_responses(landed).where("temperature BETWEEN -50 AND 50 AND humidity BETWEEN 0 AND 100").select(*OBSERVATION_NAMES).collect()
    assert diff_rows([tuple(r) for r in found], [tuple(r) for r in want]) == [] and len(found) > before
