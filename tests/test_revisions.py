"""Test incremental revision merges, including idempotency and crash recovery."""

import pytest

from fleetmix.plans.revisions.merge import StoredTally
from fleetmix.sources.paths import SharedPath
from fleetmix.sources.tables import FUEL, REVISIONS
from tests.support.compare import as_tuples, assert_same_rows, run_reference_query
from tests.support.faults import SimulatedCrash, stopping_at
from tests.support.tables import START_TIME, frame, read_rows


@pytest.fixture
def table(spark, awkward_dir, tmp_path, monkeypatch):
    monkeypatch.setattr("fleetmix.sources.stored.ROWS_PER_PART", 1000)
    monkeypatch.setattr("fleetmix.sources.stored.MOST_ADDITIONS", 2)
    return StoredTally.open_or_build(str(tmp_path), FUEL.read(spark, awkward_dir))


def test_merge_handles_out_of_order_and_replayed_batches(spark, awkward_dir, table):
    revisions = sorted(
        read_rows(REVISIONS, awkward_dir), key=lambda row: row[7], reverse=True
    )
    for batch in (revisions[:200], revisions[200:], [], revisions[100:]):
        table.merge(frame(spark, REVISIONS.schema, batch))
    assert_same_rows(
        table.read(), run_reference_query("merge_fuel_revisions", awkward_dir)
    )


def test_failed_merge_leaves_table_unchanged_and_can_be_retried(
    spark, awkward_dir, table
):
    revisions_df = REVISIONS.read(spark, awkward_dir)
    rows_before = as_tuples(table.read())
    with stopping_at(SharedPath, "create_atomically"), pytest.raises(SimulatedCrash):
        table.merge(revisions_df)
    assert_same_rows(table.read(), rows_before)
    table.merge(revisions_df)
    assert_same_rows(
        table.read(), run_reference_query("merge_fuel_revisions", awkward_dir)
    )


def test_revising_every_year_does_not_rewrite_published_files(spark, table):
    files_before = set(table.published.read().inputFiles())
    revisions = [
        (n, "SUL", "NOVA", "DIESEL", 5, str(n), False, START_TIME, START_TIME)
        for n in range(2013, 2025)
    ]
    assert (
        len(table.merge(frame(spark, REVISIONS.schema, revisions)))
        == 1
        < len(table.published.parts())
    )
    assert set(table.published.read().inputFiles()) == files_before
    assert not table.published.unused_folders()
    assert table.revised.read().count() == len(revisions)
