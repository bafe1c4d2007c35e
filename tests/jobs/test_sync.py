"""Tests for sync, replication and feed load jobs."""

from datetime import datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tableferry.jobs import replication
from tableferry.jobs.partner_feed import merge_feed
from tableferry.jobs.replication import Replica
from tableferry.jobs.warehouse import load_messages
from tableferry.session import unique_name
from tableferry.sources.catalog import read_table
from tableferry.sources.stored_table import BatchId, StoredTable
from tests.support import assert_rows, create_df

LOG = (
    "change_seq bigint, committed_at timestamp_ntz, captured_at timestamp_ntz, op string,"
    " k int, v int"
)


def day(day_of_month):
    return datetime(2024, 2, day_of_month)


CHANGE_EVENTS_STRATEGY = st.lists(
    st.tuples(st.sampled_from("IUDx"), st.none() | st.integers(0, 5)), min_size=12
)


@given(CHANGE_EVENTS_STRATEGY, st.randoms(), st.sampled_from([[], ["v"]]))
def test_replica_is_independent_of_event_order_and_batching(
    spark, table, tmp_path, ops, rng, partition_by
):
    changes = [(seq, day(1), day(1), op, key, seq) for seq, (op, key) in enumerate(ops)]
    expected = initial_rows = [(0, -1), (0, -2), (None, -3), (9, -4), (9, -4)]
    for *_, op, key, value in changes:
        if key is not None and op != "x":
            expected = [row for row in expected if row[0] != key] + [(key, value)] * (
                op != "D"
            )

    shuffled_changes = rng.sample(changes * 2, len(changes) * 2)
    name = unique_name("target")
    StoredTable(spark, f"{tmp_path}/{name}", partition_by).replace(
        create_df("k int, v int", *initial_rows)
    )
    for batch_index in range(3):
        replica = Replica(table(name), "k")
        valid_changes, _ = replica.screen(
            create_df(LOG, *shuffled_changes[batch_index::3])
        )
        replica.apply_batch(valid_changes, BatchId("log", batch_index))
    assert_rows(Replica(table(name), "k").read().drop("last_seq"), *expected)


def test_streaming_batch_applies_after_replication_task(table):
    replica = Replica(table("target"), "k")
    source = create_df("k int, v int", (1, 0), (2, 0))
    replication.run_task(
        "start-replication", replica, create_df(LOG), table("bad"), source, day(1)
    )
    changes, _ = replica.screen(create_df(LOG, (7, day(2), day(2), "U", 2, 5)))
    replica.apply_batch(changes, BatchId("log", 0))
    assert_rows(replica.read(), (1, 0, None, 1), (2, 5, 7, None))


def test_apply_change_log_respects_start_time_and_is_idempotent(table):
    ops = [
        (1, day(9), "D", 1),
        (2, day(10), "U", 2),
        (3, day(11), "u", 1),
        (4, day(11), "I", None),
    ]
    change_log = create_df(
        LOG, *((seq, ts, ts, op, key, None) for seq, ts, op, key in ops)
    )
    replica = Replica(table("target", create_df("k int, v int", (1, 5), (2, 6))), "k")
    for _ in range(2):
        replication.apply_change_log(change_log, replica, day(10), table("bad"))
        assert_rows(replica.read(), (1, 5, None), (2, None, 2))
        assert_rows(
            table("bad").read().select("reject_reason"), "unknown_op", "null_key"
        )


def test_task_resumes_from_saved_state_and_reloads_from_scratch(table):
    def run_task(start_type, changes, **kwargs):
        replica = Replica(table("target"), "k")
        replication.run_task(
            start_type, replica, create_df(LOG, *changes), table("bad"), **kwargs
        )
        return replica.read()

    initial_changes = [
        (5, day(11), day(11), "D", 1, None),
        (6, day(11), day(11), "?", 1, None),
    ]
    same_timestamp = (7, day(11), day(11), "I", 3, 7)
    before_start = (1, day(9), day(21), "D", 2, None)
    late_changes = [same_timestamp, before_start, (4, day(11), day(21), "U", 1, 4)]
    start_kwargs = {
        "source": create_df("k int, v int", (1, 0), (2, 0)),
        "start_time": day(10),
    }

    with pytest.raises(ValueError, match="no task has started"):
        run_task("resume-processing", initial_changes)
    assert_rows(
        run_task("start-replication", initial_changes, **start_kwargs), (2, 0, None, 1)
    )
    for _ in range(2):
        assert_rows(
            run_task("resume-processing", initial_changes + late_changes),
            (2, 0, None, 1),
            (3, 7, 7, 2),
        )
    assert_rows(table("bad").read().select("change_seq"), 6)
    with pytest.raises(ValueError, match="loaded before"):
        run_task("start-replication", [], **start_kwargs)
    assert_rows(
        run_task("reload-target", [], **start_kwargs), (1, 0, None, 4), (2, 0, None, 4)
    )


def test_changes_with_null_sequence_or_timestamp_are_quarantined_once(table):
    change_log = create_df(
        LOG, (None, day(2), day(2), "U", 1, 1), (5, None, day(2), "D", 1, None)
    )
    replica = Replica(table("target"), "k")
    source = create_df("k int, v int", (1, 0))
    for start_type in ("start-replication", "resume-processing"):
        replication.run_task(
            start_type, replica, change_log, table("bad"), source, day(1)
        )
    assert_rows(table("bad").read().select("reject_reason"), "null_key", "null_time")
    assert_rows(replica.read().select("k", "v"), (1, 0))


def test_full_load_respects_start_type(table):
    steps = [("resume-processing", 1), ("resume-processing", 1), ("reload-target", 3)]
    for run_number, (start_type, expected) in enumerate(steps, start=1):
        replication.run_full_load(
            create_df("n int", run_number), table("target"), start_type
        )
        assert_rows(table("target").read(), expected)
    with pytest.raises(ValueError):
        replication.run_full_load(create_df("n int"), table("target"), "restart")


def test_merge_feed_upserts_latest_valid_record(table):
    schema = (
        "record_id bigint, org_id int, updated_at timestamp_ntz, case_status string,"
        " amount decimal(10,2), note string"
    )
    target = table("target", create_df(schema, (1, 7, day(1), "open", 5, "old")))
    raw_lines = [
        (9, "2||||header"),
        (3, "1||||a"),
        (3, "01||||b"),
        (2, "1||||c"),
        (4, "1|||x|"),
        (1, "3||||"),
    ]
    feed = create_df(
        "line_id int, file_name string, line_no int, received_at timestamp_ntz, line_text string",
        *(
            (line_no, "f", line_no, day(received_day), text)
            for line_no, (received_day, text) in enumerate(raw_lines, start=1)
        ),
    )
    for _ in range(2):
        merged = merge_feed(feed, target, table("bad")).drop("sync_action")
        assert_rows(merged, (1, 7, None, None, None, "b", 3), (3, *[None] * 5, 6))
    assert_rows(
        table("bad").read().select("file_name", "line_no", "reason"),
        ("f", 5, "bad amount"),
    )


def test_warehouse_load_is_idempotent(spark, table, database, tmp_path):
    payload = '{"kind": 1, "level": 2, "samples": [{"ch": 1.0, "val": 3}, null, 4]}'
    raw_messages = create_df(
        "message_id bigint, device_id bigint, received_at timestamp_ntz, payload string",
        (1, None, day(1), payload[:9]),
        *[
            (1, None, day(1), payload),
            (2, 5, day(2), '{"samples": {}}'),
            (3, 5, day(2), "[]"),
        ]
        * 2,
    )
    for _ in range(2):
        load_messages(raw_messages, database, str(tmp_path), table("bad"))

    messages, samples = (
        read_table(spark, database, name) for name in ("messages", "samples")
    )
    assert_rows(
        messages.select("message_id", "kind", "level"), (1, None, 2.0), (2, None, None)
    )
    assert_rows(samples, (1, 0, None, 3.0), (1, 1, None, None), (1, 2, None, None))
    errors = (
        table("bad")
        .read()
        .select("step_name", "refused_value", "input_record.message_id")
    )
    assert_rows(errors, ("unbox", "[]", 3), ("unbox", payload[:9], 1))
