"""Tests for plans with no SQL equivalent, using brute-force results or expected bounds."""

import hashlib
import json
import math
from collections import Counter, defaultdict

from tableferry.plans import choices, files, quality, records, streams, unbox
from tableferry.plans.tables import RECORD_COLUMNS, load
from tests.brute_force import sensor_frame, parse_strict_object, json_type_name
from tests.support import assert_same_items


def get_valid_payloads(spark, data_dir):
    """Return the ID and parsed payload of each valid message."""
    messages = load(spark, data_dir, "device_messages").collect()
    parsed = (
        (message.message_id, parse_strict_object(message.payload))
        for message in messages
    )
    return [
        (message_id, payload) for message_id, payload in parsed if payload is not None
    ]


def test_make_struct_stores_each_level_in_matching_type_branch(spark, any_tables):
    actual = []
    for row in choices.resolve_make_struct(spark, any_tables).collect():
        non_null = {
            k: v
            for k, v in row.asDict().items()
            if k.startswith("level_") and v is not None
        }
        assert list(non_null) == ([f"level_{row.branch}"] if row.branch else [])
        value = non_null.get(f"level_{row.branch}")
        value = json.loads(value) if row.branch in ("struct", "array") else value
        actual.append((row.message_id, row.branch or "null", value))

    levels = [
        (message_id, doc.get("level"))
        for message_id, doc in get_valid_payloads(spark, any_tables)
    ]
    assert_same_items(
        actual,
        [
            (i, json_type_name(v), float(v) if json_type_name(v) == "double" else v)
            for i, v in levels
        ],
    )


def test_sampled_schema_approximates_full_schema(spark, data_dir):
    exact_counts = Counter(
        (k, json_type_name(v))
        for _, doc in get_valid_payloads(spark, data_dir)
        for k, v in doc.items()
    )
    estimates = {
        row[:2]: row[2]
        for row in choices.infer_schema_sampled(spark, data_dir).collect()
    }

    assert (
        {key for key, count in exact_counts.items() if count >= 200}
        <= set(estimates)
        <= set(exact_counts)
    )
    for key, estimate in estimates.items():
        assert abs(estimate - exact_counts[key]) <= 20 + 18 * math.sqrt(
            exact_counts[key]
        )


def test_sensor_frames_round_trip_through_avro(spark, data_dir):
    bytes_by_id = dict(
        load(spark, data_dir, "trial_reports")
        .select("report_id", "sensor_frame")
        .collect()
    )
    decoded = unbox.unbox_avro(spark, data_dir).collect()

    assert sorted(row.report_id for row in decoded) == sorted(bytes_by_id)
    assert 0 < sum(row.is_error for row in decoded) < len(decoded) / 4
    for report_id, is_error, *values in decoded:
        if is_error or bytes_by_id[report_id] is None:
            assert values == [None] * 3 and is_error == (
                bytes_by_id[report_id] is not None
            )
        else:
            assert bytes_by_id[report_id].startswith(sensor_frame(*values))


def test_checksums_match_and_row_numbers_are_contiguous_per_partition(spark, data_dir):
    objects = (
        load(spark, data_dir, "stored_objects")
        .select("object_key", "content_bytes")
        .collect()
    )
    rows = records.map_partitions_indexed(spark, data_dir).collect()

    digests = [
        (key, None if b is None else hashlib.sha256(b).hexdigest())
        for key, b in objects
    ]
    assert_same_items([row[:2] for row in rows], digests)
    indices_by_partition = defaultdict(list)
    for row in rows:
        indices_by_partition[row.partition_index].append(row.row_in_partition)
    assert all(
        sorted(indices) == list(range(len(indices)))
        for indices in indices_by_partition.values()
    )


def test_tap_sample_preserves_all_rows_and_samples_uniformly(spark, data_dir):
    rows = sorted(
        quality.tap_sample(spark, data_dir).collect(), key=lambda row: row.record_id
    )

    replica_df = load(spark, data_dir, "replica_records").select(*RECORD_COLUMNS)
    assert_same_items([row[:-1] for row in rows], replica_df.collect())
    for subset in (rows, rows[: len(rows) // 2], rows[len(rows) // 2 :]):
        sample_size = sum(row.tapped for row in subset)
        assert sample_size and abs(
            sample_size - 0.05 * len(subset)
        ) <= 3 + 1.3 * math.sqrt(len(subset))


def test_batch_metrics_reconcile_with_input_count(spark, data_dir):
    summary = streams.stream_batch_metrics(spark, data_dir).first()

    assert summary.total_records == load(spark, data_dir, "device_messages").count()
    assert summary.batch_count >= 3 and summary.total_ms > 0
    assert summary.largest_batch < summary.total_records
    assert summary.total_records <= summary.largest_batch * summary.batch_count


def test_resized_output_preserves_data_in_evenly_sized_files(spark, data_dir):
    messages = load(spark, data_dir, "device_messages").collect()
    layouts = files.resize_output_files(spark, data_dir).collect()

    assert {row.layout: row.file_count for row in layouts} == dict(
        spread=20, merged=5, rebalanced=5
    )
    for row in layouts:
        assert row.row_count == len(messages)
        assert row.message_count == len({message.message_id for message in messages})
        assert row.payload_bytes == sum(
            len((m.payload or "").encode()) for m in messages
        )
        assert row.largest_file_rows <= 1.2 * len(messages) / row.file_count


def test_partition_hints_split_single_file_without_changing_rows(spark, data_dir):
    rows = files.scan_partition_hints(spark, data_dir).collect()

    assert_same_items(
        [row[:-1] for row in rows], load(spark, data_dir, "device_messages").collect()
    )
    assert len({row.partition_index for row in rows}) >= 20
