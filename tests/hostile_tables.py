"""Small input tables generated by randomly sampling edge-case values for each column.

All data, including the malformed text, is synthetic.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from tests.brute_force import sensor_frame

CUTOFF = 1_708_387_200_000

MIDNIGHTS = [datetime(2024, 2, day) for day in (1, 8, 10, 15, 20, 22, 24, 26, 29)]
MIDNIGHTS += [datetime(2024, 3, day) for day in (1, 2)]
TIMES = [
    ts + timedelta(microseconds=offset) for ts in MIDNIGHTS for offset in (-1, 0, 1)
]
TIMES += [
    datetime(1969, 12, 31, 23, 59, 59, 5),
    datetime(1000, 1, 1),
    datetime(9999, 12, 31),
]
TEXTS = [
    "",
    " ",
    "closed",
    "Closed",
    "closed ",
    "NULL",
    'a"b|c,d',
    "a\r\nb\\",
    "é",
    "e\u0301",
    "\0",
]
TEXTS += [
    "🧭" * 255,
    "x" * 256,
    "0417",
    " +7\t",
    "4.10",
    "2147483648",
    "lab",
    "en",
    "it's",
]
IDS = [*range(40), -1, 2**63 - 1, -(2**63)]
NAMES = ["a", "A", "a b", "a.b", "é\n", "a=1", "_a", "\uffff", "🧭"]
FOLDERS = [
    "",
    "dt=2024-02-01/",
    "dt=2024-02-20/z=a=b/",
    "z=1/dt=2/",
    "=x/",
    "plain/",
    "_t/",
    "/",
]
FILES = [
    "f.json",
    "g\n.json",
    "%20.json",
    ".f.json",
    "_f.json",
    "f.JSON",
    "f.json\n",
    ".json",
]
CLIPS = [
    "data-collection/a",
    "data-collection/it's é",
    "data-collection",
    "data-collection-lab/a",
]

JSON_KEYS = [
    "kind",
    "level",
    "Level",
    "uptime",
    "battery",
    "device",
    "model",
    "os",
    "name",
]
JSON_KEYS += [
    "build",
    "tags",
    "samples",
    "ch",
    "val",
    "id",
    "qty",
    "label",
    "score",
    "ok",
]
JSON_KEYS += ["os.name", "", "`"]
JSON_SCALARS = [
    "0",
    "-0",
    "7",
    "20",
    "12.0",
    "-2.9",
    "1e3",
    "1e30",
    "3000000000",
    "true",
    "false",
]
JSON_SCALARS += [
    "9223372036854775807",
    "9223372036854775808",
    "null",
    '" 7 "',
    '"1.5e1"',
    '""',
]
JSON_SCALARS += ['"1d"', '"NaN"', r'"é\n\"]"', '"ARRAY<"']
FIELDS = ["", '""', "1", "007", '"2"', "-1", "1" * 19, "1.5", "-0.50", "1.", "x"]
FIELDS += ['"a|""b"', 'a"', '"\n"']


class TableDataGenerator(random.Random):
    """Generates random values and rows for each test table."""

    def any(self, values):
        return None if self.random() < 0.12 else self.choice(values)

    def some(self, factory, max_size=3):
        return self.any(
            [[self.any([factory()]) for _ in range(self.randrange(max_size + 1))]]
        )

    def json_value(self, depth):
        match self.randrange(5) if depth else 2:
            case 0:
                return self.json_object(depth - 1)
            case 1:
                return f"[{','.join(self.json_value(depth - 1) for _ in range(self.randrange(4)))}]"
        return self.choice(JSON_SCALARS)

    def json_object(self, depth):
        keys = self.sample(JSON_KEYS, self.choice([0, 1, 2, 3, 6, 9]))
        return (
            "{" + ", ".join(f'"{key}":{self.json_value(depth)}' for key in keys) + "}"
        )

    def json_text(self, depth):
        text = self.json_object(depth)
        malformed = [
            text + "x",
            text + text,
            f"[{text}]",
            text[:-1],
            '{"a":1,"a":2}',
            "",
            "\r",
        ]
        return self.choice(malformed if self.random() < 0.2 else [text, f" {text}\r"])

    def case(self, record_id):
        amounts = [
            Decimal(text) for text in ("0", "-0.50", "9999.99", "-10000", "99999999.99")
        ]
        return {
            "record_id": record_id,
            "created_at": self.any(TIMES[-5:]),
            "updated_at": self.any(TIMES[-5:]),
            "org_id": self.any([1, 2]),
            "case_status": self.any(TEXTS[:5]),
            "risk_score": self.any([0, 10, 11, 19, 20, -(2**31)]),
            "amount": self.any(amounts),
            "note": self.any(TEXTS),
        }

    def descriptor(self, location):
        def make_column():
            return {
                "col_name": self.any(JSON_KEYS),
                "col_type": self.any(["long", "double|long"]),
            }

        locations = [location, location, location.removesuffix("/"), "lake", ""]
        return self.any(
            [{"folder": self.any(locations), "cols": self.some(make_column, 6)}]
        )

    def definition(self):
        database = self.choice(["telemetry", "telemetry", "Telemetry"])
        name = self.choice(NAMES)
        crawler_params = [
            ("UPDATED_BY_CRAWLER", self.any(["nightly", "nightly", "Nightly"]))
        ]
        return {
            "db_name": database,
            "table_name": f"raw_{name}",
            "create_time": CUTOFF + self.randint(-1, 1),
            "update_time": CUTOFF + self.choice([-1, 0, 1, 1, 2, 3]),
            "storage_descriptor": self.descriptor(f"lake/{database}/{name}/"),
            "params": self.any([crawler_params]),
        }

    def master_records(self, _):
        return self.case(self.any([*IDS, *range(40, 200)]))

    def replica_records(self, _):
        return self.case(self.choice([*IDS, *range(150, 220)]))

    def record_changes(self, index):
        timestamps = {
            "committed_at": self.choice(TIMES),
            "captured_at": self.choice(TIMES),
        }
        cdc_fields = {
            "change_seq": self.choice([index, -index]),
            "op": self.choice([*"IUUDDu", "", "I "]),
        }
        return self.case(self.any(IDS)) | timestamps | cdc_fields

    def partner_lines(self, index):
        timestamps = [
            "",
            "2024-02-29 23:59:59",
            "2023-02-29 00:00:00",
            "2024-1-01 00:00:00",
        ]
        fields = [
            self.choice(FIELDS[:7]),
            self.choice(timestamps),
            *self.choices(FIELDS, k=3),
        ]
        line = "|".join(fields[: self.choice([5] * 9 + [0, 4])])
        source = {"file_name": self.choice(TEXTS), "line_no": self.randrange(12)}
        return {
            "line_id": index - 9,
            "received_at": self.choice(TIMES),
            "line_text": line,
        } | source

    def trial_assets(self, index):
        video_uri = self.choice(["", "s3://🧭/", "data-collection"])
        video_uri += self.choice([*CLIPS, CLIPS[0] + " "])
        tag_url = self.choice([None, None, None, "", "done"])
        trial = {
            "created_date": self.any(TIMES),
            "video_file": self.any([video_uri]),
            "http_tag_url": tag_url,
        }
        return {"id": index, "device_id": self.any(IDS)} | trial

    def trial_reports(self, index):
        def make_phase():
            return {"duration_ms": self.any([2**31 - 1]), "marks": self.some(lambda: 1)}

        os_info = self.any([{"os_name": self.any(TEXTS), "build": self.any(TEXTS)}])
        attrs = [
            ("site", self.any(["lab"])),
            ("Site", "lab"),
            ("mic.gain", self.any(TEXTS)),
        ]
        return {
            "report_id": index,
            "trial_id": self.any(IDS),
            "finished_at": self.any(TIMES),
            "rig": self.any(
                [{"model": self.any(TEXTS), "lang": self.any(["en"]), "os": os_info}]
            ),
            "phases": self.some(make_phase),
            "tag_list": self.some(lambda: self.choice(TEXTS)),
            "attrs": self.any([self.sample(attrs, self.randrange(4))]),
            "sensor_frame": self.any(
                [sensor_frame(self.choice(IDS), "é", self.any([0.5]))] * 7 + [b""]
            ),
        }

    def device_messages(self, index):
        timestamps = {"sent_at": self.any(TIMES), "received_at": self.choice(TIMES)}
        payload = self.any([self.json_text(6)])
        return {
            "message_id": index,
            "device_id": self.any(IDS),
            "payload": payload,
        } | timestamps

    def stored_objects(self, _):
        lake_key = f"lake/telemetry/{self.choice(NAMES)}/{self.choice(FOLDERS)}{self.choice(FILES)}"
        content = "\n".join(self.json_text(1) for _ in range(self.randrange(4)))
        return {
            "object_key": self.choice(
                [lake_key] * 40 + [*CLIPS, "lake/f.json", "/f.json", ""]
            ),
            "size_bytes": self.choice([0, 7, 2**40]),
            "modified_at": self.choice(TIMES),
            "storage_class": self.any(["standard", "archive", "Archive", "infrequent"]),
            "legal_hold": self.any([True, False, False, False]),
            "content_bytes": self.any([content.encode()]),
        }

    def catalog_tables(self, index):
        return self.definition() if index < 16 else None

    def catalog_versions(self, index):
        return self.definition() | {"version_id": index} if index < 70 else None

    def catalog_partitions(self, _):
        table = self.definition()
        partition_dir = self.choice(FOLDERS)
        location = f"lake/{table['db_name']}/{table['table_name'][4:]}/{partition_dir}"
        return table | {
            "partition_name": partition_dir.removesuffix("/"),
            "part_values": self.some(
                lambda: self.choice(["2024-02-14", "2024-02-15", ""])
            ),
            "create_time": self.any([table["create_time"]]),
            "storage_descriptor": self.descriptor(location),
        }

    def catalog_backup(self, index):
        def make_entity():
            fields = self.catalog_partitions(index)
            return fields | {
                name: self.any([fields[name]])
                for name in ("table_name", "partition_name")
            }

        entity_types = ["table", "partition"] * 4
        entity_types += ["tableToDelete", "partitionToDelete", "database", "Table"]
        envelope = {
            "entity_type": self.any(entity_types),
            "db_name": self.any(["telemetry"]),
        }
        envelope |= {"envelope_id": index, "entities": self.some(make_entity)}
        return envelope if index < 60 else None


# Each table's key columns, and whether it may contain duplicate rows.
TABLES = {
    "master_records": ([], True),
    "replica_records": (["record_id"], False),
    "record_changes": (["change_seq"], True),
    "partner_lines": (["line_id"], False),
    "trial_assets": (["id"], False),
    "trial_reports": (["report_id"], False),
    "device_messages": (["message_id"], True),
    "stored_objects": (["object_key"], False),
    "catalog_tables": (["db_name", "table_name"], False),
    "catalog_versions": (["version_id"], False),
    "catalog_partitions": (["db_name", "table_name", "partition_name"], False),
    "catalog_backup": (["envelope_id"], False),
}


def write_tables(schema_dir, output_dir, rows, seed=0):
    """Generate all tables as Parquet in ``output_dir``, using the schemas from ``schema_dir``."""
    generator = TableDataGenerator(seed)
    for name, (keys, allow_duplicates) in TABLES.items():
        records = [
            row for index in range(rows) if (row := getattr(generator, name)(index))
        ]
        if keys:
            records = list(
                {tuple(row[column] for column in keys): row for row in records}.values()
            )
        if allow_duplicates:
            records += generator.sample(records, len(records) // 8)
        schema = pq.read_schema(f"{schema_dir}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(records, schema), f"{output_dir}/{name}.parquet"
        )
