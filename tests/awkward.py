"""A small synthetic shop and accounting database for testing edge cases.

Values are sampled from small pools to produce frequent nulls, ties, duplicates, cycles and hot
keys, as well as timestamps that are out of order relative to sequence numbers.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import position

_LONG = pa.int64()
_TEXT = pa.string()
_REAL = pa.float64()
_TIME = pa.timestamp("us")

_PART_SCHEMA = {
    "Id": _LONG,
    "ProjectId": _LONG,
    "ModelId": _LONG,
    "AssemblyId": _LONG,
    "CADPartType": _TEXT,
    "Description": _TEXT,
    "MaterialGroup": _TEXT,
    "OutsideDiameter": _REAL,
    "PartMaterialThickness": _REAL,
    "RequiredDT": _TEXT,
    "ModifiedDt": _TIME,
    "RowVersion": _LONG,
}

_RECORD_SCHEMA = {
    "RecordId": _LONG,
    "JobNo": _TEXT,
    "CostCode": _TEXT,
    "DocStatus": _TEXT,
    "AmountCents": _LONG,
    "Units": _REAL,
    "PostedDt": _TIME,
    "Memo": _TEXT,
}

SCHEMAS = {
    "table_registry": dict.fromkeys(
        "source_table destination_table load_type incremental_column watermark_column".split(),
        _TEXT,
    ),
    "src_parts": {**_PART_SCHEMA, "HeatNumber": _TEXT},
    "raw_parts": {**_PART_SCHEMA, "BinCode": _TEXT, "ingested_at": _TIME},
    "src_assemblies": {
        "Id": _LONG,
        "ParentId": _LONG,
        "ModelId": _LONG,
        "AssemblyName": _TEXT,
        "Level2QAStatus": _TEXT,
        "DueDT": _TEXT,
        "ModifiedDt": _TIME,
    },
    "src_scans": {
        "Id": _LONG,
        "PartId": _LONG,
        "StationName": _TEXT,
        "TrackingStatus": _TEXT,
        "LaborMinutes": _REAL,
        "ScannedDT": _TEXT,
        "CommittedDt": _TIME,
    },
    "part_names": {"part_id": _LONG, "model_id": _LONG, "part_model_name": _TEXT},
    "nps_sizes": {"od_in": _REAL, "nps": _TEXT},
    "wall_factors": {"wall_min_in": _REAL, "wall_max_in": _REAL, "wall_factor": _REAL},
    "cdc_instances": {
        "capture_instance": _TEXT,
        "source_schema": _TEXT,
        "source_table": _TEXT,
        "is_ms_shipped": pa.bool_(),
        "start_lsn": pa.binary(),
        "supports_net_changes": pa.bool_(),
    },
    "cdc_columns": {
        "capture_instance": _TEXT,
        "column_id": pa.int32(),
        "column_name": _TEXT,
    },
    "cdc_watermarks": {
        "cdc_table_name": _TEXT,
        "last_end_lsn_hex": _TEXT,
        "updated_at": _TIME,
    },
    "cdc_changes": {
        "capture_instance": _TEXT,
        "start_lsn": pa.binary(),
        "end_lsn": pa.binary(),
        "seqval": pa.binary(),
        "operation": pa.int32(),
        "update_mask": pa.binary(),
        "commit_time": _TIME,
        **_RECORD_SCHEMA,
    },
    "cdc_snapshots": {
        "capture_instance": _TEXT,
        "snapshot_lsn": pa.binary(),
        **_RECORD_SCHEMA,
    },
}

# IDs too large to represent exactly as doubles, and LSNs that cross the signed byte boundary.
_LARGE_ID_BASE = 2**60
_LSNS = [position((0x70 + n) << 72) for n in range(40)]

_TEXTS = [
    None,
    "",
    "  ",
    "Pipe",
    " Pipe ",
    "pipe",
    "\tPipe ",
    'it\'s "6"\n🔧',
    "é" * 300,
]
_MATERIALS = [
    None,
    "",
    " Carbon Steel ",
    "Carbon Steel",
    "stainless steel / CARBON STEEL",
    "樹脂",
]
_MATERIALS += ["Stainless Steel 316"]
_DIAMETERS = [None, 0.0, 1.0, 1.004, 1.005, 1.0051, 2.0, 2.002, 2.004, 3.0, 4.0, 50.8]
_THICKNESSES = [None, -1.0, 0.0, 0.1, 0.15, 0.2, 0.25, 0.3, 0.35, 0.4, 0.5, 0.65, 2.0]
_TIMESTAMP_STRINGS = [
    None,
    "",
    "  ",
    "\t",
    "TBD",
    "2025",
    "2025-3-1",
    "2025-03-09 02:30:00",
    "0000-01-01",
]
_TIMESTAMP_STRINGS += [
    " 2024-02-29 ",
    "2025-02-29",
    "2025-01-01T23:59:59.123456789",
    "2025-01-01\n",
]
_TIMESTAMP_STRINGS += [
    "2025-01-01 24:00:00",
    "2025-01-01 10:00:60",
    "2025-01-01T10:00:00Z",
    "２０２５-01-01",
]
_WORDS = [
    "Pump",
    "pump",
    "Pumps",
    "Pmp",
    "duct",
    "UT",
    "Ductwork",
    "XX",
    "xxl",
    "52",
    "é",
    "𠀀",
]
_WORDS += ["Hall", "east", "L2", "rack"]
_SEPARATORS = [" ", " ", "-", "_", "__", "\t", " ", ", ", ""]

_CONTROL_TABLES = {
    "table_registry": [
        ("Parts", "parts", "merge", "PartKey", "modifieddt"),
        ("Assemblies", "assemblies", "merge", "ModelId", "NoSuchColumn"),
        ("Scans", "scans", "append", "ID", ""),
        ("parts", "twice", "overwrite", None, None),
        ("Tools", "twice", "Merge", "", None),
        ("Welders", "welders", "merge", "", "ModifiedDt"),
        ("Hangers", "hangers", None, None, None),
        ("Crates", "crates", "overwrite", None, None),
    ],
    "nps_sizes": [
        *[
            (1.0, '1"'),
            (1.0, " 1.0\t"),
            (1.0, '1"'),
            (2.0, "2"),
            (2.0, "1.5"),
            (2.0, "1/2"),
        ],
        *[
            (2.004, ".75"),
            (3.0, "1d"),
            (3.0, None),
            (4.0, "+1e1"),
            (4.0, "inf"),
            (None, "7"),
        ],
        *[(None, "8."), (None, None), (5.0, "3_6"), (6.0, "")],
    ],
    "wall_factors": [
        *[
            (0.1, 0.2, 1.1),
            (0.2, 0.3, 0.9),
            (0.2, 0.3, 0.9),
            (0.12, 0.16, 2.0),
            (0.4, 0.4, 3.0),
        ],
        *[(0.6, 0.7, None), (1.0, None, 4.0), (None, None, 5.0), (0.5, 0.45, 6.0)],
    ],
    "cdc_instances": [
        ("dbo_Cost", "dbo", "Cost", False, _LSNS[2], True),
        ("dbo_Cost_v2", "DBO", "cost", False, _LSNS[20], True),
        ("dbo_Cost_v3", "dbo", "Cost", False, _LSNS[20], False),
        ("Pay_Card", "Pay", "Time Card", False, _LSNS[12], True),
        ("dbo_Marked", "dbo", "Marked", False, None, True),
        ("dbo_Unknown", "dbo", "Unknown", False, None, True),
        ("dbo_Quiet", "dbo", "Quiet", False, _LSNS[0], True),
        ("dbo_trace", "dbo", "trace", True, _LSNS[0], True),
    ],
    "cdc_columns": [
        *[
            ("dbo_Cost", 9, "AmountCents"),
            ("dbo_Cost", 1, "RecordId"),
            ("dbo_Cost", 40, "JobNo"),
        ],
        *[
            ("dbo_Cost_v2", 1, "RecordId"),
            ("dbo_Cost_v2", 72, "Memo"),
            ("dbo_Cost_v3", 8, "memo"),
        ],
        *[
            ("dbo_Quiet", 1, "SiteId"),
            ("dbo_Quiet", 2, "site_id"),
            ("dbo_Quiet", 3, "Ship To"),
        ],
        *[
            ("dbo_Quiet", 4, "createdDT"),
            ("dbo_Quiet", 5, "GrößeCADTypeID"),
            ("gone", 1, "A"),
        ],
    ],
}


def write_tables(folder: Path, **tables: list[tuple]) -> Path:
    """Write each table to Parquet. Tables not passed in ``tables`` are written empty."""
    for name, columns in SCHEMAS.items():
        records = pa.array(tables.get(name, []), pa.struct(columns))
        pq.write_table(pa.Table.from_struct_array(records), folder / f"{name}.parquet")
    return folder


def write_edge_case_tables(folder: Path, seed: int) -> Path:
    rng = random.Random(seed)
    tables = {
        **_CONTROL_TABLES,
        **_generate_shop_tables(rng),
        **_generate_accounting_tables(rng),
    }
    return write_tables(folder, **tables)


def _random_timestamp(rng: random.Random) -> datetime:
    """Return one of 16 timestamps from January to June, one of which falls in a DST gap."""
    return datetime(2025, 3, 9, 2, 30, 0, 123456) + timedelta(
        days=11 * rng.randint(-6, 9)
    )


def _with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    """Add duplicates and shuffle, skewing the data so that one row makes up a third of it."""
    rows = rows + rng.choices(rows, k=len(rows) // 4)
    rows += [rows[0]] * (len(rows) // 2)
    return rng.sample(rows, len(rows))


def _generate_shop_tables(rng: random.Random) -> dict[str, list[tuple]]:
    choice = rng.choice

    def random_id(pool_size: int) -> int | None:
        return choice(
            [
                None,
                _LARGE_ID_BASE,
                _LARGE_ID_BASE,
                *[_LARGE_ID_BASE + rng.randrange(pool_size) for _ in range(4)],
            ]
        )

    def make_part(part_id: int | None, version: int) -> tuple:
        foreign_keys = choice([None, 1, 2]), choice([None, 1, 2, 3]), random_id(45)
        texts = choice(_TEXTS), choice(_TEXTS), choice(_MATERIALS)
        timestamps = choice(_TIMESTAMP_STRINGS), choice(
            [None, _random_timestamp(rng), _random_timestamp(rng) - timedelta(days=7)]
        )
        return (
            part_id,
            *foreign_keys,
            *texts,
            choice(_DIAMETERS),
            choice(_THICKNESSES),
            *timestamps,
            version,
        )

    def make_assembly(index: int) -> tuple:
        parent_id = _LARGE_ID_BASE + index - 1
        if index >= 12:
            parent_id = choice([random_id(45), _LARGE_ID_BASE + choice(range(9, 45))])
        texts = choice(_TEXTS), choice(_TEXTS), choice(_TIMESTAMP_STRINGS)
        return (
            _LARGE_ID_BASE + index,
            parent_id,
            choice([None, 1]),
            *texts,
            choice([None, _random_timestamp(rng)]),
        )

    def make_scan(index: int) -> tuple:
        station = choice([None, "Bay 1", " Bay 1 ", "Bay 2", f"Bay {index % 90}"])
        status = choice([None, "Cut", "Welded", " WELDED ", "welded", "\tWelded"])
        minutes = choice([None, -1.0, 0.0, 7.5, 12.25, 30.0])
        return (
            _LARGE_ID_BASE + index,
            random_id(130),
            station,
            status,
            minutes,
            choice(_TIMESTAMP_STRINGS),
            _random_timestamp(rng),
        )

    def random_name() -> str | None:
        words = rng.choices(_WORDS, k=choice([0, 1, 2, 2, 3, 6, 8, 40]))
        return choice(
            [None, *["".join(word + choice(_SEPARATORS) for word in words)] * 9]
        )

    version_keys = dict.fromkeys(
        (rng.randrange(200), _random_timestamp(rng)) for _ in range(500)
    )
    raw_parts = [
        (*make_part(random_id(130), version), choice(_TEXTS), ingested_at)
        for version, ingested_at in version_keys
    ]
    part_names = [
        (random_id(130), choice([None, 1, 2, 3]), random_name()) for _ in range(400)
    ]
    return {
        "src_parts": [
            (*make_part(_LARGE_ID_BASE + n, rng.randrange(220)), choice(_TEXTS))
            for n in range(120)
        ],
        "raw_parts": _with_duplicates(rng, raw_parts),
        "src_assemblies": [make_assembly(index) for index in range(40)],
        "src_scans": [make_scan(index) for index in rng.sample(range(5000), 600)],
        "part_names": _with_duplicates(rng, part_names),
    }


def _generate_accounting_tables(rng: random.Random) -> dict[str, list[tuple]]:
    choice = rng.choice
    active_instances = [
        row[0] for row in _CONTROL_TABLES["cdc_instances"] if row[0] != "dbo_Quiet"
    ]
    active_instances.append("gone")

    def make_change(
        instance: str, start_lsn: bytes, seqval: bytes, operation: int
    ) -> tuple:
        update_mask = choice(
            [None, b"", rng.randbytes(1), rng.randbytes(2), rng.randbytes(9)]
        )
        cdc_metadata = (
            instance,
            start_lsn,
            None,
            seqval,
            operation,
            update_mask,
            _random_timestamp(rng),
        )
        texts = choice([None, "J1", "J1 ", "J2"]), choice(_TEXTS), choice(_TEXTS)
        amounts = choice([None, 0, -5, 100, 2**40]), choice([None, 1.5])
        record_id = choice([_LARGE_ID_BASE, _LARGE_ID_BASE + rng.randrange(30)])
        return (
            *cdc_metadata,
            record_id,
            *texts,
            *amounts,
            choice([None, _random_timestamp(rng)]),
            choice(_TEXTS),
        )

    change_keys = dict.fromkeys(
        (
            choice(active_instances),
            choice(_LSNS),
            choice(_LSNS[14:18]),
            choice([1, 2, 4]),
        )
        for _ in range(700)
    )
    watermark_lsn_indices = {
        "dbo_Cost": [5, 17, 17, 9],
        "Pay_Card": [3],
        "dbo_Marked": [30],
        "gone": [8, 16],
    }
    watermarks = [
        (
            name,
            choice([str.lower, str.upper])("0x" + _LSNS[index].hex()),
            _random_timestamp(rng),
        )
        for name, indices in watermark_lsn_indices.items()
        for index in indices
    ]
    malformed_lsns = [None, "", "0xff", "0x" + "f" * 20 + "\n", "0x" + "g" * 20]
    watermarks += [
        (name, lsn_hex, None)
        for name in ("dbo_Cost", "dbo_Cost_v2")
        for lsn_hex in malformed_lsns
    ]
    changes = _with_duplicates(rng, [make_change(*key) for key in change_keys])
    snapshots = _generate_snapshots(rng, changes)
    return {
        "cdc_changes": changes,
        "cdc_watermarks": watermarks,
        "cdc_snapshots": snapshots,
    }


def _generate_snapshots(rng: random.Random, changes: list[tuple]) -> list[tuple]:
    """Build snapshots by replaying the change log, randomly skipping 10% of changes for each."""
    snapshot_lsn_indices = {
        "dbo_Cost": [3, 15, 16, 38],
        "dbo_Cost_v3": [9, 30],
        "Pay_Card": [0, 22],
        "gone": [7],
    }
    sorted_changes = sorted(
        set(changes), key=lambda row: (row[1], row[3], row[4], row[0])
    )
    rows = []
    for instance, indices in snapshot_lsn_indices.items():
        for snapshot_lsn in (_LSNS[index] for index in indices):
            visible_changes = (
                row
                for row in sorted_changes
                if row[0] == instance and row[1] <= snapshot_lsn
            )
            latest_by_id = {
                row[7]: row for row in visible_changes if rng.random() < 0.9
            }
            rows += [
                (instance, snapshot_lsn, *row[7:])
                for row in latest_by_id.values()
                if row[4] != 1
            ]
    return rows
