"""Generate small random tables of edge cases that the pipeline must handle.

They cover hot keys, ties, duplicates, orphans, the id 0, extreme numbers and timestamps, and every
kind of malformed message and file. All names, addresses and corrupted strings are synthetic.
"""

from __future__ import annotations

from datetime import UTC, datetime
from decimal import Decimal
from random import Random

from tellerlake.schemas import ENTITIES, Entity, Field, FieldKind
from tests.support import (
    RawJson,
    at,
    make_binary_decimal_schema,
    encode_integer,
    envelope,
    to_json,
)

LARGE_BIGINT = 2**62
MAX_AMOUNT = Decimal("9999999999999999.99")

TEXT_VALUES = {
    "first_name": [
        "Mirel",
        " Mirel ",
        "mirel",
        "",
        "Žofia",
        "A B",
        "😀",
        "￮",
        "x" * 101,
    ],
    "last_name": ["Strovawick", "Strovawick ", "B", "", "Ó ", '"\\', "😀" * 100],
    "email": [
        "a@x.test",
        "a@x.test",
        " A@X.TEST",
        "É@x.test",
        "é@x.test\t",
        "",
        " ",
        "e" * 256,
    ],
    "account_type": [
        "SAVINGS",
        " savings ",
        "CHECKING",
        "CHECKING\t",
        "ÉPARGNE",
        "",
        "t" * 51,
    ],
    "currency": ["USD"] * 20 + ["usd", "EUR", "US ", "€€€", "", "USDX"],
    "txn_type": ["DEPOSIT", " deposit", "WITHDRAWAL", "TRANSFER", "Transfer "] * 3
    + ["FEE", "", "TRANSFER\t"],
    "status": ["COMPLETED", "completed ", "FAILED"] * 4
    + [" Failed", "PENDING", "", "s" * 21],
}
VALID_LANDING_VALUES = {
    FieldKind.ID: [
        "1",
        "1",
        "0",
        "7.0",
        "7.9",
        "-0.5",
        " 12 ",
        "1e2",
        "+3",
        "9223372036854775807.9",
    ],
    FieldKind.MONEY: [
        "2.665",
        "2.675",
        "0.015",
        "1234",
        " 5.5 ",
        "12345E-2",
        ".5",
        "7.",
        "1e15",
    ],
    FieldKind.TIME: [
        "2024-01-31T23:59:59.9999999Z",
        "2024-02-01T01:00:00+02:00",
        "2024-03-01 10:00:00",
        " 2024-03-01 ",
        "1969-12-31T23:59:59.5Z",
        "1730805273884027999",
        "0",
    ],
}
INVALID_LANDING_VALUES = {
    FieldKind.ID: [
        None,
        "NaN",
        "-1",
        "x",
        "",
        "9223372036854775808",
        "1e20",
        "\t7",
        "inf",
        "7\n",
    ],
    FieldKind.MONEY: [
        None,
        "NaN",
        "MDk=",
        "/w==",
        "0.005",
        "-3",
        "1e16",
        "1,5",
        "9999999999999999.995",
    ],
    FieldKind.TIME: [
        None,
        "",
        "2024-02-30",
        "2024",
        "10:00",
        "now",
        "99999999999999999999",
        "-5",
    ],
    FieldKind.TEXT: [None],
}


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = Random(seed)
    tables = {
        **_generate_bank_tables(rng),
        **_generate_source_tables(rng),
        "change_messages": _generate_cdc_messages(rng),
    }
    for name, rows in tables.items():
        if name != "source_accounts":
            rows += rng.sample(rows, len(rows) // 10) + [rng.choice(rows)] * 40
        rng.shuffle(rows)
    return {**tables, **_generate_landing_tables(rng)}


def _key(rng: Random, max_id: int) -> int:
    """Return a random id skewed toward hot key 1. It may be negative, 0, very large or unmatched."""
    return (
        1 if rng.random() < 0.33 else rng.choice([*range(-1, max_id + 3), LARGE_BIGINT])
    )


def _money(rng: Random) -> Decimal:
    if rng.random() < 0.08:
        return rng.choice([MAX_AMOUNT, -MAX_AMOUNT, Decimal("0.00"), Decimal("-5.00")])
    return (
        Decimal(
            rng.choice([1, 1000, 1000, 2550, 199_999, 200_000, rng.randrange(99_999)])
        )
        / 100
    )


def _generate_timestamp(rng: Random) -> datetime:
    if rng.random() < 0.05:
        return datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC)
    minutes = rng.choice([-10, 0, 5, 10, 20, 30, 60])
    days = rng.choice([0, 31, 260])
    microseconds = rng.choice([0, 0, 1, -1])
    return at(days=days, minutes=minutes, microseconds=microseconds)


def _generate_lsns(rng: Random, num_versions: int) -> list[int]:
    first_lsn = 100 if rng.random() < 0.4 else rng.randrange(-5, 400)
    return [
        first_lsn,
        *sorted(
            rng.sample([*range(first_lsn + 1, 600), LARGE_BIGINT], num_versions - 1)
        ),
    ]


def _generate_bank_tables(rng: Random) -> dict[str, list[tuple]]:
    def generate_value(field: Field) -> object:
        if field.kind is FieldKind.ID:
            return None if field.nullable and rng.random() < 0.4 else _key(rng, 60)
        if field.kind is FieldKind.TEXT:
            return rng.choice(TEXT_VALUES[field.name])
        return (
            _money(rng) if field.kind is FieldKind.MONEY else _generate_timestamp(rng)
        )

    tables = {}
    for entity, num_ids in zip(ENTITIES, (60, 60, 400)):
        rows = tables[f"bank_{entity.name}"] = []
        for id in [*range(-1, num_ids), LARGE_BIGINT]:
            values = [generate_value(field) for field in entity.fields[1:]]
            for lsn in _generate_lsns(rng, 50 if id == 3 else rng.choice([1, 1, 2, 3])):
                rows.append((id, *values, lsn))
                changed_index = rng.randrange(len(values))
                values[changed_index] = generate_value(entity.fields[changed_index + 1])
    # This customer receives no payments from other customers, so is eligible for deletion.
    tables["bank_customers"].append((900, "Mirel", "Strovawick", "m@x.test", at(), 1))
    tables["bank_accounts"].append((900, 900, "SAVINGS", Decimal(1), "USD", at(), 1))
    tables["bank_transactions"].append(
        (900, 900, "TRANSFER", Decimal(1), 900, "FAILED", at(), 2)
    )
    return tables


def _generate_source_tables(rng: Random) -> dict[str, list[tuple]]:
    accounts = [
        (
            id,
            1,
            " Épargne\t",
            _money(rng),
            'U"\\',
            rng.choice([None, _generate_timestamp(rng)]),
            id // 12,
        )
        for id in [*range(-1, 20), LARGE_BIGINT]
    ]
    payment_requests = [
        (
            id,
            _key(rng, 20),
            rng.choice(TEXT_VALUES["txn_type"]),
            _money(rng),
            rng.choice([None, *(_key(rng, 20) for _ in range(5))]),
            rng.choice([None, _generate_timestamp(rng)]),
        )
        for id in [*range(-5, 600), LARGE_BIGINT]
    ]
    deletion_requests = [
        (rng.randrange(70), rng.choice([None, at()])) for _ in range(40)
    ]
    return {
        "source_accounts": accounts,
        "payment_requests": payment_requests,
        "deletion_requests": [*deletion_requests, (1, None), (900, None)],
    }


def _generate_cdc_messages(rng: Random) -> list[tuple]:
    def maybe_corrupt(value: object) -> object:
        corrupt_values = [
            None,
            "7",
            RawJson("7.0"),
            RawJson("9" * 20),
            True,
            [1],
            {"a": 1},
            7,
        ]
        return rng.choice(corrupt_values) if rng.random() < 0.04 else value

    def generate_payload(entity: Entity) -> bytes | None:
        row, schema = {}, None
        for field in entity.fields:
            if field.kind is FieldKind.ID:
                value = _key(rng, 25)
            elif field.kind is FieldKind.TEXT:
                value = rng.choice(TEXT_VALUES[field.name])
            elif field.kind is FieldKind.TIME:
                value = rng.choice(
                    VALID_LANDING_VALUES[FieldKind.TIME][:5] * 4 + ["soon", "17"]
                )
            elif rng.random() < 0.5:
                value = rng.choice(
                    [_money(rng), RawJson("2.665"), RawJson("1.23456789012345675E15")]
                )
            else:
                value = encode_integer(
                    rng.choice([26650, -129, 128, 10**20 - 51, 10**18 - 1])
                )
                schema = make_binary_decimal_schema(
                    field.name, rng.choice([None, "2", "4"]), rng.random() < 0.5
                )
            if rng.random() > 0.02:
                row[field.name] = maybe_corrupt(value)
        if rng.random() < 0.1:
            row["Extra"] = maybe_corrupt("x")
        op = rng.choice(["c", "c", "c", "u", "u", "u", "r", "d", None])
        image = rng.choice([row] * 25 + [{}, None, "text"])
        event = envelope(
            op,
            maybe_corrupt(rng.randrange(0, 600, 20)),
            image,
            maybe_corrupt(rng.randrange(4)),
        )
        event["source"]["ts_ms"] = maybe_corrupt(
            1_704_067_200_000 + rng.randrange(-9_000, 9_000)
        )
        encoded = to_json(
            {"schema": schema, "payload": event} if schema else event
        ).encode()
        return rng.choice(
            [encoded] * 50
            + [None, b"", b"[]", b"42", encoded[:-1], encoded + b"x", b"\xff"]
        )

    messages = []
    for offset in range(600):
        entity = rng.choice(ENTITIES)
        topic = rng.choice(
            ["core.public.{}"] * 12 + ["{}", "b.{}", "x.{}.old", "x.loans"]
        )
        message_id = (topic.format(entity.name), offset % 3, offset // 3 * 2)
        messages.append(
            (*message_id, None, generate_payload(entity), _generate_timestamp(rng))
        )
    return messages


def _generate_landing_tables(rng: Random) -> dict[str, list[tuple]]:
    def generate_value(field: Field, inject_errors: bool) -> str | None:
        if inject_errors and rng.random() < 0.3:
            return rng.choice(INVALID_LANDING_VALUES[field.kind])
        if field.name == "currency" and not inject_errors:
            return rng.choice(["USD", "US ", "€€€"])
        return rng.choice(
            TEXT_VALUES.get(field.name) or VALID_LANDING_VALUES[field.kind]
        )

    key_templates = ["{}/date=2024-11-0{}/f{}.parquet"] * 8 + [
        "{}/date=2024-11-0{}/f{}.PARQUET",
        "{}/date=soon/date=2024-11-0{}/f{}.parquet",
        "{}/{}{}.parquet",
        "{}/date=2024-11-0{}/f{}.parquet.tmp",
        "{}_old/date=2024-11-0{}/f{}.parquet",
        "accounts/{}{}{}.parquet",
    ]
    tables = {
        "landing_objects": [],
        "loaded_objects": [("gone.parquet", "e", at())] * 30,
    }
    for file_no in range(120):
        entity = ENTITIES[file_no % 3]
        is_baseline = file_no < 9
        folder = entity.name.title() if is_baseline else entity.name
        key = (key_templates[0] if is_baseline else rng.choice(key_templates)).format(
            folder, rng.randint(1, 3), file_no
        )
        etag = (
            '"e"' if is_baseline else rng.choice(['"e"'] * 10 + ["e", '""', "", None])
        )
        columns = [
            (name, rng.choice(["int64", "double", "string"])) for name in entity.columns
        ]
        extra_columns = [("Z", None), ("Z", "x"), (None, "x"), None]
        drifted_schemas = [None, [], columns[1:], columns + extra_columns]
        columns = (
            columns if is_baseline else rng.choice([columns] * 12 + drifted_schemas)
        )
        if is_baseline or rng.random() < 0.95:
            size = 9 if is_baseline else rng.choice([0, *range(1, 20)])
            tables["landing_objects"].append(
                (key, etag, size, _generate_timestamp(rng), columns)
            )
        for _ in range(rng.choice([0, 0, 0, 1, 2])):
            tables["loaded_objects"].append(
                (key, rng.choice(["e", "old", ""]), _generate_timestamp(rng))
            )
        inject_errors = not is_baseline and rng.random() < 0.4
        tables.setdefault(f"landed_{entity.name}", []).extend(
            (
                key,
                row_no,
                *(generate_value(field, inject_errors) for field in entity.fields),
            )
            for row_no in range(
                60 if file_no < 3 else rng.choice([0, 1, 3, 3, 5, 5]) + is_baseline
            )
        )
    return tables
