"""Tests for CDC message decoding, snapshots and merges. The corrupt messages are synthetic."""

import json
from decimal import Decimal

from pyspark.sql.functions import col

from tellerlake.plans.capture import monitoring, queries
from tellerlake.plans.capture.envelopes import extract_after_images
from tellerlake.plans.capture.replicas import MonthlyTransactionReplica, Replica
from tellerlake.schemas import ACCOUNTS, CUSTOMERS
from tellerlake.sources.tables import read_table
from tellerlake.streaming.landing import await_all, start_landing
from tests.support import (
    RawJson,
    make_account_row,
    add_stream_file,
    at,
    make_binary_decimal_schema,
    make_customer_row,
    envelope,
    create_dataframe,
    make_cdc_message,
    stopping_before_commit,
    to_json,
    make_transaction_row,
    collect_sorted_rows,
)


def messages(spark, table, values, first_offset=0):
    rows = [
        make_cdc_message(table, offset, value)
        for offset, value in enumerate(values, first_offset)
    ]
    return create_dataframe(spark, "change_messages", rows)


def test_decimals_are_decoded_with_per_message_schema(spark):
    cases = [
        (RawJson("9999999999999999.99"), None, "9999999999999999.99"),
        (RawJson("9.99999999999999985E15"), None, "9999999999999999.85"),
        (RawJson("2665e-3"), None, "2.66"),
        (RawJson("2.665" + "0" * 50 + "1"), None, "2.67"),
        (RawJson("1e16"), None, None),
        (RawJson("1e999"), None, None),
        ("12.50", None, None),
        ("MDk=", None, None),
        ("MDk=", make_binary_decimal_schema("balance", "2"), "123.45"),
        (
            "z8c=",
            make_binary_decimal_schema("balance", "3", usual_layout=False),
            "-12.34",
        ),
        ("MDk=", make_binary_decimal_schema("balance", None), "12345.00"),
        ("MDk=", make_binary_decimal_schema("balance", "two"), None),
        ("MDk=", make_binary_decimal_schema("other", "2"), None),
        ("?", make_binary_decimal_schema("balance", "2"), None),
        (1234, make_binary_decimal_schema("balance", "2"), None),
        (12, {"fields": "none"}, "12.00"),
    ]
    values = [
        {
            "schema": schema,
            "payload": envelope("c", 1, make_account_row(1, balance=balance)),
        }
        for balance, schema, _ in cases
    ]
    after_images = extract_after_images(messages(spark, "accounts", values), ACCOUNTS)
    assert collect_sorted_rows(after_images.select("msg_offset", "balance")) == [
        (offset, expected and Decimal(expected))
        for offset, (*_, expected) in enumerate(cases)
    ]


def test_balance_parsing_ignores_exponent_in_before_image(spark):
    value = envelope(
        "u",
        1,
        make_account_row(1, balance=RawJson("2E1"), account_type='"balance": 3E1'),
    )
    value["before"] = make_account_row(1, balance=RawJson("1E1"))
    after_images = extract_after_images(messages(spark, "accounts", [value]), ACCOUNTS)
    assert collect_sorted_rows(after_images.select("balance", "account_type")) == [
        (20, '"balance": 3E1')
    ]


def test_type_mismatches_become_null_without_dropping_row(spark):
    row = make_customer_row(
        RawJson("7.0"), first_name=5, last_name='é\n"😀', email=["a"], created_at=17
    )
    value = {"payload": "not an object", **envelope(3, "9", row)}
    after_images = extract_after_images(
        messages(spark, "customers", [value]), CUSTOMERS
    )
    assert collect_sorted_rows(
        after_images.select("op", "lsn", *CUSTOMERS.columns)
    ) == [(None, None, None, None, 'é\n"😀', None, None)]


def test_duplicate_json_keys_and_oversized_values_do_not_drop_messages(spark, tmp_path):
    extra_fields = [
        '"first_name":"Bo"',
        f'"note":{"7" * 1_100}',
        f'"note":[-0.{"7" * 1_100}e5,"\\"{"x" * 21_000_000}"],"last_name":"{"7" * 1_100}"',
    ]
    rows = [
        RawJson(f"{to_json(make_customer_row(id))[:-1]},{extra}}}")
        for id, extra in enumerate(extra_fields)
    ]
    cdc_messages = [
        make_cdc_message("customers", id, envelope("c", 1, row))
        for id, row in enumerate(rows)
    ]
    source_path = add_stream_file(tmp_path / "in", "change_messages", cdc_messages)
    await_all(
        start_landing(
            spark.newSession(), source_path, f"{tmp_path}/out", f"{tmp_path}/progress"
        )
    )

    batch_df = extract_after_images(
        spark.newSession().read.parquet(source_path), CUSTOMERS
    )
    for result_df in (batch_df, spark.read.parquet(f"{tmp_path}/out/customers")):
        assert collect_sorted_rows(
            result_df.select("id", "first_name", "last_name")
        ) == [
            (0, "Bo", "Diaz"),
            (1, "Ana", "Diaz"),
            (2, "Ana", "7" * 1_100),
        ]


def test_dead_letters_preserve_raw_bytes_and_reason(spark):
    valid = to_json(envelope("c", 1, make_customer_row(1))).encode()
    malformed = [
        valid + b"{}",
        valid + b",1",
        valid + b"]",
        valid[:-1],
        b"",
        b"null",
        b"[%s]" % valid,
    ]
    malformed += [
        valid.replace(b"Ana", b"\xff"),
        valid.replace(b'"', b"'"),
        valid + b',"0"]',
    ]
    malformed += [valid[:-1] + b',"n":' + b"1-" * 600 + b"}"]
    expected = [(value, "malformed") for value in malformed]
    expected += [
        (None, "null_value"),
        (b"{}", "empty_after"),
        (b'{"op":"d"}', "delete"),
    ]
    batch_df = messages(
        spark, "customers", [value for value, _ in expected] + [b" " + valid + b"\n"]
    )
    dead_letters = monitoring.dead_letters(batch_df).select(
        "msg_offset", "msg_value", "reason"
    )
    assert [row[1:] for row in collect_sorted_rows(dead_letters)] == expected


def test_snapshot_messages_round_trip_source_rows(spark, awkward_dir):
    result_df = queries.snapshot_source_accounts(spark, awkward_dir)
    source_df = read_table(spark, awkward_dir, "source_accounts").drop("group_id")
    assert collect_sorted_rows(
        result_df.select(*ACCOUNTS.columns)
    ) == collect_sorted_rows(source_df)
    for topic, key, value, id in collect_sorted_rows(
        result_df.select("topic", "msg_key", "msg_value", "id")
    ):
        payload = json.loads(value)["payload"]
        assert (topic, key) == ("core.public.accounts", f'{{"id":{id}}}')
        assert (payload["op"], payload["before"]) == ("r", None)
        assert list(payload["after"]) == ACCOUNTS.columns


def test_replica_retains_tombstones_and_ignores_stale_or_replayed_changes(
    spark, tmp_path
):
    replica = Replica(spark, tmp_path, ACCOUNTS)
    seed_rows = [(id, 1, "SAVINGS", Decimal(1), "USD", at(), 10) for id in (1, 2)]
    replica.seed(create_dataframe(spark, "bank_accounts", seed_rows))
    same_lsn_update = envelope("u", 10, make_account_row(2, balance=99))
    batch_df = messages(
        spark, "accounts", [envelope("d", 20, {"id": 1}), same_lsn_update]
    )

    with stopping_before_commit():
        replica.merge(batch_df)
    assert Replica(spark, tmp_path, ACCOUNTS).read().count() == 2

    replica.merge(batch_df)
    version = replica.store.version
    replica.merge(batch_df)
    replica.merge(
        messages(spark, "accounts", [envelope("u", 15, make_account_row(1))], 5)
    )
    assert replica.store.version == version
    assert collect_sorted_rows(replica.read().select("id", "balance")) == [(2, 1)]

    replica.merge(
        messages(spark, "accounts", [envelope("c", 21, make_account_row(1))], 6)
    )
    assert collect_sorted_rows(replica.read().select("id", "lsn")) == [(1, 21), (2, 10)]


def test_monthly_merge_rewrites_only_affected_partitions(spark, tmp_path):
    replica = MonthlyTransactionReplica(spark, tmp_path)
    seed_rows = [
        (id, 1, "FEE", Decimal(1), None, "OK", at(days=31 * id), 10) for id in range(4)
    ]
    replica.seed(create_dataframe(spark, "bank_transactions", seed_rows))
    april_dirs = replica.store.folders("transactions", [202404])
    changes = [
        envelope("u", 11, make_transaction_row(0, created_at="2024-02-10T00:00:00Z")),
        envelope("d", 12, {"id": 2}),
        envelope("u", 9, make_transaction_row(3)),
        envelope("c", 13, make_transaction_row(4, created_at=None)),
        envelope("d", 14, {"id": 5}),
    ]
    batch_df = messages(spark, "transactions", changes)

    with stopping_before_commit():
        replica.merge(batch_df)
    assert set(replica.merge(batch_df)) == {202401, 202402, 202403, None}
    expected = [(0, 202402), (1, 202402), (3, 202404), (4, None)]
    assert collect_sorted_rows(replica.read().select("id", "txn_month")) == expected
    assert replica.store.folders("transactions", [202404]) == april_dirs

    stale_updates = [envelope("u", 11, make_transaction_row(id)) for id in (2, 5)]
    assert (
        replica.merge(batch_df.union(messages(spark, "transactions", stale_updates, 9)))
        == []
    )
    assert replica.merge(
        messages(spark, "transactions", [envelope("d", 20, {"id": 4})])
    ) == [None]
    assert replica.read().filter(col("txn_month").isNull()).isEmpty()
