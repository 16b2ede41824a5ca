"""Tests for the file-based jobs: outputs, reruns and input validation. The malformed lines are synthetic."""

import json
from collections import Counter, defaultdict
from dataclasses import replace
from datetime import date

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from basketloom import cli
from basketloom.jobs import chain, etl, produce, serve, upkeep
from basketloom.model import RANKING_SETTINGS
from basketloom.operators import merges, stores
from basketloom.plans import named_queries
from basketloom.plans.shared_sql import (
    ENTRIES_CTE,
    FEED_CTES,
    ITEM_IDS_CTE,
    REQUESTS_CTE,
)
from basketloom.schemas import TRANSACTION_KEY
from basketloom.sources.feed import parse_transactions
from basketloom.sources.lines import MalformedLineError, read_lines
from basketloom.sources.requests import RequestSource
from basketloom.sources.tables import Tables
from basketloom.sources.versions import NumberedFolders, VersionedOutput
from tests.comparing import assert_same_rows, rows_of, run_sql
from tests.made_up import (
    make_feed_line,
    make_lines_df,
    read_output_lines,
    write_tables,
    write_text,
)

QUERIES = named_queries()
FIVE_LINES = [
    make_feed_line(0, 0, 10, 0.5, "AB"),
    make_feed_line(0, 1, 11, 30.999, "AA"),
    make_feed_line(0, 2, 12, 31.0, "B"),
    make_feed_line(1, 0, 10, 59.25, "BC"),
    make_feed_line(1, 1, 11, 365.0, ""),
]
SIZES = {"num_customers": 3, "num_stores": 3, "sim_length": 100}


def select(folder: str, statement: str) -> list[tuple]:
    return rows_of(
        run_sql(
            folder,
            f"WITH {FEED_CTES}, {ENTRIES_CTE}, {ITEM_IDS_CTE}, {REQUESTS_CTE} {statement}",
        )
    )


def test_etl_reports_ties_month_of_year_totals_and_rejects(spark, tmp_path):
    source = write_text(tmp_path / "feed", [*FIVE_LINES, "", "{"])
    report_df = etl.run_etl(
        spark, input_path=source, output_path=f"{tmp_path}/out", **SIZES
    )
    assert {
        (metric, subject): value for metric, subject, _, value in report_df.collect()
    } == {
        ("customers", 0): 3,
        ("stores", 0): 3,
        ("sim_length", 0): 100,
        ("products", 0): 3,
        ("pairs", 0): 4,
        ("sparsity", 0): 1 - 4 / 9,
        ("rejected", 0): 2,
        ("best_store", 10): 2,
        ("best_store", 11): 2,
        ("month", 0): 3,
        ("month", 1): 1,
        ("month", 2): 1,
    }


def test_etl_overwrites_output_unless_validation_fails(spark, tmp_path):
    paths = {
        "input_path": write_text(tmp_path / "feed", FIVE_LINES),
        "output_path": str(tmp_path),
    }
    etl.run_pair_export(spark, **paths, strict=True)
    write_text(tmp_path / "feed", [make_feed_line(customer=8), "oops"])
    with pytest.raises(MalformedLineError, match="oops"):
        etl.run_pair_export(spark, **paths, strict=True)
    with pytest.raises(ValueError, match="missing parameter: stores"):
        etl.run_etl(spark, **paths, **{**SIZES, "num_stores": None})
    assert len(read_output_lines(tmp_path / "pairs")) == 4

    etl.run_pair_export(spark, **paths)
    assert read_output_lines(tmp_path / "pairs") == ["8,0"]


def test_exported_pairs_and_dictionaries_have_dense_ids(
    spark, awkward_dir, at_any_size
):
    exported = rows_of(QUERIES["etl_pairs_export"](spark, awkward_dir))
    purchases = select(
        awkward_dir, "SELECT DISTINCT customer_id, product FROM feed_entries"
    )
    assert [row[:2] for row in exported] == purchases
    dictionary = rows_of(QUERIES["product_dictionary"](spark, awkward_dir))
    assert [row[:1] for row in dictionary] == select(
        awkward_dir, "SELECT DISTINCT product FROM entries"
    )
    for entries in ({row[1:] for row in exported}, dictionary):
        assert sorted(product_id for _, product_id in entries) == list(
            range(len(dict(entries)))
        )

    archived = select(
        awkward_dir,
        "SELECT DISTINCT customer_id, product FROM entries WHERE customer_id IS NOT NULL",
    )
    encoded = sorted(
        (customer, dict(dictionary)[product]) for customer, product in archived
    )
    assert rows_of(QUERIES["archive_interactions"](spark, awkward_dir)) == encoded


def test_generated_transactions_are_uniform_and_in_time_order(spark, sample_dir):
    rows = rows_of(QUERIES["generate_transactions_job"](spark, sample_dir))
    shoppers = select(
        sample_dir, "SELECT customer_id, customer_location.zipcode FROM shoppers"
    )
    assert [(row[0], row[1], row[3]) for row in rows] == [
        (key, n, zipcode) for key, zipcode in shoppers for n in range(10)
    ]
    assert {row[4:6] for row in rows} == set(
        select(sample_dir, "SELECT store_id, store_name FROM stores")
    )
    assert {(entry,) for row in rows for entry in row[6]} <= set(
        select(sample_dir, "SELECT product FROM item_ids")
    )
    times = np.array([row[2] for row in rows]).reshape(-1, 10) - 20_000
    assert times.min() > 1 and times.max() < 100 and (np.diff(times) > 0).all()

    def is_uniform(values, num_categories: int) -> bool:
        counts = np.array(list(Counter(values).values()))
        chi_squared = ((counts - counts.mean()) ** 2 / counts.mean()).sum()
        return (
            len(counts) == num_categories
            and chi_squared < num_categories + 5 * (2 * num_categories) ** 0.5
        )

    assert is_uniform(times.astype(int).ravel(), 99) and is_uniform(
        (row[4] for row in rows), 200
    )
    assert is_uniform(((row[1], len(row[6])) for row in rows), 50)


def test_generation_depends_on_seed_but_not_row_order(spark, awkward_dir, tmp_path):
    inputs = [
        Tables(spark, awkward_dir)[name] for name in ("shoppers", "stores", "catalogue")
    ]

    def generate(tables, seed: int) -> list[str]:
        produce.run_generate(
            *tables, output_path=str(tmp_path), seed=seed, per_customer=3
        )
        return read_output_lines(tmp_path)

    lines = generate(inputs, 42)
    assert list(json.loads(lines[0])) == [
        "dateTime",
        "customer",
        "id",
        "store",
        "products",
    ]
    assert generate([df.repartition(3) for df in inputs], 42) == lines
    assert not set(generate(inputs, 43)) & set(lines)
    with pytest.raises(ValueError, match="to draw from"):
        generate([inputs[0], inputs[1].limit(0), inputs[2]], 42)


def test_shopper_upsert_is_idempotent(spark, awkward_dir, tmp_path):
    tables = Tables(spark, awkward_dir)
    first_df = upkeep.upsert_shoppers(
        tables["shoppers"], tables["txn_lines"], str(tmp_path)
    )
    second_df = upkeep.upsert_shoppers(
        VersionedOutput(spark, str(tmp_path)).read(), tables["txn_lines"], str(tmp_path)
    )
    assert_same_rows(
        second_df.select(tables["shoppers"].columns),
        first_df.select(tables["shoppers"].columns),
    )
    assert spark.read.parquet(f"{tmp_path}/quarantine/feed").count() == 10


def test_receipt_merge_is_incremental_and_recovers_from_failed_commit(
    spark, awkward_dir, tmp_path, monkeypatch
):
    tables = Tables(spark, awkward_dir)
    archive = upkeep.ReceiptArchive(spark, str(tmp_path))
    archive.load(tables["receipts"])
    first_df = archive.merge(tables["txn_lines"])
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(NumberedFolders, "_commit", None)
        archive.merge(make_lines_df(spark, [make_feed_line(0, 1, store=66)]))
    second_df = archive.merge(tables["txn_lines"])
    assert_same_rows(second_df, first_df)
    assert second_df.columns == [*tables["receipts"].columns, "origin"]
    assert spark.read.parquet(f"{tmp_path}/quarantine/feed").count() == 10

    corrected_df = archive.merge(make_lines_df(spark, [make_feed_line(0, 1, store=77)]))
    (new_file,) = set(corrected_df.inputFiles()) ^ set(second_df.inputFiles())
    assert spark.read.parquet(new_file).count() == 1
    updated_df = corrected_df.filter("customer_id = 0 AND transaction_id = 1")
    assert rows_of(updated_df.select("store_id", "origin")) == [(77, "updated")]


def test_extending_dictionary_preserves_existing_ids(spark, awkward_dir, tmp_path):
    tables = Tables(spark, awkward_dir)
    extended_df = QUERIES["extend_product_dictionary"](spark, awkward_dir)
    rows = rows_of(extended_df)
    expected_sql = "SELECT DISTINCT product, item_id FROM feed_entries FULL JOIN item_ids USING (product)"
    assert [row[:2] for row in rows] == select(awkward_dir, expected_sql)
    assert all(saved_id in (None, product_id) for _, saved_id, product_id in rows)
    [(max_item_id,)] = select(awkward_dir, "SELECT max(item_id) FROM catalogue")
    assert sorted(row[2] - max_item_id for row in rows if row[1] is None) == list(
        range(1, 8)
    )

    rerun_df = upkeep.extend_dictionary(
        extended_df, tables["catalogue"], tables["txn_lines"], str(tmp_path)
    )
    assert rows_of(rerun_df) == [
        (product, product_id, product_id) for product, _, product_id in rows
    ]


def test_pair_upsert_is_idempotent(spark, awkward_dir, tmp_path):
    tables = Tables(spark, awkward_dir)
    versions = VersionedOutput(spark, str(tmp_path))
    inputs = tables["catalogue"], tables["txn_lines"], str(tmp_path)
    first_df = upkeep.upsert_pairs(tables["pair_lines"], *inputs)
    second_df = upkeep.upsert_pairs(read_lines(spark, versions.folder(0)), *inputs)
    assert second_df.filter("is_new").isEmpty()
    assert read_output_lines(versions.folder(1)) == sorted(
        f"{row.customer_id},{row.item_id}" for row in first_df.collect()
    )
    assert spark.read.parquet(f"{tmp_path}/quarantine/products").count() == 7


def test_incremental_counts_match_full_recompute_after_corrections(spark, tmp_path):
    receipts_df = parse_transactions(
        make_lines_df(spark, FIVE_LINES + FIVE_LINES[:1])
    ).drop("line_id")
    counts = upkeep.StoreMonthCounts(spark, str(tmp_path))
    assert (10, date(1970, 1, 1), 2) in rows_of(counts.rebuild(receipts_df))

    corrections = [make_feed_line(0, 0, store=11), make_feed_line(5, 5, store=13)]
    cumulative_lines = []
    for lines in (corrections, corrections, [make_feed_line(0, 0, store=12, day=40)]):
        cumulative_lines += lines
        changes_df = merges.get_latest_transactions(
            parse_transactions(make_lines_df(spark, cumulative_lines))
        ).drop("line_id")
        merged_df = receipts_df.join(
            changes_df, TRANSACTION_KEY, "left_anti"
        ).unionByName(changes_df)
        assert_same_rows(
            counts.apply(make_lines_df(spark, lines)),
            stores.store_month_counts(merged_df),
        )
    assert (
        spark.read.parquet(f"{tmp_path}/version=0/index/changes/batch=2").count() == 1
    )
    assert_same_rows(
        counts.rebuild(receipts_df), stores.store_month_counts(receipts_df)
    )


def test_echo_prints_every_response(spark, tmp_path, capsys):
    factors_path = write_text(tmp_path / "factors", ["(7,1)"])
    requests = RequestSource(write_text(tmp_path / "requests", ["7"] * 1000))
    sources = {
        "requests": requests,
        "user_factors": factors_path,
        "item_factors": factors_path,
    }
    serve.start_serving(
        spark, **sources, output_path=f"{tmp_path}/out", rank=1, echo=True
    ).awaitTermination()
    assert sorted(
        json.loads(line)["request_id"] for line in capsys.readouterr().out.splitlines()
    ) == list(range(1000))


def test_cli_commands_run_end_to_end_via_files(spark, sample_dir, tmp_path, capsys):
    (tmp_path / "model.args").write_text(
        f"--users={tmp_path}/users\n--items={tmp_path}/items\n--rank=3"
    )
    requests = write_text(tmp_path / "requests", ["0", "x", "0", "-1"])
    serve_command = f"serve @{tmp_path}/model.args --requests {requests} --output {tmp_path}/served -k 4 --echo"
    for command in (
        f"generate --tables {sample_dir} --output {tmp_path}/feed --per-customer 2",
        f"etl --input {tmp_path}/feed --output {tmp_path}/etl --customers 575 --stores 200 --sim-length 100",
        f"train @{tmp_path}/model.args --input {tmp_path}/etl/pairs --quarantine {tmp_path}/bad --iterations 1 "
        "--single-file --strict",
        serve_command,
        f"query best_stores --tables {sample_dir}",
    ):
        cli.main(command.split())
    stdout = capsys.readouterr().out
    assert all(word in stdout for word in ("sparsity", "item_ids", "transaction_count"))
    assert len(list((tmp_path / "users").glob("part-*"))) == 1

    write_text(tmp_path / "requests", ["0"], "later.txt")
    cli.main(serve_command.split())
    responses = rows_of(serve.read_responses(spark, f"{tmp_path}/served"))
    assert len({row[0] for row in responses}) == len(responses) == 3
    assert len({row[1:] for row in responses}) == 1 and len(responses[0][2]) == 4

    write_text(tmp_path / "requests", ["oops"], "broken.txt")
    with pytest.raises(StreamingQueryException, match="malformed line"):
        cli.main([*serve_command.split(), "--strict"])


def test_cli_rejects_missing_required_argument(capsys):
    with pytest.raises(SystemExit):
        cli.main(["etl", "--input", "feed"])
    assert "--output" in capsys.readouterr().err


def test_job_rejects_overlapping_input_and_output_paths(spark, tmp_path):
    tables = write_tables(tmp_path, {})
    with pytest.raises(ValueError, match="holds an input"):
        cli.main(f"generate --tables {tables} --output {tables}/".split())
    with pytest.raises(ValueError, match="or another output"):
        cli.main(
            f"assemble --tables {tables} --output {tables}/feed --set-aside {tables}/feed/aside".split()
        )
    assert Tables(spark, tables)["shoppers"].count() == 0


def test_pipeline_skips_completed_stages_on_resume(spark, tmp_path, monkeypatch):
    def raise_interrupted(*_args, **_kwargs):
        raise InterruptedError

    parameters = {
        "input_path": write_text(tmp_path / "feed", FIVE_LINES),
        "requests": RequestSource(write_text(tmp_path / "requests", ["0", "5"])),
        "output_path": f"{tmp_path}/out",
        "settings": replace(RANKING_SETTINGS, rank=2, iterations=2),
    }
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(chain, "run_training", raise_interrupted)
        chain.run_pipeline(spark, **parameters)
    monkeypatch.setattr(chain, "run_pair_export", raise_interrupted)
    assert sorted(
        row.product for row in chain.run_pipeline(spark, **parameters).collect()
    ) == ["A", "B", "C"]

    monkeypatch.setattr(chain, "run_training", raise_interrupted)
    write_text(tmp_path / "requests", ["1"], "later.txt")
    assert Counter(
        row.user_id for row in chain.run_pipeline(spark, **parameters).collect()
    ) == {0: 3, 1: 3}
    with pytest.raises(ValueError, match="other parameters"):
        chain.run_pipeline(spark, **parameters, k=2)


def test_pipeline_outperforms_popularity_baseline(spark, sample_dir):
    purchases = set(select(sample_dir, "SELECT customer_id, product FROM feed_entries"))
    recs_by_request = defaultdict(list)
    for request, user, _, product, score in rows_of(
        QUERIES["transactions_to_recommendations"](spark, sample_dir)
    ):
        recs_by_request[request, user].append((score, product))
    servable_sql = "SELECT request_id, user_id FROM requests SEMI JOIN feed_entries ON user_id = customer_id"
    assert list(recs_by_request) == select(sample_dir, servable_sql)

    user_recs = {(user, tuple(recs)) for (_, user), recs in recs_by_request.items()}
    assert len(user_recs) == len(dict(user_recs))
    for _, recs in user_recs:
        assert (
            len(set(recs)) == 10 and (np.diff([score for score, _ in recs]) <= 0).all()
        )
    popular_products = [
        product
        for product, _ in Counter(product for _, product in purchases).most_common(10)
    ]
    model_hits = sum(
        (user, product) in purchases for user, recs in user_recs for _, product in recs
    )
    assert model_hits > sum(
        (user, product) in purchases
        for user, _ in user_recs
        for product in popular_products
    )
