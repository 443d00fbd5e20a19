"""Tests for the command-line interface."""

from datetime import date

import pytest

from flatworth.cli import main
from flatworth.cli.addresses import open_listings, open_topic
from flatworth.errors import ConfigurationError
from flatworth.models.store import ModelStore, save_model
from flatworth.models.trees import TreeModel
from flatworth.plans.inputs import load_priceable_requests
from flatworth.sources.tables import listings_table, replies_table
from flatworth.streaming.learning import DailyModelError
from flatworth.streaming.listings import CurrentListings, HourlyCityPrices
from flatworth.streaming.matching import RequestMatches
from flatworth.streaming.requests import TopRequestedAddresses
from tests.odd_rows import odd_tables
from tests.support import assert_same_rows, collect_rows, make_constant_model

LISTINGS, REQUESTS, REPLIES = (
    f"{{data}}/{kind}_messages.parquet" for kind in ("listing", "request", "reply")
)

# Maps each command to its arguments and the reader class for its output table (None for plain Parquet).
MONITORS = {
    "archive": (f"--topic {REPLIES}", None),
    "current-listings": (
        f"--topic {LISTINGS} --quarantine {{work}}/bad",
        CurrentListings,
    ),
    "hourly-prices": (f"--topic {LISTINGS}", HourlyCityPrices),
    "model-error": (f"--topic {LISTINGS} --model {{work}}/model", DailyModelError),
    "unique-requests": (f"--topic {REQUESTS}", None),
    "demand": (f"--topic {REQUESTS}", None),
    "busiest-addresses": (f"--topic {REQUESTS}", TopRequestedAddresses),
    "match-replies": (
        f"--requests-topic {REQUESTS} --replies-topic {REPLIES}",
        RequestMatches,
    ),
}


@pytest.fixture
def run(spark, odd_data, tmp_path):
    def run_command(command):
        assert main(command.format(data=odd_data, work=tmp_path).split(), spark) == 0

    return run_command


def test_commands_run_end_to_end(spark, tmp_path, run):
    run("publish listings --table {data}/flats.parquet --topic {work}/new")
    run("publish requests --table {data}/flats.parquet --topic {work}/asked")
    run(
        "ingest --topic {work}/new --table {work}/flats --date 2025-04-07"
        " --quarantine {work}/bad --checkpoint {work}/c1"
    )
    run("train --table {work}/flats --model {work}/trained --date 2025-04-07")
    run("export-model --model {work}/trained --spark-ml {work}/exported")
    run("import-model --spark-ml {work}/exported --model {work}/model")
    run(
        "score --topic {work}/asked --model {work}/model --replies-topic {work}/answers --replies-table {work}/replies"
        " --quarantine {work}/bad --checkpoint {work}/c2"
    )
    run(
        "backfill --topic {data}/listing_messages.parquet --table {work}/flats --from 2025-04-01 --before 2025-04-02"
    )
    run("compact --table {work}/flats")
    run("refresh-mart --table {work}/flats --mart {work}/mart --date 2025-04-08")
    run(
        "plan training_input_check --data {data} --output {work}/report --run-date 2025-06-02"
    )

    partition_dates = {
        row.created_at
        for row in listings_table(spark, f"{tmp_path}/flats").read().collect()
    }
    assert partition_dates == {date(2025, 4, 1), date(2025, 4, 7)}
    n_priceable = sum(None not in flat[:4] for flat in odd_tables()["flats"])
    assert replies_table(spark, f"{tmp_path}/replies").read().count() == n_priceable
    report = spark.read.parquet(f"{tmp_path}/report").collect()
    assert (len(report), min(row.run_date for row in report)) == (6, date(2025, 6, 2))


@pytest.mark.parametrize("command", MONITORS)
def test_monitor_populates_output_table(spark, tmp_path, run, command):
    arguments, reader_cls = MONITORS[command]
    if "--model" in arguments:
        save_model(make_constant_model(spark, 1), f"{tmp_path}/model")
    run(
        f"{command} {arguments} --into {tmp_path}/table --checkpoint {tmp_path}/checkpoint"
    )
    output_df = (
        reader_cls(spark, f"{tmp_path}/table").read()
        if reader_cls
        else spark.read.parquet(f"{tmp_path}/table")
    )
    assert not output_df.isEmpty()


def test_serve_ingests_trains_and_scores_in_one_run(spark, odd_data, tmp_path, run):
    path_options = (
        "table",
        "models",
        "replies-topic",
        "replies-table",
        "quarantine",
        "checkpoint",
    )
    output_args = " ".join(f"--{name} {tmp_path}/{name}" for name in path_options)
    run(f"serve --listings-topic {LISTINGS} --requests-topic {REQUESTS} {output_args}")
    assert ModelStore(spark, f"{tmp_path}/models").current_id() == 1
    replies_df = replies_table(spark, f"{tmp_path}/replies-table").read()
    assert replies_df.count() == load_priceable_requests(spark, odd_data).count()


def test_score_supports_forest_model(spark, odd_data, tmp_path, run):
    path_options = (
        "model",
        "replies-topic",
        "replies-table",
        "quarantine",
        "checkpoint",
    )
    run(
        "train --method forest --table {data}/flats.parquet --date 2025-03-31 --model {work}/model"
    )
    run(
        f"score --topic {REQUESTS} "
        + " ".join(f"--{name} {tmp_path}/{name}" for name in path_options)
    )
    expected_df = TreeModel.load(spark, f"{tmp_path}/model").score(
        load_priceable_requests(spark, odd_data)
    )
    replies_df = (
        replies_table(spark, f"{tmp_path}/replies-table")
        .read()
        .select("request_offset", "exact_prediction")
    )
    assert_same_rows(
        replies_df, collect_rows(expected_df.select("msg_offset", "prediction"))
    )


def test_invalid_job_logs_error_and_returns_nonzero_exit_code(spark, tmp_path, caplog):
    assert (
        main(
            ["train", "--table", f"{tmp_path}/none", "--model", f"{tmp_path}/model"],
            spark,
        )
        == 1
    )
    assert "no listing" in caplog.text
    assert (
        main(
            [
                "plan",
                "quality_report",
                "--data",
                str(tmp_path),
                "--run-date",
                "2025-01-01",
            ],
            spark,
        )
        == 1
    )
    assert "takes no run_date" in caplog.text


def test_uri_scheme_selects_topic_and_table_backend(spark, monkeypatch):
    topic = open_topic(spark, "kafka://one.example:9092,two.example:9092/requests")
    assert (topic.name, topic.options) == (
        "requests",
        {"kafka.bootstrap.servers": "one.example:9092,two.example:9092"},
    )
    monkeypatch.delenv("FLATWORTH_DB_URL", raising=False)
    with pytest.raises(ConfigurationError, match="FLATWORTH_DB_URL"):
        open_listings(spark, "db:stage.listings")
