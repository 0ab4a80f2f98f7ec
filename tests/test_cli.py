"""End-to-end tests for store operations and queries run through the CLI."""

import shutil

import pytest

from hirelens.cli import main
from hirelens.plans.current_adverts import CURRENT_ADVERTS
from hirelens.sources.store import POSTINGS
from hirelens.streaming.daily_counts import DAILY_COUNTS
from tests.comparing import collect_sorted_tuples
from tests.tables import make_arrival, make_crawl_tables


def test_compacted_and_consolidated_stores_produce_same_dashboard(
    spark, data_root, tmp_path
):
    data_args = ["--data", str(data_root / "sf0.001")]
    panels = []
    for name, maintenance_command in (
        ("whole", "consolidate"),
        ("compacted", "compact"),
    ):
        store_args = ["--store", str(tmp_path / name)]
        output_path = str(tmp_path / f"{name}-panels")
        main(["migrate", *data_args, *store_args])
        main([maintenance_command, *store_args])
        main(["daily-load", *data_args, *store_args])
        main(
            [
                "dashboard",
                *data_args,
                *store_args,
                "--country",
                "All Countries",
                "--output",
                output_path,
            ]
        )
        panels.append(collect_sorted_tuples(spark.read.parquet(output_path)))
    assert panels[0] == panels[1]


def test_runs_query_by_name(spark, sample_dir, capsys):
    main(["query", "--name", "top_companies", "--data", sample_dir, "--rows", "3"])
    assert "only showing top 3 rows" in capsys.readouterr().out


def test_publish_fails_when_store_is_missing(sample_dir, store, warehouse):
    path_args = [
        "--data",
        sample_dir,
        "--store",
        store.path,
        "--target",
        warehouse.path,
    ]
    with pytest.raises(SystemExit, match="no posting store"):
        main(["publish-dashboard", *path_args])


def test_unknown_crawl_error_includes_crawl_id(sample_dir, store):
    with pytest.raises(SystemExit, match=r"not daily crawls: \[7\]"):
        main(
            ["daily-load", "--data", sample_dir, "--store", store.path, "--crawls", "7"]
        )


def test_unknown_query_error_lists_available_queries(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--name", "top_pets", "--data", "anywhere"])
    assert "top_companies" in capsys.readouterr().err
