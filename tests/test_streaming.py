"""Tests that compare micro-batch streaming output with batch results across restarts, crashes and replays."""

import os
import random
from collections import Counter
from datetime import UTC, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from basketmine import Threshold, derive_rules, frequent_itemsets
from basketmine.cli import main
from basketmine.plans.common import load_cart_baskets
from basketmine.sources import store
from basketmine.sources.tables import SCHEMAS, stream_table
from basketmine.streaming.assembly import BasketAssemblyStream
from basketmine.streaming.counts import CandidateCountStream, WordCountStream
from basketmine.streaming.pair_weights import PairWeights
from basketmine.streaming.pairs import (
    AmendedPairStream,
    DecayedPairStream,
    HeavyPairStream,
    SlidingPairStream,
)
from basketmine.streaming.rules import OfferStream, RuleStream
from tests.helpers import (
    make_arrow_table,
    make_basket_df,
    brute_force_pairs,
    make_candidate_df,
    make_df,
    collect_as_dict,
    measured_stages,
    random_baskets,
    rows,
)

MONDAY = datetime(2024, 1, 1, tzinfo=UTC)


def at(days=0, hours=0):
    return MONDAY + timedelta(days=days, hours=hours)


def make_cart(cart_id, skus, day=0, delay_hours=0):
    return (
        cart_id,
        None,
        None if skus is None else list(skus),
        None,
        at(day),
        at(day, delay_hours),
    )


@pytest.fixture
def land(spark, tmp_path):
    """Return a helper that writes batches to a table's landing directory and streams one file per micro-batch."""

    def write_and_stream_batches(table_name, *batches):
        landing_dir = tmp_path / table_name
        landing_dir.mkdir(exist_ok=True)
        for file_index, batch in enumerate(batches, len(list(landing_dir.iterdir()))):
            pq.write_table(
                make_arrow_table(batch, SCHEMAS[table_name]),
                landing_dir / f"{file_index}.parquet",
            )
            os.utime(landing_dir / f"{file_index}.parquet", (file_index, file_index))
        return stream_table(spark, str(landing_dir), table_name, files_per_batch=1)

    return write_and_stream_batches


@pytest.fixture
def folder(tmp_path, monkeypatch):
    """Return a job directory and configure the store to compact increments after every second batch."""
    monkeypatch.setattr(store, "MAX_INCREMENTS", 2)
    return str(tmp_path / "job")


def test_word_count_stream_resumes_after_restart(spark, land, folder, tmp_path):
    lines_df = land(
        "text_lines",
        [(1, "f", "a b a", at(5))],
        [(2, "f", None, at(9))],
        [(3, "f", "a", at(1))],
    )
    WordCountStream(spark, folder).catch_up(lines_df)
    land("text_lines", [(4, "f", "b", at(7))])
    assert main(["stream-word-count", str(tmp_path / "text_lines"), folder]) == 0
    expected = [("a", 3, datetime(2024, 1, 6)), ("b", 2, datetime(2024, 1, 8))]
    assert rows(WordCountStream(spark, folder).result()) == expected


@pytest.mark.parametrize("crashing_step", ["update", "_apply_once"])
def test_batch_is_applied_exactly_once_despite_crash_before_or_after_commit(
    spark, land, folder, crashing_step
):
    def make_job():
        return CandidateCountStream(
            spark, folder, make_candidate_df(spark, ["ab", "c"])
        )

    crashing_job = make_job()
    original_step = getattr(crashing_job, crashing_step)

    def run_step_then_crash(*args):
        original_step(*args)
        raise InterruptedError

    setattr(crashing_job, crashing_step, run_step_then_crash)
    with pytest.raises(StreamingQueryException):
        crashing_job.catch_up(
            land(
                "carts",
                [
                    make_cart(1, "abc"),
                    make_cart(1, "abc"),
                    make_cart(2, None),
                    make_cart(3, "ba", day=90),
                ],
            )
        )
    make_job().catch_up(
        land("carts", [make_cart(1, "abc"), make_cart(4, "ab", delay_hours=5000)])
    )
    first_day, later_day = at().date(), at(90).date()
    assert collect_as_dict(make_job().result()) == {
        (first_day, ("a", "b")): 2,
        (first_day, ("c",)): 1,
        (later_day, ("a", "b")): 1,
    }


def test_published_rules_are_exact_after_every_batch(spark, land, folder):
    all_baskets = []
    for batch in (
        ["ab"] * 3 + ["xy"],
        ["ab"] * 20 + ["xy"] * 3 + [""],
        ["xy"] * 90 + ["a"] * 30,
    ):
        carts = [
            make_cart(cart_id, skus)
            for cart_id, skus in enumerate(batch, len(all_baskets))
        ]
        all_baskets += batch
        job = RuleStream(spark, folder, 0.2, 0.6)
        job.catch_up(land("carts", [*carts, make_cart(0, "ab")]))
        expected_df = derive_rules(
            frequent_itemsets(make_basket_df(spark, all_baskets), Threshold(0.2)), 0.6
        )
        assert rows(job.store.read("rules")) == rows(expected_df)
    assert rows(job.store.read("rules"), "antecedent", "freq") == [
        (("x",), 94),
        (("y",), 94),
    ]


def test_support_floor_prevents_stall_on_large_cart_in_small_first_batch(
    spark, land, folder
):
    large_cart = make_cart(0, [f"item{i}" for i in range(200)])
    job = RuleStream(spark, folder, 0.2, 0.6, floor=2)
    job.catch_up(
        land(
            "carts",
            [large_cart],
            [make_cart(cart_id, "ab") for cart_id in range(1, 30)],
        )
    )
    assert rows(job.result(), "antecedent", "freq", "n_baskets") == [
        (("a",), 29, 30),
        (("b",), 29, 30),
    ]


def test_rules_are_pending_after_100_carts_and_exact_after_full_input(
    spark, land, folder, medium_tables
):
    table = pq.read_table(f"{medium_tables}/carts.parquet").sort_by("cart_id")
    carts = [tuple(row.values()) for row in table.to_pylist()]
    carts.insert(0, max(carts, key=lambda row: len(set(row[2] or []))))
    RuleStream(spark, folder, 0.01, 0.6).catch_up(land("carts", carts[:100]))
    job = RuleStream(spark, folder, 0.01, 0.6)
    assert job.store.properties["rules_pending"] and not job.store.has("rules")
    job.catch_up(land("carts", carts[100:]))
    expected_df = derive_rules(
        frequent_itemsets(load_cart_baskets(spark, medium_tables), Threshold(0.01)), 0.6
    )
    assert not job.store.properties["rules_pending"] and rows(
        job.store.read("rules")
    ) == rows(expected_df)


def test_pending_rules_are_derived_on_demand(spark, land, folder, monkeypatch):
    monkeypatch.setattr("basketmine.streaming.rules.MAX_SPLITS", 0)
    monkeypatch.setattr("basketmine.operators.two_pass.MAX_LOCAL_SETS", 10)
    monkeypatch.setattr("basketmine.jobs.incremental._SETS_PER_FAMILY", 2)
    job = RuleStream(spark, folder, 0.2, 0.6)
    job.catch_up(land("carts", [make_cart(0, "abcdef"), make_cart(1, "ab")]))
    itemsets_df = frequent_itemsets(
        make_basket_df(spark, ["abcdef", "ab"]), Threshold(0.2), method="fpgrowth"
    )
    assert job.store.names() == ["baskets", "families"] and rows(job.result()) == rows(
        derive_rules(itemsets_df, 0.6)
    )


def test_offer_stream_emits_one_row_per_cart(spark, land, folder):
    carts_df = land(
        "carts",
        [make_cart(1, "a"), make_cart(2, "ab"), make_cart(3, None)],
        [make_cart(1, "a"), make_cart(4, "abc")],
    )
    job = OfferStream(spark, folder)
    with pytest.raises(RuntimeError, match="publish"):
        job.catch_up(carts_df)
    rules = [(["a"], ["b"], 0.9), (["b"], ["c"], 0.5), (["a"], ["c"], 0.5)]
    job.publish(
        make_df(
            spark,
            rules,
            "antecedent array<string>, consequent array<string>, confidence double",
        )
    )
    job.catch_up(carts_df)
    no_offer = (None, None, None)
    assert rows(job.result()) == [
        (1, ("a",), "b", 0.9),
        (2, ("a",), "c", 0.5),
        (3, *no_offer),
        (4, *no_offer),
    ]


def test_windows_slide_weekly_and_drop_only_late_carts_regardless_of_arrival_order(
    spark, land, folder
):
    rng, delays = random.Random(91), [-3, 0, 48, 49]
    carts = [
        make_cart(i, skus, rng.randint(0, 70), rng.choice(delays))
        for i, skus in enumerate(random_baskets(91))
    ]
    events = sorted(carts * 2, key=lambda row: row[5])
    job = SlidingPairStream(spark, folder, Threshold(0.2, floor=2))
    job.catch_up(
        land("carts", [], events[41:141], events[141:150], events[150:], events[:41])
    )
    expected = {}
    for window_start in map(at, range(-21, 71, 7)):
        window_carts = [
            row
            for row in carts
            if window_start <= row[4] < window_start + timedelta(days=28)
        ]
        baskets = [
            row[2] for row in window_carts if row[5] - row[4] <= timedelta(hours=48)
        ]
        pair_counts = brute_force_pairs(baskets, max(2, len(baskets) / 5))
        expected |= {
            (window_start.date(), *pair, freq): freq / len(baskets)
            for pair, freq in pair_counts.items()
        }
    assert collect_as_dict(job.result()) == expected


def test_decayed_pairs_are_stored_after_every_batch_regardless_of_arrival_order(
    spark, land, folder, any_limits
):
    carts = [make_cart(day, skus, day) for day, skus in enumerate(random_baskets(92))]
    job, skus_by_day = DecayedPairStream(spark, folder, timedelta(days=14), 0.08), {}
    for batch in (carts[20:50], carts[45:], carts[:20]):
        job.catch_up(land("carts", [*batch, make_cart(-1, None, day=999)]))
        skus_by_day |= {day: skus for day, _, skus, *_ in batch}
        weights = Counter()
        for day, skus in skus_by_day.items():
            weights.update(
                dict.fromkeys(
                    brute_force_pairs([skus]), 0.5 ** ((max(skus_by_day) - day) / 14)
                )
            )
        total_weight = sum(
            0.5 ** ((max(skus_by_day) - day) / 14) for day in skus_by_day
        )
        expected = {
            pair: weight / total_weight
            for pair, weight in weights.items()
            if weight >= 0.08 * total_weight
        }
        assert collect_as_dict(
            job.store.read("pairs"), "item_a", "item_b", "decayed_support"
        ) == pytest.approx(expected)


def test_steady_stream_avoids_history_rescans_and_state_growth(spark, tmp_path):
    table_store = store.TableStore(spark, str(tmp_path))
    all_baskets = []
    rescan_sizes = []

    def make_weighted_df(baskets):
        return make_basket_df(spark, baskets).selectExpr(
            "0 AS window", "items", "1 AS weight"
        )

    def add_and_verify_batch(baskets, min_count):
        all_baskets.extend(baskets)
        with table_store.change():
            weights = PairWeights(
                table_store,
                lambda _: rescan_sizes.append(len(all_baskets))
                or make_weighted_df(all_baskets),
            )
            pairs_df = weights.add(make_weighted_df(baskets), {0: min_count})
        assert collect_as_dict(pairs_df.drop("window")) == brute_force_pairs(
            all_baskets, min_count
        )

    for batch_id in range(20):
        add_and_verify_batch(
            [["a", "b", f"rare{batch_id}-{i}"] for i in range(29)] + ["yz"],
            min_count=3 * (batch_id + 1),
        )
    assert (rescan_sizes, table_store.read("pair_weights").count()) == ([], 1)
    add_and_verify_batch(["yz"] * 50, min_count=65)
    add_and_verify_batch([], min_count=1)
    assert rescan_sizes == [650, 650]


def test_per_batch_io_does_not_grow_with_history(spark, tmp_path):
    def get_total_bytes_read():
        fs_stats = getattr(
            spark._jvm, "org.apache.hadoop.fs.FileSystem"
        ).getAllStatistics()
        return sum(stats.getBytesRead() for stats in fs_stats)

    job = DecayedPairStream(spark, str(tmp_path), timedelta(days=14), 0.2)
    bytes_read = []
    rows_written = []
    for day in range(20):
        carts = [
            make_cart(40 * day + i, ["a", "b", f"rare{day:02}-{i}"], day)
            for i in range(40)
        ]
        bytes_before = get_total_bytes_read()
        with job.store.change():
            job.update(job.prepare(make_df(spark, carts, SCHEMAS["carts"])))
        bytes_read.append(get_total_bytes_read() - bytes_before)
        written_files = max((tmp_path / "tables").iterdir()).rglob("*.parquet")
        rows_written.append(
            sum(pq.read_metadata(path).num_rows for path in written_files)
        )
    assert rows(job.result(), "item_a", "item_b") == [("a", "b")]
    assert (
        rows_written[-1] <= rows_written[1]
        and 0 < bytes_read[-1] <= 1.1 * bytes_read[1]
    )


def test_heavy_hitters_stay_within_error_bounds_and_rare_pairs_are_pruned(
    spark, land, folder
):
    baskets = [{*skus, f"rare{i}"} for i, skus in enumerate(random_baskets(93, 600))]
    for i in [*range(0, 450, 60), *range(545, 600)]:
        baskets[i] |= {"late", "riser"}
    carts = [make_cart(cart_id, skus) for cart_id, skus in enumerate(baskets)]
    job = HeavyPairStream(spark, folder, 0.1, error=0.02)
    job.catch_up(land("carts", carts[:10], carts[:250], carts[250:450], carts[450:]))
    exact_counts = brute_force_pairs(baskets)
    estimates = collect_as_dict(job.result())
    assert (
        ("late", "riser")
        in {pair for pair, count in exact_counts.items() if count >= 60}
        <= estimates.keys()
    )
    assert all(
        exact_counts[pair] >= 48 and 0 <= exact_counts[pair] - estimate <= 12
        for pair, estimate in estimates.items()
    )
    assert job.store.read("counts").count() < len(exact_counts) / 10


def test_amendments_retract_superseded_pairs(spark, land, folder, any_limits):
    def make_change(change_id, cart_id, skus, day, is_cancel=False):
        return (
            change_id,
            cart_id,
            is_cancel,
            None if skus is None else list(skus),
            at(day),
            at(),
        )

    first_batch = [
        make_change(1, 1, "cd", 5),
        make_change(2, 2, "ab", 5, is_cancel=True),
        make_change(3, 9, "cd", 1),
        make_change(8, 4, "c", 1),
    ]
    second_batch = [
        make_change(4, 1, "ab", 4),
        make_change(5, 3, None, 1),
        make_change(0, 2, "ab", 5),
        *first_batch,
    ]
    third_batch = [make_change(6, 2, "cdefghi", 6), make_change(7, 9, "cde", 1)]
    job = AmendedPairStream(spark, folder, Threshold(min_count=2))
    for _ in range(2):
        job.load(
            make_df(
                spark,
                [
                    make_cart(1, "abcdefg"),
                    make_cart(2, "ab"),
                    make_cart(3, "ab"),
                    make_cart(4, None),
                ],
                SCHEMAS["carts"],
            )
        )
    job.catch_up(land("cart_changes", first_batch, second_batch, third_batch))
    assert rows(job.result()) == [
        ("c", "d", 3, 4, 0.75),
        ("c", "e", 2, 4, 0.5),
        ("d", "e", 2, 4, 0.5),
    ]


@pytest.mark.parametrize("line_cuts", [(1, 3, 5, 7), (8, 8, 8, 8), (0, 0, 0, 0)])
def test_baskets_are_assembled_regardless_of_which_stream_leads(
    spark, land, folder, line_cuts
):
    def make_header(receipt_id, day, delay_hours=0):
        return receipt_id, 7, None, at(day), at(day, delay_hours)

    def make_line(receipt_id, line_no, sku, day, hours=0):
        return receipt_id, line_no, sku, 1, 1, at(day, hours)

    header_batches = [
        [make_header(1, 0), make_header(1, 0)],
        [make_header(2, 1, 49)],
        [make_header(3, 10)],
        [make_header(4, 30)],
        [make_header(5, 40)],
    ]
    if line_cuts[-1]:
        header_batches[-1].append(make_header(1, 0))
    lines = [
        make_line(1, 1, "a", 0),
        make_line(1, 1, "a", 0),
        make_line(4, 1, "early", 1),
        make_line(2, 1, "orphan", 1),
    ]
    lines += [
        make_line(1, 2, None, 0, 48),
        make_line(1, 3, "tardy", 0, 49),
        make_line(6, 1, "lost", 35),
        make_line(5, 1, "last", 40),
    ]
    line_batches = [
        lines[start:end] for start, end in zip((0, *line_cuts), (*line_cuts, 8))
    ]
    job = BasketAssemblyStream(spark, folder)
    job.catch_up(
        land("receipts", *header_batches), land("receipt_lines", *line_batches)
    )
    assert rows(job.result()) == [
        (1, 7, 2, ("a",)),
        (3, 7, 0, ()),
        (4, 7, 1, ("early",)),
        (5, 7, 1, ("last",)),
    ]
    rejection_reasons = collect_as_dict(
        job.set_aside(), "receipt_id", "line_no", "reason"
    )
    assert rejection_reasons == {
        (1, 3): "late",
        (2, None): "late",
        (2, 1): "no_header",
        (6, 1): "no_header",
    }
    assert rows(job.store.read("open").select("receipt_id").distinct()) == [(5,)]


def test_assembly_includes_on_time_rows_that_arrive_out_of_order(spark, land, folder):
    header_batches = [
        [(1, 7, None, at(0), at(0)), (3, 7, None, at(30), at(30))],
        [(2, 7, None, at(1), at(1))],
    ]
    first_batch = [
        (1, 1, "a", 1, 1, at(0)),
        (2, 1, "c", 1, 1, at(1)),
        (3, 1, "e", 1, 1, at(30)),
    ]
    second_batch = [
        first_batch[0],
        (1, 2, "b", 1, 1, at(0, 1)),
        (1, 3, "tardy", 1, 1, at(0, 49)),
        (2, 2, "d", 1, 1, at(1)),
    ]
    job = BasketAssemblyStream(spark, folder)
    job.catch_up(
        land("receipts", *header_batches),
        land("receipt_lines", first_batch, second_batch),
    )
    assert rows(job.result()) == [
        (1, 7, 2, ("a", "b")),
        (2, 7, 2, ("c", "d")),
        (3, 7, 1, ("e",)),
    ]
    assert rows(job.set_aside(), "receipt_id", "line_no", "reason") == [(1, 3, "late")]


def test_large_batch_is_assembled_with_bounded_task_size(spark, folder, small_tasks):
    timestamp_exprs = [
        "timestamp_seconds(id * 3600) bought_at",
        "timestamp_seconds(id * 3600) sent_at",
    ]
    headers_df = spark.range(5_000).selectExpr(
        "id receipt_id", "7L store_id", *timestamp_exprs
    )
    lines_df = headers_df.selectExpr(
        "*", "explode(array(1, 2, 3, 4)) line_no"
    ).selectExpr("*", "string(line_no) sku")
    job = BasketAssemblyStream(spark, folder)
    with measured_stages(spark) as stages, job.store.change():
        job.update(job.prepare(headers_df, lines_df))
    assert rows(job.result()) == [
        (receipt_id, 7, 4, tuple("1234")) for receipt_id in range(5_000)
    ]
    assert (
        max(stage.shuffleReadRecords() / stage.numTasks() for stage in stages) < 3_000
    )
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None
