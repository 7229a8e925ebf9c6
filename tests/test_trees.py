"""Tests that boosted tree training matches Spark ML while storing only a few bytes per row."""

import gc
import itertools
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressor

from routebeat.demand import bins, boosting, trees
from routebeat.demand.boosting import TreeSettings
from routebeat.demand.features import FEATURES, TARGET, with_label
from routebeat.workspace import prepare_checkpoints

N_ROWS = 6000


@pytest.fixture(scope="module")
def days(spark):
    """Return synthetic labeled route-day rows."""
    df = spark.range(0, N_ROWS, 1, 2).selectExpr(
        "id AS feed_id",
        "if(id % 9 = 0, NULL, 'r') AS route_id",
        "date'2025-07-01' AS data",
        "bigint(600 * pow(rand(10), 2)) AS n_viagens",
        "int(id % 7 + 1) AS iso_dia_semana",
        "int(id % 12 + 1) AS mes",
        "int(id % 7 >= 5) AS fim_de_semana",
        "round(greatest(0D, 150 * rand(20) - 90), 1) AS precipitacao_total_mm",
        "45 * rand(30) - 5 AS temperatura_media_c",
    )
    return with_label(
        df.selectExpr("*", "int(precipitacao_total_mm > 0) AS choveu")
    ).checkpoint()


@pytest.fixture
def blocks_by_tree(monkeypatch):
    """Capture the blocks used to train each tree."""
    captured_blocks = []

    def spy_grow(blocks, encoding, max_depth, grow=trees._grow):
        captured_blocks.append(blocks.collect())
        return grow(blocks, encoding, max_depth)

    monkeypatch.setattr(trees, "_grow", spy_grow)
    return captured_blocks


@pytest.mark.parametrize(
    ("n_trees", "max_depth", "max_bins"), [(4, 6, 256), (2, 9, 300), (2, 2, 4)]
)
def test_trees_match_spark_ml(days, n_trees, max_depth, max_bins):
    settings = TreeSettings(
        n_trees=n_trees,
        max_depth=max_depth,
        max_bins=max_bins,
        subsample=1.0,
        n_partitions=2,
    )
    examples = boosting.build_training_examples(days, 2)
    expected = GBTRegressor(maxIter=n_trees, maxDepth=max_depth, maxBins=max_bins).fit(
        examples
    )
    actual = boosting.fit_trees(days, settings).pipeline.stages[1]

    def get_predictions(model):
        return [
            row.prediction
            for row in model.transform(examples).select("prediction").collect()
        ]

    def get_importances(model):
        """Return feature importances, summing the two rain features since either separates dry from rainy days."""
        *others, precipitation, temperature, rain_flag = (
            model.featureImportances.toArray()
        )
        return [*others, temperature, precipitation + rain_flag]

    assert get_predictions(actual) == pytest.approx(get_predictions(expected), abs=1e-3)
    assert get_importances(actual) == pytest.approx(get_importances(expected), abs=1e-4)


def test_each_tree_resamples_all_rows_from_compact_blocks(
    days, blocks_by_tree, monkeypatch
):
    monkeypatch.setattr(bins, "BLOCK_ROWS", 1000)
    model = boosting.fit_trees(
        days, TreeSettings(n_trees=2, max_depth=1, n_partitions=2)
    ).pipeline.stages[1]
    assert len(blocks_by_tree) == model.getNumTrees == 2
    first, second = (
        np.hstack(
            [
                np.unpackbits(sample_mask, count=len(residuals))
                for _, _, residuals, sample_mask in blocks
            ]
        )
        for blocks in blocks_by_tree
    )
    assert len(first) == len(second) == N_ROWS
    assert (first.mean(), second.mean(), (first & second).mean()) == pytest.approx(
        (0.9, 0.9, 0.81), abs=0.02
    )
    assert (
        sum(array.nbytes for _, *arrays in blocks_by_tree[1] for array in arrays)
        < 10 * N_ROWS
    )


def test_fit_is_independent_of_task_count(days, monkeypatch):
    def fit_with_task_count(n_tasks):
        monkeypatch.setattr(bins, "task_count", lambda *args: n_tasks)
        return (
            boosting.fit_trees(days, TreeSettings(n_trees=2))
            .pipeline.stages[1]
            .toDebugString.partition("\n")[2]
        )

    assert fit_with_task_count(1) == fit_with_task_count(3)


def test_constant_labels_produce_no_splits(days):
    constant_label_df = days.selectExpr(f"* EXCEPT ({TARGET})", f"12.3D AS {TARGET}")
    pipeline = boosting.fit_trees(
        constant_label_df, TreeSettings(n_trees=2, n_partitions=2)
    ).pipeline
    assert boosting.importances(pipeline) == dict.fromkeys(FEATURES, 0)
    assert boosting.predict(
        pipeline, constant_label_df
    ).first().prediction == pytest.approx(12.3)


def test_fit_leaves_no_checkpoints(spark, days):
    prepare_checkpoints(spark)
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    before = set(checkpoint_dir.iterdir())
    boosting.fit_trees(days, TreeSettings(n_trees=12, max_depth=1, n_partitions=2))
    assert set(checkpoint_dir.iterdir()) == before


def test_training_pass_limits_gc_tracked_objects_on_workers(days, monkeypatch):
    n_over_limit = days.sparkSession.sparkContext.accumulator(0)

    def spy_box_totals(*args, box_totals=trees.box_totals):
        n_over_limit.add(len(gc.get_objects()) > 20_000)
        return box_totals(*args)

    monkeypatch.setattr(trees, "box_totals", spy_box_totals)
    boosting.fit_trees(days, TreeSettings(n_trees=1, max_depth=3, n_partitions=2))
    assert n_over_limit.value == 0


def test_large_leaf_avoids_per_row_lookups(days, monkeypatch):
    n_lookups = days.sparkSession.sparkContext.accumulator(0)

    def spy_box_bits(codes, mask, box_bits=bins._box_bits):
        n_lookups.add(codes.shape[1])
        return box_bits(codes, mask)

    monkeypatch.setattr(bins, "_box_bits", spy_box_bits)
    skewed_label_df = days.selectExpr(
        f"* EXCEPT ({TARGET})", f"if(n_viagens > 580, 1000D, 0D) AS {TARGET}"
    )
    boosting.fit_trees(
        skewed_label_df, TreeSettings(n_trees=2, max_depth=2, n_partitions=2)
    )
    assert 0 < n_lookups.value < N_ROWS


@pytest.mark.parametrize("sizes", [(256, 7, 9, 2, 2), (16, 1, 16, 300), (2, 128, 1, 5)])
def test_bounds_check_selects_exactly_the_rows_within_bin_ranges(sizes):
    rng = np.random.default_rng(1)
    encoding = bins.BinEncoding([np.arange(size - 1) + 0.5 for size in sizes])
    values = rng.integers(sizes, size=(N_ROWS, len(sizes)))
    codes = encoding.encode(values)
    for _ in range(200):
        lower, upper = np.sort(rng.integers(sizes, size=(2, len(sizes))), axis=0)
        unbounded_below, unbounded_above = rng.random((2, len(sizes))) < 0.6
        lower = np.where(unbounded_below, 0, lower)
        upper = np.where(unbounded_above, np.subtract(sizes, 1), upper)
        bin_ranges = tuple(map(range, lower, upper + 1))
        expected = ((lower <= values) & (values <= upper)).all(axis=1)
        assert np.array_equal(
            bins._within_bounds(codes, encoding.bounds(bin_ranges)), expected
        )


@pytest.fixture(scope="module")
def shared_days(days):
    """Return synthetic route-days in groups of 50 with equal calendar and weather features; some also share supply."""
    df = days.selectExpr(
        f"* EXCEPT (precipitacao_total_mm, temperatura_media_c, choveu, {TARGET})",
        "if(feed_id % 3 = 0, feed_id % 84 / 2, 0D) AS precipitacao_total_mm",
        "feed_id % 84 * 37 % 41 - 5D AS temperatura_media_c",
        "int(feed_id % 3 = 0) AS choveu",
    )
    return with_label(df.filter("feed_id < 84 * 50")).checkpoint()


def fit_and_describe_trees(df, settings):
    return (
        boosting.fit_trees(df, settings)
        .pipeline.stages[1]
        .toDebugString.partition("\n")[2]
    )


def test_tree_level_scans_aggregated_cells_instead_of_rows(shared_days, monkeypatch):
    n_scanned = shared_days.sparkSession.sparkContext.accumulator(0)

    def spy_box_totals(samples, *args, box_totals=trees.box_totals):
        samples = list(samples)
        n_scanned.add(sum(len(residuals) for *_, residuals, _ in samples))
        return box_totals(samples, *args)

    monkeypatch.setattr(trees, "box_totals", spy_box_totals)
    low_cardinality_df = shared_days.selectExpr(
        "* EXCEPT (n_viagens)", "n_viagens div 200 AS n_viagens"
    )
    fit = boosting.fit_trees(
        low_cardinality_df, TreeSettings(n_trees=1, max_depth=2, n_partitions=2)
    )
    assert 0 < n_scanned.value < fit.n_train / 5


@pytest.mark.parametrize(("max_depth", "max_bins"), [(9, 300), (3, 2)])
def test_aggregating_rows_into_cells_does_not_change_trees(
    shared_days, monkeypatch, max_depth, max_bins
):
    settings = TreeSettings(
        n_trees=2, max_depth=max_depth, max_bins=max_bins, n_partitions=2
    )
    monkeypatch.setattr(bins, "SLICES_PER_POOL", 2)
    trees_from_cells = fit_and_describe_trees(shared_days, settings)
    monkeypatch.setattr(bins, "grouped", np.copy)
    assert trees_from_cells == fit_and_describe_trees(shared_days, settings)


def test_subsampling_is_determined_by_original_row_position(
    shared_days, blocks_by_tree, monkeypatch
):
    sizes = {"BLOCK_ROWS": 300, "SLICES_PER_POOL": 4, "PARTITIONS_PER_POOL": 2}
    for name, size in sizes.items():
        monkeypatch.setattr(bins, name, size)
    monkeypatch.setattr(trees, "TREES_PER_DRAW", 2)
    monkeypatch.setattr(trees, "corrected", lambda codes, residuals, *args: residuals)
    unique_label_df = shared_days.selectExpr(
        f"* EXCEPT ({TARGET})", f"double(feed_id) AS {TARGET}"
    )
    boosting.fit_trees(
        unique_label_df, TreeSettings(n_trees=3, max_depth=1, n_partitions=3)
    )
    partitions = (
        boosting.build_training_examples(unique_label_df, 3)
        .select("label")
        .rdd.glom()
        .collect()
    )
    assert len(blocks_by_tree) == 3
    for tree_idx, blocks in enumerate(blocks_by_tree):
        expected, actual = [], []
        for partition_idx, rows in enumerate(partitions):
            for block_idx, block in enumerate(
                itertools.batched(rows, sizes["BLOCK_ROWS"])
            ):
                draws = np.random.default_rng(
                    [42, tree_idx, partition_idx, block_idx]
                ).random(len(block), np.float32)
                expected += zip((row.label for row in block), draws < 0.9)
        for _, _, labels, sample_masks in blocks:
            actual += zip(labels, np.unpackbits(sample_masks[0]))
        assert sorted(actual) == sorted(expected)


def test_rows_with_identical_features_are_balanced_across_partitions(shared_days):
    constant_df = shared_days.selectExpr(
        *boosting.ROW_KEY, TARGET, *(f"0 AS {feature}" for feature in FEATURES)
    )
    layout = bins.BlockLayout(
        boosting.build_training_examples(constant_df, 2),
        bins.BinEncoding([[]] * len(FEATURES)),
    )
    row_counts = layout.blocks.mapPartitions(
        lambda blocks: [sum(len(residuals) for _, _, residuals, _ in blocks)]
    ).collect()
    layout.release()
    assert row_counts == pytest.approx(
        [constant_df.count() / len(row_counts)] * len(row_counts), rel=0.05
    )
