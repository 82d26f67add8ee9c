"""Test tiled correlation searches and factor loadings against the full NumPy correlation matrix."""

import numpy as np
import pyarrow as pa
import pytest

from barmill.operators import correlation
from barmill.operators.blocks import ClusteredBlocks
from barmill.operators.series import as_lists, market_factor_loadings
from barmill.plans import correlation as plans
from tests.compare import assert_matches_sql, assert_same_rows, run_sql


@pytest.fixture(scope="module")
def market(spark):
    """Synthetic series: a third near-duplicates, a correlated chain, a few identical, mostly noise."""
    rng = np.random.default_rng(5)
    noise = rng.standard_normal((150, 40))
    angles = np.arange(12)[:, None] * 0.3
    chain = np.cos(angles) * noise[1] + np.sin(angles) * noise[2]
    values = np.vstack(
        [noise[0] + 0.3 * noise[3:53], chain, noise[[53] * 8], noise[70:]]
    )
    values = rng.permutation(values - values.mean(axis=1, keepdims=True))
    vectors = values / np.linalg.norm(values, axis=1, keepdims=True)
    isins = [f"S{number:03}" for number in range(len(values))]
    series = spark.createDataFrame(
        pa.table({"isin": isins, "vector": as_lists(vectors)})
    )
    return series, isins, np.corrcoef(values)


@pytest.fixture(params=[correlation.TILE_SIZE, 5])
def tile_size(request, monkeypatch):
    """Patch TILE_SIZE to cover both single-tile and multi-tile blocks."""
    monkeypatch.setattr(correlation, "TILE_SIZE", request.param)


def compute_pca_loadings(matrix: np.ndarray) -> tuple[list[float], float]:
    eigenvalues, eigenvectors = np.linalg.eigh(matrix)
    first_component = eigenvectors[:, -1] * np.sign(eigenvectors[:, -1].sum())
    return (first_component * np.sqrt(eigenvalues[-1])).tolist(), float(
        eigenvalues[-1] / len(matrix)
    )


@pytest.mark.parametrize("block_size", [12, 4096])
def test_correlated_peers_match_numpy(market, block_size, tile_size):
    series, isins, matrix = market
    expected = []
    for i, isin in enumerate(isins):
        peers = sorted(
            set(range(len(isins))) - {i}, key=lambda j: (-round(matrix[i, j], 11), j)
        )
        expected += [
            (isin, rank, isins[j], matrix[i, j]) for rank, j in enumerate(peers[:5], 1)
        ]
    assert_same_rows(
        correlation.find_correlated_peers(series, block_size=block_size), expected
    )


def test_clustering_prunes_most_block_pairs_without_losing_peers(spark):
    rng = np.random.default_rng(8)
    values = np.repeat(rng.standard_normal((20, 40)), 30, axis=0)
    values += 0.2 * rng.standard_normal((600, 40))
    vectors = values / np.linalg.norm(values, axis=1, keepdims=True)
    isins = [f"S{number:03}" for number in range(600)]
    series = spark.createDataFrame(
        pa.table({"isin": isins, "vector": as_lists(vectors)})
    )
    blocks = ClusteredBlocks(series, block_size=30)
    for thresholds in (
        0.9,
        blocks.measure_each(lambda block: correlation._min_top_k_correlation(block, 5)),
    ):
        assert (
            blocks.facing(thresholds).select("block", "facing").distinct().count()
            <= 20 * 20 / 10
        )
    top_peers = np.argsort(-vectors @ vectors.T)[:, 1:6]
    expected = [
        (isin, isins[peer]) for isin, peers in zip(isins, top_peers) for peer in peers
    ]
    actual = correlation.find_correlated_peers(series, block_size=30)
    assert_same_rows(actual.select("isin", "peer_isin"), expected)


def test_fewer_series_than_requested_peers(market):
    assert correlation.find_correlated_peers(market[0].limit(3)).count() == 6
    assert correlation.find_correlated_peers(market[0].limit(1)).count() == 0


@pytest.mark.parametrize("block_size", [12, 4096])
def test_comovement_groups_match_connected_components(market, block_size, tile_size):
    series, isins, matrix = market
    adjacency = matrix >= 0.9
    reachability = np.linalg.matrix_power(adjacency, len(isins))
    assert (reachability != adjacency).any()
    expected = [
        (
            isin,
            isins[reachability[i].argmax()],
            int(reachability[i].sum()),
            int(adjacency[i].sum()) - 1,
        )
        for i, isin in enumerate(isins)
    ]
    assert_same_rows(
        correlation.find_comovement_groups(series, block_size=block_size), expected
    )


@pytest.mark.parametrize("sizes", [{}, {"bucket_size": 2, "block_size": 10}])
def test_lsh_pairs_are_correct_and_unique_with_high_recall(market, sizes, tile_size):
    series, isins, matrix = market
    expected = {
        (isins[i], isins[j]): matrix[i, j]
        for i, j in np.argwhere(np.triu(matrix, 1) >= 0.9)
    }
    actual = correlation.find_correlated_pairs(series, **sizes).collect()
    assert len({row[:2] for row in actual}) == len(actual) >= 0.98 * len(expected)
    assert all(
        row.correlation == pytest.approx(expected[row[:2]], abs=1e-9) for row in actual
    )
    assert_same_rows(
        correlation.find_correlated_pairs(series.repartition(3), **sizes), actual
    )


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_lsh_finds_all_pairs_in_small_dataset(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    pairs = plans.approx_correlated_pairs(spark, data_dir)
    assert_matches_sql(pairs, plans.ALL_CORRELATED_PAIRS_SQL, data_dir)


@pytest.mark.parametrize("directions", [2, 16, 128])
def test_factor_loadings_from_many_partitions(market, directions):
    series, isins, matrix = market
    loadings, variance_ratio = compute_pca_loadings(matrix)
    expected = [
        (isin, loading, variance_ratio) for isin, loading in zip(isins, loadings)
    ]
    assert_same_rows(
        market_factor_loadings(series.repartition(7), directions), expected
    )


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_factor_loadings_from_bars(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    pairs = run_sql(plans.CORRELATIONS_SQL, data_dir).to_pandas()
    matrix = pairs.pivot(index="isin", columns="peer_isin", values="correlation")
    loadings, variance_ratio = compute_pca_loadings(matrix.to_numpy())
    expected = [
        (isin, loading, variance_ratio) for isin, loading in zip(matrix.index, loadings)
    ]
    assert_same_rows(plans.market_factor_loadings(spark, data_dir), expected)
