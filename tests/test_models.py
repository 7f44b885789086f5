"""Tests for estimators and models: brute-force baselines, holdout accuracy and look-ahead bias."""

import json
import math
from collections import defaultdict
from datetime import date

import numpy as np
import pyarrow.parquet as pq
import pytest
from macroloom.plans import regional, research
from macroloom.sources.output import Output
from macroloom.sql import get_job_sql
from tests.comparison import connect_duckdb
from tests.tables import write_tables, listed, collect_sorted_rows, make_version


def compute_standardized_changes(data_dir: str) -> tuple[list[str], np.ndarray]:
    query = get_job_sql(research.common_factor_index, "complete_monthly_values")
    rows = connect_duckdb(data_dir).execute(query).fetchall()
    changes = {
        series_id: np.diff(values)
        for series_id, values in rows
        if np.diff(values).std(ddof=1) > 1e-6
    }
    return list(changes), np.array(
        [(c - c.mean()) / c.std(ddof=1) for c in changes.values()]
    )


def write_tables_with_corrupted_future(
    sample_dir: str, output_dir, cutoff_date: date
) -> str:
    """Copy the sample tables, corrupting every value published on or after `cutoff_date`."""
    tables = {
        name: pq.read_table(f"{sample_dir}/{name}.parquet").to_pylist()
        for name in ("observations", "series_catalog", "series_tags")
    }
    for row in tables["observations"]:
        if row["realtime_start"] >= cutoff_date:
            row["value"] = str(1 + row["row_id"] % 977)
    return write_tables(output_dir, **tables)


def test_common_factor_matches_first_singular_vector(spark, sample_dir, tmp_path):
    series_ids, changes = compute_standardized_changes(sample_dir)
    _, singular_values, right_vectors = np.linalg.svd(changes)
    factor = right_vectors[0] * np.sign(
        right_vectors[0][np.abs(right_vectors[0]).argmax()]
    )
    index_rows = collect_sorted_rows(
        research.common_factor_index(spark, sample_dir, tmp_path)
    )
    assert [row[1] for row in index_rows] == pytest.approx(factor, abs=1e-9)
    assert index_rows[-1][0] == date(2023, 12, 1)
    assert index_rows[0][2:] == (
        len(series_ids),
        pytest.approx(singular_values[0] ** 2 / 23 / len(series_ids)),
    )
    loadings = dict(
        collect_sorted_rows(Output(spark, tmp_path).table("factor_loadings").read())
    )
    assert loadings == pytest.approx(
        dict(zip(series_ids, changes @ factor / math.sqrt(23)))
    )


def test_approximate_neighbours_are_exact_for_small_input(spark, sample_dir):
    series_ids, changes = compute_standardized_changes(sample_dir)
    corr_matrix = np.corrcoef(changes) - 3 * np.eye(len(series_ids))
    neighbours = collect_sorted_rows(
        research.correlated_series_approx(spark, sample_dir)
    )
    assert [row[3] for row in neighbours] == pytest.approx(
        -np.sort(-corr_matrix)[:, :5].ravel()
    )
    assert [row[3] for row in neighbours] == pytest.approx(
        [
            corr_matrix[series_ids.index(row[0]), series_ids.index(row[2])]
            for row in neighbours
        ]
    )


def test_backtest_recovers_noiseless_ar1_coefficients(spark, tmp_path):
    level, change, rows = 0.0, 40.0, []
    for month in range(40):
        change = 1 - 0.9 * change
        level += change
        obs_date = date(2020 + month // 12, month % 12 + 1, 1)
        rows.append(
            make_version(
                month, "S", str(obs_date), level, str(obs_date.replace(day=28))
            )
        )
    data_dir = write_tables(tmp_path, observations=rows, series_catalog=[listed("S")])
    [row] = research.realtime_forecast_backtest(
        spark, data_dir, tmp_path / "out", origins="2021-06-30,2022-12-31"
    ).collect()
    assert (row.target_date, row.train_count, row.forecast) == (
        date(2023, 1, 1),
        34,
        pytest.approx(row.actual),
    )
    output = Output(spark, tmp_path / "out")
    assert collect_sorted_rows(
        output.table("backtest_fits").read(), "intercept", "slope"
    ) == [pytest.approx((1, -0.9))]
    assert collect_sorted_rows(
        output.table("backtest_errors").read(), "model_rmse"
    ) == [pytest.approx((0,), abs=1e-9)]


def test_spatial_lag_model_recovers_known_spillovers(spark, tmp_path):
    rng = np.random.default_rng(4)
    grid_configs = {
        "state": (6, {"none": 0.0, "strong": 0.6, "rivals": -0.4}),
        "bea": (2, {"all_touch": 0.5}),
    }
    shapes, values = [], []
    for region_type, (grid_size, rho_by_group) in grid_configs.items():
        cells = [(x, y) for x in range(grid_size) for y in range(grid_size)]
        for x, y in [*cells, (50, 50)]:
            ring = [[x, y], [x + 1, y], [x + 1, y + 1], [x, y + 1], [x, y]]
            geometry = json.dumps({"type": "Polygon", "coordinates": [ring]})
            shapes.append(
                {
                    "shape_id": len(shapes),
                    "region_type": region_type,
                    "name": f"{x},{y}",
                    "geometry_json": geometry,
                }
            )
        adjacency = np.array(
            [[0 < max(abs(x - u), abs(y - v)) <= 1 for u, v in cells] for x, y in cells]
        )
        for group, rho in rho_by_group.items():
            spatial_multiplier = np.linalg.inv(
                np.eye(len(cells))
                - rho * adjacency / adjacency.sum(axis=1, keepdims=True)
            )
            levels = defaultdict(lambda: 100.0)
            for year in range(1900, 2021):
                growth_rates = [
                    *spatial_multiplier @ rng.normal(rng.normal(0, 5), 2, len(cells)),
                    1,
                ]
                for (x, y), rate in zip([*cells, (50, 50)], growth_rates):
                    levels[x, y] *= math.exp(rate / 100)
                    entry = {
                        "series_group": group,
                        "region_type": region_type,
                        "region_name": f"{x},{y}",
                    }
                    values.append(
                        entry
                        | {
                            "row_id": len(values),
                            "obs_date": date(year, 1, 1),
                            "value": str(levels[x, y]),
                        }
                    )
    fits = {
        row.series_group: row
        for row in regional.spatial_lag_model(
            spark, write_tables(tmp_path, region_shapes=shapes, regional_values=values)
        ).collect()
    }
    for group, rho in grid_configs["state"][1].items():
        fit = fits[group]
        assert (fit.period_count, fit.observation_count) == (120, 120 * 36)
        assert abs(fit.rho - rho) < 3 * fit.std_error < 0.12
        assert fit.residual_sd == pytest.approx(2, rel=0.05)
    assert fits["all_touch"].rho is None
