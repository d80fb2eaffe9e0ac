"""Tests that held-out rows do not leak into training.

Each test scales the durations of the held-out rows, which preserves their labels, and expects identical trees.
"""

import shutil
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from slipcast.functions.effort import EFFORT_COLS
from slipcast.models import fitting
from slipcast.plans import forecasting, linking_sql, sampling, training
from tests.support import run_sql


def copy_with_altered_totals(folder, row_keys, destination):
    facts = run_sql(
        f"SELECT cod_issue, cod_version, cod_project FROM ({linking_sql.ISSUE_FACTS})",
        folder,
    )[1]
    altered_ids = pa.array([issue for issue, *keys in facts if tuple(keys) in row_keys])
    shutil.copytree(folder, destination, copy_function=shutil.copyfile)
    issues = pq.read_table(destination / "tb_issue.parquet")
    for col_name in EFFORT_COLS:
        scaled = pc.multiply(
            issues[col_name],
            pc.if_else(pc.is_in(issues["cod_issue"], altered_ids), 7, 1),
        )
        issues = issues.set_column(
            issues.column_names.index(col_name), col_name, scaled
        )
    pq.write_table(issues, destination / "tb_issue.parquet")
    return str(destination)


@pytest.fixture
def trees_of(spark, monkeypatch):
    """Provide a function that runs a job with three trees per model and returns each fitted model's nodes in order."""
    fitted_models = {}

    def make_fit_spy(fit_fn):
        def fit_spy(data, fit_specs):
            models = dict(
                fit_fn(
                    data,
                    [
                        (replace(params, n_estimators=3), weights)
                        for params, weights in fit_specs
                    ],
                )
            )
            fitted_models.update(models)
            return models.items()

        return fit_spy

    def run_job(job, folder):
        job(spark, folder)
        return [fitted_models[index].nodes for index in sorted(fitted_models)]

    for name in ("fit_boosters", "fit_forests"):
        monkeypatch.setattr(fitting, name, make_fit_spy(getattr(fitting, name)))
    return run_job


@pytest.mark.parametrize(
    "job", [training.gradient_boosting, training.weighted_boosting]
)
def test_held_out_rows_do_not_affect_trees(
    spark, small_folder, tmp_path, trees_of, job
):
    test_keys = {
        row[:2]
        for row in sampling.stratified_split(spark, small_folder)
        .filter("subset = 'test'")
        .collect()
    }
    altered_folder = copy_with_altered_totals(
        small_folder, test_keys, tmp_path / "tables"
    )
    assert np.array_equal(*trees_of(job, small_folder), *trees_of(job, altered_folder))


def test_fold_affects_all_models_except_its_own(
    spark, small_folder, tmp_path, trees_of
):
    fold_keys = {
        row[:2]
        for row in sampling.stratified_folds(spark, small_folder)
        .filter("fold = 2")
        .collect()
    }
    folders = small_folder, copy_with_altered_totals(
        small_folder, fold_keys, tmp_path / "tables"
    )
    before, after = (
        trees_of(training.out_of_fold_predictions, folder) for folder in folders
    )
    assert list(map(np.array_equal, before, after)) == [
        False,
        False,
        True,
        False,
        False,
    ]


def test_year_affects_only_models_for_later_years(small_folder, tmp_path, trees_of):
    sql = f"""SELECT cod_version, f.cod_project FROM ({linking_sql.PROJECT_FACTS}) f JOIN tb_version USING (cod_version)
              QUALIFY dense_rank() OVER (ORDER BY year(release_date) DESC NULLS LAST) = 2"""
    folders = small_folder, copy_with_altered_totals(
        small_folder, set(run_sql(sql, small_folder)[1]), tmp_path / "tables"
    )
    *earlier_equal, last_equal = map(
        np.array_equal,
        *(trees_of(forecasting.yearly_backtest, folder) for folder in folders),
    )
    assert earlier_equal and all(earlier_equal) and not last_equal
