"""Risk reports share one model table for as long as its inputs stay the same."""

from __future__ import annotations

import shutil

from tests.conftest import sf_dir
from volatix.plans.report import stored_model_table


def test_model_table_is_built_once_for_the_same_files(spark, tmp_path):
    for table in ("coin_snapshot", "coin_history", "coin_metrics"):
        shutil.copyfile(f"{sf_dir('sf0.001')}/{table}.parquet", tmp_path / f"{table}.parquet")
    first = stored_model_table(spark, str(tmp_path))
    assert stored_model_table(spark, str(tmp_path)).inputFiles() == first.inputFiles()
    shutil.copyfile(f"{sf_dir('sf0.01')}/coin_snapshot.parquet", tmp_path / "coin_snapshot.parquet")
    other = stored_model_table(spark, str(tmp_path))
    assert set(other.inputFiles()).isdisjoint(first.inputFiles())
    assert first.count() > 0 and sorted(first.dtypes) == sorted(other.dtypes)
