from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from walletwatch.session import (
    CHECKPOINT_SETTING,
    discarding_intermediates,
    map_concurrently,
    materialize,
    scratch_location,
)


def get_input_files(df) -> list[Path]:
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    paths = get_input_files(materialize(spark.range(3)))
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert paths and all(
        path.is_relative_to(urlparse(checkpoint_dir).path) for path in paths
    )


def test_context_manager_deletes_only_its_own_intermediates(spark):
    outer_df = materialize(spark.range(3))
    with discarding_intermediates(spark):
        inner_dfs = map_concurrently(spark, materialize, [outer_df, outer_df])
        paths = [path for df in inner_dfs for path in get_input_files(df)]
        assert paths and all(path.exists() for path in paths)
    assert not any(path.exists() for path in paths)
    assert outer_df.count() == 3


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        scratch_location(SimpleNamespace(sparkContext=context, conf={}), "output")
