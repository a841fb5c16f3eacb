"""Where intermediate tables go when no checkpoint folder is set."""

import pytest

from basketry.sources.scratch import default_checkpoint_dir


def test_default_checkpoint_folder():
    assert default_checkpoint_dir("local[8]", "file:/home/ann/spark-warehouse") == "file:/home/ann/spark-warehouse/checkpoints"
    assert default_checkpoint_dir("yarn", "hdfs://shop/warehouse/") == "hdfs://shop/warehouse/checkpoints"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        default_checkpoint_dir("yarn", "file:/home/ann/spark-warehouse")
