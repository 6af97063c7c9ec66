import os
import tempfile

from starmart.cli import main


def test_dataset_command_writes_parquet(spark, tiny_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="starmart-cli-"), "temporal")
    assert main(["dataset", "--sources", tiny_dir, "--name", "ratings_temporal", "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_unknown_dataset_is_refused(spark, tiny_dir):
    assert main(["dataset", "--sources", tiny_dir, "--name", "no_such_dataset"]) == 2
