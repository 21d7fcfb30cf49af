"""Where jobs write: the session's checkpoint folder, never a machine-local
fallback on a cluster."""

import pytest

from postlens import session as S


def test_output_dirs_live_under_the_checkpoint_root(spark):
    root = S.checkpoint_root(spark)
    a, b = S.new_output_dir(spark, "x"), S.new_output_dir(spark, "x")
    assert a.startswith(root) and b.startswith(root) and a != b


def test_cluster_session_without_checkpoint_dir_is_refused(monkeypatch):
    class FakeContext:
        master = "yarn"

        def getCheckpointDir(self):
            return None

        def getConf(self):
            return {}

    class FakeSession:
        sparkContext = FakeContext()

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        S.checkpoint_root(FakeSession())
