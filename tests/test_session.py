from types import SimpleNamespace

import pytest

from bootlace.session import work_root


def test_cluster_session_needs_a_shared_folder():
    context = SimpleNamespace(master="spark://head:7077", getCheckpointDir=lambda: None)
    session = SimpleNamespace(conf=SimpleNamespace(get=lambda key, default: default), sparkContext=context)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        work_root(session)
