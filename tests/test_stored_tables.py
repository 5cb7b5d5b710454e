"""Jobs store their tables on a cluster whose session names a checkpoint folder, but no folder for tables."""

import tempfile
from pathlib import Path

import pytest

from ledgerline import session


@pytest.fixture
def shared(spark, monkeypatch) -> Path:
    """The checkpoint folder of a session on a cluster that names nothing else."""
    folder = tempfile.mkdtemp(prefix="shared-")
    unnamed = "file:" + spark._jvm.java.io.File("spark-warehouse").getAbsolutePath()
    settings = {session.CHECKPOINT_CONF: folder, session.WAREHOUSE_CONF: unnamed}
    monkeypatch.setattr(session, "_conf", lambda _, key: settings.get(key))
    monkeypatch.setattr(spark.sparkContext, "master", "spark://somewhere:7077")
    return Path(folder)


def test_a_local_cluster_counts_as_a_cluster(spark, shared, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "local-cluster[3,4,10240]")
    assert session.lake_dir(spark) == f"{shared}/lake"
