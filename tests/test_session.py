"""Where jobs keep their checkpoints when the session names no folder."""

import os

from playmart.session import default_checkpoint_dir


def test_a_cluster_keeps_checkpoints_beside_its_tables():
    for master in ("yarn", "spark://host:7077", "local-cluster[2,1,1024]"):
        assert default_checkpoint_dir(master, "hdfs:///warehouse/").startswith("hdfs:///warehouse/_checkpoints/")


def test_a_single_machine_uses_a_new_local_folder():
    assert os.path.isdir(default_checkpoint_dir("local[4]", "hdfs:///warehouse"))
