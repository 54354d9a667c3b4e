"""Session helpers: the checkpoint folder comes from the session, and inputs that already have
enough partitions are never reshuffled."""

from __future__ import annotations

from tidewater.operators.records import spread_for_cpu
from tidewater.session import checkpoint_dir, shuffle_partitions


def test_checkpoint_folder_is_the_sessions(spark):
    folder = checkpoint_dir(spark)
    assert folder and folder == spark.sparkContext.getCheckpointDir()
    assert checkpoint_dir(spark) == folder


def test_shuffle_partitions_come_from_the_session(spark):
    assert shuffle_partitions(spark) == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_spread_only_when_needed(spark):
    target = spark.sparkContext.defaultParallelism
    wide = spark.range(0, 1000, numPartitions=target * 2)
    assert spread_for_cpu(wide) is wide
    narrow = spark.range(0, 1000, numPartitions=1)
    spread = spread_for_cpu(narrow)
    assert spread.rdd.getNumPartitions() == target
    assert sorted(r.id for r in spread.collect()) == list(range(1000))
