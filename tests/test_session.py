from quarry.session import shuffle_partitions_for, work_root


def test_shuffle_partitions_scale_with_input():
    assert shuffle_partitions_for(0, cores=8) == 16
    assert shuffle_partitions_for(1 << 30, cores=8) == 16
    # 100 TB at about 256 MB per partition
    assert shuffle_partitions_for(100 << 40, cores=8000) == 409600


def test_work_root_is_the_session_checkpoint_folder(spark):
    assert work_root(spark) == spark.conf.get("spark.checkpoint.dir").rstrip("/")
