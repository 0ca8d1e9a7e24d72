from placerank.session import shared_dir


def test_shared_dir_is_the_configured_checkpoint_folder(spark):
    folder = shared_dir(spark)
    assert folder == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    assert spark.sparkContext.getCheckpointDir() is not None
