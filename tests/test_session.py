from chatpulse.session import shared_dir, work_dir


def test_work_folders_live_below_the_checkpoint_folder(spark):
    root = spark.conf.get("spark.checkpoint.dir")
    assert shared_dir(spark) == root.rstrip("/")
    a, b = work_dir(spark, "job"), work_dir(spark, "job")
    assert a.startswith(root.rstrip("/") + "/chatpulse/job/") and a != b
