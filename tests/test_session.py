from wardbook.session import cluster_settings


def test_cluster_settings_scale_with_cores():
    small, large = cluster_settings(8), cluster_settings(4000)
    assert small["spark.sql.shuffle.partitions"] == "24" and large["spark.sql.shuffle.partitions"] == "12000"
    assert large["spark.sql.adaptive.enabled"] == "true"
    assert large["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert large["spark.sql.session.timeZone"] == "UTC"


def test_checkpoint_folder_comes_from_the_session(spark):
    from wardbook.session import checkpoint_dir
    assert checkpoint_dir(spark) == spark.conf.get("spark.checkpoint.dir")
