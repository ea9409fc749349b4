from types import SimpleNamespace

import pytest

from weekpulse.session import ObjectStore
from weekpulse.workspace import SHARED_DIR_CONF_KEY, cached, save_table, get_shared_dir


def cluster_session(settings: dict) -> SimpleNamespace:
    spark_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=str
    )
    return SimpleNamespace(conf=settings, sparkContext=spark_context)


def test_object_store_builds_s3a_settings_and_omits_secret_from_repr():
    # These are dummy credentials.
    store = ObjectStore("http://store.invalid:9000", "some-user", "some-secret")
    settings = store.spark_settings()
    assert settings["spark.hadoop.fs.s3a.endpoint"] == "http://store.invalid:9000"
    assert settings["spark.hadoop.fs.s3a.connection.ssl.enabled"] == "false"
    assert settings["spark.hadoop.fs.s3a.secret.key"] == "some-secret"
    assert "some-secret" not in repr(store)


def test_object_store_without_credentials_omits_key_settings():
    settings = ObjectStore("https://store.invalid").spark_settings()
    assert not [name for name in settings if name.endswith(".key")]


def test_cluster_uses_configured_shared_dir():
    session = cluster_session({SHARED_DIR_CONF_KEY: "hdfs:///shared/"})
    assert get_shared_dir(session) == "hdfs:///shared"


def test_cluster_requires_shared_dir():
    with pytest.raises(RuntimeError, match=SHARED_DIR_CONF_KEY):
        get_shared_dir(cluster_session({}))


def test_save_table_does_not_overwrite_existing_path(spark, tmp_path):
    path = str(tmp_path / "table")
    saved_df = save_table(spark.range(3), "numbers", path)
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        save_table(spark.range(5), "numbers", path)
    assert saved_df.count() == 3


def test_cached_unpersists_on_exit(spark):
    with cached(spark.range(3)) as df:
        assert df.is_cached
    assert not df.is_cached
