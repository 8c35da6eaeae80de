"""Object-store session settings."""

from __future__ import annotations

from ridelens.sources.object_store import s3a_settings


def test_settings_for_a_custom_endpoint():
    s = s3a_settings("http://store.local:9000")
    assert s["spark.hadoop.fs.s3a.endpoint"] == "http://store.local:9000"
    assert s["spark.hadoop.fs.s3a.path.style.access"] == "true"
    assert s["spark.hadoop.fs.s3a.connection.ssl.enabled"] == "false"
    assert "spark.hadoop.fs.s3a.access.key" not in s


def test_credentials_only_when_both_are_given():
    # Made-up keys for the test.
    s = s3a_settings("https://store.local", ssl=True, access_key="AKEXAMPLE", secret_key="not-a-secret")
    assert s["spark.hadoop.fs.s3a.access.key"] == "AKEXAMPLE"
    assert s["spark.hadoop.fs.s3a.connection.ssl.enabled"] == "true"
    assert "spark.hadoop.fs.s3a.secret.key" not in s3a_settings("x", access_key="only-one")
