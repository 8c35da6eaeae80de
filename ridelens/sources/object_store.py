"""Session settings for reading and writing an S3-compatible object store.

Trip files often live in a bucket on an S3-compatible store with its own
endpoint. Spark reaches such stores through the Hadoop S3A file system; these
helpers only build the `spark.hadoop.fs.s3a.*` settings a session needs, so
every reader and writer in this library can then use `s3a://bucket/path`
URIs. Credentials are passed in by the caller (or left to the cluster's
credential chain); nothing is read from the environment here.
"""

from __future__ import annotations


def s3a_settings(
    endpoint: str,
    path_style_access: bool = True,
    ssl: bool = False,
    access_key: str | None = None,
    secret_key: str | None = None,
) -> dict[str, str]:
    """Spark settings for an S3-compatible endpoint such as `http://store.local:9000`.

    Path-style access (`endpoint/bucket/key`) is what most self-hosted stores
    expect. Pass the result to `SparkSession.builder.config(map=...)`.
    """
    settings = {
        "spark.hadoop.fs.s3a.endpoint": endpoint,
        "spark.hadoop.fs.s3a.path.style.access": str(path_style_access).lower(),
        "spark.hadoop.fs.s3a.connection.ssl.enabled": str(ssl).lower(),
        "spark.hadoop.fs.s3a.impl": "org.apache.hadoop.fs.s3a.S3AFileSystem",
    }
    if access_key is not None and secret_key is not None:
        settings["spark.hadoop.fs.s3a.access.key"] = access_key
        settings["spark.hadoop.fs.s3a.secret.key"] = secret_key
    return settings
