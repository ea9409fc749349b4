"""SparkSession setup for the jobs, which can also run on any existing session."""

from dataclasses import dataclass, field

from pyspark.sql import SparkSession

# None of these settings affects query results.
SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this has the statistics that let scans skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Splitting a skewed join key is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


@dataclass(frozen=True)
class ObjectStore:
    """Connection settings for an S3-compatible store accessed through ``s3a://`` paths.

    If no keys are given, the connector uses its default credential provider chain.
    """

    endpoint: str
    access_key: str | None = None
    secret_key: str | None = field(default=None, repr=False)

    def spark_settings(self) -> dict[str, str]:
        """Return the session settings that configure the S3A connector for this store."""
        settings = {
            "endpoint": self.endpoint,
            "path.style.access": "true",
            "connection.ssl.enabled": (
                "false" if self.endpoint.startswith("http://") else "true"
            ),
            "access.key": self.access_key,
            "secret.key": self.secret_key,
        }
        return {
            f"spark.hadoop.fs.s3a.{key}": value
            for key, value in settings.items()
            if value
        }


def build_session(
    app_name: str = "weekpulse", store: ObjectStore | None = None
) -> SparkSession:
    """Get or create a UTC session. The master and resources are left to ``spark-submit``."""
    settings = SETTINGS | (store.spark_settings() if store else {})
    return SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()
