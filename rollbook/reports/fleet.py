"""Identify database servers that need an upgrade."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.versions import compare_versions, version_standing, version_text


def audit_versions(
    servers: DataFrame, required: str = "9.6", recommended: str = "10"
) -> DataFrame:
    """Format each server's ``version_num`` and compare it to the required and recommended versions.

    Differences are returned in columns named after the target versions, such as ``diff_to_9_6``.
    ``standing`` holds the server's status relative to the required version.
    """
    required_diff_col, recommended_diff_col = (
        f"diff_to_{target.replace('.', '_')}" for target in (required, recommended)
    )
    version = F.col("version_text")
    major_version_diff = compare_versions(version, F.lit(recommended), major_only=True)
    return servers.withColumn("version_text", version_text("version_num")).withColumns(
        {
            required_diff_col: compare_versions(version, F.lit(required)),
            recommended_diff_col: compare_versions(version, F.lit(recommended)),
            f"major_{recommended_diff_col}": major_version_diff,
            "standing": version_standing(version, F.lit(required)),
        }
    )
