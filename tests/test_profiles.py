"""Profiles from large configuration tables."""

from botrecon.plans.profiles import load_profiles


def test_many_sources(spark):
    rows = spark.range(10_001).selectExpr(
        "concat('queue ', id) AS process", "'Medical Records' AS profile", "'records' AS variant", "concat('bot ', id) AS bot_name",
        "concat('W:/', id) AS work_folder", "concat('B:/', id, '/') AS artifact_folder", "'window' AS match_mode",
    )
    assert len(load_profiles(rows)["Medical Records"].processes) == 10_001
