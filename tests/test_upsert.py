"""Merging batches of file counts."""

import datetime as dt

from botrecon.schemas import ARTIFACT_COUNTS
from botrecon.streaming.upsert import current_counts, merge_counts


def test_batches_in_any_order_and_after_an_interruption(spark, tmp_path):
    base = str(tmp_path)

    def batch(n):
        row = {"invoice": "41234567", "file_date": dt.date(2022, 12, 1), "process": None, "ack": n, "form_letter": 0, "records": 1}
        return spark.createDataFrame([tuple(row[f] for f in ARTIFACT_COUNTS.fieldNames())], ARTIFACT_COUNTS)

    assert merge_counts(spark, base, 9, batch(2))
    assert merge_counts(spark, base, 3, batch(5))
    assert not merge_counts(spark, base, 9, batch(2))
    (tmp_path / "counts/batch=3/_SUCCESS").unlink()  # as if the write had stopped before its marker
    assert [r.ack for r in current_counts(spark, base).collect()] == [2]
    assert merge_counts(spark, base, 3, batch(5))
    assert [(r.ack, r.records) for r in current_counts(spark, base).collect()] == [(7, 2)]
