"""Export cleaning: repeats collapse, bad and conflicting rows go to quarantine with a reason."""

from feedlens.operators.profiling import clean_export
from feedlens.sources.schemas import EXPORT_SCHEMA

# Made-up export rows for the test: a repeat, a conflict, likes without views, NaN and infinite CTR.
ROWS = [
    (0, 1, 10, 3, 30, 0.1),
    (1, 1, 10, 3, 30, 0.1),
    (2, 1, 11, 1, 5, 0.2),
    (3, 1, 11, 2, 5, 0.4),
    (4, 2, 12, 2, 0, float("inf")),
    (5, 2, 13, 0, 0, float("nan")),
    (6, 2, 14, -1, 4, -0.25),
]


def test_clean_export(spark):
    clean, quarantine = clean_export(spark.createDataFrame(ROWS, EXPORT_SCHEMA))
    units = {(r.exp_group, r.user_id): r for r in clean.collect()}
    assert set(units) == {(1, 10), (2, 13)}
    assert units[(1, 10)].ctr == 0.1 and units[(2, 13)].ctr is None
    reasons = sorted((r.user_id, r.reason) for r in quarantine.collect())
    assert reasons == [(11, "conflicting values"), (11, "conflicting values"), (12, "likes without views"), (14, "negative counts")]


def test_a_renamed_column_is_an_error(spark, tmp_path):
    import pytest

    from feedlens.sources.tables import message_actions, read_export_csv
    from feedlens.streaming.slots import stream_slot_metrics
    from tests.tables import message_row, write_tables

    folder = write_tables(spark, str(tmp_path / "tables"), [], [message_row(1, 2, "2025-12-01 10:00:00")])
    renamed = spark.read.parquet(f"{folder}/message_actions.parquet").withColumnRenamed("receiver_id", "reciever_id").collect()
    spark.createDataFrame(renamed).write.mode("overwrite").parquet(f"{folder}/message_actions.parquet")
    for read in (message_actions, stream_slot_metrics):
        with pytest.raises(ValueError, match="no column receiver_id"):
            read(spark, folder)
    (tmp_path / "export.csv").write_text(",exp_group,user_id,likes,views,ctr\n0,1,7,2,8,0.25\n1,2,8,0,0,nan\n")  # made up
    assert [tuple(r)[:5] for r in read_export_csv(spark, str(tmp_path / "export.csv")).orderBy("row_index").collect()] == [(0, 1, 7, 2, 8), (1, 2, 8, 0, 0)]
