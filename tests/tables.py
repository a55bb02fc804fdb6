"""Builds small table folders for tests from rows written out by the test itself.

Every row is made up for the tests: ids, times, and the country and city names are invented.
"""

from __future__ import annotations

import datetime as dt

from feedlens.sources.schemas import EXPORT_SCHEMA, FEED_SCHEMA, MESSAGE_SCHEMA


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def feed_row(user_id, time, action, gender=1, age=30, os="iOS", source="ads", exp_group=1):
    return (user_id, ts(time), action, gender, age, os, source, exp_group, "Norvania", "Quillby")


def message_row(user_id, receiver_id, time, gender=1, age=30, os="iOS", source="ads", exp_group=1):
    return (user_id, receiver_id, ts(time), gender, age, os, source, exp_group, "Norvania", "Quillby")


def write_tables(spark, folder: str, feed=(), messages=(), export=()) -> str:
    spark.createDataFrame(list(feed), FEED_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{folder}/feed_actions.parquet")
    spark.createDataFrame(list(messages), MESSAGE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        f"{folder}/message_actions.parquet"
    )
    spark.createDataFrame(list(export), EXPORT_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        f"{folder}/experiment_export.parquet"
    )
    return folder
