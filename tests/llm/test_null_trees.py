"""Turns without a conversation id; the chats are made up for the test."""

from __future__ import annotations

from tallyspark.llm import reply_trees


def test_turns_without_a_conversation_id_stay(spark):
    rows = [(None, 1, "assistant", "b"), (None, 0, "user", "a"), (1, 0, "user", "c")]
    flat = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r.formatted for r in reply_trees.formatted_conversations(spark, flat).collect()}
    assert got == {None: "<s>user\na</s><s>assistant\nb</s>", 1: "<s>user\nc</s>"}
