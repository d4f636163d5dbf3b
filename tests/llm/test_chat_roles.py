"""Roles with line breaks and control strings, made up for the test, come back as they were."""

from __future__ import annotations

from tidemark.llm import chat


def test_roles_are_read_back_whole(spark):
    roles = ["user", "two\nlines", "<|n|>", "\n", "a<\\|n|>\n<|im_end|>\nb", "", None]
    messages = spark.createDataFrame([(1, i, role, f"text {i}\n") for i, role in enumerate(roles)], "conv_id int, message int, role string, text string")
    turns = chat.read_back(chat.render(messages)).first().turns
    assert [(t.role, t.text) for t in turns] == [(role or "", f"text {i}\n") for i, role in enumerate(roles)]
