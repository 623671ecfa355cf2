"""Payload parsing against values written by hand (all payloads are made up)."""

from __future__ import annotations

import pytest

LONG = "123456789012345678901234567890123456789012345"
CASES = [
    (' {"question_text":"a"} \n', "a", None),
    ('{"question_text":"a"} junk', None, "malformed"),
    ('{"question_text":"a"},{"question_text":"b"}', None, "malformed"),
    ('{"question_text":"a"}] junk', None, "malformed"),
    ('{"question_text":"a"},"x":{}', None, "malformed"),
    ('{"question_text":1.50}', "1.50", None),
    ('{"question_text":5.0,"x":7}', "5.0", None),
    ('{"question_text": 1e3}', "1e3", None),
    ('{"question_text":5}', "5", None),
    (f'{{"question_text":{LONG}}}', LONG, None),
    ('{"x":1,"x":2,"question_text":"b"}', "b", None),
    ('{"question_text":"a","question_text":"b"}', "b", None),
    ('{"question_text":"caf\\u00e9"}', "café", None),
    ('{"question_text":""}', "", None),
    ("{}", None, "missing"),
    ('{"question_text":null}', None, "null"),
    ('{"question_text":true}', None, "wrong_type"),
    ('{"question_text":[1]}', None, "wrong_type"),
    ('{"question_text":{"a":1}}', None, "wrong_type"),
    ('[{"question_text":"a"}]', None, "malformed"),
    ("5", None, "malformed"),
    ("", None, "malformed"),
    (None, None, "malformed"),
]


def test_long_hyphen_chain_is_one_token(spark):
    from tactful.functions.text import tokens

    chain = "-".join(["ab"] * 200_000)
    assert spark.createDataFrame([(chain,)], "t string").select(tokens("t").alias("t")).first()["t"] == [chain]
