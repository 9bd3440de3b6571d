"""Request decoding, validation, model messages, history windows and chat-page text."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from tablescout.functions.requests import decode_body
from tablescout.functions.text import escape_angle_brackets, render_markdown
from tablescout.operators import replies, requests

# Made-up request bodies for the test.
BODIES = [
    (1, json.dumps({"message": " q ", "history": []})),
    (2, json.dumps({"message": "q", "history": [{"role": "system", "content": "s"},
                                                {"role": "user", "content": "q"}]})),
    (3, json.dumps({"message": "q", "history": [{"role": "user", "content": "p"},
                                                {"role": "assistant", "content": "r"}]})),
    (4, json.dumps({"message": "q", "history": [{"role": "assistant", "content": "q"}]})),
    (5, json.dumps({"message": "q", "history": [{"role": "user", "content": " q "}]})),
    (6, json.dumps({"message": " \t　 "})),
    (7, json.dumps({"history": []})),
    (8, json.dumps({"message": None})),
    (9, json.dumps({"message": 5})),
    (10, "{not json"),
    (11, json.dumps({"message": "q", "history": "x"})),
    (12, json.dumps(["q"])),
    (13, json.dumps({"message": "q", "history": [{"role": "User", "content": "x"}, 7,
                                                 {"role": None, "content": "y"}], "extra": 1})),
]


# Made-up bodies that go on after their object, or before it.
NOT_ONE_OBJECT = ['{"message":"hi"}] junk', '{"message":"hi"}]', '{"message":"hi"}],[1',
                  '{"message":"hi"}}', '{"message":"hi"},', '{"message":"hi"},5', '{"message":"hi"} hi',
                  '{"message":"hi"}{"message":"hi"}', '[{"message":"hi"}]', '1,{"message":"hi"}',
                  '{"message":"hi"},5],[', "", " ", "null", "{", '"x"', "],[", '{"message":"hi"']


def test_a_body_is_exactly_one_object(spark):
    bodies = NOT_ONE_OBJECT + [None, ' {"message":"hi"}\n', "{}"]
    rows = spark.createDataFrame(list(enumerate(bodies)), "id int, body string")
    status = [r[0] for r in rows.orderBy("id").select(
        decode_body(F.col("body"))["parse_status"]).collect()]
    assert status == ["malformed"] * (len(NOT_ONE_OBJECT) + 1) + ["ok", "ok"]


def request_frame(spark):
    rows = [(rid, "s", f"2026-01-0{1 + rid % 3} 00:00:00", body) for rid, body in BODIES]
    rows.append((1, "s", "2026-01-05 00:00:00", BODIES[0][1]))  # a later retry
    return spark.createDataFrame(rows, "request_id bigint, session_id string, received_at string, "
                                       "body string").withColumn("received_at",
                                                                 F.to_timestamp("received_at"))


def test_decode_validate_and_messages(spark):
    parsed = requests.parse_requests(request_frame(spark))
    status = {r["request_id"]: r["parse_status"] for r in parsed.collect()}
    assert status == {1: "ok", 2: "ok", 3: "ok", 4: "ok", 5: "ok", 6: "ok", 7: "ok",
                      8: "bad_message", 9: "bad_message", 10: "malformed", 11: "malformed",
                      12: "malformed", 13: "ok"}
    valid = requests.validate_questions(parsed)
    v = {r["request_id"]: (r["message"], r["valid"], r["error"]) for r in valid.collect()}
    assert v[1] == ("q", True, None)
    assert v[6] == ("", False, "Empty message") and v[7] == ("", False, "Empty message")
    assert v[8][1] is False and v[8][2] and v[10][0] is None and v[10][2]
    msgs = {r["request_id"]: [(m["role"], m["content"]) for m in r["messages"]]
            for r in requests.model_messages(valid, parsed).collect()}
    assert msgs[1] == [("user", "q")]
    assert msgs[2] == [("user", "q")]
    assert msgs[3] == [("user", "p"), ("assistant", "r"), ("user", "q")]
    assert msgs[4] == [("assistant", "q")]
    assert msgs[5] == [("user", " q "), ("user", "q")]
    assert msgs[13] == [("user", "q")]
    assert set(msgs) == {1, 2, 3, 4, 5, 13}


def test_first_delivery_keeps_earliest(spark):
    parsed = requests.parse_requests(request_frame(spark))
    first = parsed.where("request_id = 1").first()
    assert str(first["received_at"]).startswith("2026-01-02")


def test_rendering_cases(spark):
    df = spark.createDataFrame([("```SQL\nSELECT 1\n```",), ("```py\nx```",),
                                ("**a** and **b\nc**",), ("a<b & c>d",)], "t string")
    html = [r[0] for r in df.select(render_markdown(F.col("t"))).collect()]
    assert html[:3] == ["<pre><code><br>SELECT 1<br></code></pre>",
                        "<pre><code>py<br>x</code></pre>",
                        "<strong>a</strong> and **b<br>c**"]
    assert df.select(escape_angle_brackets(F.col("t"))).collect()[3][0] == "a&lt;b & c&gt;d"


def test_code_blocks(spark):
    df = spark.createDataFrame([(1, 1, "```SQL\nSELECT 1\n``` then ```py\nx``` and ```open"),
                                (2, 1, None)], "request_id bigint, attempt int, reply string")
    got = [(r["block_no"], r["code"]) for r in replies.reply_code_blocks(df).collect()]
    assert got == [(1, "SELECT 1"), (2, "py\nx")]


def test_rendering_can_escape_model_output(spark):
    df = spark.createDataFrame([("**<b>** & `x<y`",)], "t string")
    html = df.select(render_markdown(F.col("t"), escape=True)).first()[0]
    assert html == "<strong>&lt;b&gt;</strong> &amp; <code>x&lt;y</code>"
