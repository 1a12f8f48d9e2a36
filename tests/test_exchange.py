"""Requests to an outside text model and its raw replies; the model here is made up for the test."""

from pyspark.sql import functions as F

from topiq.operators import exchange

MARKS = "<|user|>\nx\n<|assistant|>\ny</s>"


def test_replies_are_cut_at_their_own_request_only(spark):
    raws = [f"<|user|>\n{MARKS}\n<|assistant|>\nfine {MARKS}</s>", f"<|user|>\n{MARKS}\n<|assistant|>\n</s>",
            f"<|user|>\n{MARKS}\n<|assistant|>\nunfinished", "something else</s>", None]
    rows = spark.createDataFrame([(i, raw, MARKS) for i, raw in enumerate(raws)],
                                 "i int, raw string, request string")
    found = rows.select("i", exchange.reply_text(F.col("raw"), F.col("request"))).orderBy("i")
    assert [r[1] for r in found.collect()] == [f"fine {MARKS}", "", None, None, None]


def test_prompts_are_texts_or_json_strings(spark):
    rows = [("p", "topic_label_prompt", '"Say \\"it\\""', True), ("p", "topic_medium_label_prompt", "plain", False),
            ("p", "topic_small_label_prompt", "null", True), ("q", "other", "x", False)]
    config = spark.createDataFrame(rows, "project_id string, parameter string, value string, "
                                         "value_is_json boolean")
    prompts = exchange.prompt_texts(config)
    assert sorted(map(tuple, prompts.collect())) == [("p", 'Say "it"', "plain", None),
                                                     ("q", None, None, None)]
    topics = spark.createDataFrame([("p",), ("r",)], "project_id string")
    assert {r.project_id for r in exchange.projects_without_prompt(prompts, topics).collect()} == {"p", "r"}


def test_only_requests_without_a_usable_reply_are_sent_again(spark, tmp_path):
    topics = spark.createDataFrame(
        [("p", "g", 20, i, text) for i, text in enumerate(["one", MARKS, "three"])] + [("q", "h", 20, 0, "x")],
        "project_id string, content_group string, content_topic_clusters int, content_topic int, text string")
    prompts = spark.createDataFrame([("p", "L", "M", "S"), ("q", "L", None, "S")],
                                    "project_id string, large string, medium string, small string")
    sent = []

    def ask(requests, replies):
        rows = spark.read.schema("id string, request string").json(requests).collect()
        sent.append(len(rows))
        # The first time one reply stays unfinished; others come twice.
        late = [r for r in rows if "three" in r.request and requests.endswith("-0")]
        raw = [(r.id, f"<|user|>\n{r.request}\n<|assistant|>\n[{r.request}]" + "</s>" * (r not in late))
               for r in rows]
        spark.createDataFrame(raw + raw[:1], "id string, raw string").write.json(replies)

    rows = exchange.described_topics(topics, prompts, str(tmp_path), ask).collect()
    found = {(r.content_topic, r.size): r.reply for r in rows}
    assert len(rows) == 9 and found[1, "large"] == f"[L: {MARKS}]"
    assert found[2, "small"] == "[S: [M: [L: three]]]"
    assert sent == [3, 1] * 3
