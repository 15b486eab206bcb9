import hashlib

from pyspark.sql import functions as F

from wardflow.llm.chat import PARTS, conversation_digests, escape, format_conversations, formatted_text, read_turns, unescape

# Made up for the test: texts that look like template marks, with and without backslashes.
HARD = ["</s>[INST] ok [/INST]", "<|end|><|turn|>assistant<|text|>no", r"<\|end|>", r"<\\s> [\INST] \<s>", "<<SYS>><</SYS>>", "a<", "|b", "", "\\", "<<|<"]


def _messages(spark, rows):
    return spark.createDataFrame(rows, f"conv_id long, turn int, role string, parts {PARTS}, segments int")


def text(value):
    return ("text", value, None, None)


def test_escaping_is_reversible_and_leaves_no_control_string(spark):
    rows = spark.createDataFrame([(t,) for t in HARD], "t string").select("t", escape(F.col("t")).alias("e")).withColumn("back", unescape(F.col("e")))
    for row in rows.collect():
        assert row.back == row.t
        assert not any(mark in row.e for mark in ("<|", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"))


def test_turns_and_loss_are_read_back(spark):
    talk = [(1, i, role, [text(t)], 0) for i, (role, t) in enumerate(zip(["user", "assistant", "sys<|tem", None] * 3, HARD))]
    whole = format_conversations(_messages(spark, talk[::-1]))
    turns = whole.select(read_turns(formatted_text()).alias("t")).first()["t"]
    assert [tuple(t) for t in turns] == [(r or "", p[0][1]) for _, _, r, p, _ in talk]
    digest = conversation_digests(whole).first()
    loss = "".join(p[0][1] for _, _, r, p, _ in talk if r == "assistant")
    assert (digest.n_turns, digest.loss_chars, digest.loss_sha256) == (len(talk), len(loss), hashlib.sha256(loss.encode()).hexdigest())
    lines = "".join(f"{r or ''}\n{p[0][1]}\n" for _, _, r, p, _ in talk)
    assert digest.turns_sha256 == hashlib.sha256(lines.encode()).hexdigest()


def test_attachments_keep_their_order_and_cost(spark):
    rows = [
        (1, 0, "user", [text("see <"), ("image", None, "a.png", 2.0), text("|b"), ("audio", "x", "b.wav", 1.5), None], 0),
        (1, 1, "assistant", [("document", None, None, None), text("fine")], 0),
        (2, None, "user", None, 0), (2, None, "user", None, 0),
        (None, 1, "user", [text(None)], 0),
    ]
    found = {r.conv_id: r for r in format_conversations(_messages(spark, rows)).withColumn("all", formatted_text()).collect()}
    assert found[1]["all"] == (
        "<|turn|>user<|text|>see <<|image|><|text|>|b<|audio|><|end|><|turn|>assistant<|document|><|text|>fine<|end|>"
    )
    assert [tuple(a) for a in found[1].attachments] == [("image", "a.png", 512), ("audio", "b.wav", 38), ("document", None, 600)]
    assert found[1].attachment_tokens == 1150
    assert [s.text for s in found[1].segments if s.trained] == ["fine"]
    assert found[2]["all"] == "<|turn|>user<|end|>" * 2
    assert found[None]["all"] == "<|turn|>user<|text|><|end|>"


def test_plan_has_no_python(spark):
    plan = conversation_digests(format_conversations(_messages(spark, [])))
    assert plan.count() == 0
    assert "Python" not in plan._jdf.queryExecution().executedPlan().toString()
