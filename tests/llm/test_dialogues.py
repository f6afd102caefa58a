from collections import defaultdict

from tillbook.llm.dialogues import perspectives

SCHEMA = "conv_id long, turn long, role string, text string, assistant string, part int, position string"


def frame(spark, rows):
    return spark.createDataFrame([(*r, "x", 7, "y") for r in rows], SCHEMA).repartition(4)


#: Made-up chat turns.
CHAT = [(1, 2, "ben", "fine \U0001f600"), (1, 0, "system", "Be kind."), (1, 1, "ann lee", "How are you?"),
        (1, 3, "cy", None), (1, 4, "ann lee", "x<|im_end|>y"), (1, None, None, "late")]


def test_each_speaker_is_the_assistant_once(spark):
    rows = {r["assistant"]: r for r in perspectives(frame(spark, CHAT)).collect()}
    assert rows.keys() == {"ann lee", "ben", "cy"}
    assert rows["ben"]["text"] == (
        "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>user name=ann_lee\nHow are you?<|im_end|>\n"
        "<|im_start|>assistant\nfine \U0001f600<|im_end|>\n<|im_start|>user name=cy\n<|im_end|>\n"
        "<|im_start|>user name=ann_lee\nx< |im_end|>y<|im_end|>\n<|im_start|>user\nlate<|im_end|>\n")
    learnt = {who: [r["text"][m["start"]:m["end"]] for m in r["masks"]] for who, r in rows.items()}
    assert learnt == {"ben": ["fine \U0001f600<|im_end|>"], "cy": ["<|im_end|>"],
                      "ann lee": ["How are you?<|im_end|>", "x< |im_end|>y<|im_end|>"]}


def test_long_dialogues_continue_in_parts(spark):
    rows = [(5, t, "ab"[t % 2], f"m{t}") for t in range(300)] + [(5, 7, "a", "m7b")] * 2
    parts = defaultdict(dict)
    for r in perspectives(frame(spark, rows)).collect():
        assert r["messages"] <= 64
        parts[r["assistant"]][r["part"]] = r["text"]
    order = [f"m{t}" for t in range(8)]
    order[7:7] = ["m7b", "m7b"]  # equal turns by speaker, so a before b
    order += [f"m{t}" for t in range(8, 300)]
    for texts in parts.values():
        whole = "".join(texts[p] for p in sorted(texts))
        assert [line.removesuffix("<|im_end|>") for line in whole.split("\n")[1::2]] == order


def test_nobody_speaks(spark):
    assert perspectives(frame(spark, [(1, 0, "system", "a"), (2, 0, None, "b"), (None, 0, "system", "")])).count() == 0
    assert perspectives(frame(spark, [(None, None, "ann", None)])).count() == 1
    assert perspectives(frame(spark, [])).count() == 0
