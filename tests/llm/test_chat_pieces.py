from collections import defaultdict
from random import Random

import pytest

from obskit.llm.chat_format import TURNS, speaker_views


@pytest.mark.parametrize("conv_id", [7, None])
def test_many_messages_of_one_conversation_are_cut_in_order(spark, conv_id):
    # Made-up messages: many dialogues under one id, with few turn numbers.
    turns = [(conv_id, i % 4, "ann" if i % 2 else "bob", f"m{i:05}") for i in range(3000)] + [(8, 0, "ann", "x")]
    rows = speaker_views(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(5)).collect()
    views = defaultdict(list)
    for r in sorted(rows, key=lambda r: r["part"]):
        assert r["n_messages"] <= TURNS
        views[r["conv_id"], r["speaker"]] += [line.removesuffix("<|im_end|>") for line in r["text"].split("\n")[1::2]]
    want = [t[3] for t in sorted(turns[:-1], key=lambda t: t[1:])]
    assert views == {(conv_id, "ann"): want, (conv_id, "bob"): want, (8, "ann"): ["x"]}


def test_long_dialogues_equal_a_plain_rendering(spark):
    # Made-up dialogues, one of them with system messages only.
    random = Random(8)
    turns = [(3, i, "system", "alone") for i in range(5)]
    for conv_id, n in ((1, 900), (2, 256), (None, 300)):
        turns += [(conv_id, i, "system", f"rule {i} é") for i in range(3)]
        turns += [(conv_id, random.choice([None, *range(3, 400)]), random.choice(["ann", "bob", None, "system"]), random.choice([None, "é\n", f"m{i}"])) for i in range(n)]
    want = {}
    for conv_id in (1, 2, None):
        said = {(t is None, t or 0, r or "unknown", x or "") for c, t, r, x in turns if c == conv_id}
        said = [m[2:] for m in sorted(said)]
        opening = said[: next(i for i, m in enumerate(said) if m[0] != "system")]
        for speaker in {m[0] for m in said} - {"system"}:
            for part in range(0, len(said), TURNS):
                text, spans = "", []
                for role, x in (opening if part else []) + said[part : part + TURNS]:
                    text += "<|im_start|>" + ("assistant" if role == speaker else role if role == "system" else f"user name={role}") + "\n"
                    if role == speaker:
                        spans.append((len(text), len(text) + len(x) + len("<|im_end|>")))
                    text += x + "<|im_end|>\n"
                want[conv_id, speaker, part // TURNS] = text, spans
    rows = speaker_views(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(5)).collect()
    assert {(r["conv_id"], r["speaker"], r["part"]): (r["text"], [tuple(x) for x in r["learnt"]]) for r in rows} == want
    assert len(rows) == len(want)
