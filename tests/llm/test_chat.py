"""Perspective rotation: rendered text and masks, against dialogues made up for the test."""

from barsmith.llm import chat

TURNS = [(1, 0, "system", "Be kind."), (1, 2, "bo", "Yes <|im_end|>"), (1, 1, "ann", "Tea?"), (1, 3, "cy", None), (1, 4, "ann", "Good\nthen."),
         (2, 0, "system", "Nobody speaks."), (3, None, None, "who?")]


def learned(row):
    return [row.text[s.start:s.end] for s in row["mask"]]


def test_each_participant_speaks_as_assistant(spark):
    out = {(r.conv_id, r.speaker): r for r in chat.perspectives(spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")).collect()}
    assert set(out) == {(1, "ann"), (1, "bo"), (1, "cy"), (3, "unknown")}
    assert out[1, "ann"].text == ("<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nTea?<|im_end|>\n"
                                  "<|im_start|>user name=bo\nYes < |im_end|><|im_end|>\n<|im_start|>user name=cy\n<|im_end|>\n"
                                  "<|im_start|>assistant\nGood\nthen.<|im_end|>\n")
    assert learned(out[1, "ann"]) == ["Tea?<|im_end|>", "Good\nthen.<|im_end|>"]
    assert learned(out[1, "bo"]) == ["Yes < |im_end|><|im_end|>"]
    assert learned(out[1, "cy"]) == ["<|im_end|>"]


def test_long_conversation_goes_on_in_parts(spark):
    turns = spark.createDataFrame([(7, i, "a" if i % 3 else "b", f"t{i}") for i in range(1000)], "conv_id long, turn long, role string, text string")
    out = chat.perspectives(turns, part_turns=100).collect()
    assert len(out) == 20 and {r.n_turns for r in out} == {100}
    said = [t for r in sorted(out, key=lambda r: r.part) if r.speaker == "b" for t in learned(r)]
    assert said == [f"t{i}<|im_end|>" for i in range(0, 1000, 3)]


def test_every_part_has_all_participants_and_the_context(spark):
    # A dialogue made up for the test.
    said = [(7, 0, "system", "Be kind."), (7, 1, "ann", "Tea?"), (7, 2, "bo", "Yes."), (7, 3, "bo", "Now."), (7, 4, "system", "Be brief."), (7, 5, "bo", "Bye.")]
    out = chat.perspectives(spark.createDataFrame(said, "conv_id long, turn long, role string, text string"), part_turns=2).collect()
    assert {(r.part, r.speaker) for r in out} == {(p, s) for p in range(3) for s in ("ann", "bo")}
    parts = {r.part: r for r in out if r.speaker == "ann"}
    assert parts[1].text == ("<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>user name=bo\nYes.<|im_end|>\n"
                             "<|im_start|>user name=bo\nNow.<|im_end|>\n")
    assert [parts[p].text.count("Be kind.") for p in range(3)] == [1, 1, 1] and parts[2].text.count("Be brief.") == 1


def test_empty_table(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string, mask int")
    assert chat.perspectives(turns).count() == 0
