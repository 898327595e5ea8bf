from civicrate.llm.preference import format_preferences

SCHEMA = "pair_id bigint, turn bigint, role string, text string"


def turn(role, text):
    return f"<|{role}|>\n{text}<|end|>\n"


def test_shared_turns_are_the_prompt(spark):
    """The chat turns are made up for the test."""
    asked = [(1, 0, "user", "Hi"), (1, 1, "assistant", "Hello"), (1, 2, "user", "Tea?")]
    chosen = asked + [(1, 3, "assistant", "Yes é"), (1, 4, "user", "Ok"), (1, 5, "assistant", "!"), (2, 0, "user", "x"),
                      (3, 0, "user", None), (None, 0, "user", "x")]
    rejected = asked + asked[:1] + [(1, 3, "assistant", "No"), (2, 0, "user", "x"), (4, 7, "assistant", "alone")]
    rows = {r.pair_id: r for r in format_preferences(
        spark.createDataFrame(chosen, SCHEMA), spark.createDataFrame(rejected, SCHEMA)).collect()}
    first = rows[1]
    assert (first.shared_turns, first.prompt) == (3, turn("user", "Hi") + turn("assistant", "Hello") + turn("user", "Tea?"))
    assert first.chosen.text == turn("assistant", "Yes é") + turn("user", "Ok") + turn("assistant", "!")
    assert [first.chosen.text[m.start:m.after] for m in first.chosen.trained] == ["Yes é", "!"]
    assert [first.rejected.text[m.start:m.after] for m in first.rejected.trained] == ["No"]
    assert (rows[2].prompt, rows[2].chosen.text, rows[2].rejected.text) == (turn("user", "x"), "", "")
    assert (rows[3].prompt, rows[3].chosen.text, rows[3].rejected.text) == ("", turn("user", ""), "")
    assert (rows[4].prompt, rows[4].chosen.text, rows[4].rejected.text) == ("", "", turn("assistant", "alone"))
    assert set(rows) == {1, 2, 3, 4}


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert format_preferences(none, none).count() == 0
