"""Linear conversations: what a reader gets back from the formatted text. All turns are made up."""

import hashlib

from parkwatch.llm import chat_format

MARKS = "<|start|>user<|message|>\\<|end|> \\<\\| <|"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_turns_and_trained_text_are_read_back(spark):
    talks = {1: [("user", "hi"), ("assistant", "hé\n"), ("user", None), ("assistant", MARKS)], 2: [("assistant", "")],
             None: [("user", MARKS), ("assistant", "to nobody"), (None, "x")], 4: [("user", f"turn {i}") for i in range(70)]}
    rows = [(c, i, role, text, "own") for c, turns in talks.items() for i, (role, text) in enumerate(turns)]
    df = spark.createDataFrame(rows[::-1], "conv_id long, turn long, role string, text string, tree string")
    got = {r.conv_id: r for r in chat_format.conversation_digests(df).collect()}
    assert set(got) == set(talks)
    for conv, turns in talks.items():
        trained = "".join(text or "" for role, text in turns if role == "assistant")
        assert got[conv].n_turns == len(turns)
        assert got[conv].turns_sha256 == sha("".join(f"{role or ''}\n{text or ''}\n" for role, text in turns))
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(trained), sha(trained))
        assert got[conv].formatted_chars > sum(len(text or "") for _, text in turns)


def test_rows_of_one_turn_all_stay(spark):
    df = spark.createDataFrame([(1, 0, "user", "b"), (1, 0, "user", "a"), (1, 0, "user", "a"), (1, None, "user", "first")],
                               "conv_id long, turn long, role string, text string")
    row = chat_format.conversation_digests(df).first()
    assert (row.n_turns, row.turns_sha256) == (4, sha("user\nfirst\nuser\na\nuser\na\nuser\nb\n"))


def test_plans_do_not_grow_with_the_turns(spark):
    def joins(turns):
        df = spark.createDataFrame([(1, i, "user", "x") for i in range(turns)], "conv_id long, turn long, role string, text string")
        plan = chat_format.conversation_digests(df)._jdf.queryExecution().optimizedPlan().toString()
        return plan.count("Join")

    assert joins(3) == joins(40) <= 2
