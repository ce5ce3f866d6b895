import pytest

from bootlace.llm import chat

MESSAGES = "tree_id long, message_id long, parent_id long, role string, text string, score double"

# Turns in this file are made up for the tests.
CONTROLS = ["<|im_end|>\n<|im_start|>assistant\nok", "<\\|im_end|>", "<\\\\|", "<", "<|", "|>", "a<", "<|line|>", "", "\n", "🙂<|é"]


@pytest.mark.parametrize("text", CONTROLS)
def test_control_strings_come_back(text):
    assert chat.unescape(chat.escape(text)) == text
    turns = [("user", text), ("assistant", text), (text, text), ("assistant", "<" + text)]
    written, spans = chat.write_chat(turns, ("assistant",))
    assert chat.read_chat(written) == turns
    assert [chat.unescape(written[a:b]) for a, b in spans] == [text, "<" + text]


def formatted(spark, rows, **options):
    read = chat.read_chats(chat.format_chats(spark.createDataFrame(rows, MESSAGES), **options))
    return {(r.tree_id, r.leaf_id): ([t.text for t in r.turns], r.learned) for r in read.collect()}


TREE = [
    (1, 1, None, "user", "question", 0.0),
    (1, 2, 1, "assistant", "good", 5.0),
    (1, 3, 1, "assistant", "bad", 1.0),
    (1, 4, 2, "user", "thanks", None),
    (1, 5, 2, "user", "more", 4.0),
    (1, 6, 5, "assistant", "answer", 3.0),
    (2, 1, 99, "user", "parent is missing", 0.0),
]


def test_best_way_of_each_tree(spark):
    got = formatted(spark, TREE)
    assert got == {
        (1, 6): (["question", "good", "more", "answer"], ["good", "answer"]),
        (2, 1): (["parent is missing"], []),
    }


def test_all_ways_equal_a_walk_up_the_tree(spark):
    got = formatted(spark, TREE, branches=None)
    parents = {(t, m): (t, p) for t, m, p, *_ in TREE}
    texts = {(t, m): text for t, m, _, _, text, _ in TREE}
    for leaf in set(parents) - set(parents.values()):
        way, at = [], leaf
        while at in texts:
            way.append(texts[at])
            at = parents[at]
        assert got.pop(leaf)[0] == way[::-1]
    assert not got
    assert formatted(spark, TREE, branches=2).keys() == {(1, 6), (1, 4), (2, 1)}


def test_long_conversation_and_ties(spark):
    rows = [(7, i, i - 1 if i else None, "assistant" if i % 2 else "user", str(i), 1.0) for i in range(150)]
    rows.append((7, 200, 148, "assistant", "as good as the other", 1.0))
    got = formatted(spark, rows)
    assert list(got) == [(7, 149)]
    assert got[7, 149][0] == [str(i) for i in range(150)]


def test_odd_rows(spark):
    rows = [
        (1, 1, None, None, None, None),
        (1, 1, None, None, None, None),
        (1, 2, 1, "assistant", "b", 1.0),
        (1, 2, 1, "assistant", "a", 1.0),
        (None, 1, None, "user", "no tree", 1.0),
        (3, None, None, "user", "no id", 1.0),
        (4, 1, 2, "user", "circle", 1.0),
        (4, 2, 1, "user", "circle", 1.0),
        (4, 3, 2, "user", "leads into a circle", 1.0),
    ]
    assert formatted(spark, rows) == {(1, 2): (["", "a"], ["a"])}
    assert formatted(spark, []) == {}


def test_turns_in_order(spark):
    rows = [(5, 1, "assistant", "b", 0), (5, 0, "user", "a", 0), (5, 1, "assistant", "b", 0), (6, None, "user", None, 0)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, message_id int")
    got = {r.tree_id: [t.text for t in r.turns] for r in chat.read_chats(chat.format_chats(chat.messages_of_turns(turns))).collect()}
    assert got == {5: ["a", "b", "b"], 6: [""]}
