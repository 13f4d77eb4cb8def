import random
import re

from shelfcast.llm.conversations import conversations

#: Messages made up for the test.
MESSAGES = [
    ("a", 1, "Shall we meet on Monday?\nThanks."),
    ("b", 2, "> Shall we meet on monday?\n\nMonday is fine.\nThanks."),
    ("c", 3, ">> Shall we meet on Monday?\n> Monday  is fine.\n> Thanks.\nThen let's say noon."),
    ("d", 4, "> Shall we meet\n> Shall we meet on Monday?\nI cannot."),
    ("e", 5, "> > > Shall we meet on Monday?\n> > Monday is fine.\n> Then let's say noon.\nSee you."),
    ("f", 6, "Something else.\nThanks."),
    ("g", 7, "> words that nobody wrote\nHello?"),
    ("h", 8, None), ("i", 9, ""), (None, 10, "> Something else.\nno id"), ("j", 11, "> \n>\n"),
]


def test_rebuilds_reply_trees(spark):
    out = conversations(spark.createDataFrame(MESSAGES, "message_id string, sent int, text string"))
    got = {r.message_id: r for r in out.collect()}
    assert len(got) == len(MESSAGES)
    assert {k: r.parent for k, r in got.items() if r.parent} == {"b": "a", "c": "b", "d": "a", "e": "c"}
    assert [got[k].depth for k in "abcde"] == [0, 1, 2, 1, 3] and {got[k].conversation for k in "abcde"} == {"a"}
    reading = sorted("abcde", key=lambda k: got[k].position)
    assert reading == ["a", "b", "c", "d", "e"] and [got[k].position for k in reading] == [1, 2, 3, 4, 5]
    assert got["c"].text == "Then let's say noon." and got["h"].text is None and got["j"].text == ""
    assert all(got[k].conversation == k for k in "fghij") and got[None].conversation is None


def test_scope_and_empty_table(spark):
    rows = [(1, 0, "x", "hello there"), (2, 1, "y", "> hello there\nhi"), (3, 2, "x", "> hello there\nhey")]
    messages = spark.createDataFrame(rows, "message_id int, sent int, parent string, text string")
    out = conversations(messages, within=["parent"])
    assert {r.message_id: r.parent for r in out.collect()} == {1: None, 2: None, 3: 1}
    assert conversations(messages.where("false")).count() == 0


def brute_force(messages):
    """The message that each (id, sent, text) replies to, comparing every quoted line with every earlier message."""
    def lines(text):
        for line in (text or "").split("\n"):
            marks = re.match(r"[\s>]*>", line)
            words = " ".join(re.findall(r"[^\W_]+", line[marks.end() if marks else 0:].lower()))
            if words:
                yield (marks[0].count(">") if marks else 0), words

    wrote = {}
    for i, sent, text in sorted(messages, key=lambda m: (m[1], m[0])):
        for level, words in lines(text):
            if not level:
                wrote.setdefault(words, (sent, i))
    parents = {}
    for i, sent, text in messages:
        votes = {}
        for level, words in lines(text):
            if level and words in wrote and wrote[words] < (sent, i):
                votes[-level, wrote[words]] = votes.get((-level, wrote[words]), 0) + len(words)
        if votes:
            parents[i] = max((level, size, source) for (level, source), size in votes.items())[2][1]
    return parents


def test_random_threads_match_brute_force(spark):
    """Threads made up for the test; replies quote some lines of a message and of its own quotes."""
    rng, texts = random.Random(3), []
    for i in range(150):
        own = [" ".join(rng.choices("Yes no maybe the plan is good late".split(), k=rng.randint(1, 4))) for _ in range(rng.randint(1, 4))]
        quoted = [rng.choice([">", "> ", " >"]) + line for line in rng.choice(texts[-20:]).split("\n") if rng.random() < 0.8] if texts and rng.random() < 0.8 else []
        texts.append("\n".join(quoted + own))
    messages = [(i, i // 2, text) for i, text in enumerate(texts)]
    out = conversations(spark.createDataFrame(messages, "message_id long, sent long, text string").repartition(3)).collect()
    parents = brute_force(messages)
    assert {r.message_id: r.parent for r in out if r.parent is not None} == parents and len(parents) > 80
    places = {r.message_id: (r.conversation, r.depth, r.position) for r in out}
    for r in out:
        root, depth = r.message_id, 0
        while root in parents:
            root, depth = parents[root], depth + 1
        assert (r.conversation, r.depth) == (root, depth)
        assert r.parent is None or places[r.parent][2] < r.position
    for root in {c for c, _, _ in places.values()}:
        assert sorted(p for c, _, p in places.values() if c == root) == list(range(1, 1 + sum(c == root for c, _, _ in places.values())))


def test_long_marks_long_spaces_and_repeated_ids(spark):
    """Odd messages made up for the test."""
    rows = [(1, 1, "first words"), (2, 2, ">" * 20_000 + " first words\nanswer"), (3, 3, "a" + " " * 100_000 + "b\n> answer"),
            (2, 2, "> first words\nanswer"), (2, 5, "again")]
    out = conversations(spark.createDataFrame(rows, "message_id int, sent int, text string")).collect()
    assert sorted((r.message_id, r.parent, r.depth, r.position) for r in out if r.parent) == [(2, 1, 1, 2)] * 3 + [(3, 2, 2, 3)]
    assert sorted(len(r.text) for r in out) == [5, 6, 6, 11, 100_002]
