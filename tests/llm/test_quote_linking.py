import random

from courierlake.llm import quote_linking as q

# Made-up messages for the test: (conversation, sent, author, text).
MESSAGES = [
    ("list", 1, "ann", "Shall we meet\non Friday?\n\nBring the plans."),
    ("list", 2, "bob", "On Monday, Ann wrote:\n> Shall we meet on\n> friday?\nYes, at noon."),
    ("list", 3, "cy", "> > Shall we meet on Friday?\n> Yes, at noon.\nToo early."),
    ("list", 4, "dee", "> Bring the plans.\n\nWhich ones?"),
    ("list", 5, "eve", "> a lost message\n>> Which ones?\nThose."),
    ("list", 6, "fay", "> never seen\nHm."),
    ("other", 7, "gus", "> Yes, at noon.\nWrong list."),
    ("other", 8, "hal", None),
    ("other", 8, "hal", None),
    (None, None, None, "> x"),
]


def test_replies_find_what_they_answer(spark):
    table = spark.createDataFrame(MESSAGES, "box string, n long, role string, text string")
    rows = q.link_quotes(table, "box", "n").collect()
    assert len(rows) == len(MESSAGES)
    links = {r.sent: (r.answers, r.root, r.depth) for r in rows}
    assert links[1] == (None, 1, 0)
    assert links[2] == (1, 1, 1)
    assert links[3] == (2, 1, 2)
    assert links[4] == (1, 1, 1)
    assert links[5] == (4, 1, 2)
    assert links[6] == (None, 6, 0)
    assert links[7] == (None, 7, 0)
    texts = {r.sent: r.text for r in rows}
    assert texts[2] == "Yes, at noon." and texts[1] == MESSAGES[0][3] and texts[8] == ""
    ordered = [r.sent for r in rows if r.conversation == "list"]
    assert ordered == [1, 2, 3, 4, 5, 6]


def test_links_match_a_direct_search(spark):
    # Made-up messages: sentences recur, and quotes keep one or more sentences of a passage.
    rng = random.Random(3)
    sentences = ["Yes.", "Thanks!", "No."] + [f"Point {i} is {'very ' * (i % 4)}clear." for i in range(12)]
    written, rows, want = [], [], {}
    for sent in range(300):
        passages = [rng.sample(sentences, rng.randrange(1, 4)) for _ in range(rng.randrange(1, 3))]
        quote = []
        if written:
            source = rng.choice(rng.choice(written))
            start = rng.randrange(len(source))
            quote = source[start : start + rng.randrange(1, 4)]
            if rng.random() < 0.2:
                quote = ["Nobody wrote this.", *quote]
        known = []
        for part in [" ".join(quote), *quote]:
            origins = [n for n, own in enumerate(written) for p in own if part and part in (" ".join(p), *p)]
            known += [(len(part), max(origins))] if origins else []
        want[sent] = max(known)[1] if known else None
        text = "\n\n".join(map(" ".join, passages))
        rows.append(("a", sent, "x", f"> {' '.join(quote)}\n\n{text}" if quote else text))
        written.append(passages)
    table = spark.createDataFrame(rows, "box string, n long, role string, text string")
    assert {r.sent: r.answers for r in q.link_quotes(table, "box", "n").collect()} == want


def test_introductions_go_only_before_quotes():
    line = "On reflection this is what I wrote:"
    assert q.parse(f"{line}\nmy own words")[0] == f"{line}\nmy own words"
    assert q.parse(f"Hello\n{line}\n\n> quoted\nmy own words")[0] == "Hello\n\nmy own words"
    assert q.parse(line)[0] == line


def test_long_threads(spark):
    # Made-up thread in which every message quotes the one before.
    rows = [("a", i, None, f"> text {i - 1}\ntext {i}") for i in range(1, 400)] + [("a", 0, None, "text 0")]
    table = spark.createDataFrame(rows, "box string, n long, role string, text string")
    got = {r.sent: (r.root, r.depth) for r in q.link_quotes(table, "box", "n").collect()}
    assert got == {i: (0, i) for i in range(400)}


def test_empty_table(spark):
    assert q.link_quotes(spark.createDataFrame([], "box string, n long, role string, text string"), "box", "n").count() == 0
