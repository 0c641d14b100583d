"""Conversations from made-up mail whose replies quote in different ways."""

from placelake.llm.quotations import conversations

MAIL = [
    (1, "ann", "Shall we meet\non Monday?"),
    (2, "bob", "> Shall we meet\n> on Monday?\nYes, at noon."),
    (3, "cat", "> shall we   meet on\n> Monday?\nNot me."),
    (4, "ann", "> > Shall we meet on Monday?\n> Yes, at noon.\nGood.\r\n"),
    (5, "bob", ">>> Shall we meet\n>>> on Monday?\n>> Yes, at noon.\n> Good.\n"),
    (6, "dan", "> Not me.\nWhy? 3 > 2"),
    (7, "eve", "> Nobody wrote this.\nHello"),
    (8, "eve", None), (9, "eve", ""), (9, "eve", ""), (None, "eve", "lost"),
    (10, "fay", "Yes, at noon."), (11, "gil", "> Yes, at noon.\nFine."), (12, "hal", "> Later.\nOdd"), (13, "hal", "Later."),
]


def test_replies_are_linked_and_ordered(spark):
    mail = spark.createDataFrame([(*m, 0) for m in MAIL], "message_id long, author string, text string, depth int")
    rows = {r["message_id"]: r for r in conversations(mail).collect()}
    assert len(rows) == 13
    assert {i: r["reply_to"] for i, r in rows.items() if r["reply_to"]} == {2: 1, 3: 1, 4: 2, 5: 4, 6: 3, 11: 10}
    assert {i: r["depth"] for i, r in rows.items() if r["conversation_id"] == 1} == {1: 0, 2: 1, 3: 1, 4: 2, 5: 3, 6: 2}
    assert rows[6]["text"] == "Why? 3 > 2" and rows[5]["text"] == "" and rows[1]["text"] == "Shall we meet\non Monday?"
    assert conversations(mail.limit(0)).count() == 0


def test_long_threads(spark):
    """A thread of 40 replies, where each quotes only the message before it."""
    mail = [(i, "x", f"> message {i - 1}\nmessage {i}") for i in range(1, 41)]
    rows = conversations(spark.createDataFrame(mail, "message_id long, author string, text string")).collect()
    assert {(r["conversation_id"], r["message_id"], r["depth"]) for r in rows} == {(1, i, i - 1) for i in range(1, 41)}


def test_equal_messages_are_told_apart(spark):
    """Made-up mail: many conversations open alike, and some differ only in an older quote."""
    mail = []
    for i in range(0, 3000, 10):
        mail += [(i, "Hi"), (i + 1, "> Hi\nHello"), (i + 2, f"> > Hi\n> Hello\nNews {i}"),
                 (i + 3, f"> > Hello\n> News {i}\nThanks")]
    # replies to the thanks come after all others
    mail += [(10_000 + i, f"> > News {i}\n> Thanks\nBye") for i in range(0, 3000, 10)]
    rows = conversations(spark.createDataFrame([(i, "x", t) for i, t in mail], "message_id long, author string, text string"))
    expected = {i: None if i % 10 == 0 else i - 1 for i, _ in mail if i < 10_000}
    assert {r["message_id"]: r["reply_to"] for r in rows.collect()} == expected | {10_000 + i: i + 3 for i in range(0, 3000, 10)}
