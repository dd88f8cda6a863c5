"""Conversation repair against a search over all edits. All messages here are made up for the tests."""

import hashlib
import itertools
import random
import re

from tripspark.llm.conversations import Repair, repair_reports, repaired_messages

GOOD = re.compile("(s?(ua)+)?")
ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool"}


def searched(rows):
    """Cheapest edits by trying every way to keep, give another role to, delete and insert messages."""
    best = None
    choices = []
    for role, _, fault in rows:
        late = 5 if fault == "truncated" else 0
        ways = [("D", "", 2)]
        if fault in (None, "truncated"):
            ways += [("K", role[0], late), ("R", "u", 1 + late), ("R", "a", 1 + late)]
        choices.append(ways)
    gaps = [("", 0), ("u", 5), ("a", 5), ("ua", 10), ("au", 10)]
    for ways in itertools.product(*choices):
        for inserts in itertools.product(gaps, repeat=len(rows) + 1):
            cost = sum(w[2] for w in ways) + sum(i[1] for i in inserts)
            if best and cost > best[0]:
                continue
            roles = inserts[0][0] + "".join(w[1] + i[0] for w, i in zip(ways, inserts[1:]))
            if GOOD.fullmatch(roles):
                edits = "I" * len(inserts[0][0]) + "".join(w[0] + "I" * len(i[0]) for w, i in zip(ways, inserts[1:]))
                best = min(best or (cost, edits), (cost, edits))
    return best


def repaired(rows):
    repair = Repair()
    for row in rows:
        repair.add(*row)
    return repair


def written(rows, audit):
    """The repaired text that a list of edits stands for."""
    rows, kept = iter(rows), []
    for edit in audit:
        role, text, _ = next(rows) if edit != "I" else ("", "", None)
        if edit != "D":
            kept.append((edit, role, text))
    first_user = len(kept) % 2
    lines = []
    for place, (edit, role, text) in enumerate(kept):
        lines.append(f"{role if edit == 'K' else 'user' if place % 2 == first_user else 'assistant'}:{text}")
    return "\n".join(lines)


def test_repair_is_the_cheapest_and_first_by_name():
    random.seed(3)
    faults = [None, None, None, "truncated", "blank", "duplicate"]
    for size in [0, 1, 2, 3] * 12 + [4] * 4:
        rows = [(ROLES[random.choice("suuaat")], f"text {i}", random.choice(faults)) for i in range(size)]
        cost, audit, digest = repaired(rows).finish()
        assert (cost, audit) == searched(rows), rows
        assert digest == hashlib.sha256(written(rows, audit).encode()).hexdigest()


def test_settled_edits_leave_the_tree():
    def waiting(repair):
        node, n = max((p[2] for p in repair.paths if p), key=id), 0
        while node is not None:
            node, n = node.before, n + 1
        return n

    good = repaired([(ROLES["ua"[i % 2]], "Fine.", None) for i in range(20_000)])
    assert waiting(good) < 10
    assert good.finish()[:2] == (0, "K" * 20_000)
    # One role alone keeps two repairs open to the end: which it is depends on the last message.
    one_role = repaired([("user", "Hello?", None) for _ in range(20_001)])
    assert one_role.finish()[:2] == (10_002, "D" + "KR" * 10_000)


def test_reports_and_messages(spark):
    rows = [
        (1, 0, "system", "Be kind."),
        (1, 1, "user", "Hi there!"),
        (1, 2, "assistant", "Hello."),
        (1, 2, "assistant", "Hello."),
        (1, 5, "user", "And then"),
        (2, None, None, None),
        (2, None, "user", " \t"),
        (3, 4, "user", "Why?"),
        (None, 1, "user", "No id."),
        (None, 2, "assistant", "None."),
    ]
    schema = "conv_id long, turn long, role string, text string, audit string"
    messages = spark.createDataFrame([(*row, "extra") for row in rows], schema)
    ids = spark.createDataFrame([(i,) for i in (1, 1, 2, 3, 9, None)], "conv_id long")
    reports = {r["conv_id"]: tuple(r)[1:-1] for r in repair_reports(messages, ids).collect()}
    assert reports == {
        1: (2, 0, 1, 1, 1, 4, "KKKDD"),
        2: (0, 2, 0, 0, 1, 4, "DD"),
        3: (0, 0, 0, 0, 0, 2, "D"),
        9: (0, 0, 0, 0, 0, 0, ""),
        None: (0, 0, 0, 0, 0, 0, "KK"),
    }
    kept = sorted(map(tuple, repaired_messages(messages).collect()), key=repr)
    assert kept == sorted(
        [
            (1, 0, "system", "Be kind."),
            (1, 1, "user", "Hi there!"),
            (1, 2, "assistant", "Hello."),
            (None, 0, "user", "No id."),
            (None, 1, "assistant", "None."),
        ],
        key=repr,
    )
    assert repair_reports(messages.limit(0)).count() == 0


def test_messages_match_their_digest(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/conversations.parquet").where("turn % 5 != 1")
    texts = {}
    for conv_id, _, role, text in sorted(map(tuple, repaired_messages(rows).collect())):
        texts.setdefault(conv_id, []).append(f"{role}:{text}")
    for report in repair_reports(rows).collect():
        text = "\n".join(texts.get(report["conv_id"], []))
        assert report["repaired_sha256"] == hashlib.sha256(text.encode()).hexdigest()
