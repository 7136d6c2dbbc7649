"""The cheapest repair against trying every edit, and whole answers on odd rows."""

import hashlib
import random
import re

from paddock.llm.conversations import CUT, FINE, UNUSABLE, cheapest_edits, repaired, repaired_conversations


def by_trying_all(turns):
    found = []

    def go(i, roles, cost, letters, inserted):
        if found and cost > min(found)[0]:
            return
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            found.append((cost, letters))
        if i < len(turns):
            role, state = turns[i]
            go(i + 1, roles, cost + 4, letters + "D", 0)
            if state != UNUSABLE:
                more = 3 if state == CUT else 0
                go(i + 1, roles + role, cost + more, letters + "K", 0)
                for other in "ua":
                    go(i + 1, roles + other, cost + more + 3, letters + "R", 0)
        if inserted < 2:
            for other in "ua":
                go(i, roles + other, cost + 3, letters + "I", inserted + 1)

    go(0, "", 0, "", 0)
    return min(found)


def test_edits_are_the_cheapest_and_first_in_the_alphabet():
    draw = random.Random(5)
    for _ in range(150):
        turns = [(draw.choice("suaxua"), draw.choice([FINE, FINE, FINE, CUT, UNUSABLE])) for _ in range(draw.randint(0, 4))]
        assert cheapest_edits(turns) == by_trying_all(turns), turns


def test_long_conversations_end_right():
    draw = random.Random(6)
    turns = [(draw.choice(["system", "user", "assistant", "tool"]), str(i)) for i in range(3000)]
    cost, letters = cheapest_edits([(role[0], FINE) for role, _ in turns])
    roles = "".join(role[0] for role, _ in repaired(turns, letters))
    assert re.fullmatch("(s?(ua)+)?", roles) and cost == sum({"D": 4, "I": 3, "K": 0, "R": 3}[x] for x in letters)


def test_whole_conversations(spark):
    # Made-up turns: repeated, blank, cut short, without number, role, text or conversation.
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"),
        (2, 3, "user", "Hi."), (2, 3, "user", "Hi."), (2, 7, "assistant", "cut short"), (2, None, "system", "Be kind."),
        (3, 0, "assistant", "No question. "), (4, 0, None, None), (None, 0, "user", " \t"), (None, 5, "assistant", "Yes."),
    ]
    frame = spark.createDataFrame([(*r, "extra") for r in rows], "conv_id long, turn int, role string, text string, audit string")
    found = {r.conv_id: tuple(r)[1:] for r in repaired_conversations(frame, spark.createDataFrame([(1,), (9,), (9,)], "conv_id long")).collect()}
    digest = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KK", digest("user:Hi.", "assistant:Hello!")),
        2: (3, 0, 1, 1, 1, 7, "KKDK", digest("system:Be kind.", "user:Hi.", "assistant:cut short")),
        3: (0, 0, 0, 0, 0, 3, "IK", digest("user:", "assistant:No question. ")),
        4: (0, 1, 0, 0, 0, 4, "D", digest()),
        None: (4, 1, 0, 0, 0, 7, "DIK", digest("user:", "assistant:Yes.")),
        9: (0, 0, 0, 0, 0, 0, "", digest()),
    }
    assert repaired_conversations(frame.limit(0)).count() == 0
