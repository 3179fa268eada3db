"""The repair of conversations against a plain search through all edits."""

import random
import re

from lakecrawl.llm import turn_repair
from lakecrawl.llm.turn_repair import apply_edits, cheapest_edits, find_faults

SOUND = re.compile("(s?(ua)+)?")


def every_way(initials, faults):
    """The cheapest cost and least letters by trying all edits layer by layer."""
    price = {"R": 3, "D": 4, "I": 3, "K": 0}
    bound = 4 * len(initials) + 1
    found = []
    todo = [(0, 0, "", "")]
    while todo:
        i, cost, roles, audit = todo.pop()
        if cost > bound:
            continue
        if i == len(initials) and SOUND.fullmatch(roles):
            found.append((cost, audit))
            bound = min(bound, cost)
        options = [("I", r, i) for r in "ua"]
        if i < len(initials):
            options.append(("D", "", i + 1))
            if faults[i] not in ("blank", "duplicate"):
                options += [("K", initials[i], i + 1), ("R", "u", i + 1), ("R", "a", i + 1)]
        for letter, role, after in options:
            add = price[letter] + 3 * (letter in "KR" and faults[i] == "truncated")
            if re.fullmatch("s?(ua)*u?", roles + role):
                todo.append((after, cost + add, roles + role, audit + letter))
    return min(found)


def test_cheapest_edits_equal_all_ways():
    rnd = random.Random(5)
    for n in range(6):
        for _ in range(60):
            initials = "".join(rnd.choices("uas ", (5, 5, 1, 1), k=n))
            faults = rnd.choices([None, "blank", "duplicate", "truncated"], (6, 1, 1, 1), k=n)
            assert cheapest_edits(initials, faults) == every_way(initials, faults), (initials, faults)


def test_long_conversations_take_linear_time():
    initials = "ua" * 20_000 + "u" * 3 + "ua" * 20_000
    cost, audit = cheapest_edits(initials, [None] * len(initials))
    assert cost == 6
    roles = "".join(r[0] for r, _ in apply_edits([({"u": "user", "a": "assistant"}[c], "") for c in initials], audit))
    assert SOUND.fullmatch(roles)


def test_faults_and_repairs_of_a_table(spark):
    # Made-up chat turns, broken on purpose.
    rows = [
        (1, 0, "user", "Hi.", "x"), (1, 1, "assistant", "Yes?", "x"), (1, 1, "assistant", "Yes?", "x"), (1, 4, "user", "well", "x"),
        (2, None, None, None, "x"), (3, 5, "assistant", "No. \n", None), (None, 0, "user", "a.", "x"), (None, 1, "assistant", "b.", "x"),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string")
    ids = spark.createDataFrame([(1,), (9,)], "conv_id long")
    found = {r.conv_id: r for r in turn_repair.repair_conversations(turns, ids).collect()}
    assert set(found) == {1, 2, 3, 9, None}
    plain = {k: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for k, r in found.items()}
    assert plain == {
        1: (2, 0, 1, 1, 1, 8, "KKDD"), 2: (0, 1, 0, 0, 0, 4, "D"), 3: (0, 0, 0, 0, 0, 3, "IK"), 9: (0, 0, 0, 0, 0, 0, ""), None: (0, 0, 0, 0, 0, 0, "KK"),
    }
    assert [tuple(m) for m in found[3].messages] == [("user", ""), ("assistant", "No. \n")]
    assert turn_repair.repair_conversations(turns.limit(0)).count() == 0


def test_faults_go_by_the_first_one():
    assert find_faults([("user", " \t"), ("user", " \t"), ("user", "a"), ("user", "a"), ("assistant", "a!\n")]) == ["blank", "blank", "truncated", "duplicate", None]
