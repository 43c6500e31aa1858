"""Conversation repair against trying every edit. All turns are made up for the test, faults included."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

from tripmart.llm.conversation_repair import cheapest_repair, repair_conversations, report_repairs

SOUND = re.compile("(s?(ua)+)?")
SCHEMA = "conv_id long, turn long, role string, text string, step string, edit int"


def repairs_by_trial(rows: str) -> tuple[int, str]:
    """The best of all ways to edit each row, with up to two inserted turns around each."""
    inserted = ["", "u", "a", "ua", "au"]
    found = []
    for before in product(inserted, repeat=len(rows) + 1):
        partial = [(2 * len(before[0]), "I" * len(before[0]), before[0])]
        for row, after in zip(rows, before[1:]):
            choices = [(3, "D", "")]
            if row != "-":
                cut = int(row.isupper())
                choices += [(cut, "K", row.lower()), (2 + cut, "R", "u"), (2 + cut, "R", "a")]
            partial = [(c + d + 2 * len(after), e + f + "I" * len(after), r + s + after) for c, e, r in partial for d, f, s in choices]
        found += [(cost, edits) for cost, edits, roles in partial if SOUND.fullmatch(roles)]
    return min(found)


def repair_row_by_row(rows: str) -> tuple[int, str]:
    """The best edits of each longer part of the conversation, for every role it may end with."""
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}

    def with_inserts(best: dict) -> dict:
        for _ in follows:
            for last, (cost, edits) in list(best.items()):
                for role in follows[last].strip("s"):
                    best[role] = min(best.get(role, (cost + 2, edits + "I")), (cost + 2, edits + "I"))
        return best

    best = with_inserts({"": (0, "")})
    for row in rows:
        options = [(last, cost + 3, edits + "D") for last, (cost, edits) in best.items()]
        if row != "-":
            cut = int(row.isupper())
            for last, (cost, edits) in best.items():
                options += [(role, cost + cut, edits + "K") for role in follows[last] if role == row.lower()]
                options += [(role, cost + cut + 2, edits + "R") for role in follows[last].strip("s")]
        best = with_inserts({last: min(option[1:] for option in options if option[0] == last) for last, *_ in options})
    return min(best[last] for last in ("", "a") if last in best)


def test_cheapest_repair_equals_trying_all():
    for length in range(3):
        for rows in map("".join, product("suaxSUA-", repeat=length)):
            assert cheapest_repair(rows) == repairs_by_trial(rows) == repair_row_by_row(rows)


def test_long_conversations_join_blocks():
    rng = random.Random(2)
    for _ in range(200):
        rows = "".join(rng.choice("uauauaUAsx-") for _ in range(rng.randint(3, 400)))
        assert cheapest_repair(rows) == repair_row_by_row(rows)
    assert cheapest_repair("ua" * 50_000) == (0, "K" * 100_000)


def test_repairs_rows_in_place(spark):
    long = "word " * 50_000 + "end."
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 3, "assistant", "Because"), (1, 4, "user", "Why?"), (1, 5, "assistant", " \t"),
        (2, 1, "assistant", long), (2, 0, "user", "Tell me."),
        (3, None, "user", "First."), (3, 2, None, "Who?"), (3, 2, "tool", None),
        (4, 0, None, None),
        (None, 7, "user", "No id."),
    ]
    turns = spark.createDataFrame([(*row, "clash", 5) for row in rows], SCHEMA).repartition(3)
    edits = repair_conversations(turns)
    kept = {}
    for row in sorted(edits.where("edit != 'D'").collect(), key=lambda row: (str(row["conv_id"]), row["step"])):
        kept.setdefault(row["conv_id"], []).append((row["role"], row["text"]))
    assert kept == {
        1: [("system", "Be brief."), ("user", "Why?"), ("assistant", "Because")],
        2: [("user", "Tell me."), ("assistant", long)],
        3: [("user", "First."), ("assistant", "Who?")],
        None: [("user", "No id."), ("assistant", "")],
    }
    report = {row["conv_id"]: tuple(row)[1:] for row in report_repairs(edits).collect()}
    assert {k: v[:-1] for k, v in report.items()} == {
        1: (1, 1, 1, 1, 0, 7, "KKKDD"),
        2: (0, 0, 0, 0, 0, 0, "KK"),
        3: (0, 1, 0, 0, 2, 5, "KRD"),
        4: (0, 1, 0, 0, 0, 3, "D"),
        None: (0, 0, 0, 0, 0, 2, "KI"),
    }
    for conv_id, values in report.items():
        text = "\n".join(f"{role}:{text}" for role, text in kept.get(conv_id, []))
        assert values[-1] == hashlib.sha256(text.encode()).hexdigest()


def test_empty_table(spark):
    assert report_repairs(repair_conversations(spark.createDataFrame([], SCHEMA))).collect() == []
