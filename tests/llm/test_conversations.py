"""All conversations here are made up for the tests."""

import hashlib
import random
import re
from itertools import product

from farebox.llm import conversations as c

SCHEMA = "conv_id long, turn long, role string, text string, cost string"


def every_repair(rows):
    """The cheapest repair of few rows, from all sequences of edits: cost, audit and repaired rows."""
    best = None
    for length in range(len(rows) * 2 + 1):
        for audit in product("DIKR", repeat=length):
            if length - audit.count("I") != len(rows):
                continue
            given, cost, out = iter(rows), 0, []
            for edit in audit:
                row = None if edit == "I" else next(given)
                faulty = row and row[2] in ("blank", "duplicate")
                cost += {"D": 3, "I": 2, "K": 0, "R": 2}[edit] + (edit in "KR" and row[2] == "truncated") + 1000 * bool(edit in "KR" and faulty)
                if edit != "D":
                    out.append(((row[0] or "-") if edit == "K" else None, "" if edit == "I" else row[1]))
            odd = len(out) % 2
            roles = [role or ("user", "assistant")[(i - odd) % 2] for i, (role, _) in enumerate(out)]
            free = not (odd and out[0][0] is None)
            if free and re.fullmatch("(s?(ua)+)?", "".join((r or "-")[:1] or "-" for r in roles)) and (best is None or (cost, "".join(audit)) < best[:2]):
                best = cost, "".join(audit), list(zip(roles, [t for _, t in out], strict=True))
    return best


def faults(rows):
    seen, out = set(), []
    for role, text in rows:
        fault = "blank" if not (text or "").strip() else "duplicate" if (role, text) in seen else "truncated" if text.strip()[-1] not in ".!?" else None
        seen.add((role, text))
        out.append((role, text, fault))
    return out


def test_repairs_equal_the_best_of_all_edit_sequences(spark, monkeypatch):
    rng = random.Random(1)
    made = {i: [(rng.choice(["user", "assistant", "system", "tool", None]), rng.choice(["Yes.", "No", "Why?", " \n", "", None, "Well! \t"]))
                for _ in range(rng.randrange(1, 5))] for i in range(60)}
    rows = spark.createDataFrame([(i, t, *r, "x") for i, turns in made.items() for t, r in enumerate(turns)], SCHEMA)
    expected = {i: every_repair(faults(turns)) for i, turns in made.items()}
    for size in (500, 2):
        monkeypatch.setattr(c, "PIECE_ROWS", size)
        repaired, report = c.repair(rows)
        found = {i: [] for i in made}
        for row in repaired.orderBy("conv_id", "position").collect():
            found[row.conv_id].append((row.role, row.text))
        assert {r.conv_id: (r.cost, r.audit, found[r.conv_id]) for r in report.collect()} == expected


def test_report_counts_faults_and_keeps_lost_conversations(spark):
    rows = [(1, None, "system", "Be kind."), (1, 2, "user", "Hello."), (1, 2, "user", "Hello."), (1, 5, "assistant", ""), (1, 6, "assistant", "Hi there"),
            (2, None, "user", None)]
    turns = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    ids = spark.createDataFrame([(1,), (1,), (2,), (3,)], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in c.repair_report(turns, ids).collect()}
    digest = hashlib.sha256(b"system:Be kind.\nuser:Hello.\nassistant:Hi there").hexdigest()
    empty = hashlib.sha256(b"").hexdigest()
    assert got == {1: (2, 1, 1, 1, 2, 7, "KKDDK", digest), 2: (0, 1, 0, 0, 0, 3, "D", empty), 3: (0, 0, 0, 0, 0, 0, "", empty)}


def test_long_conversation_is_solved_in_pieces(spark):
    turns = [(1, t, ("user", "assistant")[t % 2], f"Number {t}.", "x") for t in range(3001) if t != 1500]
    repaired, report = c.repair(spark.createDataFrame(turns, SCHEMA).repartition(4))
    row = report.first()
    assert (row.gaps, row.illegal, row.cost, len(row.audit)) == (1, 1, 4, 3002)
    roles = [r.role for r in repaired.orderBy("position").collect()]
    assert roles == ["user", "assistant"] * 1501


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert c.repair_report(none, none).collect() == []
