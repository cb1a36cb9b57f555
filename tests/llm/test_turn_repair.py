"""Repair of conversations: segments against a plain search, and odd tables. All turns are made up for the tests."""

import itertools
import random

import pytest

from tidewatch.llm import turn_repair as tr

COLUMNS = "conv_id string, turn long, role string, text string, edit string"


def _all_edits(turns):
    """Cheapest edits of all that are possible, letter by letter; ties by letters."""
    found, open_ = [], [(0, "", 0, "")]
    most = 4 * len(turns) + 1
    while open_:
        cost, letters, i, out = open_.pop()
        if cost > most or out.strip("s").replace("ua", "") not in ("", "u") or "s" in out[1:] or out.startswith("a"):
            continue
        if i == len(turns) and out not in ("s",) and not out.endswith("u"):
            found.append((cost, letters))
        if letters.count("I") <= len(turns) + 2:
            open_ += [(cost + 3, letters + "I", i, out + x) for x in "ua"]
        if i < len(turns):
            turn, late = turns[i].lower(), 3 * turns[i].isupper()
            open_.append((cost + 4, letters + "D", i + 1, out))
            if turn != "-":
                open_ += [(cost + 3 + late, letters + "R", i + 1, out + x) for x in "ua"]
                open_ += [(cost + late, letters + "K", i + 1, out + turn)] if turn in "sua" else []
    return min(found)


@pytest.mark.parametrize("cut", [1, 2, 9])
def test_segments_give_the_cheapest_edits(cut):
    rng = random.Random(cut)
    cases = ["".join(x) for n in range(1, 4) for x in itertools.product("suaxU-", repeat=n)] + ["".join(rng.choices("suaxSUA-", k=5)) for _ in range(60)]
    for turns in cases:
        paths = [tr.segment_paths(turns[i:i + cut]) for i in range(0, len(turns), cut)]
        chosen = tr.choose_paths(paths)
        steps = [tr._parsed(p)[a][b] for p, (a, b) in zip(paths, chosen)]
        tail = tr._MISSING[chosen[-1][1]]
        assert (sum(s[0] for s in steps) + 3 * tail, "".join(s[1] for s in steps) + "I" * tail) == _all_edits(turns)


def test_a_long_conversation_is_cut_and_joined(spark, monkeypatch):
    # 3000 turns: every hundredth answer is missing.
    rows = [("long", i, "user" if i % 2 == 0 else "assistant", f"Text {i}.", "x") for i in range(3000) if i % 200 != 101]
    edits = tr.repair_turns(spark.createDataFrame(rows, COLUMNS).repartition(7))
    report = tr.repair_report(edits).collect()
    assert len(report) == 1 and report[0].cost == 3 * 15 and report[0].illegal == 15 and report[0].gaps == 15
    assert report[0].audit.count("I") == 15 and report[0].audit.count("K") == len(rows)


def test_odd_turns(spark):
    rows = [
        ("a", None, None, None, None), ("a", 1, "user", "Hello there.", "x"), ("a", 1, "user", "Hello there.", "x"), ("a", 2, "assistant", "Hi", "x"),
        (None, 0, "user", "No id.", "x"), (None, 5, "assistant", "None.", "x"),
        ("b", 0, "tool", "Odd role.", "x"), ("b", 1, "", "No role!", "x"),
    ]
    edits = tr.repair_turns(spark.createDataFrame(rows, COLUMNS))
    got = {r.conv_id: r for r in tr.repair_report(edits).collect()}
    assert (got["a"].blank, got["a"].duplicate, got["a"].truncated, got["a"].audit, got["a"].cost) == (1, 1, 1, "DKDK", 4 + 4 + 3)
    assert (got[None].gaps, got[None].audit, got[None].cost) == (4, "KK", 0)
    assert (got["b"].audit, got["b"].illegal) == ("RR", 1)
    assert {(r.role, r.text) for r in edits.where("conv_id = 'b'").collect()} == {("user", "Odd role."), ("assistant", "No role!")}
    none = spark.createDataFrame([], COLUMNS)
    assert tr.repair_turns(none).count() == 0 and tr.repair_report(tr.repair_turns(none)).count() == 0
