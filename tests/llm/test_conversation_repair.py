"""Conversation repair against a plain recursive search over all edits."""

from __future__ import annotations

import random
import re
from functools import cache
from hashlib import sha256

import pytest

from shelfcast.llm import conversation_repair

SCHEMA = "conv_id long, turn long, role string, text string, cost string, audit int"


def plain_faults(rows):
    found = []
    for i, (_, role, text) in enumerate(rows):
        bare = re.sub(r"[\x20\x09-\x0D]+$", "", text)
        repeated = any(row[1:] == (role, text) for row in rows[:i])
        found.append("blank" if not bare else "duplicate" if repeated else "truncated" if bare[-1] not in ".!?" else "")
    return found


def plain_repair(rows, faults):
    """The least (cost, audit) over all edits whose role initials match the grammar."""
    after = {"": "su", "s": "u", "u": "a", "a": "u"}

    @cache
    def best(i, last, inserts):
        options = [(0, "")] if i == len(rows) and last in ("", "a") else []
        going = []
        if inserts < 3:
            going.append((2, "I", i, after[last][-1], inserts + 1))
        if i < len(rows):
            going.append((3, "D", i + 1, last, 0))
            if faults[i] not in ("blank", "duplicate"):
                extra = int(faults[i] == "truncated")
                going.append((2 + extra, "R", i + 1, after[last][-1], 0))
                if rows[i][1][:1] in after[last]:
                    going.append((extra, "K", i + 1, rows[i][1][0], 0))
        for price, letter, *rest in going:
            cost, audit = best(*rest)
            options.append((price + cost, letter + audit))
        return min(options, default=(1 << 20, ""))
    return best(0, "", 0)


def made_up_conversations(seed: int):
    """Invented chat turns with gaps, repeats, nulls and odd roles."""
    draw = random.Random(seed)
    texts = ["Hello there.", "What now?", "it stops mid", "Fine! ", "", " \t", "x", None, "Line one.\nLine two", "Ünï."]
    rows = []
    for conv in [*range(150), None]:
        turn = draw.randint(0, 3)
        for _ in range(draw.randint(1, 9)):
            role = draw.choice(["user", "assistant"] * 4 + ["system", "tool", None])
            rows.append((conv, draw.choice([turn] * 9 + [None]), role, draw.choice(texts), "clash", 1))
            turn += draw.choice([0, 1, 1, 1, 2])
    draw.shuffle(rows)
    return rows


@pytest.mark.parametrize("batch_rows", [3, 10_000])
def test_repairs_equal_a_search_over_all_edits(spark, batch_rows):
    rows = made_up_conversations(1)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    try:
        found = conversation_repair.repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(str(r.conv_id) for r in found) == sorted({str(row[0]) for row in rows})
    for result in found:
        own = [(turn, role or " ", " " if text is None else text) for conv, turn, role, text, *_ in rows
               if conv == result.conv_id]
        own.sort(key=lambda row: (row[0] is not None, row[0] or 0, row[1].encode(), row[2].encode()))
        faults = plain_faults(own)
        assert (result.cost, result.audit) == plain_repair(own, faults)
        assert [result.blank, result.duplicate, result.truncated] == [
            faults.count(x) for x in ("blank", "duplicate", "truncated")]
        initials = [role[0] for _, role, _ in own]
        assert result.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        known = {turn for turn, *_ in own if turn is not None}
        assert result.gaps == (len(set(range(min(known), max(known) + 1)) - known) if known else 0)
        assert re.fullmatch("(s?(ua)+)?", "".join(m.role[0] for m in result.repaired))
        lines = "\n".join(f"{m.role}:{m.text}" for m in result.repaired)
        assert result.repaired_sha256 == sha256(lines.encode()).hexdigest()


def test_a_sound_conversation_is_kept_as_it_is(spark):
    """The turns are invented."""
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!")]
    result = conversation_repair.repair_conversations(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).first()
    assert (result.cost, result.audit, result.n_messages) == (0, "KKK", 3)
    assert [tuple(m) for m in result.repaired] == [row[2:] for row in rows]


def test_a_very_long_conversation_is_repaired_whole(spark):
    """Invented turns; every second answer is missing."""
    rows = spark.range(20_000).selectExpr(
        "1L AS conv_id", "id AS turn", "if(id % 4 = 3, 'assistant', 'user') AS role", "concat('Turn ', id, '.') AS text")
    result = conversation_repair.repair_conversations(rows).first()
    assert result.audit == "KRKK" * 5000 and result.cost == 10_000


def test_no_conversations_give_no_rows(spark):
    assert conversation_repair.repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
