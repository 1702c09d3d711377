"""Repair the turn structure of conversations at the least cost.

A sound conversation is an optional system message followed by pairs of a user and an assistant
message. Every message may be kept, given another role or deleted, and empty messages may be
inserted. A cost table over (message, last role) finds the cheapest repairs; among those the one
whose edit letters sort first is taken. Prefix doubling finds it for all conversations of a batch
at once: nodes are ranked by their next 1, 2, 4, ... letters, and pointers double along.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANK, DUPLICATE, TRUNCATED = 1, 2, 3
FAULTS = {BLANK: "blank", DUPLICATE: "duplicate", TRUNCATED: "truncated"}
SPACES = " \t\n\v\f\r"
SENTENCE_ENDS = ".!?"

# Roles by their initial, which is also the state after such a message; 0 is the beginning.
SYSTEM, USER, ASSISTANT = 1, 2, 3
ROLE_OF = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
NAMES = {USER: "user", ASSISTANT: "assistant"}
NEXT = np.array([USER, USER, ASSISTANT, USER])  # the role that an inserted or renamed message takes
ALLOWED = np.zeros((4, 4), bool)  # state x role of a kept message
ALLOWED[[0, 0, SYSTEM, USER, ASSISTANT], [SYSTEM, USER, USER, ASSISTANT, USER]] = True
COMPLETE = np.array([True, False, False, True])
SOUND_PAIRS = ("su", "ua", "au")

LETTERS = "DIKR"  # delete, insert, keep, rename, in ASCII order
DELETE_COST, INSERT_COST, RENAME_COST, TRUNCATED_COST = 3, 2, 2, 1
NEVER = 1 << 40

RESULT = ("conv_id long, n_messages long, gaps long, blank long, duplicate long, truncated long, illegal long, "
          "cost long, audit string, repaired array<struct<role:string,text:string>>, repaired_sha256 string")


@dataclass(frozen=True)
class Messages:
    """The messages of several conversations in order."""
    sizes: np.ndarray  # messages of each conversation
    role: np.ndarray
    fault: np.ndarray


def first_fault(role: str, text: str, seen: set[tuple[str, str]]) -> int:
    """The first fault of a message, 0 if it has none; ``seen`` holds the messages before it."""
    known = (role, text) in seen
    seen.add((role, text))
    bare = text.rstrip(SPACES)
    if not bare:
        return BLANK
    return DUPLICATE if known else 0 if bare[-1] in SENTENCE_ENDS else TRUNCATED


def _arcs(messages: Messages) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cost and target of each edit from each node, and the first node of each conversation.

    Node ``4 * place + state`` stands before a message, or after the last one of a conversation.
    """
    sizes = messages.sizes
    places = int(sizes.sum()) + len(sizes)
    first = np.cumsum(sizes + 1) - sizes - 1
    inner = np.ones(places, bool)
    inner[first + sizes] = False
    role, fault = np.zeros((2, places), np.int64)
    role[inner], fault[inner] = messages.role, messages.fault
    place, state = np.divmod(np.arange(4 * places), 4)
    usable = inner[place] & (fault[place] != BLANK) & (fault[place] != DUPLICATE)
    extra = np.where(fault[place] == TRUNCATED, TRUNCATED_COST, 0)
    cost = np.stack([np.where(inner[place], DELETE_COST, NEVER), np.full(4 * places, INSERT_COST),
                     np.where(usable & ALLOWED[state, role[place]], extra, NEVER),
                     np.where(usable, RENAME_COST + extra, NEVER)])
    target = 4 * np.stack([place + 1, place, place + 1, place + 1]) + np.stack(
        [state, NEXT[state], role[place], NEXT[state]])
    return cost, np.where(cost < NEVER, target, 0), first


def _least_costs(cost: np.ndarray, target: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The cost from each node to a sound end: from the last message backwards, all conversations abreast."""
    value = np.full(cost.shape[1], NEVER)
    order = np.argsort(-sizes, kind="stable")
    last = (first + sizes)[order]
    active = np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0) + 1), side="right")
    for back, n in enumerate(active):
        nodes = (4 * (last[:n] - back)[:, None] + np.arange(4)).ravel()
        if back:
            moves = [0, 2, 3]
            value[nodes] = (cost[moves][:, nodes] + value[target[moves][:, nodes]]).min(0)
        else:
            value[nodes] = np.where(COMPLETE[nodes % 4], 0, NEVER)
        for _ in range(3):  # no state is worth visiting twice between two messages
            value[nodes] = np.minimum(value[nodes], INSERT_COST + value[target[1, nodes]])
    return value


def _least_audits(cost: np.ndarray, target: np.ndarray, value: np.ndarray, roots: np.ndarray) -> list[str]:
    """The cheapest edits from each root as letters, the ASCII-least where several cost the same.

    An edit leads from a node to one other node, so the least letter among the optimal arcs starts
    the least audit. Ranks of the next 2k letters are pairs of ranks of k letters, and pointers
    double with them; equal ranks at the end mean equal audits, of which only one is read.
    """
    nodes = np.arange(len(value))
    optimal = (cost + value[target] == value) & (value < NEVER)
    moving = optimal.any(0)
    letter = np.where(moving, optimal.argmax(0) + 1, 0)  # 0: the audit has ended
    pointers = [np.where(moving, target[letter - 1, nodes], nodes)]
    steps, rank = moving.astype(np.int64), letter
    while moving[pointers[-1]].any():
        jump = pointers[-1]
        _, rank = np.unique(rank * (rank.max() + 1) + rank[jump], return_inverse=True)
        steps = steps + steps[jump]
        pointers.append(jump[jump])
    _, example, same = np.unique(rank[roots], return_index=True, return_inverse=True)
    length = steps[roots[example]]
    offset = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
    at = np.repeat(roots[example], length)
    for level, jump in enumerate(pointers):
        at = np.where(offset >> level & 1, jump[at], at)
    letters = np.frombuffer(LETTERS.encode(), np.uint8)[letter[at] - 1].tobytes().decode()
    ends = np.cumsum(length).tolist()
    audits = [letters[a:b] for a, b in zip([0, *ends], ends)]
    return [audits[i] for i in same.tolist()]


def cheapest_repairs(messages: Messages) -> tuple[np.ndarray, list[str]]:
    """Cost and edit letters of the best repair of each conversation."""
    cost, target, first = _arcs(messages)
    value = _least_costs(cost, target, first, messages.sizes)
    return value[4 * first], _least_audits(cost, target, value, 4 * first)


def apply_audit(roles: list[str], texts: list[str], audit: str) -> list[tuple[str, str]]:
    """The messages (role, text) that are left after the edits."""
    rows, state, done = zip(roles, texts), 0, []
    for letter in audit:
        if letter == "I":
            role, text = None, ""
        else:
            role, text = next(rows)
            if letter == "D":
                continue
        state = ROLE_OF[role[0]] if letter == "K" else int(NEXT[state])
        done.append((role if letter == "K" else NAMES[state], text))
    return done


def _gaps(turns: list[int | None]) -> int:
    known = {turn for turn in turns if turn is not None}
    return max(known) - min(known) + 1 - len(known) if known else 0


def _repair(batch: pa.RecordBatch) -> pa.RecordBatch:
    """One result row for each run of equal conversation ids."""
    ids, turns, roles, texts = (column.to_pylist() for column in batch.columns)
    starts = [i for i in range(len(ids)) if i == 0 or ids[i] != ids[i - 1]]
    bounds = list(zip(starts, [*starts[1:], len(ids)]))
    faults = []
    for start, end in bounds:
        seen: set[tuple[str, str]] = set()
        faults += [first_fault(roles[i], texts[i], seen) for i in range(start, end)]
    messages = Messages(np.array([end - start for start, end in bounds]),
                        np.array([ROLE_OF.get(role[:1], 0) for role in roles]), np.array(faults))
    made = []
    for (start, end), cost, audit in zip(bounds, *cheapest_repairs(messages)):
        own = roles[start:end]
        repaired = apply_audit(own, texts[start:end], audit)
        found = faults[start:end]
        made.append({
            "conv_id": ids[start], "n_messages": end - start, "gaps": _gaps(turns[start:end]),
            **{name: found.count(fault) for fault, name in FAULTS.items()},
            "illegal": sum(a[:1] + b[:1] not in SOUND_PAIRS for a, b in zip(own, own[1:])),
            "cost": int(cost), "audit": audit, "repaired": [{"role": r, "text": t} for r, t in repaired],
            "repaired_sha256": sha256("\n".join(f"{r}:{t}" for r, t in repaired).encode()).hexdigest()})
    return pa.RecordBatch.from_pylist(made, ARROW_RESULT)


ARROW_RESULT = pa.schema(
    [("conv_id", pa.int64()), *((name, pa.int64()) for name in ("n_messages", "gaps", *FAULTS.values(), "illegal", "cost")),
     ("audit", pa.string()), ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
     ("repaired_sha256", pa.string())])


def repair_conversations(messages: DataFrame) -> DataFrame:
    """One row for each conversation of (conv_id, turn, role, text), with its faults and best repair.

    Messages are taken by turn, those without a turn first, equal turns by role and text. ``gaps``
    counts turn numbers missing between the first and the last. A message is ``blank``,
    ``duplicate`` (role and text occurred before) or ``truncated`` (does not end a sentence), the
    first that holds; ``illegal`` counts neighbours whose roles do not follow each other. Blank
    and duplicate messages are always deleted. ``audit`` spells the edits: D delete, I insert,
    K keep, R rename; ``repaired`` holds what they leave. Costs: deleting 3, inserting and
    renaming 2, a truncated message that stays 1.

    A null role or text counts as one space, and a role is known by its first letter. Rows without
    a conversation id are taken as one conversation. Further columns are ignored. Conversations
    pass through sorted partitions one after the other, so that a task holds one Arrow batch and
    the conversation that continues into the next.
    """
    rows = messages.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_: list[pa.RecordBatch] = []  # rows of the conversation that may go on
        for batch in batches:
            if not batch.num_rows:
                continue
            ids = batch.column("conv_id").fill_null(-1 << 63).to_numpy()
            cut = int(np.append(-1, np.flatnonzero(ids != ids[-1]))[-1]) + 1
            if open_ and (cut or open_[-1].column("conv_id")[-1] != batch.column("conv_id")[-1]):
                yield _repair(_joined([*open_, batch.slice(0, cut)]))
                open_ = []
            elif cut:
                yield _repair(batch.slice(0, cut))
            open_.append(batch.slice(cut))
        if open_:
            yield _repair(_joined(open_))

    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")
            .mapInArrow(run, RESULT))


def _joined(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
    return pa.Table.from_batches(parts).combine_chunks().to_batches()[0]
