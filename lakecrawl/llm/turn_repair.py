"""Repair of conversations whose turns are missing, repeated, cut off or in the wrong role."""

from __future__ import annotations

import heapq

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecrawl.llm.workers import map_batches

REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
SPACE = " \t\n\x0b\x0c\r"
#: What may follow: nothing yet, a system turn, a user turn, an assistant turn.
OPEN, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {(OPEN, "s"): SYSTEM, (OPEN, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
BEFORE = {(after, role): [s for (s, r), a in NEXT.items() if (a, r) == (after, role)] for (_, role), after in NEXT.items()}
ENDS = (OPEN, ASSISTANT)
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"


def find_faults(messages: list[tuple[str, str]]) -> list[str | None]:
    """The first fault of each message: blank, an earlier one's repeat, or cut off."""
    seen, faults = set(), []
    for message in messages:
        text = message[1].rstrip(SPACE)
        faults.append(BLANK if not text else DUPLICATE if message in seen else None if text[-1] in ".!?" else TRUNCATED)
        seen.add(message)
    return faults


class _Search:
    """One side of the search: labels of lattice nodes, cheapest first.

    A node is (messages done, state). A label holds the cost, the neighbour that it came
    from and the edit between them. Every edit that costs nothing moves on by one message,
    so nodes taken by cost and then by place have their final label. Two equally cheap ways
    to a node are told apart by their letters back to where they parted."""

    def __init__(self, starts, edges, place):
        self.labels = {node: (0, None, "") for node in starts}
        self.edges, self.place, self.done = edges, place, set()
        self.heap = [(0, place(node), node) for node in starts]
        heapq.heapify(self.heap)

    def _key(self, node):
        return self.labels[node][0], self.place(node)

    def way(self, node, until=None) -> str:
        """The letters of the edits from a node back to ``until``."""
        letters = []
        while node != until:
            _, node, letter = self.labels[node]
            letters.append(letter)
        return "".join(letters)

    def _less(self, new, old, reading) -> bool:
        a, b, ways = new[1], old[1], ([new[2]], [old[2]])
        while a != b:
            side = 0 if b is None or a is not None and self._key(a) >= self._key(b) else 1
            _, node, letter = self.labels[(a, b)[side]]
            ways[side].append(letter)
            a, b = (node, b) if side == 0 else (a, node)
        return reading(ways[0]) < reading(ways[1])

    def settle(self, other: _Search, best: float, reading) -> float:
        """Finish the cheapest node; returns the cost of the best whole way so far."""
        cost, _, node = heapq.heappop(self.heap)
        if node in self.done or cost > self.labels[node][0]:
            return best
        self.done.add(node)
        for to, price, letter in self.edges(node):
            new, old = (cost + price, node, letter), self.labels.get(to)
            if old is None or new[0] < old[0]:
                heapq.heappush(self.heap, (new[0], self.place(to), to))
            elif new[0] > old[0] or not self._less(new, old, reading):
                continue
            self.labels[to] = new
            if to in other.labels:
                best = min(best, new[0] + other.labels[to][0])
        return best


def cheapest_edits(initials: str, faults: list[str | None]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits after which the roles read ``(s?(ua)+)?``.

    ``initials`` has the first letter of each message's role. The edits are Keep (free),
    Rerole, Delete (the only one for blank and repeated messages) and Insert; a kept message
    that is cut off costs extra. Of equally cheap ways the first in ASCII order counts.

    Two searches start from both ends of the lattice and go on until no cheaper or equal
    way can be left; then the ways through all nodes where they met are compared.
    """
    n = len(initials)
    needless = [f in (BLANK, DUPLICATE) for f in faults]
    extra = [CUT_OFF * (f == TRUNCATED) for f in faults]

    def onward(node):
        i, state = node
        role = "a" if state == USER else "u"
        yield (i, NEXT[state, role]), INSERT, "I"
        if i == n:
            return
        yield (i + 1, state), DELETE, "D"
        if not needless[i]:
            yield (i + 1, NEXT[state, role]), REROLE + extra[i], "R"
            if (state, initials[i]) in NEXT:
                yield (i + 1, NEXT[state, initials[i]]), extra[i], "K"

    def back(node):
        i, state = node
        made = BEFORE.get((state, "a" if state == ASSISTANT else "u"), [])
        for s in made:
            yield (i, s), INSERT, "I"
        if i == 0:
            return
        yield (i - 1, state), DELETE, "D"
        if not needless[i - 1]:
            for s in made:
                yield (i - 1, s), REROLE + extra[i - 1], "R"
            for s in BEFORE.get((state, initials[i - 1]), []):
                yield (i - 1, s), extra[i - 1], "K"

    ahead = _Search([(0, OPEN)], onward, lambda node: node[0])
    behind = _Search([(n, s) for s in ENDS], back, lambda node: n - node[0])
    best = min((ahead.labels[node][0] + label[0] for node, label in behind.labels.items() if node in ahead.labels), default=float("inf"))
    backwards, forwards = lambda letters: "".join(reversed(letters)), "".join
    while ahead.heap and behind.heap and ahead.heap[0][0] + behind.heap[0][0] <= best:
        if ahead.heap[0][0] <= behind.heap[0][0]:
            best = ahead.settle(behind, best, backwards)
        else:
            best = behind.settle(ahead, best, forwards)
    met = [
        node for node, label in ahead.labels.items()
        if (node not in ahead.done or node[0] == n) and node in behind.labels and label[0] + behind.labels[node][0] == best
    ]
    return int(best), min(ahead.way(node)[::-1] + behind.way(node) for node in met)


def apply_edits(messages: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The messages after the edits; roles that an edit sets follow from the one before."""
    rest, out, state = iter(messages), [], OPEN
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(rest)
        if edit == "D":
            continue
        if edit in "IR":
            role = "assistant" if state == USER else "user"
        state = NEXT[state, role[0]]
        out.append((role, text))
    return out


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Bring each conversation into the form: perhaps a system turn, then pairs of a user's
    and an assistant's turn, by the cheapest edits (see :func:`cheapest_edits`).

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Messages go by
    turn, nulls first, and those of one turn by role and text. A null role has no letter
    and a null text is blank. Rows with a null conv_id are one conversation.
    ``conversations`` may name ids that have to appear even if no message is left.

    Returns conv_id, gaps (turns missing between the first and the last), blank, duplicate
    and truncated (messages by first fault), illegal (neighbours whose roles can't follow
    each other), cost, audit (a letter for each edit) and messages (role and text after
    the edits). As these are one row, a conversation's messages meet in one task.
    """
    message = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = turns.select("conv_id", "turn", message.alias("message"))
    if conversations is not None:
        nothing = [F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in ("turn", "message")]
        rows = rows.unionByName(conversations.select("conv_id").distinct().select("conv_id", *nothing))
    grouped = rows.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.size(F.collect_set("turn")), F.lit(0)).cast("long").alias("gaps"),
        F.sort_array(F.collect_list("message")).alias("messages"),
    )

    def repair(batches):
        for batch in batches:
            found = []
            for messages in batch.column(2).to_pylist():
                messages = [(m["role"], m["text"]) for m in messages]
                faults, initials = find_faults(messages), "".join(role[:1] or " " for role, _ in messages)
                cost, audit = cheapest_edits(initials, faults)
                illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
                repaired = [{"role": r, "text": t} for r, t in apply_edits(messages, audit)]
                found.append((*(faults.count(f) for f in (BLANK, DUPLICATE, TRUNCATED)), illegal, cost, audit, repaired))
            columns = [pa.array(x, kind) for x, kind in zip(zip(*found), kinds)] if found else [pa.array([], kind) for kind in kinds]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], names)

    kinds = [*[pa.int64()] * 5, pa.string(), pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))]
    names = ["conv_id", "gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost", "audit", "messages"]
    counts = ", ".join(f"{c} long" for c in names[1:7])
    kind = turns.schema["conv_id"].dataType.simpleString()
    return map_batches(grouped, repair, f"conv_id {kind}, {counts}, audit string, messages array<struct<role:string,text:string>>")
