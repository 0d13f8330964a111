import hashlib
import random

import numpy as np
import pytest

from cohortforge.llm.conversation_trie import Parentheses, prefix_trie

COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def _expected(turns, ids):
    """The trie by plain dictionaries, from rows without repeated turn numbers."""
    paths = {i: () for i in ids}
    for i, _, role, text in sorted((r for r in turns if r[0] is not None), key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        paths[i] = paths.get(i, ()) + ((role or "", text or ""),)
    members = {}
    for i, path in paths.items():
        for d in range(len(path) + 1):
            members.setdefault(path[:d], []).append(i)
    rows = []
    for node, own in members.items():
        below = [m for m in members if m[: len(node)] == node]
        children = {m[:-1] for m in members if m}
        ends = ",".join(map(str, sorted(i for i in own if len(paths[i]) == len(node))))
        rows.append((
            min(own), len(node), min(members[node[:-1]]) if node else None, len(own), sum(m[:-1] == node for m in members if m),
            sum(m not in children for m in below), sum((len(members[m]) - 1) * len(m[-1][1]) for m in below if m),
            hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(rows, key=str)


def _turns():
    """Made-up chats that share openings: copies, empty texts, nulls and one long chat."""
    r = random.Random(5)
    rows = []
    for i in range(150):
        length = r.randint(0, 6)
        rows += [(i, None if t == 0 and i % 3 == 0 else t, r.choice(["user", "user", None]), r.choice(["é", "yes", "", None, "no"])) for t in range(length)]
    rows += [(i, t, "user", "the same") for i in (200, 205, 203, 1000) for t in range(3)]
    rows += [(500, t, "bot", f"turn {t}") for t in range(300)] + [(501, t, "bot", f"turn {t}") for t in range(200)]
    return rows + [(None, 1, "user", "nobody's")]


@pytest.mark.parametrize("piece", [3, 1 << 19])
def test_every_opening_equals_plain_counting(spark, piece):
    rows, ids = _turns(), [*range(150), 200, 777]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string").repartition(5)
    found = prefix_trie(turns, spark.createDataFrame([(i,) for i in ids], "conv_id bigint"), piece)
    assert found.columns == list(COLUMNS)
    assert sorted(map(tuple, found.collect()), key=str) == _expected(rows, ids)


def test_no_conversations_give_no_rows(spark):
    assert prefix_trie(spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")).count() == 0


def test_matching_parentheses_equal_a_stack():
    r = random.Random(1)
    for pairs in (1, 5, 400, 5000):
        bits, depth, left = [], 0, pairs
        while left or depth:
            up = left and (not depth or r.random() < 0.55)
            bits.append(int(up))
            depth, left = depth + (1 if up else -1), left - bool(up)
        stack, match = [], {}
        for at, bit in enumerate(bits):
            if bit:
                stack.append(at)
            else:
                match[stack.pop()] = at
        trie = Parentheses(np.array(bits, np.uint8))
        assert trie.closes().tolist() == [match[at] for at in trie.opens.tolist()]
