import hashlib
import random
import re
from collections import Counter, defaultdict

from storepulse.llm.conversation_trie import conversation_trie, number_turns

SCHEMA = "conv_id long, turn long, role string, text string, depth string"  # depth clashes with a result column


def expected(rows: list[tuple], conv_ids: list[int]) -> list[tuple]:
    turns = defaultdict(list)
    for conv_id, turn, role, text, _ in rows:
        turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    members, ends, children = defaultdict(list), defaultdict(list), Counter()
    for conv_id in sorted(conv_ids):
        path = tuple(turn[2:] for turn in sorted(turns[conv_id]))
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv_id)
        ends[path].append(conv_id)
    children.update(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, inside in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(inside) - 1) * words
    return sorted((members[n][0], len(n), members[n[:-1]][0] if n else None, len(members[n]), children[n], leaves[n],
                   saved[n], hashlib.sha256(",".join(map(str, ends[n])).encode()).hexdigest()) for n in members)


def trie(spark, rows, conv_ids):
    numbered = number_turns(spark.createDataFrame(rows, SCHEMA))
    ids = spark.createDataFrame([(c, "own") for c in conv_ids], "conv_id long, node string")
    return sorted(tuple(r) for r in conversation_trie(ids, numbered).collect())


def test_trie_equals_brute_force(spark):
    """Invented turns: shared beginnings, copies, ties, nulls, and one conversation over many bands."""
    random.seed(3)
    rows = []
    for conv_id in range(60):
        for turn in range(random.randint(0, 6)):
            rows.append((conv_id, turn, random.choice(["user", None]), random.choice(["yes", "no  thanks", "", None]), "own"))
    rows += [(71, None, "user", "hello", "own"), (71, 0, "user", "yes", "own"), (71, 0, "user", "b c", "own"),
             (71, 0, "user", "b c", "own")]
    for conv_id, length in ((80, 300), (81, 290), (82, 300)):
        rows += [(conv_id, turn, "user", f"turn {turn}", "own") for turn in range(length)]
    conv_ids = [*range(60), 71, 80, 81, 82]
    random.shuffle(rows)
    assert trie(spark, rows, conv_ids) == expected(rows, conv_ids)


def test_trie_without_turns_or_conversations(spark):
    assert trie(spark, [], [4, 2]) == expected([], [4, 2])
    assert trie(spark, [], []) == []
