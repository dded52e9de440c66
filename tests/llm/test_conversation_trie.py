import hashlib
import random
from collections import defaultdict

import pyarrow as pa
import pytest

from stratus.llm import conversation_trie as trie
from stratus.llm.conversation_trie import RadixTree, conversation_trie


def _expected(conversations):
    """Nodes of {conv_id: [(role, text), ...]} by listing every opening."""
    members, children = defaultdict(list), defaultdict(int)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    for opening in members:
        if opening:
            children[opening[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for opening, who in members.items():
        for depth in range(len(opening) + 1):
            leaves[opening[:depth]] += not children[opening]
            saved[opening[:depth]] += (len(who) - 1) * len(opening[-1][1].encode()) if opening else 0
    ends = {o: ",".join(map(str, sorted(c for c in who if len(conversations[c]) == len(o)))) for o, who in members.items()}
    return sorted((min(who), len(o), min(members[o[:-1]]) if o else -1, len(who), children[o], leaves[o], saved[o],
                   hashlib.sha256(ends[o].encode()).hexdigest()) for o, who in members.items())


def _found(frame):
    return sorted(tuple(-1 if v is None else v for v in row) for row in frame.collect())


def _drawn(count, seed):
    """Made-up conversations of a few short turns, many of them equal or with a common opening."""
    draw = random.Random(seed)
    return {i: [(draw.choice("ua"), draw.choice(["", "é", "hello", "ok"])) for _ in range(draw.choice([0, 1, 2, 2, 3, 6]))]
            for i in range(count)}


def test_nodes_equal_brute_force(spark):
    conversations = _drawn(400, 1) | {9_000: [("u", "turn")] * 300, 9_001: [("u", "turn")] * 299}
    turns = [(c, k, role, text, 0) for c, steps in conversations.items() for k, (role, text) in enumerate(steps)]
    random.Random(2).shuffle(turns)
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, node int").repartition(7)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert _found(conversation_trie(frame, ids)) == _expected(conversations)


def test_odd_rows(spark):
    # Made-up turns: null numbers come first, null role or text is empty, repeated rows are turns of their own.
    rows = [(1, 1, "u", "b"), (1, None, "u", "a"), (2, None, "u", "a"), (2, 1, None, None), (2, 2, "", ""),
            (3, 5, "a", "x"), (3, 5, "a", "x"), (None, 1, "u", "a")]
    found = _found(conversation_trie(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")))
    assert found == _expected({1: [("u", "a"), ("u", "b")], 2: [("u", "a"), ("", ""), ("", "")], 3: [("a", "x")] * 2})
    assert conversation_trie(spark.createDataFrame([], "conv_id int, turn int, role string, text string")).count() == 0


@pytest.mark.parametrize("room", [1, 300, 3000])
def test_sums_do_not_depend_on_how_paths_are_cut_into_trees(monkeypatch, room):
    draw = random.Random(room)
    turns = [bytes([k]) * trie.WIDTH for k in range(200)] + [bytes(15) + bytes([k]) for k in range(60)]
    paths = sorted({b"".join(draw.choices(turns[:4], k=draw.randint(0, 5)) + draw.choices(turns, k=draw.randint(0, 1)))
                    for _ in range(900)})
    batch = pa.RecordBatch.from_pydict({"path": paths, "sizes": [[p[k] + 1 for k in range(0, len(p), trie.WIDTH)] for p in paths],
                                        "n": [draw.randint(1, 3) for _ in paths], "low": draw.sample(range(9999), len(paths))})

    def summed():
        rows = list(trie._tree_rows(iter([batch])))
        edges = sorted((r[8], r[9]) for r in rows if r[0] is None)
        border = pa.RecordBatch.from_pydict({"path": [e[0] for e in edges], "sizes": [e[1] for e in edges]})
        total = defaultdict(lambda: [0, 0, 0, 0, 10 ** 9])
        for row in [*(r[:8] for r in rows if r[0] is not None), *trie._correction_rows(iter([border]))]:
            node = total[row[:3]]
            for k, value in enumerate((row[3], *row[5:8])):
                node[k] += value
            node[4] = min(node[4], row[4] if row[4] is not None else 10 ** 9)
        return dict(total), len(edges)

    whole, edges = summed()
    assert edges == 2
    monkeypatch.setattr(trie, "TREE_BYTES", room)
    parts, edges = summed()
    assert edges > 2 and parts == whole


def test_tree_keeps_every_path_through_all_layouts():
    draw, tree = random.Random(3), RadixTree()
    paths = list({draw.randbytes(2 * trie.WIDTH) for _ in range(3000)})
    for path in paths:
        tree.insert(path, (1, 7, [1, 1]))
    layouts, waiting = set(), [tree.root]
    while waiting:
        node = waiting.pop()
        layouts.add((type(node.children).__name__, getattr(node.children, "room", 0)))
        waiting += [child for _, child in node.children.items()]
    assert len(layouts) >= 3
    assert sum(1 for node in tree.nodes() if node[2] == 2) == len(paths)
