"""Fill-in-the-middle texts, shared passages and conversation tries against plain Python.

All texts and chat turns are made up for the tests.
"""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from blotter.llm.conversation_trie import prefix_trie
from blotter.llm.fill_in_middle import SPAN, ArrayContainer, BitmapContainer, Boundaries, RunContainer, fill_in_middle, restored
from blotter.llm.shared_passages import cut_shared_passages

DOCS = "doc_id long, text string, kept string, draw string, key string"
SPACES = r"[\x20\x09-\x0D]"


def docs_of(spark, texts):
    return spark.createDataFrame([(i, t, "k", None, "k") for i, t in texts], DOCS).repartition(3)


@pytest.mark.parametrize("kind, share", [(ArrayContainer, 0.01), (BitmapContainer, 0.4), (RunContainer, 1.0)])
def test_every_boundary_is_found(kind, share):
    marks = np.random.default_rng(3).random(2 * SPAN + 777) < share
    marks[[0, -1]] = True
    cuts = Boundaries(marks)
    assert all(type(c) is kind for c in cuts.containers[:2])
    places = np.flatnonzero(marks)
    assert len(cuts) == len(places)
    assert [cuts.select(i) for i in range(0, len(places), 97)] == places[::97].tolist() and cuts.select(len(places) - 1) == len(marks) - 1


def test_middles_are_cut_at_words_and_restored(spark):
    rng = random.Random(1)
    texts = [(i, "".join(rng.choices(["ab", "é", "日本", " ", "\n", "<", "S>"], k=rng.randint(0, 60)))) for i in range(300)]
    texts += [(300, None), (301, ""), (302, " \t "), (303, "a <M> b"), (304, "word " * 40_000), (None, "no id"), (5, "again 5")]
    made = fill_in_middle(docs_of(spark, texts), seed=7).withColumn("back", restored()).collect()
    assert Counter((r.doc_id, r.back) for r in made) == Counter((i, t or "") for i, t in texts)
    assert {r.form for r in made} == {"plain", "psm", "spm"}
    assert {r.form for r in made if r.doc_id in (None, 300, 301, 303) or "<S>" in r.back} == {"plain"}
    for r in made:
        units = re.findall(f"{SPACES}*[^\\x20\\x09-\\x0D]+|{SPACES}+", r.back)
        assert r.n == len(units)
        if r.form != "plain":
            draw = hashlib.sha256(f"7:{r.doc_id}".encode()).hexdigest()
            a, b = sorted(int(draw[k:k + 8], 16) % (r.n + 1) for k in (0, 8))
            assert (r.prefix_chars, r.middle_chars) == (len("".join(units[:a])), len("".join(units[a:b])))
            assert r.output.endswith("<M>" + "".join(units[a:b]))
    by_letter = fill_in_middle(docs_of(spark, texts), percent=100, unit="character").withColumn("back", restored()).collect()
    assert all(r.n == len(r.back) for r in by_letter)


def test_cutting_passages_takes_one_python_worker_a_task(spark):
    """Chained workers each hold batches of whole texts."""
    plan = cut_shared_passages(docs_of(spark, [(1, "a b c d"), (2, "a b c e")]), 3)._jdf.queryExecution().executedPlan().toString()
    above = []
    for line in plan.splitlines():
        name = line.lstrip(" :+-")
        depth = len(line) - len(name)
        above = [x for x in above if x[0] < depth]
        if name.startswith(("MapInArrow", "Exchange")):
            above.append((depth, name.split()[0]))
            assert [x[1] for x in above[-2:]] != ["MapInArrow", "MapInArrow"], plan
    assert "MapInArrow" in plan


def test_passages_of_earlier_documents_go(spark):
    rng, length = random.Random(2), 20
    vocabulary = ["".join(rng.choices("abcdé", k=rng.randint(1, 6))) for _ in range(400)]
    passages = [rng.choices(vocabulary, k=k) for k in (19, 20, 35, 80)]
    texts = []
    for i in range(120):
        parts = [rng.choices(vocabulary, k=rng.randint(0, 30))]
        for passage in rng.sample(passages, k=rng.randint(0, 3)):
            start = rng.choice((0, 0, 3))
            changed = list(passage[start:])
            if rng.random() < 0.3:
                changed[rng.randrange(len(changed))] = "changed"
            parts += [changed, rng.choices(vocabulary, k=rng.randint(0, 5))]
        words = [w for part in parts for w in part]
        texts.append((i, "".join(w + rng.choice((" ", "\n", "  ")) for w in words)))
    texts += [(500, None), (501, ""), (502, " \n"), (503, "ab " * 30_000), (504, "ab " * 25), (7, texts[7][1]), (8, texts[9][1]), (None, texts[3][1])]
    least = {}
    split = [(i, (t or "").split()) for i, t in texts]
    for i, words in split:
        for j in range(len(words) - length + 1):
            run = tuple(words[j:j + length])
            if i is not None:
                least[run] = min(i, least.get(run, i))
    expected = Counter()
    for i, words in split:
        gone = {k for j in range(len(words) - length + 1) if i is not None and least[tuple(words[j:j + length])] < i for k in range(j, j + length)}
        expected[i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)] += 1
    assert Counter(map(tuple, cut_shared_passages(docs_of(spark, texts), length).collect())) == expected
    assert sum(removed > 0 for _, _, removed, _ in expected) > 30


def test_trie_totals_match_plain_counts(spark):
    rng = random.Random(4)
    chats = {c: [(rng.choice(("user", None)), rng.choice(("a b", "c", None))) for _ in range(rng.randint(1, 6))] for c in range(60)}
    chats |= {100: [("user", f"w {i // 2}") for i in range(70)], 101: [("user", f"w {i // 2}") for i in range(40)] + [("user", "end")]}
    rows = [(c, i if i else None, role, text, "x") for c, turns in chats.items() for i, (role, text) in enumerate(turns)]
    rows.append((None, 1, "user", "no conversation", "x"))
    chats |= {102: [], 103: []}
    nodes, kids = defaultdict(list), Counter()
    for c, turns in chats.items():
        turns = [(role or "", text or "") for role, text in turns]
        for d in range(len(turns) + 1):
            nodes[tuple(turns[:d])].append((c, len(turns)))
    for node in nodes:
        kids[node[:-1]] += bool(node)
    leaves, saved = Counter(), Counter()
    for node, members in nodes.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not kids[node]
            saved[node[:d]] += (len(members) - 1) * len(node[-1][1].split()) if node else 0
    expected = {(min(m)[0], len(k), min(nodes[k[:-1]])[0] if k else None, len(m), kids[k], leaves[k], saved[k],
                 hashlib.sha256(",".join(str(c) for c, n in sorted(m) if n == len(k)).encode()).hexdigest()) for k, m in nodes.items()}
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, id string").repartition(3)
    members = spark.createDataFrame([(102,), (103,), (3,), (None,)], "conv_id long")
    assert {tuple(r) for r in prefix_trie(turns, members).collect()} == expected


@pytest.mark.parametrize("operator", [fill_in_middle, cut_shared_passages])
def test_empty_documents(spark, operator):
    assert operator(spark.createDataFrame([], DOCS)).count() == 0


def test_empty_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
