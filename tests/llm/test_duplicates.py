import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from storepulse.llm import components, decontamination, near_duplicates, repeated_text
from tests.llm.rows import SCHEMA, documents

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def test_components_of_chains_hubs_and_loops(spark):
    links = [(k, k + 1) for k in range(100, 140)] + [(5, k) for k in range(6, 40)] + [(9, 9), (39, 41), (41, 5)]
    found = {r.node: r.component for r in components.connected_components(
        spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {k: 100 for k in range(100, 141)} | {k: 5 for k in [*range(5, 40), 41]}


@pytest.mark.parametrize("chunk", [128, 3])  # the small one cuts families into many chunks
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, chunk):
    monkeypatch.setattr(near_duplicates, "CHUNK_DOCS", chunk)
    rows = documents(seed=2, n=150)
    sets, parent = {}, {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for doc_id, text, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets[doc_id] = {tuple(words[k:k + 3]) for k in range(max(1, len(words) - 2))} if words else set()
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, SCHEMA), 3, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {
        k: (len(s), root(k)) for k, s in sets.items()}
    assert len({root(k) for k in sets}) < len(sets)


def test_near_duplicates_meet_across_partitions_of_any_size(spark):
    words = [f"w{k * k % 977}" for k in range(300)]
    alone = [(0, " ".join(words))]
    many = [(k, " ".join(f"v{k}x{j}" for j in range(8))) for k in range(1, 900)]
    many += [(900, alone[0][1]), (901, " ".join([*words[:-1], "other"]))]
    few = [(902, alone[0][1]), (903, " ".join(["other", *words[1:]])), (904, "one more text")]
    rows = spark.sparkContext.parallelize([alone, many, few], 3).flatMap(list)
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in found if r.component_id == 0} == {0, 900, 901, 902, 903}


def test_repeated_passages_equal_brute_force(spark):
    rows = documents(seed=3, n=80)
    found = {r.doc_id: r for r in repeated_text.without_repeats(spark.createDataFrame(rows[::-1], SCHEMA)).collect()}
    seen, removed = set(), 0
    for doc_id, text, _ in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k:k + 100] in seen:
                gone[k:k + 100] = b"\1" * 100
            seen.add(data[k:k + 100])
        assert bytes(found[doc_id].kept) == bytes(b for b, g in zip(data, gone) if not g)
        assert sum(s.length for s in found[doc_id].removed) == sum(gone)
        removed += sum(gone)
    assert removed


def test_stretches_around_a_frequent_line_are_dealt_apart():
    random.seed(6)
    line = "short line 630 stands in every text"
    texts = ["".join(random.choices("abcdefgh ", k=120)) + line + "".join(random.choices("abcdefgh ", k=120))
             for _ in range(4000)]
    texts += [texts[k][60:220] + str(k) for k in range(0, 4000, 100)]
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    asked, repeats = defaultdict(list), set()
    for row in pa.Table.from_batches(repeated_text._settle(repeated_text._cut([batch]))).to_pylist():
        if row["settled"]:
            repeats |= {(row["doc_id"], row["start"] + k) for k in range(row["n"])}
        else:
            asked[row["doc_id"]].append(row)
    stretches = pa.Table.from_batches(repeated_text._extract([pa.record_batch(
        {"doc_id": list(asked), "text": [texts[k] for k in asked], "parts": list(asked.values())})]))
    assert max(Counter(stretches["gram"].to_pylist()).values()) < 100
    groups = defaultdict(list)
    for row in stretches.to_pylist():
        groups[row["gram"] % 50].append(row)
    for rows in groups.values():
        for row in pa.Table.from_batches(repeated_text._resolve(
                pa.Table.from_pylist(rows, stretches.schema).to_batches())).to_pylist():
            repeats |= {(row["doc_id"], row["start"] + k) for k in range(row["n"])}
    seen, expected = set(), set()
    for doc_id, text in enumerate(texts):
        for k in range(len(text) - 99):
            if text[k:k + 100] in seen:
                expected.add((doc_id, k))
            seen.add(text[k:k + 100])
    assert repeats == expected and expected


def test_benchmark_windows_equal_brute_force(spark):
    rows = documents(seed=4, n=80)
    items = [("long", " ".join(rows[7][1].split()[50:90])), ("short", "two words"), ("null", None), (None, "One"),
             ("blank", " . "), ("copy", "TWO  words!")]
    windows = {}
    for item, text in items:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        for k in range(max(1, len(words) - 12)) if words and item else ():
            windows.setdefault(tuple(words[k:k + 13]), set()).add(item)
    found = {r.doc_id: r for r in decontamination.benchmark_matches(
        spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(items, "item_id string, text string")).collect()}
    for doc_id, text, _ in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        hit, matched = set(), set()
        for window, own in windows.items():
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k:k + len(window)]) == window:
                    hit |= {*range(k, k + len(window))}
                    matched |= own
        row = found[doc_id]
        assert (row.n_words, row.n_hit, set(row["items"])) == (len(words), len(hit), matched)
    assert len(found[rows[4][0]]["items"]) == 2


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([], "item_id string, text string")
    assert near_duplicates.near_duplicates(none).count() == 0
    assert repeated_text.without_repeats(none).count() == 0
    assert decontamination.benchmark_matches(none, items).count() == 0
    some = spark.createDataFrame(documents(n=12), SCHEMA)
    assert decontamination.remove_contaminated(some, items).count() == 12
