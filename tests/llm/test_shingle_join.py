import random
import re

import pytest

from storepulse.llm import shingle_join
from tests.llm.rows import SCHEMA, documents

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows: list[tuple], size: int, percent: int) -> dict[int, tuple[int, int]]:
    """Every pair of sets compared."""
    sets = {}
    for doc_id, text, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets[doc_id] = {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    group = {doc_id: doc_id for doc_id in sets}
    for a, one in sets.items():
        for b, other in sets.items():
            if a < b and one and other and 100 * len(one & other) >= percent * len(one | other):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {doc_id: (len(own), group[doc_id]) for doc_id, own in sets.items()}


def edited_copies(n: int) -> list[str]:
    """Copies of one invented text, each with some words replaced, a few shorter or longer."""
    random.seed(5)
    base = [f"w{k}" for k in range(150)]
    texts = []
    for _ in range(n):
        words = list(base)
        for _ in range(random.choice([0, 1, 2, 3, 3, 4, 5, 6, 8])):
            words[random.randrange(150)] = f"x{random.randrange(400)}"
        texts.append(" ".join(words[random.choice([0, 0, 0, 12, 25]):] + base[:random.choice([0, 0, 10])]))
    return texts


@pytest.mark.parametrize(("pairs_each", "size", "percent"), [(32, 5, 80), (0.5, 5, 80), (32, 2, 60)])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, pairs_each, size, percent):
    monkeypatch.setattr(shingle_join, "PAIRS_EACH", pairs_each)
    texts = edited_copies(70) + [" ".join(f"v{k % 90}" for k in range(n)) for n in range(1, 40)]
    rows = documents() + [(5000 + k, text, "own") for k, text in enumerate(texts)]
    found = shingle_join.similar_documents(spark.createDataFrame(rows, SCHEMA).repartition(3), size, percent)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == expected(rows, size, percent)


def test_no_documents(spark):
    assert shingle_join.similar_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_comparisons_follow_the_size_of_a_group(spark, monkeypatch):
    compared = []

    def verified(pairs, sets, percent, verify=shingle_join._verified):
        compared.append(pairs.count())
        return verify(pairs, sets, percent)

    monkeypatch.setattr(shingle_join, "_verified", verified)
    words = " ".join(f"w{k}" for k in range(60))
    rows = [(k, f"{words} own{k}", "own") for k in range(60)]  # made up: each differs in its last word
    found = shingle_join.similar_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {row.component_id for row in found} == {0}
    assert sum(compared) < 6 * len(rows)
