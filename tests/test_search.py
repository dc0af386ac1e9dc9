"""Feedback similarity search against a brute-force TF-IDF in plain Python."""

import math
import re
from collections import Counter

import pytest

from storepulse.plans import reports
from tests.conftest import data_dir

QUESTION = "the package arrived broken and I want a refund"


def brute_force(texts: dict[int, str], question: str, k: int):
    def terms(t):
        return [w for w in re.split(r"[^\w]+|_", t.lower()) if w]

    counts = {i: Counter(terms(t)) for i, t in texts.items()}
    n = len(texts)
    df = Counter(term for c in counts.values() for term in c)

    def idf(term):
        return math.log((1 + n) / (1 + df.get(term, 0))) + 1

    q = Counter(terms(question))
    qw = {t: c * idf(t) for t, c in q.items()}
    qn = math.sqrt(sum(v * v for v in qw.values()))
    scores = []
    for i, c in counts.items():
        w = {t: v * idf(t) for t, v in c.items()}
        dot = sum(w[t] * qw[t] for t in qw if t in w)
        if dot > 0:
            scores.append((-dot / (math.sqrt(sum(v * v for v in w.values())) * qn), i))
    return [(i, -s) for s, i in sorted(scores)[:k]]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_search_matches_brute_force(spark, folder):
    root = f"{data_dir()}/{folder}"
    rows = spark.read.parquet(f"{root}/customer_feedback.parquet").select(
        "feedback_id", "feedback_text").collect()
    texts = {r.feedback_id: r.feedback_text for r in rows if r.feedback_text is not None}
    expected = brute_force(texts, QUESTION, 10)
    got = [(r.feedback_id, r.score) for r in
           reports.feedback_semantic_search(spark, root, QUESTION, 10).collect()]
    assert [i for i, _ in got] == [i for i, _ in expected]
    for (_, a), (_, b) in zip(got, expected):
        assert abs(a - b) < 1e-9
