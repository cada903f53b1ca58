"""Importance resampling against a plain version.  All texts are made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from shelfcast.llm import resampling

SCHEMA = "doc_id bigint, text string, score string, rank string, cost string"


def table(spark, rows):
    """Documents with further columns whose names the operator also uses inside."""
    return spark.createDataFrame([(*row, "x", "y", "z") for row in rows], SCHEMA)


def buckets(text):
    lowered = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    runs = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
    return len(words), [zlib.crc32(run.encode()) % 10000 for run in runs]


def plain(docs, target, percent=25):
    s, t = Counter(), Counter()
    for _, text in docs:
        s.update(buckets(text)[1])
    for _, text in target:
        t.update(buckets(text)[1])
    rows = []
    for doc_id, text in docs:
        n_words, found = buckets(text)
        gains = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10000) / ((s[b] + 1) * (t.total() + 10000)))) for b in found]
        weight = math.floor(sum(gains) / len(gains)) if gains else 0
        h = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + .5) / 4294967296))), n_words])
    ranked = sorted((r for r in rows if r[4] >= 20), key=lambda r: (-r[3], r[0] is None, r[0]))
    for r in rows:
        r.append(None)
    for rank, r in enumerate(ranked[:len(ranked) * percent // 100]):
        r[5] = rank + 1
    return sorted(((*r[:4], r[5]) for r in rows), key=str)


def corpus(n):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeäß", k=rng.randint(1, 5))) for _ in range(300)]
    return [(i, rng.choice([" ", ", ", "\n", "\x00"]).join(rng.choices(words, k=rng.randint(0, 60))).title()) for i in range(n)]


ODD = [(5000, None), (5001, ""), (5002, " \x00\t-"), (5003, "É" * 30), (5004, "same words " * 15), (5004, "same words " * 15),
       (None, "no id " * 20), (-7, "word " * 50_000), (5005, "w " * 20), (5006, "w " * 19)]


@pytest.mark.parametrize("last", [10_000, 5])
def test_draw_matches_a_plain_version(spark, monkeypatch, last):
    monkeypatch.setattr(resampling, "LAST_KEYS", last)
    docs, target = corpus(400) + ODD, corpus(30) + [(1, None)]
    got = resampling.resample(table(spark, docs), table(spark, target)).collect()
    assert sorted(map(tuple, got), key=str) == plain(docs, target)


def test_empty_tables(spark):
    assert resampling.resample(table(spark, []), table(spark, corpus(5))).count() == 0
    docs = corpus(40)
    assert sorted(map(tuple, resampling.resample(table(spark, docs), table(spark, [])).collect()), key=str) == plain(docs, [])


def test_cutoff_is_exact_with_many_ties(spark, monkeypatch):
    monkeypatch.setattr(resampling, "LAST_KEYS", 3)
    rng = random.Random(5)
    keys = [(rng.choice([-4, 0, 0, 0, 9]), rng.randint(0, 40)) for _ in range(500)]
    frame = spark.createDataFrame(keys, "cost bigint, id bigint")
    for k in (1, 7, 250, 499, 500):
        assert resampling.cutoff(frame, k) == sorted(keys)[k - 1]
