"""The prefix trie against a plain one.  All chat turns are made up for the tests."""

import hashlib
import random
import re

import pytest

from shelfcast.llm import prefixes

SCHEMA = "conv_id bigint, turn bigint, role string, text string, depth string, node string"


def table(spark, rows):
    """Turns with further columns whose names the operator also uses inside."""
    return spark.createDataFrame([(*row, "x", "y") for row in rows], SCHEMA)


def plain(turns, extra=()):
    talks = {c: [] for c in extra}
    for conv, turn, role, text in turns:
        if conv is not None:
            talks.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: tuple(t[2:] for t in sorted(said)) for c, said in talks.items()}
    members = {}
    for conv in sorted(talks):
        for d in range(len(talks[conv]) + 1):
            members.setdefault(talks[conv][:d], []).append(conv)
    rows = []
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        leaves = [n for n in below if not any(m[:-1] == n and m for m in below)]
        saved = sum((len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in below if n)
        ends = ",".join(str(c) for c in convs if talks[c] == node)
        rows.append((convs[0], len(node), members[node[:-1]][0] if node else None, len(convs),
                     sum(bool(n) and n[:-1] == node for n in below), len(leaves), saved,
                     hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows)


def result(df):
    return sorted(map(tuple, df.collect()))


def talks(seed, n, longest):
    rng = random.Random(seed)
    rows = []
    for conv in range(n):
        for turn in range(rng.randint(1, longest)):
            rows.append((conv * 1500, turn, ("user", "assistant")[turn % 2],
                         "same words here" if rng.random() < 0.9 else f"other {rng.randint(0, 2)}"))
    return rows


@pytest.mark.parametrize("band", [32, 3, 1])
def test_trie_matches_a_plain_one(spark, monkeypatch, band):
    monkeypatch.setattr(prefixes, "BAND", band)
    rows = talks(4, 25, 14)
    assert result(prefixes.prefix_trie(table(spark, rows))) == plain(rows)


def test_odd_rows(spark):
    rows = [(1, 0, "user", "hi there"), (1, None, None, None), (2, None, "", ""), (2, 0, "user", "hi there"), (2, 0, "user", "hi there"),
            (-5, 3, "user", "word\x0b" * 100_000), (None, 0, "user", "no id"), (9, 1, "use", "rhi"), (10, 1, "user", "hi")]
    some = spark.createDataFrame([(7,), (7,), (1,), (None,)], "conv_id bigint")
    assert result(prefixes.prefix_trie(table(spark, rows), some)) == plain(rows, [7, 1])


def test_empty_table_has_no_nodes(spark):
    assert prefixes.prefix_trie(table(spark, [])).count() == 0


def test_digest_of_many_equal_conversations(spark, monkeypatch):
    monkeypatch.setattr(prefixes, "PIECE_BITS", 2)
    rows = [(conv, 0, "user", "hi") for conv in range(-30, 200, 3)]
    assert result(prefixes.prefix_trie(table(spark, rows))) == plain(rows)
