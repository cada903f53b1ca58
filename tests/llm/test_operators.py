"""Each operator against a plain version of the same rule, on small tables
built here.  All texts, addresses and numbers are made up for the tests; the
odd rows hold nulls, empty texts, ties and repeats."""

import itertools
import math
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from shelfcast.llm import (decontamination, idcoder, lines, mixing, nearest, passages, pii, quality, reputation,
                           simhash, token_files)
from shelfcast.llm.graph import connected_components

SCHEMA = "doc_id bigint, text string, source string, start bigint, n_hit string, component string, low string"


def docs(spark, texts, source="a"):
    """Documents with further columns whose names the operators also use inside."""
    rows = [(i, t, source if isinstance(source, str) or source is None else source[i], None, "x", None, "y")
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n))


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_components_reach_the_smallest_node(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(5, 5), (7, 3), (3, 9), (9, 7), (1, 50), (1, 51), (51, 1)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, 3: 3, 7: 3, 9: 3, 1: 1, 50: 1, 51: 1}
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_fingerprints_and_groups_match_all_pairs(spark):
    base = prose(1, 400).split()
    texts = [None, "", "  \n", "one", "One TWO", prose(2, 50), prose(2, 50).upper()]
    for i in range(40):
        copy = list(base)
        copy[i * 7 % 400] = f"new{i}"
        texts.append(" ".join(copy))
    got = by_id(simhash.near_duplicate_groups(docs(spark, texts)))

    def plain(text):
        words = (text or "").lower().split()
        grams = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [plain(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for a, b in itertools.combinations(range(len(texts)), 2):
            if (prints[a] ^ prints[b]).bit_count() <= 2:
                group[a] = group[b] = min(group[a], group[b])
    assert [got[i].fingerprint % 2**64 for i in range(len(texts))] == prints
    assert [got[i].component_id for i in range(len(texts))] == group
    assert len(set(group)) < len(texts) - 5
    kept = simhash.keep_one_of_each_group(docs(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group)) and len(kept.columns) == 7


def test_parts_find_every_pair_within_the_distance():
    rng = np.random.default_rng(3)
    bits = rng.random((500, 64)) < rng.random(64)
    for distance in (0, 2, 4):
        parts = simhash.plan_parts(bits.T.astype(float) @ bits, len(bits), distance)
        masks = simhash.signature_masks(parts)
        for _ in range(300):
            flips = rng.choice(64, distance, replace=False)
            differ = sum(1 << int(b) for b in flips)
            assert any(differ & mask == 0 for mask in masks)


def test_contamination_matches_a_scan(spark):
    item = prose(4, 14)
    texts = [None, "", prose(5, 60) + " " + item + " " + prose(6, 9), item.upper().replace(" ", ", "),
             " ".join(reversed(item.split())), "Kurz text", "kurz-text! kurz text", " ".join(item.split()[:9])]
    items = spark.createDataFrame([(1, item), (2, "kurz  TEXT"), (10, item), (3, None), (4, "..."), (None, "nur hier")],
                                  "item_id bigint, text string")
    got = by_id(decontamination.contamination(docs(spark, texts + ["nur hier"]), items))
    assert [got[i].n_hit for i in range(9)] == [0, 0, 14, 14, 0, 2, 4, 0, 2]
    assert got[2].item_ids == ["1", "10"] and got[6].item_ids == ["2"] and got[8].item_ids == []
    assert got[2].n_words == 83 and got[0].n_words == 0
    assert got[4].n_near > 0 and got[5].n_near == 0
    none = decontamination.contamination(docs(spark, texts), items.limit(0))
    assert {r.n_hit for r in none.collect()} == {0}
    assert {r.doc_id for r in decontamination.drop_contaminated(docs(spark, texts), items).collect()} == {0, 1, 4, 7}


def test_line_index_knows_its_lines_and_no_others():
    rng = np.random.default_rng(5)
    low, high = rng.integers(-2**62, 2**62, 5000), rng.integers(-2**62, 2**62, 5000)
    low[1] = low[0]                                    # two lines that share the first half of their hash
    index = lines.LineIndex.from_bytes(lines.LineIndex(low, high, np.arange(5000), -np.arange(5000)).to_bytes())
    at = index.find(low, high)
    assert (index.count[at] == np.arange(5000)).all() and (index.last[at] == -np.arange(5000)).all()
    assert (index.find(low, high + 1) == -1).all() and (index.find(high, low) == -1).all()


def test_repeated_lines_stay_in_the_last_document(spark):
    common, twice, short = "This line is in many documents", "A line in two documents only", "short line"
    texts = [None, "", f"{common}\nown\n\n{short}", f"  {common.upper()}\t\n{twice}\n{common}", f"{twice}\n{common}\n",
             f"{common}\n{common}\nend", short, short, "É" * 19, "É" * 19, "É" * 19]
    got = by_id(lines.drop_repeated_lines(docs(spark, texts)))
    assert [got[i].n_dropped for i in range(11)] == [0, 0, 1, 2, 1, 0, 0, 0, 0, 0, 0]
    assert got[2].text == f"own\n\n{short}" and got[3].text == twice and got[4].text == f"{twice}\n"
    assert got[5].text == texts[5] and got[0].text == "" and got[0].n_lines == 1 and got[2].n_lines == 4
    assert lines.drop_repeated_lines(docs(spark, texts).limit(0)).count() == 0


@pytest.mark.parametrize("text, found", [
    ("mail ann.b+c@mail.example.org, or @no.where", [("email", "ann.b+c@mail.example.org")]),
    ("a@b@c.de", [("email", "b@c.de")]),
    ("host 10.0.0.255 not 10.0.0.256 or 1.2.3", [("ip", "10.0.0.255")]),
    ("4111 1111 1111 1111 or 4111 1111 1111 1112", [("card", "4111 1111 1111 1111")]),
    ("+49 (30) 123-4567 and +12 34", [("phone", "+49 (30) 123-4567")]),
    ("", []), ("9" * 5000 + ".1.1.1", [])])
def test_plain_identifiers(text, found):
    assert [(kind, text[a:b]) for kind, a, b in pii.plain_spans(text)] == found


@pytest.mark.parametrize("text, found", [
    ("é ann (at) example [dot] org.", [("email", "ann (at) example [dot] org")]),
    ("ask ann at mail dot example dot com today", [("email", "ann at mail dot example dot com")]),
    ("we met at the dot on the map", []),
    ("+four nine one seven zero five five five one two three", [("phone", "+four nine one seven zero five five five one two three")]),
    ("+49 30 one two 34567", [("phone", "+49 30 one two 34567")]),
    ("+49 30 (ſix one) 34567", [("phone", "+49 30 (ſix one) 34567")]),
    ("аnn@exаmple.org", [("email", "аnn@exаmple.org")]),
    ("192 punkt 168 punkt 1 punkt 20", [("ip", "192 punkt 168 punkt 1 punkt 20")])])
def test_disguised_identifiers_keep_their_place(text, found):
    assert [(kind, text[a:b]) for kind, a, b in pii.disguised_spans(text)] == found


def test_personal_data_of_odd_rows(spark):
    got = by_id(pii.find_personal_data(docs(spark, [None, "", "x@y.zz and ann (at) b (dot) org"])))
    assert got[0].spans == [] == got[1].spans
    assert [(s.kind, s.start, s.end, s.plain) for s in got[2].spans] == [("email", 0, 6, True), ("email", 11, 31, False)]


def test_a_plain_fragment_does_not_hide_the_whole_address(spark):
    # Made-up addresses; the first has a Cyrillic o.
    texts = ["to j\u043ehn@mail.org", "ann@mail.example (dot) org", "x@y.zz (dot) is at 10.0.0.1"]
    got = by_id(pii.find_personal_data(docs(spark, texts)))
    assert [[(s.kind, s.start, s.end, s.plain) for s in got[i].spans] for i in range(2)] == [
        [("email", 3, 16, False), ("email", 5, 16, True)], [("email", 0, 16, True), ("email", 0, 26, False)]]
    assert [s.kind for s in got[2].spans if s.plain] == ["email", "ip"]


def test_every_prefix_of_the_mix_is_within_a_block():
    blocks = {"a": 500, "b": 300, "c": 150, "d": 7, "e": 43}
    for weights in ({s: n / 1000 for s, n in blocks.items()}, mixing.target_weights(blocks, 0.0)):
        order = mixing.schedule(blocks, weights)
        assert sorted((s, b) for s, b, _ in order) == sorted((s, b) for s in blocks for b in range(blocks[s]))
        total, have = sum(weights.values()), dict.fromkeys(blocks, 0)
        until = min(blocks[s] * total / weights[s] for s in blocks)
        for source, block, slot in order:
            assert block == have[source]
            have[source] += 1
            if slot + 1 <= until:
                assert all(abs(have[s] - weights[s] / total * (slot + 1)) < 1 for s in blocks)


def test_mix_keeps_every_document(spark):
    texts = [prose(i, i % 30) for i in range(300)] + [None, ""]
    sources = ["big" if i % 3 else f"s{i % 5}" for i in range(300)] + [None, "s1"]
    frame = docs(spark, texts, sources)
    assert sorted(r.doc_id for r in mixing.mix(frame).collect()) == list(range(302))
    order = mixing.mixed_order(frame, {"big": 0.5, "s0": 0.5}).collect()
    assert len(order) == 302 and len({(r.slot, r.start, r.doc_id) for r in order}) == 302
    assert mixing.mixed_order(frame.limit(0)).count() == 0


def test_mixed_documents_stay_within_a_block_of_their_targets(spark):
    sources = ["big" if i % 2 else "mid" if i % 6 else "small" for i in range(3000)]
    frame = docs(spark, ["x" * (50 + i % 100) for i in range(3000)], sources)
    order = sorted({(r.slot, r.source, r.block) for r in mixing.mixed_order(frame, exponent=1.0).collect()})
    volumes = {s: sum(50 + i % 100 for i in range(3000) if sources[i] == s) for s in set(sources)}
    size = max(1, math.ceil(sum(volumes.values()) / mixing.LEAST_BLOCKS))
    reached = dict.fromkeys(volumes, -1)
    for slot, source, block in order:
        assert block > reached[source]
        reached[source] = block
        # A document longer than a block leaves blocks in which none starts; the block number still gives the place.
        assert abs(block + 0.5 - volumes[source] / sum(volumes.values()) * (slot + 0.5)) < 1.5
    assert all(reached[s] > volumes[s] / size - 200 / size - 1 for s in volumes)


def test_any_number_of_sources_mixes(spark):
    rows = spark.range(40_000).selectExpr("id AS doc_id", "repeat('x', CAST(id % 50 AS INT)) AS text", "CONCAT('s', id % 20000) AS source")
    order = mixing.mixed_order(rows)
    assert order.count() == 40_000 and order.select("source").distinct().count() == 20_000


def test_mix_keeps_repeated_rows_and_clashing_columns(spark):
    rows = [(1, "one", "a", 5, 6), (1, "one", "a", 5, 6), (None, "none", "b", 7, 8), (2, None, None, None, 9)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, source string, slot bigint, start bigint")
    assert sorted(map(str, map(tuple, mixing.mix(frame).collect()))) == sorted(map(str, rows))


def test_quality_on_held_out_documents(spark):
    texts = [prose(i, 80) if i % 2 else prose(i, 80).upper().replace(" ", "## ") for i in range(600)] + [None, ""]
    labels = spark.createDataFrame([(i, i % 2) for i in range(600)] + [(601, None), (9999, 1)], "doc_id bigint, quality int")
    got = by_id(quality.quality_scores(docs(spark, texts), labels))
    held = [i for i in range(600) if zlib.crc32(str(i).encode()) % 5 == 0]
    assert [i for i in range(600) if got[i].held_out] == held
    assert np.mean([got[i].predicted == i % 2 for i in held]) > 0.97
    assert all(0 <= r.score <= 1 for r in got.values())
    unlabelled = quality.quality_scores(docs(spark, texts), labels.limit(0)).collect()
    assert {r.score for r in unlabelled} == {0.5}


def test_urls_by_rule_then_reputation(spark):
    rules = [("allow", "org/"), ("block", "bad.org/x/"), ("block", "com/"), ("allow", "com/good/")]
    urls = [None, "no url", "http://A.Bad.ORG/x/1?q", "https://bad.org/y", "http://notbad.org", "ftp://h.com/good/#a",
            "http://h.com", "http://h.com?x://org/"] + [f"http://spam.net/{i}" for i in range(3)]
    got = reputation.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string"), rules)
    rows = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got.collect()}
    assert rows[0][:3] == rows[1][:3] == ("", "", None)
    assert rows[2] == ("a.bad.org", "/x/1", "bad.org/x/", "block") and rows[3][2:] == ("org/", "allow")
    assert rows[4][:3] == ("notbad.org", "", None) and rows[5][1:] == ("/good/", "com/good/", "allow")
    assert rows[6][:3] == rows[7][:3] == ("h.com", "", None)


def test_reputation_leans_on_the_level_above(spark):
    outcomes = ([("poor.x.net", False)] * 400 + [("fine.y.net", True)] * 400 + [("new.x.net", None), ("one.y.net", False)])
    got = {r.host: r for r in reputation.host_reputation(
        spark.createDataFrame(outcomes, "host string, good boolean")).collect()}
    assert got["poor.x.net"].upper < 0.1 and got["fine.y.net"].share > 0.9
    assert got["new.x.net"].share < 0.5 < got["one.y.net"].upper


def test_top_k_matches_all_scores(spark):
    rng = random.Random(7)
    rows = [(i, [rng.gauss(0, 1) for _ in range(12)]) for i in range(300)]
    rows += [(300, None), (301, [1.0] * 11 + [None]), (302, [math.nan] * 12), (303, [math.inf] * 12), (304, rows[0][1]),
             (305, rows[0][1]), (306, [0.5, 0.5]), (307, [1.0, 0.25])]
    frame = spark.createDataFrame(rows, "vec_id bigint, v array<double>").select(
        "vec_id", nearest.to_integers(F.col("v")).alias("vector"))
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in nearest.top_k(frame, frame.where("vec_id % 51 = 0"), 5).collect()}
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)}
    want = {}
    for q in [i for i in whole if i % 51 == 0]:
        scored = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items()
                        if i != q and len(v) == len(whole[q]))
        want |= {(q, rank): (i, -s) for rank, (s, i) in enumerate(scored[:5], 1)}
    assert got == want and (306, 2) not in got


def test_passages_are_found_inside_other_text(spark):
    shared = prose(11, 70)
    texts = [None, "", "short", prose(12, 90) + " " + shared + " " + prose(13, 40), prose(14, 33) + "\n" + shared,
             prose(15, 200), shared.upper() + " " + prose(16, 60)]
    got = {r.doc_id: r for r in passages.repeated_passages(docs(spark, texts)).collect()}
    assert set(got) == {4, 6} and {r.kept_doc_id for r in got.values()} == {3}
    assert got[4].first_word >= 33 and got[6].last_word < 70 and got[4].n_words >= 24


def test_shared_passages_are_found_whole(spark):
    exact = [prose(100 + i, 24 + i) for i in range(30)]
    texts = [f"{prose(200 + i, 31)} {p} {prose(300 + i, 20)}" for i, p in enumerate(exact)]
    texts += [f"{prose(400 + i, 12)} {p}\n{prose(500 + i, 9)}" for i, p in enumerate(exact)]
    got = {r.doc_id: r for r in passages.repeated_passages(docs(spark, texts)).collect()}
    assert {i: (r.first_word, r.n_words, r.kept_doc_id) for i, r in got.items()} == {
        30 + i: (12, 24 + i, i) for i in range(30)}


def test_lines_with_a_changed_word_are_found_whole(spark):
    lines_ = [prose(600 + i, 50) for i in range(40)]
    changed = [" ".join([*p.split()[:25], "new", *p.split()[26:]]) for p in lines_]
    texts = [f"{prose(700 + i, 8)}\n{p}\nthe end {i}" for i, p in enumerate(lines_)]
    texts += [f"{prose(800 + i, 15)}\n{p}\nThe end of it" for i, p in enumerate(changed)]
    got = {r.doc_id: (r.first_word, r.n_words, r.kept_doc_id) for r in passages.repeated_passages(docs(spark, texts)).collect()}
    whole = [i for i in range(40) if got.get(40 + i) == (15, 52, i)]
    assert len(whole) >= 0.85 * 40


def test_no_similar_line_is_left_out(spark):
    # Chains in which each line is similar to the next one only, and single pairs just above the wanted similarity.
    texts, first = [], []
    for i in range(60):
        words = prose(900 + i, 50).split()
        lead = len(texts)
        for changed in ((), (25,), (25, 12)):
            texts.append(" ".join(f"new{i}" if at in changed else w for at, w in enumerate(words)))
            first.append(lead)
    shingles = [{tuple(t.split()[k:k + 5]) for k in range(46)} for t in texts]
    assert all(len(a & b) >= 0.8 * len(a | b) for i, (a, b) in enumerate(zip(shingles, shingles[1:])) if i % 3 < 2)
    got = {r.doc_id: (r.first_word, r.n_words, r.kept_doc_id) for r in passages.repeated_passages(docs(spark, texts)).collect()}
    assert got == {i: (0, 50, lead) for i, lead in enumerate(first) if i != lead}


def test_lines_with_only_a_passage_in_common_are_not_compared(spark):
    # Each line has 30 words of its own around 40 shared ones; the last line is nearly the first.
    shared = prose(50, 40)
    texts = [f"{prose(1100 + i, 15)} {shared} {prose(1200 + i, 15)}" for i in range(40)]
    texts.append(texts[0] + " more")
    lines_ = passages.candidates(docs(spark, texts), 3, 0.8).where("bands IS NOT NULL").collect()
    doc_of = {r.same: r.doc_id for r in lines_}
    different = spark.createDataFrame([(r.same, r) for r in lines_], "same long, at struct<doc_id long, start int, words int, "
                                      "same long, bands array<long>, shingles int, sketch array<long>, rarest array<long>>")
    alone = spark.createDataFrame([], "node long, component long")
    pairs = passages._left_apart(different, alone, 0.8).collect()
    assert [{doc_of[p.a], doc_of[p.b]} for p in pairs] == [{0, 40}]


@pytest.mark.parametrize("ids", [[], [7], [0] * 5000, list(range(3000)), [1, 2, 3, 65535] * 700])
def test_ids_survive_a_round_trip(ids):
    data = idcoder.encode(np.array(ids, np.uint16))
    assert idcoder.decode(data).tolist() == ids


def test_a_damaged_block_is_reported():
    data = bytearray(idcoder.encode(np.arange(5000, dtype=np.uint16) % 999))
    data[-3000] ^= 255
    with pytest.raises(idcoder.ChecksumError):
        idcoder.decode(bytes(data))


def test_token_files_hold_what_the_tokenizer_says(spark, tmp_path):
    texts = [None, "", "Don't stop, it's 3.5% -- OK?!", "a\tb\x01c \x1cd  ", "Ünïcode… «ÉTÉ» e\u0301 x<|endoftext|>y", "(a)b.c's",
             re.sub("a", "é", prose(20, 300))]
    token_files.write_token_files(docs(spark, texts), f"{tmp_path}/ids")
    got = by_id(token_files.read_token_files(spark, f"{tmp_path}/ids"))
    with open(token_files.default_tokenizer(), encoding="utf-8") as file:
        plain, start = token_files.Tokenizer.from_str(file.read()), 0
    for i, text in enumerate(texts):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        assert (got[i].start, got[i].n_tokens, got[i].ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
