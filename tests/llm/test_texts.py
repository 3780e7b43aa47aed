"""Text operators against brute-force versions on small rows; all texts and personal data are made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from reelkit.llm import bpe, jobs, licenses, mixing, ngrams, pii, quality, rules, simhash

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, n_words string, score string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " \t\n", "one", "One two", "a b c a b c a b c", "é" * 40, "x" * 5000, "tab\x0bform\x0cfeed \x85 nbsp\xa0 end",
       "The same line\nThe same line\nother\n\n", "日本語 テキスト 123", "don't  stop \n\n now'll"]


def table(spark, texts, ids=None):
    """Documents with two more columns whose names clash with results."""
    rows = [(i, t, "en", None if k % 7 == 3 else f"s{k % 3}", None if t is None else len(t), "x", "y")
            for k, (i, t) in enumerate(zip(ids or range(len(texts)), texts))]
    return spark.createDataFrame(rows, SCHEMA)


def words(rng, n, of="abcdefgh"):
    return " ".join("".join(rng.choices(of, k=rng.randint(1, 5))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    return ODD + [words(rng, rng.randint(1, 300)) for _ in range(40)] + [words(rng, 3000)]


def test_encoding_equals_the_public_library_and_round_trips(spark, texts):
    ranks = bpe.Vocabulary.parse(bpe.rank_lines()).ranks
    public = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = {r.doc_id: r for r in bpe.decode(bpe.encode(table(spark, texts))).collect()}
    for i, text in enumerate(texts):
        assert np.frombuffer(got[i].token_ids, "<u4").tolist() == public.encode_ordinary(text or "")
        assert bytes(got[i].decoded) == (text or "").encode() and got[i].n_tokens == len(got[i].token_ids) // 4


def test_appends_and_edits_equal_a_new_encoding():
    vocabulary, rng = bpe.Vocabulary.parse(bpe.rank_lines()), random.Random(2)
    for _ in range(300):
        data = bytearray(rng.choices(b"etaoin shr", k=20))
        known = bpe.PrefixEncoding(vocabulary, bytes(data[:9]))
        known.append(bytes(data[9:]))
        a = rng.randint(0, 20)
        b, new = rng.randint(a, 20), bytes(rng.choices(b"theion", k=rng.randint(0, 4)))
        known.replace(a, b, new)
        data[a:b] = new
        assert known.tokens() == [vocabulary.ranks[t] for t in vocabulary.merged(bytes(data))]


def brute_print(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    shingles = [" ".join(w[i:i + 3]) for i in range(len(w) - 2)] or ([" ".join(w)] if w else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_all_pairs(spark, texts):
    rng = random.Random(1)
    base = words(rng, 400).split()
    copies = [" ".join(base[:k] + ["new"] + base[k + 1:]) for k in range(0, 400, 40)]
    many = texts + copies + copies[:3] + [None]
    got = {r.doc_id: r for r in simhash.near_duplicates(table(spark, many)).collect()}
    prints = [brute_print(t) for t in many]
    assert [got[i].fingerprint % (1 << 64) for i in range(len(many))] == prints
    root = list(range(len(many)))
    for _ in many:
        for i, a in enumerate(prints):
            root[i] = min(root[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 2)
    assert [got[i].component_id for i in range(len(many))] == root


@pytest.mark.parametrize("bits", [1, 2, 3])
def test_links_connect_what_all_pairs_connect(spark, bits):
    rng = random.Random(bits)
    prints = {0, -1}
    while len(prints) < 60:
        near = rng.choice(sorted(prints)) & ((1 << 64) - 1)
        for b in rng.sample(range(64), rng.randint(1, 4)):
            near ^= 1 << b
        prints.add(near - (1 << 64) if near >> 63 else near)
    links = simhash.links(spark.createDataFrame([(p,) for p in prints], "fingerprint bigint"), bits).collect()
    distance = lambda a, b: ((a ^ b) & ((1 << 64) - 1)).bit_count()
    assert all(distance(a, b) <= bits for a, b in links)

    def groups(pairs):
        root = {p: p for p in prints}
        for _ in prints:
            for a, b in pairs:
                root[a] = root[b] = min(root[a], root[b])
        return root
    assert groups(links) == groups([(a, b) for a in prints for b in prints if distance(a, b) <= bits])


def test_rule_counts_equal_plain_python(spark, texts):
    for r in rules.judge(table(spark, texts)).collect():
        text = texts[r.doc_id] or ""
        w = WORD.findall(text)
        windows = list(zip(w, w[1:], w[2:]))
        often = Counter(windows)
        covered = {i + k for i, x in enumerate(windows) if often[x] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert r.base_failed == (len(w) < 50 or 100 * len(covered) > 50 * len(w)) and not (r.base_failed and r.kept)


def test_rules_reject_what_no_language_writes(spark):
    rng = random.Random(3)
    common = "the of and to in is that for with as was on be by".split()
    good = [" ".join(rng.choice(common) if rng.random() < 0.4 else words(rng, 1) for _ in range(300)) for _ in range(30)]
    bad = [" ".join(w.upper() + "!!" for w in words(rng, 200).split()), " ".join(w + "$$$" for w in words(rng, 200).split())]
    kept = {r.doc_id: r.kept for r in rules.judge(table(spark, good + bad)).collect()}
    assert [kept[i] for i in range(32)] == [True] * 30 + [False] * 2


def test_mix_comes_near_its_targets_and_repeats(spark, texts):
    many = texts * 12
    docs = table(spark, many)
    got = mixing.mix(docs).collect()
    assert sorted((r.doc_id, r.taken) for r in got) == sorted((r.doc_id, r.taken) for r in mixing.mix(docs.repartition(3)).collect())
    sizes = [len(WORD.findall(t or "")) for t in many]
    assert all(r.size == sizes[r.doc_id] and r.taken in (0, r.size, 2 * r.size, 3 * r.size) for r in got) and len(got) == len(many)
    source = {r.doc_id: r.source for r in docs.collect()}
    order = sorted({*source.values()}, key=lambda s: (s is None, s or ""))
    total = {s: sum(n for i, n in enumerate(sizes) if source[i] == s) for s in order}
    open_, target, left = dict(zip(order, (5, 2, 1, 5))), {}, float(sum(sizes))
    while full := [s for s in open_ if left * open_[s] / sum(open_.values()) > 3 * total[s]]:
        for s in full:
            target[s] = 3.0 * total[s]
        left = sum(sizes) - sum(target.values())
        open_ = {s: w for s, w in open_.items() if s not in full}
    target |= {s: left * w / sum(open_.values()) for s, w in open_.items()}
    for s in order:
        taken = sum(r.taken for r in got if source[r.doc_id] == s)
        assert {round(r.target, 3) for r in got if source[r.doc_id] == s} == {round(target[s], 3)}
        assert abs(taken - target[s]) <= 2 * max(sizes)


def brute_spans(text):
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    out = []
    for rank, (kind, pattern) in enumerate(patterns.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            if {"email": True, "ip": all(int(p) <= 255 for p in m.group().split(".")) if kind == "ip" else True,
                    "card": 12 <= len(digits) <= 19 and pii.luhn(digits or "1"), "phone": 9 <= len(digits) <= 15}[kind]:
                out.append((m.start(), rank, m.end(), kind))
    return [(a, b, k) for a, _, b, k in sorted(out)]


def test_exact_patterns_stay_and_the_field_adds_spans(spark):
    rng = random.Random(9)
    noise = ["".join(rng.choices(rng.choice(("0123456789", "01.@a-", "+ ().-0123", "ab@.-1%")), k=40)) for _ in range(400)]
    texts = [None, "", "token = \"0123456789abcdef0123456789abcdef\" and 459-555-9246 now", *noise]
    rows = {r.doc_id: r for r in pii.detect(table(spark, texts)).collect()}
    for i, text in enumerate(texts):
        base = [f"{k}:{a}:{b}" for a, b, k in brute_spans(text or "")]
        assert rows[i].base == ",".join(base) and not set(base) - set(rows[i].spans.split(","))
    assert rows[2].spans == "secret:9:41,phone:47:59"


def test_personal_data_is_counted_by_kind(spark, tmp_path):
    texts = ["ann@b.org and c@d.net from 10.0.0.1", "card 4111 1111 1111 1111, +44 20 7946 0958", "none", None]
    table(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = jobs.personal_data(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [(r.n_email, r.n_ip, r.n_card, r.n_phone) for r in rows] == [(2, 1, 0, 0), (0, 0, 1, 1), (0, 0, 0, 0), (0, 0, 0, 0)]


def test_field_finds_unseen_made_up_lines():
    weights, right, wrong = pii.train(pii.made_up_lines()), 0, 0
    for text, spans in pii.made_up_lines(200, seed=77):
        found = pii.best_spans(text, pii._units(text, 0, len(text)), weights)
        right += len(set(found) & set(spans))
        wrong += len(set(found) ^ set(spans))
    assert wrong <= 0.05 * right


def test_masking_keeps_other_columns(spark):
    got = pii.mask(table(spark, ["mail a.b@c.de now", None, "clean"])).orderBy("doc_id").collect()
    assert [(r.text, r.n_chars, r.score) for r in got] == [("mail [email] now", 16, "y"), (None, None, "y"), ("clean", 5, "y")]


def test_languages_without_a_reference_are_not_held_to_common_words(spark):
    rng = random.Random(5)
    common = rules.COMMON_WORDS["en"].split()
    english = [" ".join(rng.choice(common) if k % 2 else words(rng, 1) for k in range(200)) for _ in range(20)]
    other = " ".join(words(rng, 1, "klmnopqrst") + "u" for _ in range(200))
    docs = table(spark, [*english, other, other, other]).withColumn(
        "lang", F.when(F.col("doc_id") == 20, "fi").when(F.col("doc_id") == 21, F.lit(None)).otherwise("en"))
    got = {r.doc_id: r for r in rules.judge(docs).where("doc_id >= 20").collect()}
    assert all(r.word_distance > rules.MAX_WORD_DISTANCE and not r.base_failed for r in got.values())
    assert [got[k].kept for k in (20, 21, 22)] == [True, True, False]


def test_pair_products_equal_the_plain_sum():
    rng = np.random.default_rng(1)
    x, n = np.zeros((2, quality.FEATURES)), 12
    x[:, :n] = rng.normal(size=(2, n))
    model = quality.FactorisationMachine(0.3, rng.normal(size=quality.FEATURES), rng.normal(size=(quality.FEATURES, 8)))
    plain = [0.3 + r @ model.weights + sum(model.vectors[i] @ model.vectors[j] * r[i] * r[j] for i in range(n) for j in range(i))
             for r in x]
    assert np.allclose(model.logits(x), plain)


def test_classifier_on_held_out_rows(spark):
    rng = random.Random(4)
    texts = [words(rng, 60) if k % 2 else words(rng, 60).upper().replace(" ", "!! ") for k in range(400)] + [None, ""]
    docs = table(spark, texts)
    labels = spark.createDataFrame([(k, k % 2, 0) for k in range(400)], "doc_id bigint, quality int, toxic int")
    rows = quality.score(docs, quality.fit(docs, labels)).withColumn("held", quality.held_out(F.col("doc_id"))).collect()
    held = [r for r in rows if r.held and r.doc_id < 400]
    assert len(rows) == 402 and all(0 <= r.score <= 1 for r in rows)
    assert sum((r.score >= 0.5) == r.doc_id % 2 for r in held) >= 0.95 * len(held)


def assert_direct_count(some, rows):
    got = {r.doc_id: r for r in rows}
    docs = [(t or "").encode().lower().split() for t in some]
    uni, two = Counter(w for d in docs for w in d), Counter(p for d in docs for p in zip(d, d[1:]))
    total = sum(uni.values())
    for i, d in enumerate(docs):
        own, own2 = Counter(d), Counter(zip(d, d[1:]))
        want = 0.0
        for k, w in enumerate(d):
            pair = (d[k - 1], w) if k else None
            if pair and two[pair] > own2[pair]:
                want += np.log((two[pair] - own2[pair]) / max(uni[pair[0]] - own[pair[0]], 0.5))
            else:
                want += np.log((0.4 if k else 1) * max(uni[w] - own[w], 0.5) / (total - len(d)))
        assert got[i].n_words == len(d) and abs(got[i].log_score - want) <= 1e-3 * max(1, abs(want))


def test_scores_equal_a_direct_count(spark, texts):
    some = [t for t in texts if t is None or len(t) < 3000] * 2
    assert_direct_count(some, ngrams.score(table(spark, some)).collect())


def test_rare_words_and_their_pairs_count_in_every_chunk(spark):
    common = ["the " * 4000] * 40
    some = [*common, "rare words meet", "here rare words meet too", "qzx vkj wpf", None]
    assert 2 * 65536 < sum(len((t or "").split()) for t in some)  # each rare word is less than one in 65,536
    rows = ngrams.score(table(spark, some), chunk_bytes=100_000).collect()
    assert_direct_count(some, rows)
    mean = {r.doc_id: r.mean_log_score for r in rows}
    assert mean[42] < mean[41] < mean[40] < mean[0]


def test_license_notices_with_gaps_and_repeats(spark):
    mit = licenses.TEMPLATES["MIT"]
    texts = [f"some words. {mit}.", f"{mit} {mit}", mit.replace("the", "the well known").upper(), "license to drive", None, "",
             licenses.TEMPLATES["GPL-text"].replace("program", "tool")]
    got = [(r.doc_id, r.license, r.start, r.end) for r in licenses.scan(table(spark, texts)).orderBy("doc_id", "start").collect()]
    assert got == [(0, "MIT", 12, 42), (1, "MIT", 0, 30), (1, "MIT", 31, 61), (2, "MIT", 0, 41),
                   (6, "GPL-text", 0, len(texts[6]))]


@pytest.mark.parametrize("text, names", [
    ("Distributed under CC BY-NC 4.0", ["CC-BY-NC-4.0"]),
    ("Released under the MIT Licence", ["MIT"]),
    ("Some prose. All rights reserved.", ["reserved"]),
    ("This software includes foo, released under the MIT License, and bar, released under the MIT License, to be used freely.",
     ["MIT", "MIT"]),
    ("The software has these parts: " + "".join(f"part{k} is released under the MIT License, and " for k in range(50)) + "any other.",
     ["MIT"] * 50),
    ("Released under the Apache License (also BSD, GPL)", []),
    ("He was released under the license scheme", []),
    ("Licensed under CC BY-SA 4.0, and CC BY 4.0", ["CC-BY-SA-4.0", "CC-BY-4.0"]),
    ("Licensed under the Mozilla Public License, Version 2.0", ["MPL-2.0"]),
    ("GNU Lesser General Public License, version 3", ["LGPL-3.0"]),
    ("GNU Lesser General Public License, version 2", []),
    ("GNU General Public License, version 2", ["GPL-2.0"]),
    ("the GNU General Public License v3.0 or later", ["GPL-3.0"]),
    ("This is under the MIT License. That is under the BSD 3-Clause License.", ["MIT", "BSD-3-Clause"]),
    ("SPDX-License-Identifier: AGPL-3.0-only", ["AGPL-3.0"]),
    ("SPDX-License-Identifier: MIT\n# code\n", ["MIT"]),
    ("Creative Commons Attribution-NonCommercial-ShareAlike 3.0", ["CC-BY-NC-SA-3.0"]),
    ("Ein Text mit einer License Nummer 2", []),
])
def test_notices_that_miss_a_word_or_repeat_in_prose(text, names):
    assert [name for name, *_ in licenses.notices(text)] == names


def test_every_name_and_tag_states_its_own_license():
    for name, wordings in licenses.NAMES.items():
        for text in (*wordings, f"SPDX-License-Identifier: {name}"):
            assert {n for n, *_ in licenses.notices(f"Some code, {text}, and more.")} == {name}, text


def test_notices_equal_a_search_of_all_word_orders():
    """On random words a license is found only where enough words of a wording are there in order, and nearly always there.

    Patience needs words that don't repeat, so a few orders escape it in such texts.
    """
    missed, there = 0, 0
    rng, words = random.Random(8), "apache license version 2 3 gpl mpl lesser gnu general public and of x".split()

    def longest(a, b):
        rows = [0] * (len(b) + 1)
        for x in a:
            before, rows = rows, [0]
            for j, y in enumerate(b):
                rows.append(before[j] + 1 if x == y else max(before[j + 1], rows[j]))
        return rows[-1]

    for _ in range(900):
        text = [rng.choice(words) for _ in range(rng.randint(1, 9))]
        possible = set()
        for a in range(len(text)):
            for b in range(a + 1, len(text) + 1):
                part = text[a:b]
                for (name, _), wording in licenses._TEMPLATE_WORDS.items():
                    tell = [[w for w in side if w in licenses.TELLING] for side in (part, wording)]
                    if tell[0] == tell[1] and longest(part, wording) >= licenses.MIN_COVERAGE * len(wording):
                        possible.add(name)
        found = {n for n, *_ in licenses.notices(" ".join(text))}
        assert found <= possible, (text, found, possible)
        there += bool(possible)
        missed += bool(possible) and not found
    assert there > 50 and missed <= 0.1 * there


def test_alignment_takes_the_longest_common_order():
    a, b = "x a b c y d".split(), "a q b d c".split()
    assert [a[i] for i, _ in licenses.align(a, b)] in (["a", "b", "c"], ["a", "b", "d"])
    assert licenses.align([], b) == [] and licenses.align(["k", "k"], ["k"]) == [(0, 0)]


def test_empty_tables(spark):
    none = table(spark, ["x"]).where("doc_id < 0")
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    results = [bpe.decode(bpe.encode(none)), simhash.near_duplicates(none), rules.judge(none), mixing.mix(none), pii.detect(none),
               quality.score(none, quality.fit(none, labels)), ngrams.score(none), licenses.scan(none)]
    assert [r.count() for r in results] == [0] * len(results)
