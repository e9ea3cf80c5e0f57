"""Quality rules, personal data, decontamination, secrets and URLs against plain recomputations."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from paylake.llm import decontaminate, pii, quality, secret_scan, url_filter
from paylake.tables import read_table

from ..conftest import data_root
from .conftest import prose, table


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_counts_equal_a_direct_count(odd_docs):
    rows = odd_docs.select("doc_id", "text").collect()
    got = Counter(tuple(r)[:7] for r in quality.judge_quality(odd_docs).collect())
    expected = Counter()
    for doc_id, text in rows:
        words = split_words(text)
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        seen = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
        lines = [x for x in (text or "").split("\n") if split_words(x)]
        expected[doc_id, len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""),
                 len(lines) - len(set(lines)), len(repeated),
                 len(words) < 10 or 100 * len(repeated) > 20 * len(words)] += 1
    assert got == expected


def test_quality_keeps_prose_and_drops_encoded_or_repeated_text(spark):
    noise = base64.b85encode(random.Random(3).randbytes(30_000)).decode()
    texts = [prose(7, 40), prose(8, 3000), " ".join(noise[i:i + 9] for i in range(0, len(noise), 9)),
             " ".join(f"{i}{'z' * 400}" for i in range(40))]
    docs = table(spark, [(i, t, "a") for i, t in enumerate(texts)])
    assert {r.doc_id: r.kept for r in quality.judge_quality(docs).collect()} == {0: True, 1: True, 2: False, 3: False}
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {0, 1}


def test_fitted_limits_reject_bad_documents_and_encoded_ends(spark):
    """Fitted on half of the labelled documents, held against the other half."""
    tables = os.path.join(data_root(), "sf0.1")
    docs, labels = read_table(spark, tables, "documents"), read_table(spark, tables, "labels")
    half = labels.withColumn("fitted", F.pmod(F.hash("doc_id"), F.lit(2)) == 0)
    limits = quality.fit_limits(docs, half.where("fitted"))
    judged = quality.judge_quality(docs, limits).where("not base_failed").join(half.where("not fitted"), "doc_id")
    kept = {r.quality: r.kept for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert kept[1] > 0.98 and kept[0] < 0.4
    noise = base64.b64encode(random.Random(4).randbytes(3000)).decode()
    good = docs.join(labels.where("quality = 1"), "doc_id").where("length(text) between 8000 and 9000").select("doc_id", "text")
    spoilt = good.withColumn("text", F.concat("text", F.lit(" " + noise)))
    verdicts = [quality.judge_quality(rows, limits).agg(F.avg(F.col("kept").cast("int"))).first()[0] for rows in (good, spoilt)]
    assert verdicts[0] > 0.9 and verdicts[1] == 0
    assert quality.fit_limits(docs, labels.limit(0)) is quality.general_limits


def test_limits_are_fitted_to_every_good_document(spark):
    """However many there are: here the shortest and the longest are those with the greatest hashes of their ids."""
    docs = spark.range(20_100).withColumnRenamed("id", "doc_id")
    shortest, longest = (r.doc_id for r in docs.orderBy(F.xxhash64("doc_id").desc()).limit(2).collect())
    size = F.when(F.col("doc_id") == shortest, 260).when(F.col("doc_id") == longest, 1020).otherwise(300 + F.col("doc_id") % 700)
    docs = docs.select("doc_id", F.left(F.repeat(F.sha2(F.col("doc_id").cast("string"), 512), F.lit(8)), size.cast("int")).alias("text"))
    limits = quality.fit_limits(docs, docs.select("doc_id", F.lit(1).alias("quality")))
    assert (limits.shortest, limits.longest) == (260, 1020)


BASE = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def plain_spans(text):
    spans = []
    for rank, (kind, pattern) in enumerate(BASE.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m.group())
            if {"email": True, "ip": kind == "ip" and all(int(p) < 256 for p in m.group().split(".")),
                    "card": 14 <= len(digits) <= 19 and luhn(digits or "0"), "phone": 10 <= len(digits) <= 15}[kind]:
                spans.append((m.start(), rank, f"{kind}:{m.start()}:{m.end()}"))
    return ",".join(s for _, _, s in sorted(spans))


# Invented contacts, cards and addresses.
PERSONAL = [
    "write to a.b_c@d.org_e@f.net or x@y, é@z.com; a@b@c.de", "010.2.3.4 256.1.1.1 1.2.3.4.5.6.7.8 1.2.3",
    "card 4111 1111-1111 1111, 4111111111111112 and 0000 0000 0000 00 0", "+1 (988) 555-2485 +49 30 1234 +1 2 3 4 5 6 7 8 9 0)",
    "😀 é me@site.example 12.13.14.15 +12 345 678 901 4111111111111111",
]


def test_personal_data_equals_plain_matching(spark, odd_docs):
    docs = table(spark, [(100 + i, t, "a") for i, t in enumerate(PERSONAL)]).union(odd_docs)
    expected = Counter((i, hashlib.sha256(plain_spans(t).encode()).hexdigest()) for i, t in docs.select("doc_id", "text").collect())
    assert Counter((r.doc_id, r.base_sha256) for r in pii.find_personal_data(docs).collect()) == expected


def test_context_and_checksums_decide_on_further_kinds(spark):
    # Made-up numbers; the first account number is a published example.
    texts = ["IBAN GB82 WEST 1234 5698 7654 32.", "IBAN GB83 WEST 1234 5698 7654 32.", "SSN 123-45-6789", "code 123-45-6789",
             "AT61 1904 3002 3457 3201 BIC", "AT61 1904 3002 3457 3201 BANK AG", "SSN 123-45-6789 and 987-65-4321, 111-22-3333",
             "SSN 123-45-6789" + " word" * 20 + " 987-65-4321"]
    docs = table(spark, [(i, t, "a") for i, t in enumerate(texts)])
    assert {r.doc_id: r.spans for r in pii.find_personal_data(docs).collect()} == {
        0: "iban:5:32", 1: "", 2: "national_id:4:15", 3: "", 4: "iban:0:24", 5: "iban:0:24",
        6: "national_id:4:15,national_id:20:31,national_id:33:44", 7: "national_id:4:15"}


QUESTION = ("Maria and Paul drive 120 km to the old harbour town. They stop after 45 minutes and Maria pays 12 euros. "
            "How long does the whole trip of 120 km take if Paul drives at the same speed as before?")


def test_leaks_are_found_with_other_numbers_and_names(spark, odd_docs):
    changed = QUESTION.replace("120", "310").replace("45", "50").replace("Maria", "Ines").replace("Paul", "Omar")
    mixed = QUESTION
    for old, new in (("Maria", "Ines"), ("120", "310"), ("Paul", "Omar")):
        mixed = mixed.replace(old, new, 1)
    benchmark = spark.createDataFrame([(7, QUESTION), (7, QUESTION), (8, None), (9, "")], "item_id long, text string")
    docs = table(spark, [(200, prose(4, 50) + "\n" + QUESTION + "\n" + prose(5, 50), "a"), (201, changed.upper().lower(), "a"),
                         (202, prose(6, 40) + " " + changed, "a"), (203, prose(9, 200), "a"),
                         (204, QUESTION[:60], "a")]).union(odd_docs)
    found = decontaminate.find_leaks(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} >= {(200, 7), (202, 7)}
    assert {r.doc_id for r in found} <= {200, 201, 202}
    assert len(found) == len({(r.doc_id, r.item_id) for r in found})
    kept = decontaminate.drop_leaks(docs, benchmark)
    assert kept.columns == docs.columns and kept.count() == docs.count() - len(found)


def test_inconsistent_values_are_no_leak(spark):
    ask = "a box of 3 kg and a bag of 3 kg and a can of 3 kg and a jar of 3 kg"
    other = "a box of 3 kg and a bag of 4 kg and a can of 5 kg and a jar of 6 kg"
    benchmark = spark.createDataFrame([(1, ask)], "item_id long, text string")
    docs = table(spark, [(1, ask.replace("3", "8"), "a"), (2, other, "a")])
    assert [r.doc_id for r in decontaminate.find_leaks(docs, benchmark).collect()] == [1]


def test_each_copy_of_a_question_is_judged_by_itself(spark):
    numbers = "what is the median of the numbers 3 5 7 9 11 13 15 17"
    sheet = "\n".join(QUESTION.replace("120", str(n)).replace("Maria", name) for n, name in
                      ((120, "Maria"), (310, "Ines"), (95, "Olga"), (77, "Vera")))
    benchmark = spark.createDataFrame([(1, numbers), (2, QUESTION)], "item_id long, text string")
    docs = table(spark, [(1, numbers, "a"), (2, prose(3, 40) + "\n" + sheet + "\n" + prose(4, 40), "a"),
                         (3, prose(5, 60) + " 1 2 3 4 5 6 7 8 9", "a")])
    assert {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(docs, benchmark).collect()} == {(1, 1), (2, 2)}


def test_a_long_quoted_part_of_a_question_is_a_leak(spark):
    item = QUESTION + " " + prose(8, 60) + " 1 2 3 4 5 6 7 8 9 10 11 12 13 14 15 16 17 18 19 20 21 22 23 24 25 26 27 28"
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    docs = table(spark, [(1, prose(3, 40) + "\n" + QUESTION + "\n" + prose(4, 40), "a"), (2, QUESTION[:60] + prose(5, 40), "a"),
                         (3, " ".join(map(str, range(50, 90))), "a")])
    found = decontaminate.find_leaks(docs, benchmark).collect()
    assert [(r.doc_id, r.item_id) for r in found] == [(1, 1)] and 0.2 < found[0].share < 0.5


def test_lists_of_numbers_and_short_items(spark):
    """A list leaks only with its own numbers; an item of a few words leaks wherever they stand together."""
    numbers = "3 5 7 9 11 13 15 17 19 21"
    benchmark = spark.createDataFrame([(1, numbers), (2, "capital of France"), (3, "Why?"), (4, ""), (5, None)],
                                      "item_id long, text string")
    docs = table(spark, [(1, "Sales per month: 4 8 15 16 23 42 108 7 9 12 11 10 5.", "a"), (2, f"Count: {numbers}, and so on", "a"),
                         (3, "Paris is the capital of France, they say.", "a"), (4, "the capital city of France", "a"),
                         (5, "Nobody knows why.", "a"), (6, None, "a")])
    found = decontaminate.find_leaks(docs, benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(2, 1), (3, 2), (5, 3)}
    assert {r.doc_id for r in decontaminate.drop_leaks(docs, benchmark).collect()} == {1, 4, 6}


def finding(rng, secret):
    """An invented credential or checksum with its surroundings."""
    value = "".join(rng.choice("0123456789abcdef") for _ in range(40))
    before = rng.choice(["set the password = '", "export token=", "api secret: "] if secret else
                        ["commit ", "the checksum ", "sha1 digest of it is "])
    return value, prose(rng.randint(0, 999), 5) + " " + before, " " + prose(rng.randint(0, 999), 3), "notes/a", int(secret)


def test_nothing_to_learn_from(spark, no_docs):
    """No findings or addresses, or only harmless ones, are normal input."""
    findings = spark.createDataFrame([("abcdefgh12345678", "", "", "", 0)], "value string, before string, after string, path string, is_secret int")
    urls = spark.createDataFrame([("https://a.example/x", 0)], "url string, blocked int")
    docs = table(spark, [(1, "key: Zq8Lm2Vx9Tr4Bn6W", "a")])
    pages = urls.selectExpr("1 as page_id", "url")
    assert [secret_scan.scan(docs, secret_scan.train(f)).first().is_secret for f in (findings, findings.limit(0))] == [False, True]
    assert secret_scan.scan(no_docs, secret_scan.train(findings.limit(0))).count() == 0
    assert [url_filter.judge_urls(pages, url_filter.train(u)).first().verdict for u in (urls, urls.limit(0))] == ["allow"] * 2


def test_short_and_punctuated_values_are_proposed(spark):
    # Invented credentials.
    texts = {"password: hunter2024.": "hunter2024", 'api_key = "abc123def456"': "abc123def456",
             '{"password": "P@ss!w0rd#2024", "n": 1}': "P@ss!w0rd#2024", "a:b1;pwd:qwerty-99": "qwerty-99",
             "see https://example.org/a?token=zxcv8765&b=1": "zxcv8765",
             "password => 'mnbv-0987'": "mnbv-0987", "<password>lkjh.6543</password>": "lkjh.6543", "at 10:30 we met: all": None}
    docs = table(spark, [(i, t, "a") for i, t in enumerate(texts)])
    found = {r.doc_id: r for r in secret_scan.propose(docs).collect()}
    assert [found[i].value if i in found else None for i in range(len(texts))] == list(texts.values())
    assert all(t[found[i].start:found[i].end] == v for i, (t, v) in enumerate(texts.items()) if v)


def test_forest_separates_held_out_findings(spark, odd_docs):
    rng = random.Random(2)
    schema = "value string, before string, after string, path string, is_secret int"
    labelled = [finding(rng, i % 2 == 0) for i in range(400)]
    model = secret_scan.train(spark.createDataFrame([*labelled, (None, None, None, None, None)], schema), trees=15)
    held = [finding(rng, i % 2 == 0) for i in range(100)]
    docs = table(spark, [(1000 + i, f[1] + f[0] + f[2], f[3]) for i, f in enumerate(held)])
    verdict = {r.doc_id: r.is_secret for r in secret_scan.scan(docs, model).collect()}
    assert len(verdict) == 100 and sum(verdict[1000 + i] == bool(f[4]) for i, f in enumerate(held)) >= 95
    assert secret_scan.scan(odd_docs, model).count() == 0


def test_urls_follow_rules_and_then_the_model(spark):
    bad, good = ["casino", "jackpot", "poker"], ["garden", "library", "museum"]
    rng = random.Random(1)
    name = lambda kind: f"{prose(rng.randint(0, 999), 1).lower()}-{rng.choice(kind)}{rng.randint(1, 99)}"
    rows = [(f"https://{name(kind)}.net/x", int(kind is bad)) for kind in (bad, good) for _ in range(150)]
    model = url_filter.train(spark.createDataFrame([*rows, (None, 1), ("http://x", None)], "url string, blocked int"))
    cases = {
        "http://A.Example.ORG/es/1?x": ("example.org/es/", "block"), "http://example.org/en/12": ("example.org/en/1", "block"),
        "http://example.org/en/2": ("org/", "allow"), "http://org/": ("org/", "allow"), "http://notexample.org/es/": ("org/", "allow"),
        "ftp://x.com/fr/a://b.org/": ("com/fr/", "allow"), "http://b.com/de/": ("com/de/", "block"), "http://b.com?/fr/": (None, None),
        "http://example.org": (None, None), "no address": (None, None), None: (None, None), "": (None, None),
        "http://best-poker7.net/": (None, "block"), "http://city-museum7.net/": (None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(cases)], "page_id long, url string, host string")
    got = {r.page_id: r for r in url_filter.judge_urls(pages, model).collect()}
    for i, (url, (rule, verdict)) in enumerate(cases.items()):
        assert got[i].rule == rule and got[i].verdict in ((verdict,) if verdict else ("allow", "block")), url
    assert (got[0].host, got[0].path) == ("a.example.org", "/es/1") and (got[10].host, got[10].path) == ("", "")


def test_filters_take_an_empty_table(spark, no_docs):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for result in (quality.judge_quality(no_docs), quality.keep_good(no_docs), pii.find_personal_data(no_docs),
                   secret_scan.propose(no_docs), decontaminate.find_leaks(no_docs, benchmark),
                   decontaminate.drop_leaks(no_docs, benchmark)):
        assert result.count() == 0
