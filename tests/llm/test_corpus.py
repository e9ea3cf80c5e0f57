"""SimHash, scoring, mixing, sharding, page text and the pipeline against plain recomputations."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from paylake.llm import mixing, ppm, sharding, simhash
from paylake.llm.components import connected_components
from paylake.llm.html_text import extract_text

from .conftest import prose, table


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [words[i:i + 3] for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of(codes, bits):
    """Smallest reachable index by comparing all pairs."""
    root = list(range(len(codes)))
    for _ in codes:
        for i, a in enumerate(codes):
            for j, b in enumerate(codes):
                if (a ^ b).bit_count() <= bits:
                    root[i] = root[j] = min(root[i], root[j])
    return root


def test_near_duplicates_equal_all_pairs(spark, odd_docs):
    base = prose(3, 400).split()
    rows = [(900 - i, " ".join(base[:i] + ["new"] + base[i:]), "a") for i in range(0, 40, 2)]
    docs = table(spark, rows).union(odd_docs.where("length(text) < 9999 or text is null"))
    got = simhash.near_duplicates(docs).collect()
    source = sorted(docs.select("doc_id", "text").collect(), key=lambda r: (r.doc_id is None, r.doc_id or 0))
    codes = [plain_fingerprint(r.text) for r in source]
    expected = Counter((r.doc_id, format(c, "016x"), source[g].doc_id) for r, c, g in zip(source, codes, groups_of(codes, 2)))
    assert Counter((r.doc_id, r.fingerprint, r.component_id) for r in got) == expected
    kept = simhash.keep_first(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(groups_of(codes, 2)))


@pytest.mark.parametrize("bits", [0, 1, 2, 3])
def test_tiles_and_blocks_lose_no_link(spark, bits):
    rng = random.Random(bits)
    codes = {rng.getrandbits(64) for _ in range(30)}
    for code in list(codes):
        for _ in range(4):
            code ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 3)))
            codes.add(code)
    codes = sorted(codes)
    expected = groups_of(codes, bits)
    signed = np.array(codes, np.uint64).view(np.int64)
    roots = simhash.nearest_roots(signed, bits)
    assert len(set(roots)) == len(set(expected)) == len({(r, e) for r, e in zip(roots, expected)})
    links = simhash.near_links(spark.createDataFrame([(int(c),) for c in signed], "fingerprint long"), bits)
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert len({found.get(int(c), int(c)) for c in signed}) == len(set(expected))
    assert all(found.get(int(c), int(c)) == found.get(int(signed[e]), int(signed[e])) for c, e in zip(signed, expected))


def test_long_chain_is_one_component(spark):
    edges = spark.range(1, 300).selectExpr("id as a", "id - 1 as b")
    assert {r.component for r in connected_components(edges).collect()} == {0}


def plain_ppm(texts):
    """A dictionary trie and a byte-by-byte walk with escapes and exclusion."""
    pad, end = (ppm.BEGIN,) * ppm.ORDER, (ppm.END,)
    followers = defaultdict(Counter)
    for text in texts:
        data = (*pad, *text.lower(), *end)
        for i in range(ppm.ORDER, len(data)):
            for k in range(ppm.ORDER + 1):
                followers[data[i - k:i]][data[i]] += 1

    def score(text):
        data, total = (*pad, *text.lower(), *end), 0.0
        for i in range(ppm.ORDER, len(data)):
            out: set[int] = set()
            for k in range(ppm.ORDER, -1, -1):
                left = {s: n for s, n in followers.get(data[i - k:i], {}).items() if s not in out}
                if not left:
                    continue
                mass = sum(left.values()) + len(left)
                if data[i] in left:
                    total += math.log10(left[data[i]] / mass)
                    break
                total += math.log10(len(left) / mass)
                out |= set(left)
            else:
                total -= math.log10(ppm.ContextTrie.SYMBOLS - len(out))
        return total
    return score


@pytest.mark.parametrize("head", [0, 500_000])
def test_scores_equal_a_plain_model(spark, odd_docs, head):
    docs = table(spark, [(300 + i, prose(i % 25, 30), "a") for i in range(30)]).union(odd_docs.where("length(text) < 9999 or text is null"))
    rows = [(r.doc_id, (r.text or "").encode()) for r in docs.select("doc_id", "text").collect()]
    held_out = lambda i: zlib.crc32(("" if i is None else str(i)).encode()) % 7 == 2
    training = [t for i, t in rows if not held_out(i)]
    counts = Counter(w for t in training for w in [*t.lower().split(), None])
    n, distinct, score = sum(counts.values()), len(counts), plain_ppm(training)
    key = lambda r: (r[0] is None, r[0] or 0, r[2], round(r[6], 3))
    expected = sorted(((i, held_out(i), len(t.split()) + 1, sum(counts[w] > 0 for w in [*t.lower().split(), None]), n,
                        sum(math.log10((counts[w] + 1) / (n + distinct + 1)) for w in [*t.lower().split(), None]), score(t))
                       for i, t in rows), key=key)
    got = sorted((tuple(r) for r in ppm.score_texts(docs, max_head_words=head).collect()), key=key)
    assert [g[:5] for g in got] == [e[:5] for e in expected]
    assert np.allclose([g[5:] for g in got], [e[5:] for e in expected])


def test_rare_grams_and_bytes_count_in_the_model(spark, monkeypatch):
    monkeypatch.setattr(ppm, "PART_GRAMS", 50, raising=False)
    docs = table(spark, [(i, prose(i, 40) + " " + chr(0x13A0 + i) * 3, "a") for i in range(40)])
    held_out = lambda i: zlib.crc32(str(i).encode()) % 7 == 2
    rows = {r.doc_id: r.text.encode() for r in docs.select("doc_id", "text").collect()}
    score = plain_ppm([t for i, t in rows.items() if not held_out(i)])
    for most in (0, 300):
        got = {r.doc_id: r.score for r in ppm.score_texts(docs, max_grams=most).collect()}
        assert got.keys() == rows.keys() and all(math.isclose(got[i], score(t), rel_tol=1e-6) for i, t in rows.items())


def test_model_probabilities_of_a_context_add_up_to_one():
    data = [prose(i, 60).encode() for i in range(5)]
    grams = np.concatenate([p.grams() for p in ppm.pieces(data)])
    trie = ppm.ContextTrie(*np.unique(grams, return_counts=True))
    for context in (grams[100] >> np.uint64(8), grams[0] >> np.uint64(8), np.uint64(0x0102030405)):
        symbols = np.array([s for s in range(256) if s != ppm.BEGIN], np.uint64)
        assert math.isclose((10 ** trie.score((context << np.uint64(8)) | symbols)).sum(), 1.0, rel_tol=1e-9)


def test_long_texts_are_cut_without_changing_counts():
    text = prose(1, 3000).encode()
    whole, parts = list(ppm.pieces([text])), list(ppm.pieces([text, b""], size=1000))
    assert len(parts) > 5
    for view in (lambda p: p.grams(), lambda p: p.words()[0]):
        joined = Counter(np.concatenate([view(p) for p in parts]).tolist())
        joined.subtract(np.concatenate([view(p) for p in ppm.pieces([b""])]).tolist())
        assert +joined == Counter(np.concatenate([view(p) for p in whole]).tolist())


def plain_targets(sizes, weights, most):
    """Share by weight; stop full sources and share again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, open_ = {}, set(names)
    while open_:
        rest = sum(sizes.values()) - sum(target.values())
        share = {s: rest * weight[s] / sum(weight[o] for o in open_) for s in open_}
        full = {s for s in open_ if share[s] > most * sizes[s]}
        target |= {s: most * sizes[s] for s in full} if full else share
        open_ -= full or open_
    return target


def test_mix_meets_its_targets(spark, odd_docs):
    rng = random.Random(4)
    rows = [(i, prose(i, rng.randint(1, 60)), rng.choice("abcdefff") if i % 9 else None) for i in range(1, 900)]
    rows += [(1000, prose(1, 4), "tiny"), (1001, "", "zero")]
    docs = table(spark, rows)
    got = mixing.mixture(docs).collect()
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(text.split())
    targets = plain_targets(sizes, mixing.WEIGHTS, mixing.MAX_REPEATS)
    taken = Counter()
    for r in got:
        taken[r.source] += r.taken
        assert r.taken <= 3 * r.size and r.source_size == sizes[r.source] and math.isclose(r.target, targets[r.source], abs_tol=1e-6)
    assert len(got) == len(rows) and all(abs(taken[s] - targets[s]) <= 60 for s in sizes)
    assert sorted(map(str, mixing.mixture(docs.repartition(5)).collect())) == sorted(map(str, got))
    mixed = mixing.mix(docs)
    copies = Counter(r.doc_id for r in mixed.collect())
    assert mixed.columns == docs.columns and copies == +Counter({r.doc_id: r.copies for r in got})
    odd = mixing.mixture(odd_docs).collect()
    assert len(odd) == odd_docs.count() and mixing.mix(odd_docs).count() == sum(r.copies for r in odd)


def test_shards_are_even_and_stable(spark, odd_docs):
    names = [f"s{i}" for i in range(10)]
    before, after = sharding.lookup_table(names, 10_007), sharding.lookup_table(names[:-1], 10_007)
    sizes = Counter(before)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    stay = sum(a == b for a, b in zip(before, after) if a != 9)
    assert stay > 0.8 * 9_006
    placed = sharding.assign_shards(odd_docs)
    assert placed.columns == odd_docs.columns and placed.where("shard is null").count() == 0 and placed.count() == odd_docs.count()
    assert placed.where("doc_id is not null").groupBy("doc_id").agg({"shard": "collect_set"}).where("size(`collect_set(shard)`) > 1").count() == 0
    for bad in ([], ["a", "a"]):
        with pytest.raises(ValueError):
            sharding.lookup_table(bad)
    with pytest.raises(ValueError):
        sharding.lookup_table(names, 10_000)


# An invented page with every kind of furniture around and within its article.
PAGE = """<html><head><title>T</title><style>p{}</style></head><body class="has-sidebar"><header><h1>Site</h1></header>
<nav><a href=/>Home</a></nav><div class="cookie-notice">We use cookies</div><aside>Popular</aside><div class="ad-box">Buy</div>
<%s><h1>Head &amp; line</h1><p>First   para with <a href=x>a link</a>,<br>and <b>bold&#33;</b><p>Second &lt;one&gt;
<ul><li>a<li>b</ul><form><input><button>Send</button></form><script>var t = "</p>";</script><p>Last.</%s>
<section id="comments"><p>Reader says something long enough to look like an article of its own, again and again.</p></section>
<footer>&copy; us</footer></body></html>"""


def test_article_without_its_surroundings(spark):
    text = "Head & line\n\nFirst para with a link, and bold!\n\nSecond <one>\n\na\n\nb\n\nLast."
    cases = {PAGE % ("article", "article"): text, PAGE % ("div", "div"): text, None: "", "": "", "plain words": "plain words",
             "<p>" * 2000 + "deep": "deep", "<div><b>open": "open", "<script>only": "", "é😀": "é😀"}
    pages = spark.createDataFrame([(i, None, h, "x") for i, h in enumerate(cases)], "page_id long, url string, html string, text string")
    got = {r.page_id: r for r in extract_text(pages).collect()}
    for i, (html, expected) in enumerate(cases.items()):
        assert (got[i].text, got[i].n_chars) == (expected, len(expected)), html
    assert extract_text(pages.limit(0)).count() == 0


def test_empty_tables(no_docs):
    for result in (simhash.near_duplicates(no_docs), simhash.keep_first(no_docs), ppm.score_texts(no_docs),
                   mixing.mixture(no_docs), mixing.mix(no_docs), sharding.assign_shards(no_docs)):
        assert result.count() == 0


def test_pipeline_stages_hand_documents_on(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    out = corpus_pipeline.run(spark, sf0001)
    assert out.columns == [*docs.columns, "shard"]
    assert 0 < out.select("doc_id").distinct().count() <= docs.count()
    assert [name for name, _ in corpus_pipeline.STAGES][0] == "quality rules"
