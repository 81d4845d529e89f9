"""Duplicates, toxicity, page text, URL verdicts and top-k search on small made-up rows."""

import itertools
import random

import numpy as np
from pyspark.sql import functions as F

from examlens.llm import exact_duplicates, near_duplicates, page_templates, top_k, toxicity, url_filter
from examlens.llm.components import connected_components
from examlens.llm.prob_min_hash import Shingler, signatures, similarity
from examlens.session import scratch_dir


def test_copies(spark):
    texts = ["a", "b", None, "a", "", "a", "a ", "c" * 200_000, "c" * 200_000]
    docs = spark.createDataFrame([(i, t, "z") for i, t in enumerate(texts)], "doc_id long, text string, kept string")
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_duplicates.find_copies(docs).collect()}
    for i, text in enumerate(texts):
        same = [j for j, other in enumerate(texts) if (other or "") == (text or "")]
        assert found[i] == (max(same), len(same), i == max(same))
    repeated = docs.unionByName(docs.where("doc_id = 1"))
    assert sorted(r.doc_id for r in exact_duplicates.without_copies(repeated).collect()) == [1, 4, 5, 6, 8]
    assert exact_duplicates.find_copies(docs.limit(0)).count() == 0


def test_state_remembers_earlier_loads(spark):
    arrived, state = scratch_dir(spark, "arrivals"), scratch_dir(spark, "state")
    for first in (0, 10):
        docs = spark.createDataFrame([(first, "same"), (first + 1, f"own {first}")], "doc_id long, text string")
        exact_duplicates.arrivals(docs).write.mode("append").parquet(arrived)
        groups = exact_duplicates.update_state(spark, arrived, state)
    assert sorted((r.keep_id, r.group_size) for r in groups.collect()) == [(1, 1), (10, 2), (11, 1)]


def test_components(spark):
    random.seed(1)
    links = [(i, i + 1) for i in range(200, 300)] + [(random.randrange(100), random.randrange(100)) for _ in range(60)]
    group = {i: i for pair in links for i in pair}
    for _ in group:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: g for i, g in group.items() if any(i in pair and pair[0] != pair[1] for pair in links)}


def test_large_groups_take_few_jobs(spark):
    def jobs(name, links):
        spark.sparkContext.setJobGroup(name, name)
        try:
            groups = connected_components(spark.createDataFrame(links, "a long, b long"))
            return len(spark.sparkContext.statusTracker().getJobIdsForGroup(name)), groups
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)

    one_link, _ = jobs("one link", [(0, 1)])
    all_linked_to_one, groups = jobs("a star", [(0, i) for i in range(1, 500)])
    assert 0 < all_linked_to_one < 2 * one_link
    assert groups.where("component = 0").count() == 500


def test_signatures_estimate_probability_jaccard():
    random.seed(2)
    words = [f"w{i}" for i in range(300)]
    a = " ".join(words)
    b = " ".join(words[:200] + ["new"] * 30 + words[230:])
    sets = [Shingler().shingles(t) for t in (a, b, "", "two words")]
    found = signatures(sets, 4000)
    assert abs((found[0] == found[1]).mean() - similarity(sets[0], sets[1])) < 0.03
    assert not found[2].any() and found[3].all()


def test_near_duplicates_equal_brute_force(spark):
    random.seed(3)
    base = [[f"w{random.randrange(5000)}" for _ in range(120)] for _ in range(12)]
    texts = [None, "", "one two", "One  two", "one two three"]
    for words in base:
        for changes in (0, 0, 1, 2, 3, 6):
            words = list(words)
            for at in random.sample(range(len(words)), changes):
                words[at] = "changed"
            texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    shingles = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if (w := (t or "").lower().split()) else set() for t in texts]
    group = list(range(len(texts)))
    for _ in range(4):
        for i, j in itertools.combinations(range(len(texts)), 2):
            if shingles[i] and shingles[j] and len(shingles[i] & shingles[j]) >= 0.8 * len(shingles[i] | shingles[j]):
                group[i] = group[j] = min(group[i], group[j])
    found = {r.doc_id: (r.group_id, r.group_size) for r in near_duplicates.near_duplicates(docs).collect()}
    assert found == {i: (g, group.count(g)) for i, g in enumerate(group)}
    assert {r.doc_id for r in near_duplicates.one_of_each_group(docs).collect()} == set(group)
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_repetition_does_not_hide_near_duplicates(spark):
    """Both texts have the same shingles; the second repeats some of them very often."""
    cycle, rest = [f"c{i}" for i in range(10)], [f"w{i}" for i in range(190)]
    texts = [" ".join(cycle * n + rest) for n in (2, 60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {(r.doc_id, r.group_id, r.group_size) for r in near_duplicates.near_duplicates(docs).collect()} == {(0, 0, 2), (1, 0, 2)}


def test_toxicity_on_held_out_texts(spark):
    random.seed(4)
    rows = []
    for i in range(400):
        words = [f"word{random.randrange(300)}" for _ in range(40)]
        if toxic := int(i % 4 == 0):
            for at in random.sample(range(40), 4):
                words[at] = random.choice(["you grobnik", "grobniks", "idiot"])  # one insult is made up
        rows.append((i, " ".join(words), toxic))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = toxicity.score_documents(docs.withColumn("score", F.lit("x")), docs.select("doc_id", "toxic")).collect()
    held = [r for r in found if r.held_out]
    assert len(found) == 400 and 40 < len(held) < 120
    assert np.mean([r.predicted == (r.doc_id % 4 == 0) for r in held]) > 0.95
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "x" * 100_000)], "doc_id long, text string")
    alone = toxicity.score_documents(odd, spark.createDataFrame([(1, 1), (2, None)], "doc_id long, toxic int")).collect()
    assert all(0 <= r.score <= 1 for r in [*found, *alone]) and len(alone) == 3


def test_inflected_insults():
    """The insult is made up; harmless texts have single words that begin like it."""
    random.seed(5)
    texts = []
    for i in range(400):
        words = [f"{random.choice('abcdefgh')}{random.choice('klmnop')}{random.choice('aeiou')}rst" for _ in range(30)]
        forms = random.sample(["grobnan", "grobnik", "grobnost", "grobnul", "grobnema"], 2)
        texts.append((" ".join(words + (forms if i % 8 == 0 else forms[:1] * (i % 8 == 1) * 3)), int(i % 8 == 0)))
    lexicon = toxicity.learn_lexicon(texts)
    assert "grobn**" in lexicon and "grobn*" not in lexicon
    kinds = toxicity.WordKinds(lexicon)
    assert kinds.sharing(["Grobnan,", "grobnish", "other"]) == 2
    assert kinds.sharing(["grobnan", "Grobnan!", ""]) == 0


def test_lexicon_counts_all_but_near_copies():
    """The insults are made up; one is in different texts of the same common words, the other in near copies only."""
    random.seed(6)
    common, texts = [f"common{i}" for i in range(60)], []
    for i in range(200):
        words = random.sample(common, len(common))
        texts.append((" ".join(words + ["grobnik"] * (i % 8 == 0)), int(i % 8 == 0)))
    texts += [(" ".join([*common, "vurzel", *common[::-1], f"own{i}"]), 1) for i in range(25)]
    lexicon = toxicity.learn_lexicon(texts)
    assert "grobnik" in lexicon and "vurzel" not in lexicon


PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var x = "</p><article>";</script></head><body>
<div class="top menu"><a href="/">Home</a></div><div id=cookie-notice>Cookies!</div><div class="{main}"><h1>Head &amp; tail</h1>
<p>First   <b>bo</b>ld&nbsp;{n}<br>next<p>Open paragraph<!-- hidden --><form>Mail</form>
<div class="comments">Nice!</div></div><footer>&copy;</footer>{end}"""


def test_main_text(spark):
    rows = [(i, f"http://a.org/{i}", PAGE.format(n="text " * 20, main="story", end="</body></html>" * (i % 2))) for i in range(6)]
    rows += [(6, "http://b.org/", None), (7, None, ""), (8, "http://b.org/x", "plain text, no markup"), (9, "http://c.org", "<p>a < b")]
    found = {r.page_id: r for r in page_templates.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("main", F.lit(1))).collect()}
    expected = "Head & tail First bold " + "text " * 20 + "next Open paragraph"
    assert [found[i].text for i in range(10)] == [expected] * 6 + ["", "", "plain text, no markup", "a < b"]
    assert all(r.n_chars == len(r.text) for r in found.values())
    host = page_templates.deduce_templates(spark.createDataFrame([(i, "a.org", h) for i, _, h in rows[:6]], "page_id long, host string, html string"))
    assert host.first().main == "div story"


def test_article_in_several_containers(spark):
    """Headline and introduction stand beside the longest part; the site's name, which all pages repeat, is left out."""
    html = ('<body><div class="top">Site name</div><article><h1>Title {0}</h1><div class="intro">Intro {0}</div>'
            '<div class="content">{1}</div></article></body>')
    rows = [(i, f"http://a.org/{i}", html.format(i, f"text{i} " * 30)) for i in range(5)]
    found = page_templates.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: f"Title {i} Intro {i} " + " ".join([f"text{i}"] * 30) for i in range(5)}


def test_wrappers_named_like_asides():
    story, comment = "<h1>Title</h1><p>" + "story " * 20 + "</p>", '<div class="comments">Nice!</div>'
    for wrapper in ('<body class="single no-sidebar">{}</body>', '<article class="post comments-open">{}</article>', '<form id="page">{}</form>',
                    '<div class="widget"><div class="share-layout">{}</div></div>', '<main role="menu">{}</main>'):
        html = wrapper.format(f"<nav>{'Home ' * 90}</nav>{story}{comment}")
        assert page_templates.main_text(html, "") == "Title " + " ".join(["story"] * 20), wrapper
    assert page_templates.main_text(f'<div class="ad">{"Buy! " * 90}</div><article>Short</article>', "") == "Short"


def test_url_verdicts(spark):
    listed = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/de/", "block")]
    urls = [None, "", "no scheme", "http://example.org", "HTTP://Www.EXAMPLE.org/es/x?q", "https://example.org/en/12", "https://notexample.org/es/",
            "ftp://a.com/de", "ftp://a.com/de/", "http://xn.example.org/en/2#/es/", "http://com/de/?/", "a://b://c.org/", "http://É.org/"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)] + [(4, urls[4], "x")], "page_id long, url string, host string")
    rows = url_filter.judge_urls(pages, spark.createDataFrame(listed * 2, "host string, path string, verdict string")).collect()
    assert sorted(r.page_id for r in rows) == sorted([*range(len(urls)), 4])
    for row in rows:
        fits = [(len(h + p), h + p, v) for h, p, v in listed if f".{row.host}".endswith(f".{h}") and row.path.startswith(p)]
        assert (row.rule, row.verdict) == (max(fits)[1:] if fits else (None, "allow"))
    assert {r.page_id: (r.host, r.path) for r in rows}[4] == ("www.example.org", "/es/x")
    assert url_filter.judge_urls(pages, spark.createDataFrame([], "host string, path string, verdict string")).count() == len(urls) + 1


def test_top_k_equals_brute_force(spark):
    generator = np.random.default_rng(1)
    vectors = [list(map(float, v)) for v in generator.normal(0, 0.2, (150, 8)).round(1)]
    vectors[3], vectors[4], vectors[5][2], vectors[7] = None, [float("nan")] * 8, None, vectors[8]
    frame = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>").withColumn("score", F.lit(1))
    quantised = frame.select("vec_id", top_k.quantised("embedding").alias("weights"))
    weights = {r.vec_id: r.weights for r in quantised.collect() if r.weights}
    assert len(weights) == 147
    found = {(r.query_id, r.rank): (r.vec_id, r.score) for r in top_k.top_k(quantised, F.col("vec_id") % 10 == 0, 12).collect()}
    expected = {}
    for q in range(0, 150, 10):
        best = sorted((-sum(a * b for a, b in zip(weights[q], w)), i) for i, w in weights.items() if i != q)[:12]
        expected |= {(q, n): (i, -s) for n, (s, i) in enumerate(best, 1)}
    assert found == expected
    assert top_k.top_k(quantised.limit(3), F.lit(True), 12).count() == 6
    query = quantised.where("vec_id = 10")
    twice = top_k.top_k(quantised.unionByName(query), F.col("vec_id") == 10, 12).collect()
    assert {(r.query_id, r.rank): (r.vec_id, r.score) for r in twice} == {k: v for k, v in expected.items() if k[0] == 10}


def test_top_k_of_large_and_sparse_weights(spark):
    random.seed(11)
    rows = [(i, [random.choice([0, 0, 0, random.randrange(-10**8, 10**8)]) for _ in range(20)]) for i in range(80)]
    frame = spark.createDataFrame(rows + [(None, [1] * 20), (None, None)], "vec_id long, weights array<long>")
    found = {(r.query_id, r.rank): (r.vec_id, r.score) for r in top_k.top_k(frame, F.col("vec_id") % 8 == 0, 5).collect()}
    expected = {}
    for q, query in rows[::8]:
        best = sorted((-sum(a * b for a, b in zip(query, w)), i) for i, w in rows if i != q)[:5]
        expected |= {(q, n): (i, -s) for n, (s, i) in enumerate(best, 1)}
    assert found == expected
    huge = spark.createDataFrame([(1, [1 << 62, 5]), (2, [1 << 62, 0]), (3, [-(1 << 62), 1]), (4, [1, 1])], "vec_id long, weights array<long>")
    assert [(r.vec_id, r.score) for r in top_k.top_k(huge, F.col("vec_id") == 1, 5).orderBy("rank").collect()] == [
        (2, (1 << 63) - 1), (4, (1 << 62) + 5), (3, -(1 << 63))]
