"""Corpus operators against brute-force versions and on odd rows; all texts and addresses are made up for the tests."""

from __future__ import annotations

import hashlib
import html
import math
import random
import re

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tvaudience.llm import (
    components, exact_dedup, html_text, licenses, mixing, neighbours, packing, personal_data, simhash, token_counts, toxicity,
)

#: ``TEXT`` and ``row`` clash with names that operators may use themselves.
SCHEMA = "doc_id long, text string, source string, row string, hash string"
WORDS = "alder birch cedar dogwood elm fir ginkgo hazel ivy juniper katsura larch maple".split()


def sentence(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, empty and long texts, repeated rows, copies, near copies and white space of all sorts."""
    long = sentence(1, 30_000)
    texts = [None, "", " \t\n", "one", "one two", "One  Two", "one\ttwo", long, long, long + " end", "naïve 漢字 𝒳 text", sentence(2, 300)]
    rows = [(i, t, [None, "a", "b"][i % 3], "r", "h") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[4]], SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


# ---------------------------------------------------------------- exact dedup


def test_equal_texts_share_the_smallest_id(odd):
    found = exact_dedup.exact_duplicates(odd).collect()
    spaced = lambda t: re.sub(r"[\x20\x09-\x0D]+", " ", t or "")
    rows = odd.collect()
    assert len(found) == len(rows)
    for r in found:
        own = next(x for x in rows if x.doc_id == r.doc_id)
        group = [x.doc_id for x in rows if spaced(x.text) == spaced(own.text)]
        assert (r.keep_id, r.group_size, r.kept) == (min(group), len(group), r.doc_id == min(group))
        assert r.text_sha256 == hashlib.sha256(spaced(own.text).encode()).hexdigest()


def test_hash_collisions_do_not_merge_texts(odd):
    same = exact_dedup.exact_duplicates(odd, hash_of=lambda text: F.lit(1)).collect()
    assert sorted(map(tuple, same)) == sorted(map(tuple, exact_dedup.exact_duplicates(odd).collect()))


def test_dropping_copies_keeps_whole_rows(odd, none):
    kept = exact_dedup.drop_exact_duplicates(odd)
    assert kept.columns == odd.columns and sorted(r.doc_id for r in kept.collect()) == [0, 2, 3, 4, 5, 7, 9, 10, 11]
    assert exact_dedup.drop_exact_duplicates(none).count() == 0


def test_rows_of_one_id_or_none_lose_no_text(spark):
    rows = [(1, "one"), (1, "two"), (1, "two"), (None, "three"), (None, "four"), (2, "one")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r.text for r in exact_dedup.drop_exact_duplicates(docs).collect()) == ["four", "one", "three", "two"]
    assert {r.text for r in simhash.drop_near_duplicates(docs.where("doc_id is null")).collect()} == {"three", "four"}


# ---------------------------------------------------------------- near duplicates


def slow_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c.group().lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))


@settings(max_examples=60, deadline=None)
@given(st.text(alphabet="aB \t\né漢", max_size=60))
def test_fingerprint_follows_its_definition(text):
    assert simhash.text_fingerprint(text) == slow_fingerprint(text)


def test_near_fingerprints_are_all_found(spark):
    rng = random.Random(4)
    prints = {rng.getrandbits(64) for _ in range(40)}
    for p in list(prints):
        prints |= {p ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(3)} | {p ^ 7}
    prints = sorted(prints | {0, 1, 3, 7})
    classes = spark.createDataFrame([(p - (p >> 63 << 64), i) for i, p in enumerate(prints)], "fingerprint long, node long")
    found = {(r.a, r.b) for r in simhash.near_fingerprints(classes).collect()}
    assert found == {(i, j) for j in range(len(prints)) for i in range(j) if (prints[i] ^ prints[j]).bit_count() <= 2}


def test_components_match_a_walk_over_the_links(spark):
    rng = random.Random(5)
    links = [(rng.randrange(150), rng.randrange(150)) for _ in range(110)] + [(1000 + i, 1001 + i) for i in range(40)]
    smallest = {n: n for link in links for n in link}
    for _ in smallest:
        for a, b in links:
            smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    found = {r.node: r.component for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    linked = {n for a, b in links if a != b for n in (a, b)}
    assert found == {n: smallest[n] for n in linked}


def test_near_duplicate_groups_on_odd_rows(odd, none):
    rows = odd.collect()
    found = simhash.near_duplicate_groups(odd).collect()
    prints = {r.doc_id: slow_fingerprint(r.text) for r in rows if len(r.text or "") < 9999}
    assert all(int(r.fingerprint, 16) == prints[r.doc_id] for r in found if r.doc_id in prints) and len(found) == len(rows)
    group = {r.doc_id: r.component_id for r in found}
    assert group[0] == group[1] == group[2] == 0 and group[7] == group[8] == group[9] == 7
    assert simhash.drop_near_duplicates(odd).columns == odd.columns
    assert simhash.near_duplicate_groups(none).count() == 0


def test_texts_that_share_an_id_are_no_near_copies(spark):
    long = sentence(3, 400)
    rows = [(7, sentence(20 + i, 50)) for i in range(9)] + [(None, long), (8, long + " end"), (None, sentence(4, 50)), (None, sentence(4, 50))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [r.text for r in simhash.drop_near_duplicates(docs).collect()]
    assert sorted(kept) == sorted([t for i, t in rows if i] + [sentence(4, 50)])
    groups = simhash.near_duplicate_groups(docs).collect()
    assert len(groups) == 13 and [r.component_id for r in groups].count(8) == 2


# ---------------------------------------------------------------- mixing


def test_targets_are_shared_by_weight_up_to_the_cap():
    assert mixing.share_out([100, 100, 100], [5, 2, 1], 450, 2) == [200.0, pytest.approx(500 / 3), pytest.approx(250 / 3)]
    assert mixing.share_out([10, 0, 10], [1, 1, 1], 40, 2) == [20.0, 0.0, 20.0]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.integers(0, 50), min_size=1, max_size=6), st.integers(1, 9))
def test_shards_split_the_quotas_exactly(quotas, shards):
    quotas, at = np.array(quotas), np.zeros(len(quotas), int)
    for shard in range(shards):
        start, count = mixing.shard_quota(quotas, shards, shard, 3)
        assert (start == at).all() and (count >= 0).all()
        at = at + count
    assert (at == quotas).all()


def test_mix_meets_its_targets_and_repeats_itself(spark, odd, none):
    docs = spark.createDataFrame([(i, sentence(i, 5 + i % 90), "abc"[min(2, i % 7)], "r", "h") for i in range(3000)], SCHEMA)
    found = mixing.taken_words(docs).collect()
    assert len(found) == 3000 and all(r.taken in (0, r.size, 2 * r.size) for r in found)
    for target in {r.target for r in found}:
        assert sum(r.taken for r in found if r.target == target) == pytest.approx(target, abs=6)
    assert sorted(map(tuple, mixing.taken_words(docs).collect())) == sorted(map(tuple, found))
    assert {r.doc_id for r in mixing.taken_words(odd).collect()} == set(range(12))
    assert mixing.taken_words(none).count() == 0 and mixing.mixed_documents(odd).columns == odd.columns


def test_rows_without_an_id_or_with_a_shared_one_are_mixed_like_others(spark):
    rows = [(None if i % 3 == 0 else 5 if i % 3 == 1 else i, sentence(i // 2 if i < 40 else i, 5 + i % 20), "ab"[i % 2], "r", "h") for i in range(600)]
    docs = spark.createDataFrame([*rows, *rows[:30]], SCHEMA)
    found = mixing.taken_words(docs).collect()
    assert len(found) == 630 and all(r.taken in (0, r.size, 2 * r.size) for r in found)
    assert sum(r.taken for r in found if r.doc_id is None) > 0
    mixed = [len(r.text.split()) for r in mixing.mixed_documents(docs).collect()]
    assert sum(mixed) == sum(r.taken for r in found) and len(mixed) == sum(r.copies for r in found)


# ---------------------------------------------------------------- packing


def test_tightest_compatible_sequence_is_chosen():
    placed = packing.best_fit([6, 7, 3, 3, 3], [0, 0, 1, 2, 3], [1, 0, 1, 0, 1], 10, 4)
    assert placed == [(0, 0), (1, 0), (1, 7), (0, 6), (2, 0)]
    assert packing.best_fit([1, 1, 1], [0, 0, 0], [0, 0, 0], 10, 2) == [(0, 0), (0, 1), (1, 0)]


def test_packing_places_every_word_once(odd, none):
    pieces = packing.pack_documents(odd, capacity=128).collect()
    lengths = {r.doc_id: len((r.text or "").split()) for r in odd.collect()}
    assert sum(r.words for r in pieces) == sum(lengths.values()) + lengths[4]
    by_sequence: dict = {}
    for r in pieces:
        by_sequence.setdefault(r.sequence_id, []).append(r)
    assert {r.doc_id for r in by_sequence.pop(None)} == {0, 1, 2}
    for rows in by_sequence.values():
        at = 0
        for r in sorted(rows, key=lambda r: r.start):
            assert r.start == at
            at += r.words
        assert at <= 128 and not {7, 8} <= {r.doc_id for r in rows} and [r.doc_id for r in rows].count(4) < 2
    assert packing.pack_documents(none).count() == 0


@pytest.mark.parametrize("sources", [1, 3, 20])
def test_sequences_are_filled_however_few_sources_there_are(spark, sources):
    docs = spark.createDataFrame([(i, sentence(i, 40), f"s{i % sources}") for i in range(3000)], "doc_id long, text string, source string")
    packed = packing.pack_documents(docs).where("sequence_id is not null")
    words, used = packed.agg(F.sum("words"), F.countDistinct("sequence_id")).first()
    assert words == 120_000 and words / used > 0.95 * packing.CAPACITY


def test_repeated_long_documents_fill_sequences_of_their_own(spark):
    docs = spark.createDataFrame([(1, "w " * 300, "a"), (1, "w " * 300, "a"), (None, "w " * 300, "a"), (None, "w " * 300, "b")], "doc_id long, text string, source string")
    filled = packing.pack_documents(docs, capacity=128).groupBy("sequence_id").agg(F.sum("words").alias("words")).collect()
    assert sorted(r.words for r in filled) == [44] * 4 + [128] * 8


# ---------------------------------------------------------------- toxicity


@pytest.fixture(scope="module")
def costs():
    counts = np.zeros((27, 27, 27))
    for word in [*WORDS, "rotten", "fiend"] * 20:
        letters = [0, 0, *(ord(c) - 96 for c in word), 0]
        for a, b, c in zip(letters, letters[1:], letters[2:], strict=False):
            counts[a, b, c] += 1
    return toxicity.character_costs(counts)


@pytest.mark.parametrize("token", ["r0tten", "r0tt3n", "rottennnn", "r.o.t.t.e.n", "r o t t e n", "r0ttttten"])
def test_disguised_words_are_restored(costs, token):
    assert toxicity.decode(token, costs) == "rotten"
    assert "rotten" in toxicity.restored_words(f"the {token} thing", costs)


@pytest.mark.parametrize(("token", "word"), [("rrotten", "rotten"), ("fiiend", "fiend"), ("rotten", "rotten"), ("4$$", "ass"), ("455", "ass")])
def test_doubled_letters_and_tokens_without_letters_are_restored(costs, token, word):
    assert word in toxicity.token_words(token, costs)


def test_very_long_disguised_tokens_are_decoded_whole(costs):
    assert toxicity.decode("r0tten1" * 20_000, costs).count("rotten") == 20_000


def test_scorer_restores_tokens_once_and_finds_every_feature(costs, monkeypatch):
    words = ["rotten", "rot", "ro", "rotunda"]
    weights = {f: 0.1 * n for n, f in enumerate(dict.fromkeys(f for w in words for f in toxicity.word_features(w)), 1)}
    calls, restore = [], toxicity.token_words
    monkeypatch.setattr(toxicity, "token_words", lambda token, costs: calls.append(token) or restore(token, costs))
    text = "Rotten, (rotten) ROTTEN! rottenly ro rot. Rot"
    score = toxicity.text_scorer({"weights": weights, "costs": costs, "base": -1.0})(text)
    assert sorted(calls) == ["ro", "rot", "rotten", "rottenly"]
    found = {f for w in toxicity.restored_words(text, costs) for f in toxicity.word_features(w)} & set(weights)
    assert score == pytest.approx(1 / (1 + np.exp(1.0 - sum(weights[f] for f in found) / len(found) ** 0.5)))


def test_toxic_documents_score_high_whatever_the_spelling(spark, none):
    rng = random.Random(6)
    bad = ["rotten", "fiend", "r0tten", "f1end"]
    text = lambda i: " ".join(rng.sample([*rng.choices(WORDS, k=20), *(rng.choices(bad[: 2 + 2 * (i % 2)], k=3) if i % 5 == 0 else [])], k=20))
    docs = spark.createDataFrame([(i, text(i), None, "r", "h") for i in range(600)], SCHEMA)
    docs = docs.union(spark.createDataFrame([(600, None, None, "", ""), (601, "", None, "", ""), (602, "F1END r o t t e n fiend", None, "", "")], SCHEMA))
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)] + [(401, None)], "doc_id long, toxic int")
    found = {r.doc_id: r for r in toxicity.toxicity_scores(docs, labels).collect()}
    right = [found[i].predicted == (i % 5 == 0) for i in range(400, 600)]
    assert len(found) == 603 and np.mean(right) > 0.95 and found[602].predicted == 1
    assert found[600].score == found[601].score < 0.5
    assert toxicity.toxicity_scores(docs, labels.where("toxic = 0")).where("predicted = 1").count() == 0
    assert toxicity.toxicity_scores(none, labels).count() == 0
    kept = toxicity.drop_toxic(docs.union(docs.where("doc_id = 601")), labels)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted([i for i, r in found.items() if not r.predicted] + [601])


# ---------------------------------------------------------------- token counts


@settings(max_examples=60, deadline=None)
@given(st.text(alphabet="ab", max_size=12))
def test_trie_counts_match_all_segmentations(word):
    scores = {b"a": -2.0, b"b": -2.1, b"ab": -2.7, b"aab": -3.3, b"ba": -3.9, b"bbb": -4.4}
    best = {0: (0.0, 0)}
    data = word.encode()
    for end in range(1, len(data) + 1):
        best[end] = max((best[s][0] + scores[data[s:end]], best[s][1] - 1) for s in range(end) if data[s:end] in scores)
    assert token_counts.Trie(token_counts.suffix_table(scores)).count(data) == -best[len(data)][1]


@settings(max_examples=60, deadline=None)
@given(st.text(alphabet="aé1,' \n\t'", max_size=40))
def test_parts_split_into_the_same_pretokens(text):
    split = token_counts.regex.compile(token_counts.SPLIT).findall
    assert [w for part in token_counts._parts(text) for w in split(part)] == split(text)


def test_token_counts_on_odd_rows(odd, none, tmp_path):
    import base64

    pieces = [bytes([b]) for b in range(256)] + [b" two", b"one"]
    path = tmp_path / "ranks"
    path.write_bytes(b"".join(base64.b64encode(p) + b" %d\n" % i for i, p in enumerate(pieces)))
    found = {r.doc_id: r.n_tokens for r in token_counts.token_counts(odd, str(path)).collect()}
    assert (found[0], found[1], found[3], found[4]) == (0, 0, 1, 2)
    assert token_counts.token_counts(none, str(path)).count() == 0


# ---------------------------------------------------------------- page text


def test_only_the_article_is_left():
    page = """<html><head><title>T</title><script>var a = "</p>";</script></head><body class="blog-2"><header>Top</header><nav><ul><li>Menu</ul></nav>
    <div class="cookieNotice">Accept</div><article><header><h1>Name &amp; more</h1></header><p>First <b>bold<br>line<p>a &lt;b&gt; c
    <div class='ad-slot'>Buy</div><form><p>Mail</p></form><section id=comments><p>Nice!</p></section><ul><li>x<li>y</ul></article><aside>Side</aside><footer>End</footer>"""
    assert [t for _, t, _ in html_text.page_blocks(page)] == ["Name & more", "First bold line", "a <b> c", "x", "y"]
    assert html_text.page_blocks(None) == html_text.page_blocks("<!-- open") == []


@pytest.mark.parametrize("page", [
    "<body class='has-sidebar'><article>{}</article><div class=sidebar>Side</div>",
    "<body class='no-sidebar header-fixed'><div class=story>{}</div><div class=sidebar>Side</div>",
    "<body><div class='content-sidebar-wrap'><main class=content>{}</main></div><div class=sidebar>Side</div>",
    "<body><main><h1></h1><div class='sidebar left'><article id=post-with-comments>{}</article></div></main>",
    "<body><div id=social><article class=promo>{}<div class=comments><article>Nice!</article></div></article></div>",
    "<body><main>{}<div class=comments><article>Nice!</article></div></main>",
    "<body><form id=page><div class=sidebar-left>{}</div></form>",
])
def test_names_never_hide_the_text_itself(page):
    text = "The text of the page"
    assert [t for _, t, _ in html_text.page_blocks(page.format(f"<p>{text}</p>"))] == [text]


STORY = "The text of the page"


@pytest.mark.parametrize(("page", "texts"), [
    ("<article><div class='elementor-widget'><p>{0}</p></div></article>", [STORY]),
    ("<article><div class=widget><p>{0}</p></div></article>", [STORY]),
    ("<div class=story><p>{0}</p><p>{0}</p></div><div class=more><article>More</article></div>", [STORY, STORY]),
    ("<title-bar>x</title-bar><button-group>y</button-group><article>{0}</article>", [STORY]),
    ("<article><svg width=1 /><p>{0}</p><svg><text>in a picture</text></svg><p>End</p></article>", [STORY, "End"]),
    ("<article>{0}<section id=search-for-life><h2>Search for life</h2>Mars</section></article>", [STORY, "Search for life", "Mars"]),
    ("<article><p>{0}: <math><mi>E</mi><mo>=</mo><mi>m</mi></math></p></article>", [f"{STORY}: E=m"]),
    ("<article>{0}<div id=comments>Nice!</div><div class=related-posts>More</div><div class=search-box>Find</div></article>", [STORY]),
    ("<div class='shop-sidebar'>Cart</div><div class='ad-slot'>Buy</div><div class=cookie-notice>Yes</div><p>{0}</p>", [STORY]),
])
def test_pages_keep_their_text_and_lose_the_rest(page, texts):
    assert [t for _, t, _ in html_text.page_blocks(page.format(STORY))] == texts


def test_branches_match_importance_by_hand(spark):
    rng = random.Random(9)
    paths = [">body>ul>li", ">body>ul>li.active", ">body>ul>li>span", ">body>div>p", ">body>div>h1", ">body>div>em.mark"]
    pages = []
    for i in range(12):
        own = [p for p in paths if rng.random() < {".active": 0.1, "em.mark": 0.3}.get(p[-7:], 0.9)]
        pages.append((f"h{i % 2}", [(p, False, 5 if "active" in p else 100, 1, sorted({rng.randrange(3 + 90 * ("div" in p)) // 3 for _ in range(2)})) for p in own]))
    schema = "host string, nodes array<struct<path:string,in_article:boolean,chars:int,presentation:int,contents:array<long>>>"
    expected = set()
    for host in ("h0", "h1"):
        site = [nodes for h, nodes in pages if h == host]
        low, chars = {}, {}
        for path in {n[0] for nodes in site for n in nodes}:
            found = [n for nodes in site for n in nodes if n[0] == path]
            n, chars[path] = len(found), sum(f[2] for f in found)
            if n < 2 or 2 * n < len(site):
                continue
            anywhere = lambda text: sum(any(text in node[4] for node in nodes) for nodes in site)
            texts = [text for f in found for text in f[4]]
            importance = 0.8 * max(0, 1 - sum(math.log(anywhere(text), n) for text in texts) / len(texts))
            low[path] = importance + (1 - importance) * 0.6 / n < 0.4
        for branch in {">".join(p.split(">")[:k]) for p in chars for k in range(2, 9)}:
            under = [p for p in chars if f"{p}>".startswith(f"{branch}>")]
            known = [low[p] for p in under if p in low]
            if known and all(known) and sum(chars[p] for p in under if p not in low) <= 0.1 * sum(chars[p] for p in under):
                expected.add((host, branch))
    found = html_text.template_branches(spark.createDataFrame(pages, schema)).collect()
    assert {tuple(r) for r in found} == expected and any(b.endswith("ul") for _, b in expected)


def test_a_template_branch_takes_its_odd_items_along(spark):
    item = lambda i, n: f"<li{' class=here' if i == n else ''}>Trees and shrubs of region {n}</li>"
    page = lambda i: f"<body><ul>{''.join(item(i, n) for n in range(20))}</ul><div><p>{sentence(i, 20)}</p></div></body>"
    rows = [(i, f"https://menu.test/{i}", page(i)) for i in range(0, 20, 3)] + [(99, "https://long.test", f"<article>{sentence(1, 60_000)}</article>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in html_text.main_text(pages).collect()}
    assert found == {i: sentence(i, 20) for i in range(0, 20, 3)} | {99: sentence(1, 60_000)}
    assert html_text.main_text(pages.limit(0)).count() == 0


def test_template_branches_of_a_site_are_removed(spark):
    page = lambda i: f"<body><div class=tagline><p>Fine trees since ever</p></div><div class=story><p>{sentence(i, 9)}</p><p>Tale {i}</p></div></body>"
    rows = [(i, f"https://trees.test/{i}", page(i)) for i in range(30)] + [(30, "https://lone.test/", page(0)), (31, None, None), (32, "x", "")]
    found = {r.page_id: r.text for r in html_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(found[i] == f"{sentence(i, 9)}\n\nTale {i}" for i in range(30))
    assert found[30].startswith("Fine trees") and found[31] == found[32] == "" and len(found) == 33


@pytest.mark.parametrize("n", [2, 3, 9])
def test_small_sites_lose_their_template_too(spark, n):
    page = lambda i: f"<body><div class=tagline>Fine trees since ever</div><div class=story><p>{sentence(i, 9)}</p></div></body>"
    rows = [(i, f"https://small.test/{i}", page(i)) for i in range(n)]
    found = html_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: sentence(i, 9) for i in range(n)}


def test_copies_of_a_page_are_no_template(spark):
    page = lambda i, views=0: f"<body><div class=story><p>{sentence(i, 9)}</p></div><div class=views>{views} views</div></body>"
    rows = [(i, f"https://copied.test/{i}", page(0)) for i in range(40)] + [(40 + i, f"https://copied.test/{40 + i}", page(1 + i)) for i in range(3)]
    rows += [(50 + i, "https://again.test/", page(0, i)) for i in range(12)]
    found = {r.page_id: r.text for r in html_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert len(found) == 55 and all(sentence(max(0, i - 39) if i < 50 else 0, 9) in text for i, text in found.items())


@settings(max_examples=50, deadline=None)
@given(st.lists(st.text(alphabet="ab<&é; \n", max_size=12), max_size=5))
def test_escaped_blocks_come_back(blocks):
    page = "<article>" + "".join(f"<p>{html.escape(b)}</p>" for b in blocks) + "</article>"
    assert [t for _, t, _ in html_text.page_blocks(page)] == [" ".join(b.split()) for b in blocks if b.split()]


# ---------------------------------------------------------------- licenses


def test_license_phrases_and_loose_notices(spark, odd, none):
    texts = {
        1: "CC-BY! and cc by, all rights  reserved", 2: "Licensed under the new GNU General Public License.", 3: "général public license", 4: None,
        5: "Permission is hereby granted, free of charge, to any person who is obtaining a copy of this software", 6: "ccK by cc",
    }
    docs = spark.createDataFrame([(i, t, "s", "r", "h") for i, t in texts.items()], SCHEMA)
    found = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    assert tuple(found[1])[1:6] == (8, 3, 0, 5, "cc-by,reserved")
    assert (found[2].n_base, found[2].base_labels, found[2].first_word) == (1, "gpl", 5)
    assert (found[3].n_base, found[3].first_word, found[3].labels, found[4].n_words) == (0, None, "", 0)
    assert found[5].labels == "mit" and found[5].n_base == 0 and 0.75 <= found[5].score < 1 and found[6].n_base == 0
    assert licenses.scan_licenses(odd).count() == 13 and licenses.scan_licenses(none).count() == 0


def test_similar_licenses_are_told_apart(spark):
    texts = {  # ``gpl`` stays for all three, as their names hold its exact phrase
        "Under the terms of the GNU General Public License": "gpl", "Licensed under the GNU Lesser General Public License 2.1": "gpl,lgpl",
        "under the terms of the GNU Affero General Public License": "agpl,gpl",
        "A Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 license": "cc-by-nc-nd", "Creative Commons Attribution-ShareAlike": "cc-by-sa",
        "Creative Commons Attribution 4.0, and later Creative Commons Attribution-NonCommercial": "cc-by,cc-by-nc", "CC BY-NC 4.0": "cc-by,cc-by-nc",
        "He walked into the public domain of the park": "", "Released into the public domain": "public-domain",
        "Under the terms of the old lease he had to leave": "", "A person is hereby granted free access to any copy": "",
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.labels for r in licenses.scan_licenses(docs).collect()} == dict(enumerate(texts.values()))


def test_exact_phrases_match_a_plain_search(spark):
    rng = random.Random(12)
    parts = ["cc", "by", "CC", "general", "public", "license", "all rights", "reserved", "All", "é", "9", "by cc"]
    texts = ["".join(rng.choice(parts) + rng.choice([" ", "-", "_ ", "", "\n"]) for _ in range(rng.randrange(40))) for _ in range(200)]
    found = {r.doc_id: r for r in licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c.group().lower(), text))
        places = [(k, label) for phrase, label in licenses.PHRASES.items() for k in range(len(words)) if words[k : k + len(phrase.split())] == phrase.split()]
        starts = [k for k, _ in places] or [None]
        expected = len(words), len(places), min(starts), max(starts), ",".join(sorted({label for _, label in places}))
        assert tuple(found[i])[1:6] == expected and set(filter(None, expected[4].split(","))) <= set(found[i].labels.split(","))


def test_common_wordings_of_licenses_are_found(spark):
    long = next(n for n in licenses.NOTICES if n.startswith("permission is hereby") and len(n) > 200).split()
    texts = {
        "Licensed under the Creative Commons Attribution 4.0": "cc-by", "Released under the terms of the MIT license": "mit",
        " ".join([*long[4:40], *WORDS[:7], *long[40:]]): "mit", "Under the terms of the contract": "",
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.labels for r in licenses.scan_licenses(docs).collect()} == dict(enumerate(texts.values()))


# ---------------------------------------------------------------- neighbours


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(8)
    data = rng.standard_normal((900, 24)).astype(np.float32)
    data[100:400] = data[100]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(data)]
    odd = [(900, None), (901, [0.0] * 24), (902, [math.nan] * 24), (903, [1.0, None] * 12), (904, [math.inf] * 24), (905, []), (906, [1.0]), (100, rows[100][1])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0")).collect()
    exact = data.astype(np.float64)
    for q in range(0, 900, 100):
        distance = np.sqrt(np.square(exact - exact[q]).sum(1))
        order = [i for i in np.lexsort((np.arange(900), distance)) if i != q][:10]
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])
        assert [r.vec_id for r in own] == order and np.allclose([r.score for r in own], distance[order], rtol=1e-12)
    assert {r.query_id for r in found} == set(range(0, 900, 100))
    assert neighbours.nearest_neighbours(vectors.limit(0), vectors.limit(0)).count() == 0


# ---------------------------------------------------------------- personal data


def exact_spans(text: str) -> list[tuple]:
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+){3}",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def valid(kind: str, hit: str) -> bool:
        digits = [int(c) for c in hit if c.isdigit()]
        if kind == "card":
            doubled = [d * (1 + i % 2) for i, d in enumerate(reversed(digits))]
            return 16 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
        return {"ip": lambda: all(int(p) < 256 for p in hit.split(".")), "phone": lambda: 8 <= len(digits) <= 15}.get(kind, lambda: True)()

    return [(kind, m.start(), m.end()) for kind, p in patterns.items() for m in re.finditer(p, text) if valid(kind, m.group())]


def test_exact_personal_data_matches_the_patterns(spark, none):
    rng = random.Random(9)
    texts = ["".join(rng.choices(["a", "b.c", "@", "x@y.zz", ".", "-", " ", "+", "12", "255", "7", "(", "4111 1111 1111 1111", "é", "𝒳", "_d@e.f"], k=14)) for _ in range(400)]
    docs = spark.createDataFrame([(i, t, "s", "r", "h") for i, t in enumerate([*texts, None, "", "9" * 400])], SCHEMA)
    found = {r.doc_id: r for r in personal_data.personal_data(docs).collect()}
    assert all([tuple(s) for s in found[i].base] == exact_spans(t) for i, t in enumerate(texts))
    assert len(found) == 403 and found[400].base == found[401].base == [] and personal_data.personal_data(none).count() == 0


@pytest.mark.parametrize("text", ["1" * 20_000, "1 " * 20_000, "a@b" + ".c" * 20_000, "1." * 10_000, "+1 (" * 5000])
def test_very_long_runs_are_matched_whole(spark, text):
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    found = personal_data.found_spans(docs, "doc_id", "text").collect()[0]
    assert [tuple(s)[:3] for s in found.base] == exact_spans(text)


def test_announced_tokens_are_found_and_redacted(spark):
    rng = random.Random(10)
    made = lambda: "".join(rng.choices("0123456789abcdef", k=40))
    texts = [f"{sentence(i, 6)} token = \"{made()}\" {sentence(i, 3)}" if i % 2 else f"{sentence(i, 5)} {'long' * 8} x@y.zz" for i in range(400)]
    docs = spark.createDataFrame([(i, t, "s", "r", "h") for i, t in enumerate(texts)], SCHEMA)
    found = {r.doc_id: r.text for r in personal_data.redact(docs).collect()}
    assert all(found[i] == re.sub("[0-9a-f]{40}", "[secret]", t).replace("x@y.zz", "[email]") for i, t in enumerate(texts))


def test_personal_data_learns_from_every_document(spark):
    # Tokens and keys are made up for the test; few documents hold any.
    ids = [r.doc_id for r in spark.range(20_400).toDF("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").collect()]
    rng = random.Random(11)
    made = lambda: "".join(rng.choices("0123456789abcdef", k=40))
    telling = [(i, f'a token = "{made()}"' if n % 2 else f"a word {'long' * 8} here") for n, i in enumerate(ids[20_000:])]
    docs = spark.createDataFrame([(i, "plain words") for i in ids[:20_000]] + telling, "doc_id long, text string")
    found = personal_data.personal_data(docs).where("exists(added, span -> span.kind = 'secret')")
    assert {r.doc_id for r in found.collect()} == {i for i, text in telling if "token" in text}
