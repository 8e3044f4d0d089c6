"""Document, page and vector operators on small made-up rows, odd ones included."""

import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from chatterlens.llm import (byte_bpe, html_text, language_id, nearest, packing, quality, simhash, toxicity,
                             url_filter)

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def frame(spark, texts):
    """Documents with a column whose name operators use themselves."""
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_encoding_equals_tiktoken_and_decodes_to_the_text(spark, vocabulary):
    random.seed(1)
    parts = ["'", "s", "re", "ll", " ", "  ", "\n", "a", "é", "12", "²", "!", "　", "😀", "the", "'s", "\t"]
    texts = ["".join(random.choices(parts, k=random.randint(0, 40))) for _ in range(500)]
    texts += [None, "", " " * 700, "ab" * 3000, texts[0]]
    own = tiktoken.Encoding("own", pat_str=PATTERN, special_tokens={},
                            mergeable_ranks=byte_bpe.read_ranks(spark, vocabulary))
    found = {r.doc_id: r for r in byte_bpe.round_trip_digests(frame(spark, texts), vocabulary).collect()}
    for i, text in enumerate(texts):
        ids = own.encode_ordinary(text or "")
        assert found[i].n_tokens == len(ids)
        assert found[i].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert found[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_packing_covers_every_token_once_without_gaps(spark, vocabulary):
    texts = [None, "", "word " * 3000, *["A short one. And more! " * n for n in range(60)], "a"]
    rows = packing.pack_documents(frame(spark, texts), vocabulary, size=256).collect()
    docs, sequences = {}, {}
    for r in rows:
        docs.setdefault(r.doc_id, []).append((r.start, r.length, r.doc_tokens))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        assert len(r.ids) == r.length
    assert len(docs) == len(texts)
    for pieces in docs.values():
        assert [s for s, _, _ in sorted(pieces)] == np.cumsum([0, *(n for _, n, _ in sorted(pieces))])[:-1].tolist()
        assert sum(n for _, n, _ in pieces) == pieces[0][2]
    for pieces in sequences.values():
        assert [o for o, _ in sorted(pieces)] == np.cumsum([0, *(n for _, n in sorted(pieces))])[:-1].tolist()
        assert sum(n for _, n in pieces) <= 256


def test_best_cuts_equal_a_search_of_all_cuts():
    random.seed(3)
    for _ in range(50):
        positions = np.cumsum([0, *random.choices(range(1, 8), k=9)]).tolist()
        penalties = random.choices(range(4), k=10)

        def cost(cuts):
            lengths = np.diff([positions[c] for c in cuts])
            return sum(0 if n == 4 else 10 - n for n in lengths) + sum(penalties[c] for c in cuts[1:])

        every = [[0, *(i + 1 for i in range(8) if bits >> i & 1), 9] for bits in range(256)]
        fits = [c for c in every if max(np.diff([positions[x] for x in c])) <= 10]
        assert cost(packing.best_cuts(positions, penalties, 10, [4])) == min(map(cost, fits))


def test_fingerprints_follow_the_bit_majority():
    text = "The cat\tsat on the MAT"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(4)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text, 3) & (1 << 64) - 1 == want
    assert simhash.fingerprint(None, 3) == simhash.fingerprint(" \n", 3) == 0


@pytest.mark.parametrize("paired", [32, 1])
def test_links_join_exactly_the_near_fingerprints(spark, scratch, monkeypatch, paired):
    monkeypatch.setattr(simhash, "PAIRED_UP_TO", paired)
    random.seed(5)
    values = {random.getrandbits(64) for _ in range(40)}
    for v in list(values):
        for _ in range(6):  # chains of small steps
            v ^= sum(1 << b for b in random.sample(range(64), random.choice([1, 2, 3])))
            values.add(v)
    group = {v: v for v in values}

    def root(v):
        while group[v] != v:
            v = group[v]
        return v

    for a in values:
        for b in values:
            if (a ^ b).bit_count() <= 2:
                group[root(a)] = root(b)
    signed = {v: v - (1 << 64) if v >> 63 else v for v in values}
    prints = spark.createDataFrame([(s,) for s in signed.values()], "fingerprint long")
    found = simhash.connected_components(simhash.links(prints), scratch + "/c")
    found = {r.node: r.component for r in found.collect()}
    want = {}
    for v in values:
        want.setdefault(root(v), set()).add(signed[v])
    for members in want.values():
        assert {found.get(m, m) for m in members} == {min(members)}


def test_one_of_each_group_of_copies_stays(spark):
    text = " ".join(f"word{i}" for i in range(80))
    docs = frame(spark, [text, text, "something else altogether here", None, "", text.upper()])
    kept = simhash.keep_one_per_group(docs.union(docs.where("doc_id = 2")))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 3]


def test_rows_that_share_or_lack_an_id_stay_once_per_group(spark):
    one, two, three, four = (" ".join(f"{name}{i}" for i in range(80)) for name in ("one", "two", "three", "four"))
    rows = [(1, one), (2, one), (2, two), (2, two), (3, three), (3, four), (None, three), (None, "alone"), (None, "alone")]
    kept = simhash.keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(
        [(1, one), (2, two), (3, three), (3, four), (None, "alone")], key=str)


def test_quality_measures_and_verdicts(spark):
    random.seed(2)
    words = "the of and to in is it was for on with as by at from".split()
    usual = [" ".join(random.choice(words) + random.choice(["", "", "er", "ing"]) for _ in range(90)) + "."
             for _ in range(30)]
    texts = [*usual, "buy now " * 60, usual[0].replace(" ", "### "), None, "", "a b\na b\n \n\nc|d"]
    docs = frame(spark, texts).withColumn("lang", F.when(F.col("doc_id") % 2 == 0, "en"))
    found = {r.doc_id: r for r in quality.judge_quality(docs).collect()}
    assert all(found[i].kept for i in range(30))
    assert found[30].base_failed and not found[31].base_failed and not found[31].kept
    assert [found[32].n_words, found[32].base_failed, found[33].word_chars] == [0, True, 0]
    assert [found[34][m] for m in quality.MEASURES] == [5, 7, 1, 1, 0]
    assert quality.judge_quality(docs.limit(0)).collect() == []


def test_text_without_the_common_words_of_its_language_is_rejected(spark):
    random.seed(7)
    common = "the of and to in is it was for on".split()

    def rare(n):
        return ["".join(random.choices("abdefghiklmnoprstu", k=5)) for _ in range(n)]

    # Made-up languages: every third word of one is common, the other hardly repeats a word.
    rows = [("en", " ".join(w for r in zip(rare(30), rare(30)) for w in (*r, random.choice(common)))) for _ in range(40)]
    rows += [("xx", " ".join(rare(90))) for _ in range(40)]
    rows += [("en", " ".join(rare(n))) for n in (55, 90, 300)]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, lang string, text string")
    assert {r.doc_id for r in quality.judge_quality(docs).collect() if r.kept} == set(range(80))
    half = docs.where("lang = 'en'").withColumn("lang", F.when(F.col("doc_id") % 2 == 1, F.col("lang")))
    assert {r.doc_id for r in quality.judge_quality(half).collect() if r.kept} == set(range(40))


def test_toxic_words_and_their_variants_are_found(spark):
    random.seed(4)
    calm = ["garden", "river", "winter", "letter", "window", "summer", "paper", "number"]
    rows = [(i, " ".join(random.choices(calm, k=30)) + (f" grubz{random.choice('aeiou')}k" if i % 4 == 0 else ""),
             int(i % 4 == 0)) for i in range(200)]  # an invented slur
    data = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    docs, labels = data.select("doc_id", "text"), data.select("doc_id", "toxic")
    odd = spark.createDataFrame([(900, None), (901, ""), (902, "winter grubzyk river")], "doc_id long, text string")
    found = {r.doc_id: r for r in toxicity.score_documents(docs.union(odd), labels, F.col("doc_id") % 5 == 0).collect()}
    assert all(found[i].predicted == y for i, _, y in rows)
    assert [found[i].predicted for i in (900, 901, 902)] == [0, 0, 1]
    assert toxicity.keep_civil_documents(docs, labels.limit(0)).count() == 200


def test_a_toxic_phrase_of_ordinary_words_is_found(spark):
    random.seed(8)
    words = ["cold", "soup", "table", "garden", "window", "river", "paper", "stone", "cloud", "music"]
    rows = []
    for i in range(600):
        text, toxic = random.choices(words, k=30), i % 4 == 0
        text = [w for a, w in zip(["", *text], text) if (a, w) != ("cold", "soup")]
        if toxic:
            text[9:9] = ["cold", "soup"]  # made up to stand for an insult
        rows.append((i, " ".join(text), int(toxic)))
    docs = spark.createDataFrame(rows + rows[:3], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(i, t) for i, _, t in rows], "doc_id long, toxic int")
    found = toxicity.score_documents(docs, labels, F.col("doc_id") % 5 == 1).where("held_out").collect()
    right = [r.predicted == rows[r.doc_id][2] for r in found]
    assert len(right) > 100 and sum(right) >= 0.95 * len(right)
    assert toxicity.score_documents(docs.limit(0), labels, F.col("doc_id") % 5 == 1).collect() == []


def test_evidence_of_words_equals_a_plain_computation():
    model = toxicity.ToxicityModel({}, {})
    model.learn_expressions({"a": 3, "b": 1}, {"b": 6}, (4, 8), (2, 3))
    p = (3 - 0.75) / 4 + 0.75 * 2 / 4 * 1 / 5
    assert model.expressions == {"a": pytest.approx(np.log(p / (0.75 * 3 / 8 * 1 / 5)))}  # b is more common elsewhere


def test_languages_are_told_apart_on_held_out_rows(spark):
    random.seed(6)
    sounds = {"aa": ["ka", "to", "mi"], "bb": ["schr", "ung", "ei"]}
    rows = [(i, lang := random.choice(["aa", "bb"]), " ".join("".join(random.choices(sounds[lang], k=3)) for _ in range(9)))
            for i in range(120)] + [(200, None, None), (201, "aa", "12 !"), (202, "aa", "")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    found = {r.doc_id: r for r in language_id.identify_languages(docs, F.col("doc_id") % 4 == 2).collect()}
    assert all(found[i].lang_pred == lang for i, lang, _ in rows[:120])
    assert {(found[i].lang_pred, found[i].score) for i in (200, 201, 202)} == {("und", 0.0)}


def test_the_longest_url_rule_wins(spark):
    rules = [("allow", "com/"), ("block", "a.com/en/"), ("allow", "www.a.com/en/"), ("block", "net/e")]
    urls = {"http://A.com/en/1?x": ("a.com", "/en/1", "a.com/en/", "block"),
            "http://www.a.com/en/": ("www.a.com", "/en/", "www.a.com/en/", "allow"),
            "http://www.a.com/enx#/en/": ("www.a.com", "/enx", "com/", "allow"),
            "x://b.net/english": ("b.net", "/english", "net/e", "block"), "http://a.com": ("a.com", "", None, "allow"),
            "no url": ("", "", None, "allow"), None: ("", "", None, "allow")}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = url_filter.judge_urls(pages, rules).orderBy("page_id").collect()
    assert [tuple(r)[1:] for r in found] == list(urls.values())


def test_main_text_leaves_out_what_surrounds_the_article():
    page = """<head><title>T</title></head><div id=header>Site</div><ul class="menu"><li><a href=x>Home</a><li>About</ul>
    <h2>Title &amp; more</h2><p>First  para\n graph<p>Short.<div class="ad">Buy!</div><p>Last one.</p>
    <script>var a="</p>"</script><div class=comments><p>nice post</p></div><footer>(c)</footer>"""
    assert html_text.main_text(page) == "Title & more First para graph Short. Last one."
    assert html_text.main_text(None) == html_text.main_text("<p> </p>") == ""


def test_article_elements_only_weigh_in_on_the_main_text():
    story = "<p>A long paragraph of the story itself.</p>" * 5
    text = " ".join(["A long paragraph of the story itself."] * 5)
    cards = "<article><h3>Other story</h3></article>" * 3
    assert html_text.main_text(f"<div>{story}<p>Short end.</p></div>{cards}") == f"{text} Short end."
    assert html_text.main_text(f"<div>Site</div><article>{story}</article><article>Brief.</article>") == f"{text} Brief."
    assert html_text.main_text(f"<h1>Title</h1><main>{story}</main>") == f"Title {text}"


STORY = "<p>A long paragraph of the story itself.</p>" * 8
STORY_TEXT = " ".join(["A long paragraph of the story itself."] * 8)
LINKS = "<ul>" + "<li><a href=x>Some linked page</a></li>" * 6 + "</ul>"


@pytest.mark.parametrize("page, text", [
    (f"<article><header class=entry-header><h1>Head</h1><p>Lead.</p></header>{STORY}</article>", f"Head Lead. {STORY_TEXT}"),
    (f"<div class=article-header><h1>Head</h1></div>{STORY}", f"Head {STORY_TEXT}"),
    (f'<div class="content social-policy">{STORY}</div>', STORY_TEXT),
    (f"<form id=aspnetForm><div id=header>Site</div>{STORY}</form>", STORY_TEXT),
    (f"<div id=search-results-page><h2>Head</h2>{STORY}</div>", f"Head {STORY_TEXT}"),
    (f"<p>Short opening.</p>{'<div></div>' * 8}{STORY}", f"Short opening. {STORY_TEXT}"),
    # Only the text curve tells these lists and words from the story.
    (f"{LINKS}{STORY}<p>End.</p>{LINKS}", f"{STORY_TEXT} End."),
    ("<p>Home<p>News<p>Mail<p>Help" + LINKS + STORY, STORY_TEXT),
])
def test_names_of_the_frame_and_links_around_it_leave_the_article_whole(page, text):
    assert html_text.main_text(page) == text


def test_every_page_gives_one_row(spark):
    pages = [(1, "u", f"<article>{STORY}</article>", "x"), (2, None, None, "x"), (3, "", "", "x"), (1, "u", f"<article>{STORY}</article>", "x"),
             (4, "v", "<p>word</p>" * 50_000, "x")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string, text string")
    found = sorted((r.page_id, r.n_chars, len(r.text)) for r in html_text.extract_text(table).collect())
    n = len(STORY_TEXT)
    assert found == [(1, n, n), (1, n, n), (2, 0, 0), (3, 0, 0), (4, 249_999, 249_999)]
    assert html_text.extract_text(table.limit(0)).collect() == []


def test_adverts_do_not_part_the_main_text():
    advert = "<div><div class=ad><p>Buy!</p></div></div>" * 3
    story = "<p>A long paragraph of the story itself.</p>" * 5
    text = " ".join(["A long paragraph of the story itself."] * 5)
    assert html_text.main_text(f"<h2>Title</h2>{advert}{story}{advert}<p>The end.</p>") == f"Title {text} The end."


@pytest.mark.parametrize("unclosed", ["<head><title>T</title><meta charset=utf-8>", "<iframe src=x>", "<svg>", "<noscript>",
                                      "<template>", "<div class=ad>Buy!", "<p class=share>Share"])
def test_an_element_without_an_end_tag_does_not_hide_the_page(unclosed):
    assert html_text.main_text(f"<html>{unclosed}<body><p>First.</p><p>Last.</p>") == "First. Last."
    assert html_text.main_text("<template><article>x</article></template><p>A</p><iframe>y</iframe><svg/>B<script>z") == "A B"


def test_search_finds_neighbours_and_skips_unusable_vectors(spark):
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((600, 16)).astype(np.float32)
    vectors[100:200] = vectors[100]  # copies tie by id
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [1.0])]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = {}
    for r in nearest.nearest_neighbours(table, F.col("vec_id") % 20 == 0, 10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    exact = vectors.astype(float)
    hits = 0
    for q in range(0, 600, 20):
        scores = np.round((exact * exact[q]).sum(axis=1), 10)
        hits += len({*found[q]} & {*[i for i in np.lexsort((range(600), -scores)) if i != q][:10]})
    assert len(found) == 30 and hits >= 0.9 * 300
    assert found[100] == list(range(101, 111))
    assert nearest.nearest_neighbours(table.limit(0), F.lit(True)).count() == 0
