"""Page, vector, token and conversation operators on small made-up rows."""

import math
import os
import random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from pollspark.llm.main_text import Weights, best_region, extract_main_text, learn_weights, main_text
from pollspark.llm.nearest import SHARE, nearest_neighbours, placed, probed
from pollspark.llm.quotes import link_quotes
from pollspark.llm.subwords import Normaliser, encode_texts
from pollspark.llm.url_filter import url_filter


def test_url_rules(spark):
    expected = {
        "https://a.net/x": ("a.net", "/x", "net/", "block"),
        "http://www.EXAMPLE.net/en/1?q=/de/": ("www.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.com/de/": ("example.com", "/de/", "example.com/de/", "block"),
        "http://example.com/en/#x": ("example.com", "/en/", None, "allow"),
        "http://notexample.org/fr/a": ("notexample.org", "/fr/a", "org/fr/", "allow"),
        "http://ads-track.example.com/a": ("ads-track.example.com", "/a", None, "block"),
        "http://a.net": ("a.net", "", None, "allow"),
        "no address": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    df = spark.createDataFrame([(u, "clash") for u in [*expected, "https://a.net/x"]], "url string, rule string")
    got = url_filter(df).collect()
    assert len(got) == len(expected) + 1
    for r in got:
        c = r.url_check
        assert (c.host, c.path, c.rule, c.verdict) == expected[r.url]
    assert url_filter(df.where("false")).count() == 0


PAGE = """<html><head><title>T</title><style>p{}</style></head><body><nav><a href="/">Home</a></nav>
<div class="ad">Buy this now and save a lot of money</div>{open}<h1>Head &amp; tail</h1><p>First   <b>bo</b>ld line.<br>Next
<p>Second one &lt;b&gt;.</p><script>var t="</p>";</script><div class="comments"><p>I disagree</p></div>{close}
<form><p>Your name</p></form><footer>&copy; site</footer></body></html>"""
TEXT = "Head & tail First bold line. Next Second one <b>."


def test_main_text(spark):
    article = PAGE.replace("{open}", "<article>").replace("{close}", "</article>")
    plain = PAGE.replace("{open}", '<div id="content">').replace("{close}", "</div>")
    rows = [(1, article, TEXT), (2, plain, TEXT), (3, None, ""), (4, "", ""), (5, "<p", ""),
            (6, article[:article.index("</article>")], TEXT), (7, "just words", "just words")]
    pages = spark.createDataFrame(rows, "page_id long, html string, expected string")
    weights = learn_weights(pages)
    assert weights.features["nav"] < 0 < weights.features["h1"]
    for used in (weights, Weights()):
        assert [r.main_text for r in extract_main_text(pages, used).orderBy("page_id").collect()] == [
            r[2] for r in rows]


def test_wrappers_that_look_like_furniture_keep_the_text(spark):
    """Made-up pages, with and without an article element."""
    text = TEXT.replace("Second", " ".join(["Second"] * 30))
    page = PAGE.replace("Second", "Second " * 30)
    article = page.replace("{open}", "<article>").replace("{close}", "</article>")
    plain = page.replace("{open}", '<div id="content">').replace("{close}", "</div>")
    comments = '<div class="comments"><p>' + "I disagree with this. " * 40 + "</p></div><form>"
    teaser = '<div class="sidebar"><article><p>Read this as well</p></article></div><form>'
    both = page.replace("{open}", '<div id="content"><article>').replace("{close}", "</article></div>")
    learned = learn_weights(spark.createDataFrame([(1, both)], "page_id long, html string"))
    for start, end in (("", ""), ('<div class="layout has-sidebar">', "</div>"), ('<div id="header-fixed-page">', "</div>"),
                       ('<form id="page">', "</form>"), ('<div class="social"><div class="ads-on">', "</div></div>")):
        for inner in (article, plain, article.replace("<form>", comments), plain.replace("<form>", comments),
                      article.replace("<form>", teaser)):
            wrapped = inner.replace("<body>", f"<body><a>Skip</a>{start}").replace("</body>", f"{end}</body>")
            for weights in (learned, Weights()):
                assert main_text(weights, wrapped) == text, (start, inner)


def test_best_region_equals_brute_force():
    draw = random.Random(1)
    for _ in range(200):
        scores = [draw.randint(-5, 5) for _ in range(draw.randint(0, 12))]
        start, end = best_region(scores)
        assert sum(scores[start:end]) == max([0] + [sum(scores[i:j]) for i in range(len(scores))
                                                    for j in range(i, len(scores) + 1)])


def test_tokens_equal_the_library(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=file)
    texts = ["Hello  world ", " a\n\tb", "é 漢字 🙂🙂 x", "▁ literal ▁▁mark", "   ", "", None, "x" * 5000, "a b " * 4000, "12 %%% 3"]
    got = encode_texts(spark.createDataFrame(list(enumerate(texts)), "tokens long, text string")
                       .withColumnRenamed("tokens", "n"), file).orderBy("n").collect()
    for row, text in zip(got, texts):
        ids, source = library.encode(text or ""), (text or "").encode()
        assert row.tokens.ids == ids and row.tokens.decoded == library.decode(ids)
        assert b"".join(source[a:b] for a, b in zip(row.tokens.starts, row.tokens.ends)) == source


@pytest.mark.parametrize("rule", ["nmt_nfkc", "nfkc_cf"])
def test_normaliser_equals_the_library(rule):
    library = sentencepiece.SentencePieceNormalizer(
        rule_name=rule, add_dummy_prefix=True, escape_whitespaces=True, remove_extra_whitespaces=True)
    own = Normaliser(sentencepiece_model_pb2.ModelProto.FromString(library.serialized_model_proto()).normalizer_spec)
    for text in ["ﬁne  Ⅷ ｶﾞ ①²  ", "", "   ", "é́ ½ ㍿", "Straße ABC"]:
        form, source = own(text)
        assert form == library.normalize(text)
        assert len(source) == len(form.encode()) + 1 and source[-1] == len(text.encode())


def test_nearest_neighbours(spark):
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(600, 24)).astype(np.float32)
    vectors[7] = vectors[5]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 24), (902, [math.nan] + [1.0] * 23), (903, [None] + [1.0] * 23),
           (904, [math.inf] * 24), (None, [1.0] * 24)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = nearest_neighbours(df, df.where("vec_id % 100 in (0, 5)")).collect()
    exact, hits, asked = vectors.astype(float), 0, {r.query_id for r in got}
    assert asked == {i for i in range(600) if i % 100 in (0, 5)}
    for q in asked:
        distance = np.sqrt(((exact - exact[q]) ** 2).sum(1))
        distance[q] = np.inf
        own = sorted((r.rank, r.vec_id, r.score) for r in got if r.query_id == q)
        assert [r[0] for r in own] == list(range(1, 11))
        assert all(s == pytest.approx(distance[v], abs=1e-12) for _, v, s in own)
        hits += len({v for _, v, _ in own} & set(np.argsort(distance, kind="stable")[:10].tolist()))
    assert hits >= 0.9 * 10 * len(asked)
    assert nearest_neighbours(df.where("false"), df.where("vec_id = 1")).count() == 0
    few = nearest_neighbours(df.where("vec_id < 3"), df.where("vec_id = 1")).collect()
    assert {r.vec_id for r in few} == {0, 2}


def test_a_query_meets_a_smaller_share_of_a_larger_table():
    """Uniform directions, where neighbours are hardest to find."""
    shares = []
    for size in (2_000, 60_000):
        vectors = np.random.default_rng(size).normal(size=(size, 32))
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        arrow = lambda rows: pa.record_batch(
            [pa.array(rows), pa.array(list(vectors[rows])), pa.array([size] * len(rows)), pa.array([1] * len(rows))],
            ["vec_id", "vector", "known", "blocks"])
        places = np.array([b.column("place").to_numpy() for b in placed(8)([arrow(np.arange(size))])])
        met = np.zeros((20, size), bool)
        for batch in probed(8, SHARE)([arrow(np.arange(20))]):
            for table, query, wanted in zip(*(batch.column(c).to_pylist() for c in ("table", "vec_id", "places"))):
                met[query] |= np.isin(places[table], wanted)
        nearest = np.argsort(-(vectors[:20] @ vectors.T), 1)[:, 1:11]
        assert np.take_along_axis(met, nearest, 1).mean() >= 0.9
        shares.append(met.mean())
    assert shares[1] < 0.5 * shares[0]


def test_groups_are_split_by_rows_and_queries(spark, monkeypatch):
    from pollspark.llm import nearest

    vectors = np.random.default_rng(8).normal(size=(300, 8))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    monkeypatch.setattr(nearest, "GROUP_VALUES", 400)
    got = {(r.query_id, r.rank): r.vec_id for r in nearest_neighbours(df, df, k=3, share=1.0).collect()}
    distance = np.linalg.norm(vectors[:, None] - vectors[None], axis=2)
    np.fill_diagonal(distance, np.inf)
    assert got == {(q, rank + 1): v for q, row in enumerate(np.argsort(distance, 1)[:, :3].tolist())
                   for rank, v in enumerate(row)}


def test_queries_far_from_all_others_get_every_neighbour(spark):
    """Small tables, and three vectors far from one tight cluster."""
    draw = np.random.default_rng(5)
    for size in (2, 6, 11):
        rows = [(i, v.tolist()) for i, v in enumerate(draw.normal(size=(size, 64)))]
        df = spark.createDataFrame(rows + [(99, [1.0, 2.0])], "vec_id long, embedding array<double>")
        got = nearest_neighbours(df, df).collect()
        assert sorted((r.query_id, r.vec_id) for r in got) == [(i, j) for i in range(size) for j in range(size) if i != j]
    vectors = np.concatenate([draw.normal(size=64) + 0.01 * draw.normal(size=(3000, 64)), draw.normal(size=(3, 64))])
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + [(5, vectors[5].tolist())] * 12,
                               "vec_id long, embedding array<double>")
    got = nearest_neighbours(df, df.where("vec_id >= 3000 or vec_id = 7")).collect()
    for q in (7, 3000, 3001, 3002):
        own = sorted((r.rank, r.vec_id) for r in got if r.query_id == q)
        assert [r[0] for r in own] == list(range(1, 11))


def test_quotes(spark):
    """An invented exchange with nested quotes."""
    rows = [(1, 0, "Where do we meet?\nAt noon?"), (1, 1, "At the station.\n\nAda wrote:\n> Where do we  MEET?"),
            (1, 2, "Fine.\nBob wrote:\n> At the station.\n> Ada wrote:\n>> Where do we meet?"),
            (1, 3, "> At noon?\nYes."), (1, 4, None), (1, 5, "> never said"), (2, 0, "> Where do we meet?"),
            (None, 1, "lost"), (2, None, "lost"), (1, 1, "A repeated position")]
    got = link_quotes(spark.createDataFrame(rows, "conv_id long, turn long, text string")).collect()
    found = {(r.conv_id, r.turn, r.text): tuple(r.reply) for r in got}
    assert len(got) == len(rows)
    assert [found[r] for r in rows[:7]] == [
        ("Where do we meet?\nAt noon?", None, 0, 0), ("At the station.", 0, 0, 1), ("Fine.", 1, 0, 2),
        ("Yes.", 0, 0, 1), (None, None, 4, 0), ("", None, 5, 0), ("", None, 0, 0)]


def test_share_of_cells_follows_one_law_at_every_size():
    import numpy as np
    import pyarrow as pa

    from pollspark.llm.nearest import SHARE, probed

    def cells(known):
        vectors = pa.array(np.random.default_rng(1).normal(size=(1, 16)).tolist())
        asked = pa.record_batch([pa.array([1]), vectors, pa.array([known]), pa.array([1])],
                                ["vec_id", "vector", "known", "blocks"])
        return sum(len(p) for batch in probed(1, SHARE)([asked]) for p in batch.column("places"))

    assert cells(250) == 2 * cells(2_000) == 4 * cells(16_000)
