"""Web text, languages, address rules, quotes and the corpus pipeline on small
made-up rows."""

import itertools
import random
import re
import sys
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from pollspark.llm.languages import best_paths, identify, learn
from pollspark.llm.main_text import Weights, main_text
from pollspark.llm.mixing import mix_sources
from pollspark.llm.quality import quality_rules
from pollspark.llm.quotes import link_quotes
from pollspark.llm.url_filter import PatternRule, SiteRule, url_filter

MENU = '<nav><a href="/">Home</a> <a href="/a">News</a></nav>'
STORY = "<p>" + "The story goes on for a while. " * 8 + "</p>"


@pytest.mark.parametrize("title", ['<header class="entry-header"><h1>Title</h1></header>',
                                   '<div class="article-header"><h1>Title</h1></div>',
                                   '<div class="header">Title</div>', '<div class="related-figures">Title</div>'])
def test_named_blocks_inside_an_article_stay(title):
    extra = '<ul class="related-posts"><li>Other</li></ul><div class="ad-slot">Buy</div><div class="comments">No!</div>'
    page = f"<body>{MENU}<main><article>{title}{STORY}{extra}</article></main><footer>End</footer></body>"
    assert main_text(Weights(), page) == "Title " + " ".join((STORY[3:-4]).split())


def test_neighbouring_articles_both_stay():
    one, two = STORY.replace("story", "first"), STORY.replace("story", "second")
    page = f"<body>{MENU}<main><article>{one}</article><article>{two}</article></main><footer>End</footer></body>"
    assert main_text(Weights(), page) == " ".join(f"{one[3:-4]} {two[3:-4]}".split())


def test_every_letter_has_a_learned_language(spark):
    learned = learn(spark.createDataFrame([(1, "some english words", "en"), (2, "des mots en français", "fr")],
                                          "doc_id long, text string, lang string"))
    letters = [chr(c) for c in range(sys.maxunicode + 1) if chr(c).isalpha()][::37] + ["µ", "Ａ", "ʰ", "ա"]
    texts = spark.createDataFrame([(c,) for c in letters + [None, "", " 1 ", "ª%"]], "text string")
    got = {r.text: r.language.name for r in identify(texts, learned).collect()}
    assert {got[c] for c in letters} <= {"en", "fr"} and [got[t] for t in (None, "", " 1 ")] == ["und"] * 3
    nothing = learn(spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string"))
    assert {r.language.name for r in identify(texts, nothing).collect()} == {"und"}
    assert identify(texts.where("false"), learned).count() == 0


def test_best_path_equals_brute_force():
    draw = np.random.default_rng(1)
    for _ in range(30):
        sizes = draw.integers(0, 6, 4)
        scores = draw.normal(size=(sizes.sum(), 3)) * 3
        first = np.concatenate([[0], np.cumsum(sizes)])
        labels = best_paths(scores, first, 2.0)
        for a, b in zip(first[:-1], first[1:]):
            value = lambda path: (sum(scores[a + i, x] for i, x in enumerate(path))
                                  - 2.0 * sum(x != y for x, y in zip(path, path[1:])))
            assert value(labels[a:b]) == pytest.approx(max(map(value, itertools.product(range(3), repeat=b - a))))


def test_address_rules_equal_running_all(spark):
    """Addresses put together at random from the words of the rules."""
    sites = [SiteRule("example.com", "/ads", "block"), SiteRule("com", "", "block"), SiteRule("a.com", "/ads/x/", "allow"),
             SiteRule("org", "/", "allow")]
    patterns = [PatternRule("/track/*/pixel^"), PatternRule("^banner.")]
    draw = random.Random(7)
    parts = ["example.com", "a.com", "community", "b.org", "banner.net", "/ads", "/adsense", "/ads/x/", "/track/1",
             "/pixel", "/pixels", "?q=/ads", "#x", "/"]
    urls = ["http://" + "".join(draw.choices(parts[:5])) + "".join(draw.choices(parts[5:], k=draw.randint(0, 4)))
            for _ in range(300)] + ["http://a.com/" + "long/" * 20_000 + "track/1/pixel"]

    def verdict(url):
        host, path = re.match(r"http://([^/?#]*)([^?#]*)", url).groups()
        fitting = [s for s in sites if (host == s.host or host.endswith("." + s.host)) and path.startswith(s.path)]
        if fitting:
            best = max(fitting, key=lambda s: len(s.name))
            return best.name, best.verdict
        held = re.search(r"/track/.*/pixel([^a-z0-9_.%-]|$)", host + path) or re.search(r"(^|[^a-z0-9_%-])banner\.", host + path)
        return None, "block" if held else "allow"

    got = url_filter(spark.createDataFrame([(u,) for u in urls], "url string"), sites, patterns).collect()
    assert [(r.url_check.rule, r.url_check.verdict) for r in got] == [verdict(r.url) for r in got]


def test_replies_equal_brute_force(spark):
    """Invented messages that quote random earlier ones, in a table whose extra
    columns have the names of the result's fields."""
    draw, rows, parent = random.Random(5), [], {}
    for turn in range(40):
        text = f"Line one of {turn}\nLine two of {turn}"
        if turn and draw.random() < 0.8:
            parent[turn] = draw.randrange(turn)
            text += "\nAda wrote:\n" + "\n".join("> " + x for x in rows[parent[turn]][2].split("\n"))
        rows.append((1, turn, text, "clash", "clash", 0))

    def thread(turn):
        return (turn, 0) if turn not in parent else tuple(x + (i > 0) for i, x in enumerate(thread(parent[turn])))

    messages = spark.createDataFrame(rows, "conv_id long, turn long, text string, parent string, up string, depth long")
    got = link_quotes(messages).collect()
    assert {r.turn: (r.reply.parent, r.reply.root, r.reply.depth) for r in got} == {
        t: (parent.get(t), *thread(t)) for t in range(40)}
    assert link_quotes(messages.where("false")).count() == 0


def test_columns_named_like_results_and_other_scripts(spark):
    docs = spark.createDataFrame([(1, "a few words", "s", "clash", "clash"), (2, "обычный русский текст слова " * 12 + "конец", "t", "", None)],
                                 "doc_id long, text string, source string, target string, source_size string")
    assert sum(r.mix.taken for r in mix_sources(docs).collect()) == 52
    russian = [f"слово{chr(0x430 + i % 32)}{chr(0x430 + i // 32)}" for i in range(60)]
    text = spark.createDataFrame([(" ".join(russian),)], "text string")
    assert quality_rules(text).first().quality.kept


def test_pipeline_values(spark, tmp_path):
    """Copies, an edited copy, a shared passage and junk among plain texts."""
    draw = random.Random(3)
    words = lambda n: [f"{draw.choice(['the', 'and', 'of'])} w{draw.randrange(10 ** 6)}" for _ in range(n // 2)]
    passage, base = " ".join(words(60)), words(200)
    texts = {1: " ".join(base), 2: " ".join(base), 3: " ".join(base[:-2] + words(4)), 4: "too short",
             5: " ".join(words(100)) + " " + passage, 6: passage + " " + " ".join(words(120)), 7: None}
    texts |= {i: " ".join(words(80)) for i in range(8, 20)}
    rows = [(i, t, "en", f"s{i % 2}", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        str(tmp_path / "documents.parquet"))
    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = Counter(r.doc_id for r in got)
    assert set(kept) <= set(texts) - {2, 3, 4, 7} and 1 in kept and len(kept) > 8 and max(kept.values()) <= 3
    import sentencepiece
    from pollspark.llm.queries import tokenizer_file
    library = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file())
    cut = {5: texts[5][:-len(passage) - 1], 6: texts[6][len(passage) + 1:]}
    assert all(r.ids == library.encode(cut.get(r.doc_id, texts[r.doc_id])) and r.n_tokens == len(r.ids) for r in got)
