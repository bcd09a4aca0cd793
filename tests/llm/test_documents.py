"""Document operators against plain Python on small made-up texts."""

import random
import re
from collections import Counter

import pytest

from pollspark.llm.languages import identify, learn
from pollspark.llm.mixing import mix_sources, training_order
from pollspark.llm.quality import quality_rules
from pollspark.llm.repeats import COVER, PERIOD, remove_repeats
from pollspark.llm.similar_sets import near_duplicates, without_near_duplicates

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, size string, label string"


def words(text):
    return WORD.findall(text or "")


def made_up(seed, n, vocabulary=400):
    draw = random.Random(seed)
    return [f"w{draw.randrange(vocabulary)}" for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Copies, edited copies, shared passages, repeats within a text, odd
    spacing, very long and empty texts; all invented."""
    base, passage, long = made_up(1, 300), made_up(2, 60), made_up(3, 30_000, 10**6)
    edited = [w if i % 70 else "edited" for i, w in enumerate(base)]
    far = [w if i % 12 else f"far{i}" for i, w in enumerate(base)]
    rows = [" ".join(base), " ".join(base), "  " + "\t".join(base) + "\n", " ".join(edited), " ".join(far),
            " ".join(made_up(4, 80) + passage), " ".join(passage + made_up(5, 90)), " ".join(long),
            " ".join(made_up(6, 40) * 2), "again " * 80, None, "", " \n\t", "one two", "One two", "é ü x",
            " ".join(base).upper(), " ".join(base[:35]), " ".join(base[100:134])]
    return [(i, t, ["a", None, "b", ""][i % 4], "clash", None) for i, t in enumerate(rows)] + [
        (0, " ".join(base), "a", "clash", None), (None, "some text without an id", None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, SCHEMA).repartition(3)


def test_difference_cover():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


def test_repeats_equal_brute_force(docs, texts):
    length, starts, expected = 35, Counter(), Counter()
    for row in texts:
        w = words(row[1])
        starts.update(tuple(w[i:i + length]) for i in range(len(w) - length + 1))
    for row in texts:
        w = words(row[1])
        gone = set()
        for i in range(len(w) - length + 1):
            if starts[tuple(w[i:i + length])] > 1:
                gone.update(range(i, i + length))
        expected[row[0], len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)] += 1
    got = remove_repeats(docs).select("doc_id", "repeats.*", "size").collect()
    assert Counter((r.doc_id, r.n_words, r.n_removed, r.kept) for r in got) == expected
    assert {r["size"] for r in got} == {"clash", None}


def shingles(text):
    w = words("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} - {()}


def test_near_duplicates_equal_brute_force(docs, texts):
    sets = [shingles(r[1]) for r in texts]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    first = {g: min((texts[i][0] for i in range(len(sets)) if group[i] == g and texts[i][0] is not None),
                    default=None) for g in group}
    got = near_duplicates(docs).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == Counter(
        (r[0], len(s), first[g]) for r, s, g in zip(texts, sets, group))
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len(set(group))


def test_large_group_of_edited_copies_is_one_component(spark):
    base = made_up(9, 200)
    rows = [(i, " ".join(base[:i % 190] + [f"new{i}"] + base[i % 190 + 1:])) for i in range(150)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in got} == {0}


def test_quality_counts(docs, texts):
    got = {(r.doc_id, r.text): r.quality for r in quality_rules(docs).collect()}
    for row in texts:
        q, w, text = got[row[0], row[1]], words(row[1]), row[1] or ""
        runs = Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))
        twice = {j for i in range(len(w) - 4) if runs[tuple(w[i:i + 5])] > 1 for j in range(i, i + 5)}
        lines = [x for x in text.split("\n") if words(x)]
        assert (q.n_words, q.word_chars, q.n_repeat_words, q.n_dup_lines) == (
            len(w), sum(map(len, w)), len(twice), len(lines) - len(set(lines)))
        assert q.kept == (not q.failed) and (q.kept is False or len(w) >= 10)


def test_quality_rules_name_what_fails(spark):
    lines = "the same line of text\n" * 3 + "#* $% and &| <> end"
    rows = [(1, lines), (2, "short"), (3, " ".join(f"{w}###" for w in made_up(7, 60, 10**6)))]
    got = {r.doc_id: r.quality for r in quality_rules(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1].n_dup_lines == 2 and got[1].n_symbols == 8
    assert got[2].failed == ["too_short"]
    assert set(got[3].failed) == {"symbols", "no_function_words"}


def test_mix_meets_targets(docs, texts):
    mixed = mix_sources(docs)
    rows = [(r.source, r.doc_id, r.mix) for r in mixed.collect()]
    sizes = Counter()
    for r in texts:
        sizes[r[2]] += len(words(r[1]))
    order = sorted(s for s in sizes if s is not None) + [None]
    weight = {s: (1, 2, 3)[i % 3] for i, s in enumerate(order)}
    target, free, left = {}, set(order), sum(sizes.values())
    while free:
        level = left / sum(weight[s] for s in free)
        full = {s for s in free if weight[s] * level > 3 * sizes[s]}
        target |= {s: 3 * sizes[s] for s in full} or {s: weight[s] * level for s in free}
        left -= sum(3 * sizes[s] for s in full)
        free = free - full if full else set()
    for source in order:
        own = [m for s, _, m in rows if s == source]
        assert all(m.source_size == sizes[source] for m in own)
        assert all(m.target == pytest.approx(target[source]) for m in own)
        assert sum(m.taken for m in own) == pytest.approx(target[source], abs=1)
        assert all(0 <= m.taken <= 3 * m["size"] for m in own)
    again = [(r.source, r.doc_id, r.mix) for r in mix_sources(docs.repartition(5)).collect()]
    assert Counter(map(str, rows)) == Counter(map(str, again))
    assert training_order(mixed).count() == sum(len(m.positions) for _, _, m in rows)


def test_languages(spark):
    """Two invented languages in one script, and one in another."""
    draw = random.Random(5)
    parts = {"aa": ["ka", "lo", "mi", "ta"], "bb": ["sch", "ung", "ver", "ein"], "cc": ["да", "не", "ми"]}

    def text(lang, n):
        return " ".join("".join(draw.choices(parts[lang], k=3)) for _ in range(n))

    labelled = spark.createDataFrame([(i, text(x, 40), x) for i, x in enumerate(list(parts) * 20)],
                                     "doc_id long, text string, lang string")
    model = learn(labelled)
    asked = [(x, text(x, 25)) for x in parts] + [("und", None), ("und", "12 34 %"), ("und", ""),
                                                 ("aa", text("aa", 40) + " " + text("bb", 20))]
    got = identify(spark.createDataFrame(asked, "language string, text string")
                   .withColumnRenamed("language", "expected"), model).collect()
    assert [r.expected for r in got] == [r.language.name for r in got]
    assert all(0 <= r.language.score <= 1 for r in got)
    spans = got[-1].language.spans
    assert [(s.language) for s in spans] == ["aa", "bb"] and abs(spans[0].end - 40) <= 1


def test_empty_tables(spark, docs):
    none = docs.where("false")
    assert quality_rules(none).count() == remove_repeats(none).count() == 0
    assert near_duplicates(none).count() == mix_sources(none).count() == 0
