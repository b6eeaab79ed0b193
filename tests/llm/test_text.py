"""Words, quality, contamination, toxicity and page text. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from calibra.llm import contamination, html_text, quality, toxicity
from calibra.llm import words as w
from calibra.llm.suffixes import FmIndex, common_prefixes, suffix_array

ODD = [None, "", " \t\n", "one", "Zwölf Boxkämpfer\njagen \n\njagen", "a b c a b c", "x" * 100_000, "the cat. The CAT!"]
SPACED = r"[^\x20\x09-\x0D]+"


def made_texts(n: int, seed: int = 3) -> list[str | None]:
    pick = random.Random(seed)
    words = ["river", "Stone", "née", "%%", "of", "the", "12", "x-y", "|", "straße"]
    return [*ODD, *("".join(pick.choice(words) + pick.choice(" \n  ") for _ in range(pick.randrange(90))) for _ in range(n))]


def test_words_of_many_texts():
    texts = made_texts(200)
    counts = [b.counts for b in (w.find_words(t, w.SPACED) for t in w.blocks(pa.array(texts), 500))]
    assert np.concatenate(counts).tolist() == [len(re.findall(SPACED, t or "")) for t in texts]


def test_suffix_array_prefixes_and_search():
    pick = np.random.default_rng(1)
    for n, kinds in [(0, 1), (1, 1), (60, 1), (60, 2), (200, 4)]:
        symbols = pick.integers(1, kinds + 1, n)
        order = suffix_array(symbols)
        suffixes = [symbols[i:].tolist() for i in range(n)]
        assert order.tolist() == sorted(range(n), key=suffixes.__getitem__)
        for i, length in enumerate(common_prefixes(symbols, order, 20).tolist()):
            one, other = (suffixes[order[i]], suffixes[order[i - 1]]) if i else ([], [])
            same = next((k for k, (a, b) in enumerate(zip(one, other, strict=False)) if a != b), min(len(one), len(other)))
            assert length == min(same, 20)
        index = FmIndex(symbols, step=4)
        patterns = pick.integers(1, kinds + 2, (20, 3))
        for pattern, low, high in zip(patterns, *index.search(patterns), strict=True):
            want = [i for i in range(n - 2) if suffixes[i][:3] == pattern.tolist()]
            assert sorted(index.locate(np.arange(low, high)).tolist()) == want


def plain_measures(text: str | None) -> tuple[int, ...]:
    words = re.findall(SPACED, text or "")
    seen: set[str] = set()
    repeated = 0
    for line in (text or "").split("\n"):
        if re.search(SPACED, line):
            repeated += line in seen
            seen.add(line)
    runs = list(zip(words, words[1:], words[2:], strict=False))
    times = Counter(runs)
    covered = {i + k for i, run in enumerate(runs) if times[run] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), repeated, len(covered)


def test_quality_measures_match_a_plain_count():
    texts = made_texts(200)
    found = quality.measure(pa.array(texts))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert list(zip(*(found[n].to_pylist() for n in names), strict=True)) == [plain_measures(t) for t in texts]


def test_one_telling_fault_outweighs_rules_that_see_none():
    clean, symbols = [1, 1, 1, 1], [-1, 1, 1, 1]
    start, praise, blame = quality.fit(np.array([clean, symbols], float), np.array([900.0, 60.0]))
    assert start + praise.sum() > 0 > start + blame[0] + praise[1:].sum()


def test_long_words_of_scripts_without_spaces_are_no_fault(spark):
    pick = random.Random(6)
    phrases = lambda: " ".join("".join(chr(pick.randrange(0x4E00, 0x9000)) for _ in range(pick.randrange(15, 25))) for _ in range(80))
    latin = lambda: " ".join("".join(pick.choices("aeiourstn", k=pick.randrange(3, 8))) for _ in range(80))
    docs = spark.createDataFrame([(i, phrases() if i < 3 else latin()) for i in range(60)], "doc_id int, text string")
    assert quality.keep_good(docs).count() == 60


def test_quality_of_a_table(spark):
    pick = random.Random(5)
    prose = lambda: " ".join("".join(pick.choices("aeiourstn", k=pick.randrange(3, 8))) for _ in range(80))
    rows = [(i, prose(), "clash") for i in range(40)] + [(50 + i, prose().replace(" ", "%%% "), "") for i in range(6)] + [(60, None, ""), (60, None, "")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, n_words string")
    kept = {r.doc_id: r.kept for r in quality.score_quality(docs).collect()}
    assert all(kept[i] for i in range(40)) and not any(kept[i] for i in range(50, 56)) and not kept[60]
    good = quality.keep_good(docs)
    assert good.columns == docs.columns and {r.n_words for r in good.collect()} == {"clash"}
    assert quality.score_quality(docs.limit(0)).count() == 0


def plain_overlap(text: str | None, items: dict[str, str | None]) -> tuple[int, int, list[str]]:
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, found = split(text), set(), set()
    for name, body in items.items():
        wanted = split(body)
        size = min(13, len(wanted))
        windows = {tuple(wanted[i : i + size]) for i in range(len(wanted) - size + 1)} if size else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in windows:
                hit |= set(range(i, i + size))
                found.add(name)
    return len(words), len(hit), sorted(found)


def test_contamination_matches_a_plain_search(spark, monkeypatch):
    pick = random.Random(2)
    word = lambda: pick.choice(["sun", "moon", "Éclair", "7", "tree", "sea"])
    items = {str(i): " ".join(word() for _ in range(pick.choice([2, 12, 13, 30]))) for i in range(12)} | {"none": None, "blank": "..."}
    texts = [*ODD, *(" ".join([*(word() for _ in range(20)), pick.choice(list(items.values())) or "", word()]) for _ in range(40))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    benchmark = spark.createDataFrame(list(items.items()), "item_id string, text string")
    for size in (contamination.QUERY_BYTES, 100):  # at once, and in several blocks
        monkeypatch.setattr(contamination, "QUERY_BYTES", size)
        for r in contamination.find_contamination(docs, benchmark).collect():
            assert (r.n_words, r.n_hit, list(r["items"])) == plain_overlap(texts[r.doc_id], items)
            assert r.contaminated == (r.n_hit > 0 and 20 * r.n_hit >= r.n_words)
            assert sum(s.stop - s.start for s in r.spans) == r.n_hit
    plan = contamination.find_contamination(docs, benchmark)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInArrow") == 1  # the searches for the blocks are done and not kept in the plan
    clean = contamination.drop_contaminated(docs, benchmark.limit(0))
    assert clean.count() == docs.count()


def test_toxicity_on_held_out_texts(spark):
    pick = random.Random(4)
    plain, rude = [f"w{i}" for i in range(300)], ["grobian", "fiesling", "lump"]  # made-up insults

    def text(toxic: bool) -> str:
        words = pick.choices(plain, k=60)
        return " ".join([*words, *pick.choices(rude, k=3)] if toxic else words)

    toxic = [i % 5 == 0 for i in range(1500)]
    docs = spark.createDataFrame([(i, text(t)) for i, t in enumerate(toxic)], "doc_id int, text string")
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic) if i < 900 and i % 2], "doc_id int, toxic int")
    model = toxicity.fit_toxicity(docs.where("doc_id < 900"), labels)
    odd = spark.createDataFrame([(2000, None), (2001, "")], "doc_id int, text string")
    scored = {r.doc_id: r for r in toxicity.score_toxicity(docs.where("doc_id >= 900").union(odd), model).collect()}
    right = sum(scored[i].predicted == toxic[i] for i in range(900, 1500))
    assert right >= 590 and scored[2000].score == scored[2001].score < 0.7
    blank = toxicity.fit_toxicity(docs.limit(0), labels.limit(0))
    assert set(blank.score(pa.array(["a", None])).tolist()) == {blank.score(pa.array([""]))[0]}


@pytest.mark.parametrize(("page", "text"), [
    (None, ""),
    ("", ""),
    ("plain &amp; simple", "plain & simple"),
    ("<p>one<p>two <b>bold</b>word", "one\n\ntwo boldword"),
    ("<title>no</title><style>p{}</style><script>'</p>'</script><div hidden>x</div><div style='display: none'>y</div>seen", "seen"),
    ("<ul><li>a<li>b<ol><li>c<li>d</ol></ul>end", "- a\n- b\n  1. c\n  2. d\n\nend"),
    ("<table><tr><th>name<th>n<tr><td>apple<td>3</table>", "name   n\napple  3"),
    ("a<br>b<pre>  x\n y</pre>", "a\nb\n\n  x\n y"),
    ("</div></p>stray<", "stray<"),
    ("<a href=x title=don't>Hello</a> <p>world it's <b>fine</b></p>", "Hello\n\nworld it's fine"),
    ("<a href=\"a>b\" title = 'c>d'>one</a><p title=\"open>two</p>", "one\n\ntwo"),
    ("<span hidden/>secret</span>seen<svg/> after", "seen after"),
    ("<table><tr><td rowspan=2>a<td>b<tr><td>c<tr><td>d<td>e</table>", "a  b\n   c\nd  e"),
    ("<table><tr><th colspan=2>head<th>x<tr><td>1<td>2<td>3</table>", "head     x\n1     2  3"),
])
def test_page_text(page, text):
    assert html_text.render(page) == text


@pytest.mark.parametrize("rest", ["<p>Hello", "Hello", " \n Hello</p>", "<meta charset=utf-8><svg></svg>Hello", "<style>a</style><div>Hello</div>"])
def test_an_open_head_ends_where_the_body_begins(rest):
    assert html_text.render(f"<head>\n<title>T</title>{rest}") == "Hello"


def test_deeply_nested_pages_keep_their_text():
    assert "deep" in html_text.render("<div>" * 20_000 + "deep")
    assert "deep" in html_text.render("<ul><li>" * 3000 + "deep")


@pytest.mark.parametrize("tag", ["<div>", "<ul><li>", "<table><tr><td>"])
def test_deeply_nested_pages_hide_what_is_hidden(tag):
    page = tag * 3000 + "<script>var secret=1</script><style>p{}</style><span hidden>HIDDEN</span> deep"
    assert html_text.render(page).split() == ["-"] * (100 if "li" in tag else 0) + ["deep"]
