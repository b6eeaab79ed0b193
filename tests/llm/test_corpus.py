"""Near copies, repeated passages, personal data and mixing against plain Python.

All texts, addresses and numbers are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F

from calibra.llm import mixing, personal_data, repeats, similarity

SPACED = r"[^\x20\x09-\x0D]+"


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def made_copies(seed: int = 5) -> list[str | None]:
    """Groups of edited copies, and others that only quote a common passage."""
    pick = random.Random(seed)
    words = [f"w{i}é" if i % 7 == 0 else f"W{i}" for i in range(400)]
    passage = " ".join(pick.choices(words, k=45))
    texts: list[str | None] = [None, "", " \n", "one", "One", "a b c d", "a b c d", "a b c d e", "é" * 90_000]
    for _ in range(6):
        base = pick.choices(words, k=pick.randrange(20, 120))
        for _ in range(12):
            copy = list(base)
            for _ in range(pick.randrange(4)):
                copy[pick.randrange(len(copy))] = pick.choice(words)
            texts.append(" ".join(copy[pick.randrange(3) :]))
    texts += [f"{passage} {' '.join(pick.choices(words, k=pick.randrange(2, 30)))}" for _ in range(40)]
    return texts


def plain_groups(texts: list[str | None]) -> list[tuple[int, int]]:
    sets = []
    for text in texts:
        words = re.findall(SPACED, lower(text or ""))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for i, one in enumerate(sets):
        for j in range(i):
            if one and 100 * len(one & sets[j]) >= 80 * len(one | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return [(len(s), g) for s, g in zip(sets, group, strict=True)]


def test_groups_of_near_copies(spark):
    texts = made_copies()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").withColumn("node", F.lit("x"))
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity.group_similar(docs.repartition(3)).collect()}
    assert found == dict(enumerate(plain_groups(texts)))
    kept = similarity.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({g for _, g in found.values()})
    assert similarity.group_similar(docs.limit(0)).count() == 0


def test_pairs_grow_with_the_copies_not_with_their_square(spark, monkeypatch):
    pick = random.Random(4)
    base = [f"w{pick.randrange(10**6)}" for _ in range(150)]
    texts = [" ".join(base)]
    for i in range(400):
        copy = list(base)
        for k in pick.sample(range(150), 1 + i % 3):
            copy[k] = f"edit{i}x{k}"
        texts.append(" ".join(copy))
    compared, save = [], similarity.cut_lineage

    def counted(df):
        saved = save(df)
        if saved.columns[:2] == ["a", "b"]:
            compared.append(saved.count())
        return saved

    monkeypatch.setattr(similarity, "cut_lineage", counted)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert {r.component_id for r in similarity.group_similar(docs).collect()} == {0}
    assert max(compared) <= 10 * len(texts)


def plain_rest(texts: list[str | None], length: int) -> list[tuple[int, bytes]]:
    bodies = [(t or "").encode() for t in texts]
    places = defaultdict(list)
    for i, body in enumerate(bodies):
        for k in range(len(body) - length + 1):
            places[body[k : k + length]].append((i, k))
    gone = [bytearray(len(b)) for b in bodies]
    for spots in places.values():
        if len(spots) > 1:
            for i, k in spots:
                gone[i][k : k + length] = b"\1" * length
    return [(sum(g), bytes(b for b, out in zip(body, g, strict=True) if not out)) for body, g in zip(bodies, gone, strict=True)]


def test_near_copies_go_row_by_row(spark):
    pick = random.Random(8)
    body = lambda: " ".join(f"w{pick.randrange(10**6)}" for _ in range(60))
    one, other, third = body(), body(), body()
    rows = [(1, one), (2, one + " more"), (2, other), (2, other), (None, third), (None, third + " more"), (None, one), (5, None), (6, "")]
    docs = spark.createDataFrame([(*r, "own") for r in rows], "doc_id bigint, text string, mark string")
    kept = similarity.keep_one_of_each(docs)
    assert kept.columns == docs.columns and {r.mark for r in kept.collect()} == {"own"}
    found = sorted(((r.doc_id, r.text) for r in kept.collect()), key=str)
    assert len(found) == 5 and {(1, one), (2, other), (5, None), (6, "")} <= set(found)
    assert [r for r in found if r[0] is None and r[1].startswith(third)]
    assert similarity.keep_one_of_each(docs.limit(0)).count() == 0


def test_repeated_strings_are_removed(spark):
    pick = random.Random(8)
    fill = lambda n: "".join(pick.choices("abcdé fgh", k=n))
    passage = fill(260)
    texts = [None, "", "x" * 700, "ab" * 150, "short", passage, fill(500)]
    texts += [fill(pick.randrange(80)) + passage[pick.randrange(60) :] + fill(pick.randrange(80)) for _ in range(25)]
    texts += [texts[6], texts[9], texts[9] + "!", fill(300) + "y" * 230 + fill(40)]
    texts += [f"{i} {passage}" for i in range(30)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").withColumn("same", F.lit(1))
    rows = repeats.remove_repeats(docs.repartition(4)).collect()
    assert {r.document.doc_id: (r.n_removed, bytes(r.kept)) for r in rows} == dict(enumerate(plain_rest(texts, 200)))
    assert all(hashlib.sha256(r.kept).hexdigest() == r.kept_sha256 for r in rows)
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_no_task_holds_all_of_a_common_passage(spark, monkeypatch):
    pick = random.Random(3)
    fill = lambda n: "".join(pick.choices("abcdefgh ", k=n))
    passage = fill(240)
    texts = [fill(70) + passage + fill(70) for _ in range(6000)]
    match = repeats._match_shards

    def watched(length):
        def run(batches):
            def watch():
                sizes = defaultdict(int)
                for batch in batches:
                    for anchor, data in zip(batch.column("anchor").to_pylist(), batch.column("bytes").to_pylist(), strict=True):
                        sizes[anchor] += len(data)
                    assert max(sizes.values(), default=0) <= 1 << 20
                    yield batch

            return match(length)(watch())

        return run

    monkeypatch.setattr(repeats, "_match_shards", watched)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rows = repeats.remove_repeats(docs.repartition(4), keep=["doc_id"]).select("document.doc_id", "n_removed", "kept").collect()
    assert {r.doc_id: (r.n_removed, bytes(r.kept)) for r in rows} == dict(enumerate(plain_rest(texts, 200)))


def test_strings_late_in_a_very_long_text_keep_their_anchors():
    letters = np.random.default_rng(1).integers(97, 123, (64 << 20) + 5000, np.uint8).tobytes().decode()
    texts = [letters, letters[-4000:]]
    batch = pa.RecordBatch.from_arrays([pa.array(texts), pa.array([0, 1])], ["text", "same"])
    anchors = defaultdict(set)
    for found in repeats._cut_texts(200)(iter([batch])):
        late = found.filter(pc.greater_equal(found.column("first"), 64 << 20)).column("anchor").to_pylist()
        anchors["long"].update(late)
        anchors["short"].update(found.filter(pc.equal(found.column("same"), 1)).column("anchor").to_pylist())
    assert len(anchors["short"]) > 20 and anchors["short"] <= anchors["long"]


PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text: str | None) -> list[tuple[int, int, int]]:
    spans = []
    for kind, (name, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            luhn = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
            right = {
                "email": True, "ip": name == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                "card": 12 <= len(digits) <= 19 and luhn, "phone": 9 <= len(digits) <= 15,
            }
            if right[name]:
                spans.append((m.start(), kind, m.end()))
    return sorted(spans)


def test_personal_data_by_form(spark):
    pick = random.Random(2)
    parts = [
        "a.b@c.de", "@", "x@y", "x@y.z.", "1.2.3.4", "10.0.0.256", "001.02.3.4.5.6.7.8", "4111 1111 1111 1111", "4111-1111-1111-1112",
        "+49 (30) 123-456-78", "+1 2", "+", " ", "é", "𝄞", ".", "-", "7", "0000000000000", "\n", "a@b.c@d.e", "9" * 40,
    ]
    texts = [None, "", "1" * 5000, "a@" * 3000, *("".join(pick.choices(parts, k=pick.randrange(1, 9))) for _ in range(600))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").withColumn("spans", F.lit(0))
    found = {
        r.document.doc_id: [(s.start, s.kind, s.stop) for s in r.spans if s.kind != personal_data.TERM]
        for r in personal_data.find_personal_data(docs).collect()
    }
    assert found == {i: plain_spans(t) for i, t in enumerate(texts)}


def test_words_that_give_a_person_away(spark):
    # the same invented nickname stands by one address in several texts and nowhere else
    around = ["ask", "write to", "best reach", "we thank", "signed by"]
    texts = [f"{a} Quillfeather at q.f@made-up.example today" for a in around] + [f"plain text number {i} today" for i in range(60)]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in enumerate(texts)], "doc_id bigint, text string, n_chars int")
    clean = {r.doc_id: r for r in personal_data.sanitise(docs).collect()}
    assert len(clean) == len(texts)
    for i, text in enumerate(texts):
        assert clean[i].n_chars == len(clean[i].text)
        if i < len(around):
            assert "Quillfeather" not in clean[i].text and "[EMAIL]" in clean[i].text and "[TERM]" in clean[i].text
        else:
            assert clean[i].text == text


def test_copies_do_not_hide_a_name(spark):
    # an invented nickname beside one address, in a text with many copies
    around = ["ask", "write to", "best reach", "we thank", "signed by"]
    texts = [f"{a} Quillfeather at q.f@made-up.example today" for a in around + around[:1] * 40]
    texts += [f"plain text number {i} today" + " x" * i for i in range(200)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    clean = [r.text for r in personal_data.sanitise(docs).collect()]
    assert len(clean) == len(texts) and not any("Quillfeather" in t for t in clean)


def test_short_and_distant_names_are_found(spark):
    # invented letters: the name at the top, the address at the bottom
    words = "rain tea road lamp hill song bread chair".split()
    pick = random.Random(6)
    body = lambda: " ".join(pick.choices(words, k=60))
    texts = [f"Kim {body()} k1@made-up.example" for _ in range(5)] + [f"我是王小明{body()} w2@made-up.example" for _ in range(5)]
    texts += [f"我是{body()}" for _ in range(100)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id bigint, text string")
    clean = {r.doc_id: r.text for r in personal_data.sanitise(docs).collect()}
    for i, text in enumerate(texts):
        assert "Kim" not in clean[i] and "小明" not in clean[i]
        assert re.findall("rain|tea|road", clean[i]) == re.findall("rain|tea|road", text)


def test_sources_reach_their_targets(spark):
    pick = random.Random(4)
    rows = [(i, "w " * pick.randrange(60), pick.choice(["a", "a", "a", "b", None])) for i in range(900)] + [(900, None, "b")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    frame = mixing.draw_mix(docs)
    assert frame.count() > 0 and set(docs.columns) <= set(frame.columns)
    assert sorted(frame.collect(), key=str) == sorted(mixing.draw_mix(docs.repartition(7)).collect(), key=str)


def test_columns_of_the_mix_may_have_any_name(spark):
    rows = [(i, "w " * (i % 9), "ab"[i % 2], f"own {i}", -1, "t", "s", 7) for i in range(200)]
    docs = spark.createDataFrame(
        rows, "doc_id bigint, text string, source string, size string, copy int, target string, source_size string, copies int"
    )
    drawn = mixing.draw_mix(docs)
    assert sorted(drawn.columns) == sorted(docs.columns)
    found = drawn.collect()
    assert found and all((r["size"], r["target"], r["source_size"], r["copies"]) == (f"own {r.doc_id}", "t", "s", 7) for r in found)
    assert {r["copy"] for r in found} <= {1, 2}
