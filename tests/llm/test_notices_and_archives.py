"""Licence notices against a plain comparison, and web archives read back. All texts are made up."""

import hashlib
import re

from pyspark.sql import functions as F

from calibra.llm import archives, licences


def plain_notices(text):
    """Every line and every paragraph of several lines, compared with all templates."""
    pairs = lambda words: set(zip(words, words[1:], strict=False))
    lower = (text or "").lower()
    passages = lower.split("\n") + [p for p in re.split(r"\n[^\S\n]*\n\s*", lower) if "\n" in p.strip()]
    found = set()
    for passage in passages:
        have = pairs(re.findall(r"[^\W_]+", passage))
        scores = []
        for name, template in licences.TEMPLATES:
            want = pairs(re.findall(r"[^\W_]+", template.lower()))
            scores.append((2 * len(have & want) / (len(have) + len(want)), name))
        if max(scores)[0] >= 0.8:
            found.add(max(scores)[1])
    return found


def test_notices_match_a_plain_comparison(spark):
    whole = [text for _, text in licences.TEMPLATES]
    texts = [
        None, "", " \n\n ", "no notice here", *whole,
        *(" ".join(t.split()[1:]) for t in whole),
        *(" ".join(t.split()[: len(t.split()) * 2 // 3]) for t in whole),
        *(t.replace(" ", "\n", 3).upper() for t in whole),
        " ".join([whole[0]] * 20), f"First.\n\n{whole[5]}\n\nLast line.\n{whole[13]}", "word " * 50_000 + "\n" + whole[8],
    ]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    rows = licences.find_notices(docs).select("doc_id", "source", "notices.licence").collect()
    assert {r.doc_id: set(r.licence) for r in rows} == {i: plain_notices(t) for i, t in enumerate(texts)}
    assert licences.find_notices(docs.limit(0)).count() == 0


def test_notices_inside_longer_text(spark):
    grant = licences.TEMPLATES[-2][1]
    texts = {
        "This project is released under the MIT License.": ["MIT"],
        "Copyright 2020 Example Authors. Released under the MIT License.": ["MIT"],
        f"Copyright 2020 Example Authors {grant} The above notice shall be included in all copies.": ["MIT"],
        "Some words. This work is licensed under the GNU General\n\nPublic License, version 3. Other words.": ["GPL-3.0"],
        "The text is licensed under CC BY-NC 4.0, the code was released under the BSD 2-Clause License in May.": ["CC-BY-NC-4.0", "BSD-2-Clause"],
        "Released under the MIT License.\n\nReleased under the MIT License.": ["MIT", "MIT"],
        "The licence of the driver was released under pressure.": [],
    }
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert {r.text: r.licence for r in licences.find_notices(docs).select("text", "notices.licence").collect()} == texts


def test_archives_return_every_page_in_order(spark, tmp_path):
    long = "<p>é</p>\r\n\r\n" * 20
    pages = [(5, "http://b.example/x", long), (2, "http://a.example/", long), (9, None, None), (7, "http://b.example/x", "short"),
             (8, "http://b.example/x\r\ny", "short"), (None, "http://[bad", long), (3, "http://a.example/", "WARC/1.1\r\n\r\n" * 30)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    path = str(tmp_path / "archive")
    archives.write_archives(frame, path, F.timestamp_seconds(F.coalesce("page_id", F.lit(0))), records_per_file=2)
    rows = archives.mark_revisits(archives.merge_index(archives.read_runs(spark, path))).collect()
    digest = lambda text: hashlib.sha256((text or "").encode()).hexdigest()
    assert {(r.page_id, r.payload_bytes, r.payload_digest) for r in rows} == {
        (i, len((html or "").encode()), digest(html)) for i, _, html in pages
    }
    assert len(rows) == len(pages)
    assert {r.page_id: r.refers_to for r in rows if r.record_type == "revisit"} == {5: 2, None: 2}
    ordered = sorted(rows, key=lambda r: (r.part, r.place))
    assert [(r.url_key, r.captured_at) for r in ordered] == sorted((r.url_key, r.captured_at) for r in rows)


def test_merging_sorted_runs():
    runs = [[("a", "1", "f", i) for i in part] for part in ([1, 4, 9], [], [2, 3, 10], [0], [5, 6, 7, 8])]
    wide = [[(u, t, None, "", 0, "", f, i) for u, t, f, i in run] for run in runs]
    assert [x[7] for x in archives.merge_runs([iter(r) for r in wide])] == list(range(11))
    assert list(archives.merge_runs([])) == []
