"""Archive, page articles, vector search, mixing, packing and the whole pipeline on small made-up rows."""

from __future__ import annotations

import hashlib
import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gondola.llm.capture_index import archive_and_read_back, url_key
from gondola.llm.common import shared_folder
from gondola.llm.hash_forest import nearest_neighbours
from gondola.llm.length_buckets import best_bounds, pack_by_length
from gondola.llm.page_wrappers import extract_articles
from gondola.llm.source_mixing import mix_to_targets
from tests.conftest import data_dir
from tests.llm.test_text_operators import prose

PAGES = "page_id long, url string, html string"


def test_url_keys_keep_sites_together():
    assert url_key("https://www.Example.com/a?b") == "com,example,www)/a?b"
    assert url_key("http://example.com:8080") == "com,example:8080)/"
    assert url_key(None) == ")/" and " " not in url_key("http://[bad url") and "\n" not in url_key("http://a/\nb")


def test_archive_round_trip(spark):
    long = "é" * 60
    rows = [(5, "http://a.example/x", long), (3, "http://b.example/x", long), (4, None, long), (7, "http://a.example/x", "short"),
            (8, "http://a.example/x", "short"), (9, "no url\n at all", None), (10, "http://[bad", ""),
            *[(100 + i, f"http://c{i % 3}.example/{i}", f"<p>{prose(i, 30)}</p>\r\n\r\n") for i in range(1200)]]
    pages = spark.createDataFrame(rows, PAGES)
    got = {r.page_id: r for r in archive_and_read_back(pages, shared_folder(spark, "archive")).collect()}
    assert len(got) == len(rows)
    for page_id, _, html in rows:
        r, data = got[page_id], (html or "").encode()
        first = 3 if page_id in (4, 5) else None
        assert (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) == (
            len(data), hashlib.sha256(data).hexdigest(), "revisit" if first else "response", first)
        assert r.payload is None if first else bytes(r.payload) == data
    assert archive_and_read_back(pages.limit(0), shared_folder(spark, "archive")).count() == 0


def test_articles_without_the_template(spark):
    def page(i, body):
        return (f"<html><head><title>T{i}</title><style>p{{}}</style></head><body><nav><a href='/'>Home</a></nav>"
                f"<div class='ad'>Buy {i}</div><article><h1>Title {i}</h1>{body}</article>"
                f"<div id=comments><p>Nice {i}</p></div><footer>&copy; site {i}</footer><script>x('</p>{i}')</script></body></html>")

    rows = [(i, f"https://h{i % 2}.example/{i}", page(i, f"<p>One&nbsp;&amp; <b>two</b>\n {i}.<p>More {i}")) for i in range(8)]
    rows += [(20, "https://h0.example/n", None), (21, None, ""), (22, "https://alone.example/", page(22, "<p>Only")),
             (23, "https://h1.example/long", page(23, "<p>" + prose(1, 50_000)))]
    got = {r.page_id: (r.text, r.n_chars) for r in extract_articles(spark.createDataFrame(rows, PAGES)).collect()}
    for i in range(8):
        assert got[i][0] == f"Title {i}\nOne & two {i}.\nMore {i}"
    assert got[20] == got[21] == ("", 0)
    assert got[22][0] == "Title 22\nOnly" and got[23][0] == f"Title 23\n{prose(1, 50_000)}"
    assert all(n == len(t) for t, n in got.values())


def articles(spark, rows):
    return {r.page_id: r.text for r in extract_articles(spark.createDataFrame(rows, PAGES)).collect()}


def test_articles_of_hosts_with_several_layouts(spark):
    layouts = ["<article><h1>{0}</h1><p>{1}</p></article>", "<main><h1>{0}</h1><p>{1}</p></main>",
               "<div class=text><h1>{0}</h1><p>{1}</p></div>"]
    rows = [(i, url, f"<nav>Home</nav>{layouts[i % 3].format(f'Title {i}', prose(i, 30))}<footer>Site {i}</footer>")
            for i, url in enumerate(["https://mixed.example/a"] * 12 + [None] * 12)]
    assert articles(spark, rows) == {i: f"Title {i}\n{prose(i, 30)}" for i in range(24)}


def test_copies_of_a_page_keep_sections_of_their_own(spark):
    def page(i, more=""):
        return f"<div class=ad>Buy {i}</div><article><h1>Share this</h1><p>{prose(i % 50, 30)}</p>{more}</article>"

    more = "<h2>Prices</h2><table><tr><td>Ten</td></tr></table>"
    rows = [(i, "https://copies.example/a", page(i)) for i in range(8)]
    rows += [(i, "https://copies.example/b", page(i, more)) for i in (10, 60, 110, 160)]
    assert articles(spark, rows) == {i: prose(i % 50, 30) + ("\nPrices\nTen" if i > 8 else "") for i, _, _ in rows}


def test_neighbours_against_all_vectors(spark):
    dice = np.random.default_rng(3)
    x = dice.standard_normal((3000, 16)) + 2 * dice.standard_normal((30, 16)).repeat(100, 0)
    x[:200] = x[0]
    # Made up for this test: vectors that take no part.
    odd = [(5000, None), (5001, [0.0] * 16), (5020, [float("nan")] * 16), (5040, [None] * 16), (5060, [float("inf")] * 16),
           (5080, [1.0] * 3)]
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + odd, "vec_id long, embedding array<double>")
    got: dict[int, list] = {}
    for r in nearest_neighbours(vectors, F.col("vec_id") % 20 == 0).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    assert sorted(got) == list(range(0, 3000, 20))
    hits = 0
    for q, rows in got.items():
        rows.sort()
        score = x @ x[q]
        score[q] = -np.inf
        best = np.lexsort((np.arange(3000), -np.round(score, 9)))[:20]
        hits += len(set(best) & {v for _, v, _ in rows})
        assert [r for r, _, _ in rows] == list(range(1, 21))
        assert np.allclose([s for _, _, s in rows], [score[v] for _, v, _ in rows])
    assert hits >= 0.9 * 20 * len(got)
    few = nearest_neighbours(vectors.where("vec_id in (300, 301, 400, 5000)"), F.col("vec_id") % 20 == 0)
    assert sorted((r.query_id, r["rank"]) for r in few.collect()) == [(300, 1), (300, 2), (400, 1), (400, 2)]
    assert nearest_neighbours(vectors.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_mixture_meets_its_targets(spark):
    texts = {"law": "court judge ruling appeal", "food": "bread oven butter flour"}
    rows = [(i, f"{texts['law' if i % 4 else 'food']} {prose(i, 20)}") for i in range(400)] + [(900, None), (901, ""), (900, None)]
    docs = spark.createDataFrame([(*r, 0.5) for r in rows], "doc_id long, text string, rate double")
    labels = spark.createDataFrame([(i, "law" if i % 4 else "food") for i in range(120)] + [(121, None), (122, "other")],
                                   "doc_id long, domain string")
    mixed = mix_to_targets(docs, labels, {"law": 0.5, "food": 0.5}).collect()
    assert len(mixed) == len(rows)
    totals = [sum(r.rate * r.n_tokens * r.posteriors[k] for r in mixed) for k in range(2)]
    assert totals[0] == pytest.approx(totals[1], rel=0.02)
    assert all(0 <= r.rate <= 4 and abs(r.copies - r.rate) < 1 for r in mixed)
    kept = mix_to_targets(docs, labels, {"law": 0.5, "food": 0.5}, whole=("law",), max_rate=1.0).collect()
    assert all(r.copies == 1 for r in kept if r.posteriors[0] > 0.5)
    assert mix_to_targets(docs.limit(0), labels, {"law": 1.0}).count() == 0
    assert mix_to_targets(docs, labels.limit(0), {"law": 0.5, "food": 0.5}).count() == len(rows)


def test_bounds_have_the_least_padding():
    dice = np.random.default_rng(5)
    lengths = np.array([3, 4, 9, 10, 17, 30, 31, 64])
    counts = dice.integers(1, 50, lengths.size)

    def padding(bounds):
        return sum(n * (min(b for b in bounds if b >= x) - x) for x, n in zip(lengths, counts, strict=True))

    for k in (1, 2, 3, 8):
        best = min(padding((*c, 64)) for c in itertools.combinations(lengths[:-1], k - 1))
        assert padding(best_bounds(lengths, counts, k)) == best


def test_packed_pieces_cover_every_token_once(spark):
    sizes = {i: (i * 37) % 300 + 1 for i in range(500)} | {900: 5000, 901: 128}
    rows = [*sizes.items(), (902, 0), (903, None)]
    got = pack_by_length(spark.createDataFrame(rows, "doc_id long, n_tokens long"), max_length=128, buckets=4,
                         batch_tokens=1024).collect()
    pieces: dict[int, list] = {}
    batches: dict[tuple, list] = {}
    for r in got:
        pieces.setdefault(r.doc_id, []).append((r.first_token, r.n_tokens))
        if r.n_tokens:
            assert r.n_tokens <= r.padded_length <= 128
            batches.setdefault((r.padded_length, r.batch), []).append(r.slot)
    for doc_id, size in sizes.items():
        parts = sorted(pieces[doc_id])
        assert [a for a, _ in parts] == [128 * i for i in range(len(parts))] and sum(n for _, n in parts) == size
    assert pieces[902] == pieces[903] == [(0, 0)]
    assert len({b for b, _ in batches}) <= 4
    for (bound, batch), slots in batches.items():
        assert sorted(slots) == list(range(len(slots))) and len(slots) * bound <= 1024
        last = max(k for b, k in batches if b == bound)
        assert batch == last or len(slots) == 1024 // bound
    assert pack_by_length(spark.createDataFrame([], "doc_id long, n_tokens long")).count() == 0


def test_pipeline_keeps_one_clean_copy(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")
    packed = {r.doc_id for r in corpus_pipeline.run(spark, data_dir("sf0.001")).collect()}
    assert packed <= {r.doc_id for r in docs.select("doc_id").collect()}
    labels = spark.read.parquet(f"{data_dir('sf0.001')}/labels.parquet")
    poor = {r.doc_id for r in labels.where("quality = 0").collect()}
    good = {r.doc_id for r in labels.where("quality = 1 and toxic = 0").collect()}
    assert len(packed & poor) <= 0.1 * len(poor) and len(packed & good) >= 0.8 * len(good)
