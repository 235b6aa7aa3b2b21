"""Corpus jobs against brute force, public libraries and exact round trips.

All texts, pages and vectors here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from volatix.llm import (
    byte_bpe, byte_passages, encoder, main_text, near_copies, nearest, packing, quality_rules, repeats, token_shards, url_filter, word_passages,
)
from volatix.llm.components import connected_components

SCHEMA = "doc_id long, text string, spans string, n_words long"


def folder() -> str:
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


def texts() -> list[tuple[int, str | None]]:
    """Copies, near copies, a shared passage, a periodic text, odd spaces, one very long text, none at all."""
    rng = random.Random(5)
    words = lambda n: [f"w{rng.randrange(5000)}é" for _ in range(n)]
    base, passage = words(300), words(70)
    near = [*base[:150], "other", *base[151:]]
    plain = [" ".join(x) for x in (base, base, near, words(80) + passage, passage + words(60), words(20), words(30_000))]
    odd = [None, "", " \t\n", "one", "a b " * 150, "x\n  y   z\x1c q's 　done!! " * 9, "#a $b <|endoftext|> It'S 12½ " * 20, "w\n" * 60]
    return list(enumerate([*plain, *odd]))


@pytest.fixture()
def docs(spark):
    """With two columns whose names the jobs use themselves."""
    return spark.createDataFrame([(k, t, "own", 7) for k, t in texts()], SCHEMA).repartition(3)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_tokens_come_back_from_shards_by_key(spark, docs, out_dir):
    from tokenizers import Tokenizer

    file = os.path.join(folder(), "byte_bpe_50k.json")
    library = Tokenizer.from_file(file)
    manifest = token_shards.write_shards(docs, f"{out_dir}/ids", file, end_id=0)
    keys = spark.createDataFrame([(k,) for k in [None, -5, 999, 3, *range(15)]], "doc_id long")
    found = {r.doc_id: r for r in token_shards.read_documents(manifest, f"{out_dir}/ids", keys).collect()}
    start = 0
    for key, text in texts():
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert (found[key].start, list(np.frombuffer(found[key].ids, np.uint32))) == (start, ids)
        start += len(ids)
    assert len(found) == len(texts())


def test_packing_keeps_every_token_once_without_padding(docs):
    rows = packing.pack_documents(docs, os.path.join(folder(), "word_bpe_49k.json"), end_id=1, limit=256, group_tokens=5000).collect()
    for key, _ in texts():
        own = sorted((r for r in rows if r.doc_id == key), key=lambda r: r.start)
        assert [r.start for r in own] == list(np.cumsum([0, *(r.length for r in own[:-1])]))
        assert sum(r.length for r in own) == own[0].doc_tokens and own[-1].ids[-4:] == b"\1\0\0\0"
    sizes = Counter()
    for r in rows:
        sizes[r.sequence_id] += r.length
    assert all(n <= 256 and n & (n - 1) == 0 for n in sizes.values())


def test_byte_bpe_equals_the_public_library_and_decodes(docs):
    import tiktoken

    ranks = byte_bpe.read_ranks(os.path.join(folder(), "byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    for most_words in (100, 10**6):  # most words in place, and none
        apart = byte_bpe.decode_ids(byte_bpe.encode_texts(docs, ranks, most_words=most_words), ranks).collect()
        rows = byte_bpe.encode_texts(docs, ranks, most_words=most_words, decoded=True).collect()
        known = dict(texts())
        assert sorted(rows) == sorted(apart)
        for r in rows:
            assert list(np.frombuffer(r.ids, np.uint32)) == library.encode_ordinary(known[r.doc_id] or "")
            assert bytes(r.decoded).decode() == (known[r.doc_id] or "")
        assert len(rows) == len(known)


def test_near_copies_equal_all_pairs(docs):
    sets = {k: {tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if (w := words_of((t or "").lower())) else set() for k, t in texts()}
    group = {k: k for k in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                group = {k: min(group[a], group[b]) if v in (group[a], group[b]) else v for k, v in group.items()}
    rows = near_copies.near_copy_groups(docs, width=4, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {k: (len(sets[k]), group[k]) for k in sets}


def test_near_copy_links_are_complete(spark):
    base = [f"w{i}" for i in range(200)]
    made = [" ".join([*base[:k], "other", *base[k + 1 :]]) for k in (20, 60, 100, 140)] + [" ".join(base)] * 2 + ["", "alone"]
    links, members = near_copies.near_copy_links(spark.createDataFrame(list(enumerate(made)), "doc_id long, text string"), width=4)
    assert sorted(map(tuple, links.collect())) == [(a, b) for a in range(5) for b in range(a + 1, 5)]
    assert {r.doc_id: r.set_id for r in members.collect()} == {**{i: i for i in range(5)}, 5: 4, 6: None, 7: 7}


def test_near_copies_with_equal_sets_only(docs):
    rows = near_copies.near_copy_groups(docs, width=4, percent=100).collect()
    assert {r.doc_id: r.component_id for r in rows} == {k: 0 if k == 1 else k for k, _ in texts()}


@pytest.mark.parametrize("percent", [20, 50, 60, 80])
def test_near_copies_at_any_threshold_share_a_key(percent):
    bands, rows = near_copies.bands_and_rows(percent)
    assert (1 - (percent / 100) ** rows) ** bands < 1.5e-7
    rng, keys = np.random.default_rng(1), lambda s: set(near_copies.band_keys(s, bands, rows).tolist())
    for _ in range(100):
        shingles = rng.integers(0, 1 << 63, 400, np.uint64)
        own = (400 - 4 * percent) // 2
        assert keys(shingles[own:]) & keys(shingles[: 400 - own])


@pytest.mark.parametrize("crowded", [200, 0])
def test_repeated_passages_equal_brute_force(docs, monkeypatch, crowded):
    monkeypatch.setattr(repeats, "CROWDED", crowded)
    first, count = {}, Counter()
    for key, text in texts():
        w, raw = words_of(text), (text or "").encode()
        for i in range(len(w) - 49):
            first.setdefault(tuple(w[i : i + 50]), key)
        count.update(raw[i : i + 200] for i in range(len(raw) - 199))
    by_word = {r.doc_id: r for r in word_passages.without_repeated_passages(docs).collect()}
    by_byte = {r.doc_id: r for r in byte_passages.without_repeated_bytes(docs).collect()}
    for key, text in texts():
        w, raw = words_of(text), (text or "").encode()
        gone = {i + j for i in range(len(w) - 49) if first[tuple(w[i : i + 50])] < key for j in range(50)}
        assert (by_word[key].n_words, by_word[key].n_removed, by_word[key].spans) == (len(w), len(gone), "own")
        assert words_of(by_word[key].text) == [x for i, x in enumerate(w) if i not in gone]
        mask = bytearray(len(raw))
        for i in range(len(raw) - 199):
            if count[raw[i : i + 200]] > 1:
                mask[i : i + 200] = b"\1" * 200
        assert bytes(by_byte[key].kept) == bytes(x for x, m in zip(raw, mask, strict=True) if not m)
        assert by_byte[key].n_spans == len(re.findall(b"\1+", mask))


def test_texts_that_share_an_id_are_judged_apart(spark):
    words = [f"w{i}" for i in range(400)]
    passage = words[:120]
    rows = [(1, passage), (2, words[200:260] + passage), (2, words[300:310]), (2, passage + words[320:330]), (3, words[200:260]), (3, words[200:260])]
    docs = spark.createDataFrame([(k, " ".join(w)) for k, w in rows], "doc_id long, text string")
    cut = word_passages.without_repeated_passages(docs).collect()
    assert sorted((r.doc_id, r.n_words, r.n_removed) for r in cut) == [(1, 120, 0), (2, 10, 0), (2, 130, 120), (2, 180, 120), (3, 60, 60), (3, 60, 60)]
    left = sorted((r.doc_id, bytes(r.kept).decode().split()) for r in byte_passages.without_repeated_bytes(docs).collect())
    assert [(k, w) for k, w in left if w] == [(2, words[300:310]), (2, words[320:330])]


def test_counts_and_learned_rules(spark, docs):
    rows = {r.doc_id: r for r in quality_rules.with_counts(docs).collect()}
    for key, text in texts():
        w, lines = words_of(text), [x for x in (text or "").split("\n") if words_of(x)]
        windows = Counter(zip(w, w[1:], w[2:], strict=False))
        again = {i + j for i in range(len(w) - 2) if windows[tuple(w[i : i + 3])] > 1 for j in range(3)}
        want = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again))
        assert tuple(rows[key][c] for c in quality_rules.COUNTS) == want
    rng = random.Random(1)
    junk = lambda i: "$$$" if i % 3 == 0 else ""
    made = [(i, " ".join(f"w{rng.randrange(10**6)}{junk(i)}" for _ in range(60))) for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 3 != 0)) for i in range(0, 300)], "doc_id long, quality int")
    judged = quality_rules.judge_documents(spark.createDataFrame(made, "doc_id long, text string"), labels).collect()
    assert all(r.kept == (r.doc_id % 3 != 0) for r in judged)  # half of them were not in the sample
    assert quality_rules.rules_from_labels(docs, labels.limit(0)) == []


def test_best_inner_products_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.integers(-9, 9, (700, 6)).astype(float)
    vectors[100:400] = vectors[100]  # many ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [float("nan")] * 6), (902, [1.0]), (None, [1.0] * 6)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    found = nearest.best_inner_products(table, table.where("vec_id % 7 = 0"), k=5, shard_rows=64, query_rows=40, shards_a_task=3).collect()
    scores, want = (vectors @ vectors.T).astype(int), []
    for q in range(0, 700, 7):
        best = [j for j in np.lexsort((np.arange(700), -scores[q])) if j != q][:5]
        want += [(q, n + 1, int(j), int(scores[q, j])) for n, j in enumerate(best)]
    assert sorted(map(tuple, found)) == want
    assert nearest.best_inner_products(table.limit(0), table.limit(0)).count() == 0
    wanted = table.where("vec_id in (7, 14)")
    again = nearest.best_inner_products(table, wanted.unionAll(wanted), k=5, shard_rows=64).collect()
    assert sorted(map(tuple, again)) == [r for r in want if r[0] in (7, 14)]


def test_url_rules(spark):
    urls = ["http://A.Example.NET/en/x?q", "https://b.net/", "http://b.net", "http://example.com/de/1", "http://notexample.com/de/1", "ftp://x.org/fr/#a", None, "no address"]
    rows = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), url_filter.RULES).orderBy("page_id").collect()
    assert [r.rule for r in rows] == ["example.net/en/", "net/", None, "example.com/de/", None, "org/fr/", None, None]
    assert [r.verdict for r in rows] == ["allow", "block", "allow", "block", "allow", "allow", "allow", "allow"]
    assert (rows[0].host, rows[0].path, rows[7].host) == ("a.example.net", "/en/x", "")


def test_main_text(spark):
    article = "<nav><li>Menu</li></nav><article><h1>Head &amp; tail</h1><p>One <b>two</b>\n three<p>Four<br>five<div class='comments'><p>Nice!</p></div></article><footer>End</footer>"
    plain = "<body><div>All rights reserved</div><p>Text {}</p><script>var a='<p>no</p>'</script><form>Search</form></body>"
    pages = [(1, "http://a.org/1", article), (2, None, None), (3, "x", "")] + [(i, "http://b.org/", plain.format(i)) for i in range(4, 8)]
    rows = {r.page_id: r.text for r in main_text.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert rows == {1: "Head & tail\nOne two three\nFour five", 2: "", 3: "", **{i: f"Text {i}" for i in range(4, 8)}}


def host_texts(spark, bodies: list[str]) -> list[str]:
    """The main texts of the pages of one host."""
    pages = [(i, "http://c.org/", body) for i, body in enumerate(bodies)]
    found = main_text.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(2))
    return [r.text for r in found.orderBy("page_id").collect()]


def test_text_of_a_single_page_is_no_template(spark):
    bodies = [f"<div>Notice</div><h1>Title {i}</h1><p>Text {i}</p>" for i in range(5)]
    bodies[2] += "<blockquote>Only here</blockquote><p>After it</p>"
    want = [f"Title {i}\nText {i}" for i in range(5)]
    want[2] += "\nOnly here\nAfter it"
    assert host_texts(spark, bodies) == want
    assert host_texts(spark, [bodies[0]] * 4) == ["Notice\nTitle 0\nText 0"] * 4


def test_notices_around_long_texts_are_found(spark):
    sections = lambda i: [f"{k} of {i}" for k in range(25 + i)]
    page = lambda i: "".join(f"<h2>Head {s}</h2><p>Text {s}</p>" + f"<ul><li>Item {s}</ul>" * (k % 7 == i) for k, s in enumerate(sections(i)))
    want = ["\n".join(f"Head {s}\nText {s}" + f"\nItem {s}" * (k % 7 == i) for k, s in enumerate(sections(i))) for i in range(6)]
    assert host_texts(spark, [f"<div>Before</div>{page(i)}<div>After</div>" for i in range(6)]) == want


def test_notice_inside_an_article_is_left_out(spark):
    bodies = [f"<article><h1>Title {i}</h1><div>Notice</div><p>Text {i}</p></article>" for i in range(4)]
    assert host_texts(spark, bodies) == [f"Title {i}\nText {i}" for i in range(4)]


def test_articles_keep_a_subheading_that_they_share(spark):
    bodies = [f"<article><h1>Title {i}</h1><p>Text {i}</p><h2>Conclusion</h2><p>End {i}</p><div>Notice</div></article>" for i in range(4)]
    assert host_texts(spark, bodies) == [f"Title {i}\nText {i}\nConclusion\nEnd {i}" for i in range(4)]


def test_names_do_not_rule_out_an_article():
    texts = lambda html: main_text.main_blocks(main_text.parse(html))
    assert texts("<p>Top</p><div class='content-sidebar-wrap'><article><p>Text</article></div>") == ["Text"]
    assert texts("<p>Top</p><main class=search><article class='post tag-search has-header'><p>Text<div class=share>Share</div></article></main>") == ["Text"]
    comments = "<div class='comments-area'><article class='comment-body'><p>Nice!</article></div>"
    assert texts(f"<main><article><p>Text{comments}</article>{comments}</main>") == ["Text"]
    assert texts(f"<p>Text{comments}") == ["Text"]


def test_components_and_empty_tables(spark, docs):
    links = spark.createDataFrame([(i, i + 1) for i in range(20, 60)] + [(5, 5), (9, 7), (7, 8)], "a long, b long")
    assert {r.id: r.component for r in connected_components(links).collect()} == {**{i: 20 for i in range(20, 61)}, 7: 7, 8: 7, 9: 7}
    none = docs.limit(0)
    assert near_copies.near_copy_groups(none).count() == 0
    assert word_passages.without_repeated_passages(none).count() == 0
    assert byte_passages.without_repeated_bytes(none).count() == 0
    assert main_text.extract_main_text(none.selectExpr("doc_id page_id", "text url", "text html")).count() == 0


def test_encoder_reads_special_tokens_like_the_library():
    from tokenizers import Tokenizer

    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        file = os.path.join(folder(), name)
        own, library = encoder.TextEncoder(file), Tokenizer.from_file(file)
        for text in ("Ends <|endoftext|> here", "<|endoftext|>", "a<|endoftext|><|startoftext|> b  c", "<|endoftext |> no"):
            assert list(own.encode(text)) == library.encode(text, add_special_tokens=False).ids


def test_encoder_gives_the_same_ids_when_its_memory_is_full():
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        own = encoder.TextEncoder(os.path.join(folder(), name), remembered=10)
        for _, text in texts() * 2:
            assert list(own.encode(text)) == own.tokenizer.encode(text or "", add_special_tokens=False).ids
