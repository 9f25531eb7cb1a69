"""Text operators against brute-force versions, exact round trips and held-out accuracy.

All texts are made up for these tests.
"""

import random
from array import array

import numpy as np
import pytest
from tokenizers import Tokenizer

from gazetteer.llm import corpus, decontamination, digests, extraction, links, near_duplicates, packing, passages, quality, token_files, toxicity
from gazetteer.llm.tokens import encoder, tokenizer_path
from gazetteer.llm.words import WORD, shingle_ids, word_ids

ODD = ["", " ", "\n\n a  b\t c \n", "it's 12 İx ΣΑΣ 漢字 é <|endoftext|>", "a\x1cb\0c", "word " * 9000]
DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, n):
    rng = random.Random(seed)
    return [rng.choice("abcdefgh") + rng.choice("aeiou") + str(rng.randrange(400)) for _ in range(n)]


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", None, len(t or "")) for i, t in enumerate(texts)], DOCS)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_remembered_words_give_the_librarys_ids(name):
    own, fresh = encoder(tokenizer_path(name)), Tokenizer.from_file(tokenizer_path(name))
    letters, rng = [chr(c) for c in range(32, 0x250)] + ["\n", "’", "漢", "ж"], random.Random(3)
    texts = ["".join(rng.choice(letters[: rng.choice([96, 560, 600])]) for _ in range(200)) for _ in range(60)]
    texts += ["a <|endoftext|> b", "x<|startoftext|>", "It'S WE'LL 'd ' s don't", "a  \n b \n\n  ", "12.5² ½ x3"]
    for text in [*ODD, *texts, " ".join(prose(1, 300)), "Über, größer.\n\nÇa va?  'll l'été"]:
        assert list(array("I", own.encode(text))) == fresh.encode(text, add_special_tokens=False).ids


def test_token_files_give_back_every_id(spark, tmp_path):
    texts = [*ODD, None, " ".join(prose(2, 500))]
    docs, path = documents(spark, texts), str(tmp_path / "tokens")
    token_files.write_token_files(docs.repartition(3), path, tokenizer_path("byte_bpe_50k.json"))
    own, start = encoder(tokenizer_path("byte_bpe_50k.json")), 0
    for row, text in zip(token_files.read_token_files(spark, path).orderBy("doc_id").collect(), texts, strict=True):
        assert (row.start, bytes(row.ids)) == (start, own.encode(text or "") + bytes(4))
        start += len(row.ids) // 4


def test_planes_are_cut_in_blocks():
    ids = np.arange(1000, dtype=np.uint32).tobytes()
    index, planes = token_files.to_planes(ids, block=300)
    assert len(index) == 16 and token_files.from_planes(1000, index, planes, block=300) == ids


def test_packing_is_gapless_and_close_to_the_bound(spark):
    rng = random.Random(3)
    lengths = [rng.choice([rng.randrange(1, 101), rng.randrange(1, 30), 100, 7]) for _ in range(3000)]
    pieces = spark.createDataFrame([(i, n, "x") for i, n in enumerate(lengths)], "doc_id long, length long, offset string")
    rows = packing.pack(pieces.repartition(5), capacity=100).collect()
    bins = {}
    for r in rows:
        bins.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for taken in bins.values():
        end = 0
        for offset, length in sorted(taken):
            assert offset == end
            end += length
        assert end <= 100
    assert sorted(r.length for r in rows) == sorted(lengths)
    assert len(bins) <= -(-sum(lengths) // 100) * 1.01 + 1


def test_two_pieces_replace_the_smallest():
    # Greedy takes 6 and 3, which leaves a gap of 1.  Giving back the 3 makes room for 2 and 2.
    assert packing._fill(np.bincount([6, 3, 2, 2], minlength=11), 10) == {6: 1, 2: 2}


def test_toxicity_on_held_out_texts(spark):
    def text(i):
        words = prose(i, 60)
        return " ".join(words[:30] + ["zzgrumpf"] * (i % 4 == 0) + words[30:])

    model = toxicity.fit([(text(i), int(i % 4 == 0)) for i in range(400)])
    assert np.mean([(model.score(text(i)) >= 0.5) == (i % 4 == 0) for i in range(400, 600)]) > 0.97
    scored = toxicity.score_toxicity(documents(spark, [None, "", text(0)]).withColumnRenamed("lang", "score"), model)
    assert all(0 <= r.score <= 1 for r in scored.collect())
    assert toxicity.fit([]).score("x") < 0.01


def test_quality_orders_four_grades():
    def text(i):
        return " ".join(w + "###" * (random.Random(i + k).random() < i % 4 / 4) for k, w in enumerate(prose(i, 80)))

    model = quality.fit([(text(i), 3 - i % 4) for i in range(400)])
    grades = np.array([model.tails(text(i)).sum() for i in range(400, 500)])
    means = [grades[np.arange(400, 500) % 4 == k].mean() for k in range(4)]
    assert list(model.thresholds) == sorted(model.thresholds) and means == sorted(means, reverse=True)


def edited(words, every):
    return [("x" + w if i % every == every - 1 else w) for i, w in enumerate(words)]


def test_near_duplicates_match_all_pairs(spark):
    texts = [" ".join(prose(i, 120)) for i in range(20)]
    texts += [" ".join(edited(prose(k % 5, 120), every)) for k, every in enumerate([60, 70, 80, 110, 119, 100, 8, 12])]
    texts += [texts[0], texts[0], None, "", "two words", "two words", texts[7].upper()]
    sets = [set(shingle_ids(word_ids(t or "")).tolist()) for t in texts]
    root = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            if sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    rows = near_duplicates.near_duplicates(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.class_id for r in rows] == root
    assert rows[0].copies == 3
    kept = corpus.drop_near_duplicates(spark, documents(spark, texts), "")
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(root))


@pytest.mark.parametrize("tile", [512, 7])
def test_variants_of_one_text_are_linked_through_it(spark, monkeypatch, tile):
    monkeypatch.setattr(near_duplicates, "TILE", tile)
    base = prose(90, 200)
    variants = [[("x" + w if k % 50 == i % 50 else w) for k, w in enumerate(base)] for i in range(5, 45)]
    texts = [" ".join(words) for words in [*variants, base]]
    rows = near_duplicates.near_duplicates(documents(spark, texts)).orderBy("doc_id").collect()
    assert {r.class_id for r in rows} == {0} and [r.links for r in rows] == [1] * 40 + [40]


def test_repeated_passages_are_cut_from_later_documents(spark):
    shared = prose(50, 70)
    texts = [" ".join(prose(i, 80) + shared + prose(i + 10, 40)) for i in range(4)]
    texts += [" ".join(prose(30, 60) + shared[:40] + prose(31, 60)), None, "", " ".join(prose(32, 60) * 3)]
    docs = documents(spark, texts)
    found = passages.repeated_passages(docs).orderBy("doc_id").collect()
    assert [(r.doc_id, r.first_word, r.n_words, r.earlier) for r in found] == [(i, 80, 70, [0]) for i in (1, 2, 3)]
    cut = {r.doc_id: r.text for r in corpus.cut_repeated_passages(spark, docs, "").collect()}
    assert [cut[i] for i in (0, 4, 5, 6, 7)] == [texts[i] for i in (0, 4, 5, 6, 7)]
    assert WORD.findall(cut[1]) == prose(1, 80) + prose(11, 40)


def test_passages_go_on_over_edits(spark):
    shared, short = prose(60, 74), prose(61, 50)
    change = lambda words, at: [*words[:at], "changed", *words[at + 1 :]]
    texts = [prose(1, 80) + shared + prose(2, 80) + short, prose(3, 90) + change(shared, 24) + prose(4, 30), prose(5, 20) + change(short, 25) + prose(6, 40)]
    found = passages.repeated_passages(documents(spark, map(" ".join, texts))).orderBy("doc_id").collect()
    assert [(r.doc_id, r.first_word, r.n_words, r.earlier) for r in found] == [(1, 90, 74, [0]), (2, 20, 50, [0])]


def test_each_passage_has_one_earlier_document(spark):
    words, long = prose(80, 74), prose(81, 120)
    texts = [words[:49] + prose(1, 30), words[25:] + prose(2, 30), words + prose(3, 30), long[:70], long[50:], long]
    found = passages.repeated_passages(documents(spark, map(" ".join, texts))).orderBy("doc_id", "first_word").collect()
    assert [(r.doc_id, r.first_word, r.n_words, r.earlier) for r in found] == [(5, 0, 70, [3]), (5, 50, 70, [4])]
    cut = corpus.cut_repeated_passages(spark, documents(spark, map(" ".join, texts)), "").where("doc_id = 5").first()
    assert cut.text == ""


def test_windows_are_nodes_of_the_tree():
    values = np.random.default_rng(1).integers(0, 90, 300)
    nodes, open_ = [], [(0, 300)]
    while open_:
        start, end = open_.pop()
        if end - start >= 9:
            low = start + int(values[start:end].argmin())
            nodes.append((max(start, low - 8), low, min(end, low + 9)))
            open_ += [(start, low), (low + 1, end)]
    assert sorted(nodes) == list(zip(*(c.tolist() for c in passages.compact_windows(values, 9))))


def test_words_between_repeated_runs_stay(spark):
    shared, licence, own = prose(62, 300), prose(63, 25), prose(64, 12)
    texts = [" ".join(shared + prose(1, 12) + licence), " ".join(shared + own + licence), " ".join(shared + prose(65, 60) + licence)]
    cut = {r.doc_id: r.text.split() for r in corpus.cut_repeated_passages(spark, documents(spark, texts), "").collect()}
    assert cut[1] == own + licence and cut[2] == prose(65, 60) + licence


def test_texts_that_share_a_doc_id_lose_only_their_own_passages(spark):
    shared = prose(50, 70)
    first, other, repeat = " ".join(shared + prose(1, 30)), " ".join(prose(2, 400)), " ".join(prose(3, 20) + shared)
    docs = spark.createDataFrame([(1, first), (2, other), (2, repeat), (2, repeat), (None, repeat)], "doc_id long, text string")
    cut = [(r.doc_id, r.text.strip()) for r in corpus.cut_repeated_passages(spark, docs, "").collect()]
    short = (2, " ".join(prose(3, 20)))
    assert sorted(cut, key=str) == sorted([(1, first), (2, other), short, short, (None, repeat)], key=str)


def test_only_the_found_text_of_a_shared_doc_id_goes(spark, tmp_path):
    item, clean, copied = prose(70, 30), " ".join(prose(1, 90)), " ".join(prose(2, 90))
    spark.createDataFrame([(1, " ".join(item))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    bad = " ".join(item)
    docs = spark.createDataFrame([(1, copied), (2, clean), (2, copied), (2, bad), (None, bad + " x"), (None, copied)], "doc_id long, text string")
    left = corpus.drop_near_duplicates(spark, docs, "")
    assert sorted(map(tuple, left.where("doc_id is not null").collect())) == sorted([(1, copied), (2, clean), (2, bad)])
    assert sorted(map(tuple, corpus.drop_contaminated(spark, docs, str(tmp_path)).collect()), key=str) == sorted([(1, copied), (2, clean), (2, copied), (None, copied)], key=str)


def test_contamination_finds_windows_and_short_items(spark):
    item = prose(70, 30)
    texts = [" ".join(prose(1, 50) + item[5:18] + prose(2, 50)), " ".join(prose(3, 50) + item[5:17] + prose(4, 50)), "Ja, NEIN und so", None, "", " ".join(item)]
    items = spark.createDataFrame([(10, " ".join(item)), (9, "nein UND"), (8, None), (7, "")], "item_id long, text string")
    rows = decontamination.contamination(documents(spark, texts), items).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_hit, r.n_items, r.contaminated) for r in rows] == [
        (113, 13, 1, True), (112, 0, 0, False), (4, 2, 1, True), (0, 0, 0, False), (0, 0, 0, False), (30, 30, 1, True),
    ]


def test_contamination_equals_a_search_for_every_window(spark):
    rng = random.Random(5)
    draw = lambda n: [rng.choice(["ab", "É", "é", "7x", "Zu"]) for _ in range(n)]
    items = [draw(n) for n in (1, 4, 5, 9, 12, 13, 14, 20, 40)] + [["rare"]]
    texts = [draw(rng.randrange(60)) + rng.choice(items)[:15] + draw(5) for _ in range(60)]
    low = lambda words: ["É" if w == "É" else w.lower() for w in words]
    expected = []
    for text in map(low, texts):
        hit, found = set(), set()
        for k, item in enumerate(map(low, items)):
            size = min(13, len(item))
            windows = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)}
            for at in range(len(text) - size + 1):
                if tuple(text[at : at + size]) in windows:
                    hit.update(range(at, at + size))
                    found.add(k)
        expected.append((len(text), len(hit), len(found)))
    benchmark = spark.createDataFrame([(k, "; ".join(i)) for k, i in enumerate(items)], "item_id long, text string")
    rows = decontamination.contamination(documents(spark, ["\n- ".join(t) + "." for t in texts]), benchmark).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_hit, r.n_items) for r in rows] == expected


def test_digest_likeness_and_next_document(spark):
    texts = [" ".join(prose(i, 50)) for i in range(9)] + ["", None, "ab"]
    rows = digests.compare_with_next(documents(spark, texts)).collect()
    assert len(rows) == len(texts) and len({r.doc_id for r in rows}) == len(texts)
    assert digests.compare_with_next(documents(spark, texts).limit(0)).collect() == []
    order = {r.doc_id: r for r in digests.with_next(documents(spark, texts), parts=4).collect()}
    assert [order[i].next_text for i in range(12)] == [(texts[i - 1] or "") for i in range(12)]
    repeated = spark.createDataFrame([(5, "b"), (None, "last"), (5, "a"), (9, "top"), (None, None)], "doc_id long, text string")
    for parts in (1, 3, 3000):
        found = digests.with_next(repeated, parts).collect()
        assert sorted((r.text, r.next_text) for r in found) == [("", "last"), ("a", "b"), ("b", ""), ("last", "top"), ("top", "a")]
    assert digests.likeness(digests.digest(b"same text"), digests.digest(b"same text")) == 1.0


def test_rules_and_distrust_along_links(spark):
    page = lambda i, url, to="": (i, url, f'<a class="x" href="http://{to}/1">x</a>' if to else None)
    pages = spark.createDataFrame(
        [page(1, "https://Spam.com/de/1"), page(2, "http://friend.net/a?b", "spam.com"), page(3, "http://good.org"), page(4, "http://x.net/#a", "good.org"), page(5, None), page(6, "http://a.example.org/en/12")],
        "page_id long, url string, html string",
    )
    rows = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in links.judge_urls(pages).collect()}
    assert rows[1] == ("spam.com", "/de/1", "com/de/", "block") and rows[2] == ("friend.net", "/a", None, "block")
    assert rows[4] == ("x.net", "/", None, "allow") and rows[5] == ("", "", None, "allow")
    assert rows[6][2:] == ("example.org/en/1", "block") and rows[3][1:3] == ("", None)


def test_distrust_follows_long_chains(spark):
    pages = [(0, "http://h0.com/de/1", None)] + [(i, f"http://h{i}.net/", f'<a href="http://h{i - 1}.{"net" if i > 1 else "com"}/">x</a>') for i in range(1, 80)]
    rows = links.judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    # Hop n gets 0.15 * 0.85**n, which falls below a millionth after 73 hops.
    assert {r.page_id for r in rows if r.verdict == "block"} == set(range(74))


def test_distrust_does_not_fade_with_more_seeds(spark):
    pages = [(i, f"http://spam{i}.com/de/1", None) for i in range(1000)]
    pages += [(i, f"http://friend{i}.net/", '<a href="http://spam7.com/">x</a>') for i in range(1000, 1200)]
    rows = links.judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.verdict for r in rows} == {"block"}


def test_pages_lose_their_template(spark):
    body = lambda i: f"<p>Own &amp; text\n {i}</p><div>About us all</div><aside>More</aside><p>Open <b>end"
    pages = [(i, f"http://a.net/{i}", f"<html><body>{body(i)}</body></html>") for i in range(4)]
    pages += [(9, None, None), (10, "http://b.net", "<nav>Menu</nav><article><h1>T</h1><p>a<br>b</p><div class='comments'>no</div></article>c")]
    texts = {r.page_id: r.text for r in extraction.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert texts[2].split("\n")[0] == "Own & text 2" and "About" not in texts[2] and "More" not in texts[2]
    assert texts[9] == "" and texts[10].startswith("T\na") and "no" not in texts[10] and "c" not in texts[10]


def test_notices_within_articles_are_template(spark):
    pages = [(i, f"http://a.net/{i}", f"<main><p>Own {i}, <b>always</b> new</p><div class='x7'>Read our terms</div></main>") for i in range(5)]
    rows = extraction.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in rows} == {i: f"Own {i}, always new" for i in range(5)}


def test_sentences_that_authors_repeat_stay(spark):
    last = lambda i: "<p>As we always say.</p>" if i % 3 == 0 else ""
    pages = [(i, f"http://a.net/{i}", f"<p>Top</p><article><h2>News</h2><p>Own {i}</p><section><p>Subscribe</p></section>{last(i)}</article>") for i in range(12)]
    rows = extraction.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in rows} == {i: f"News\nOwn {i}" + "\nAs we always say." * (i % 3 == 0) for i in range(12)}


def test_copies_of_a_page_keep_their_text(spark):
    pages = [(i, f"http://a.net/{i}", f"<html><body><p>Text {max(i, 4)}</p></body></html>") for i in range(9)]
    rows = extraction.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in rows} == {i: f"Text {max(i, 4)}" for i in range(9)}


def test_empty_tables(spark):
    none = documents(spark, [""]).limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    assert near_duplicates.near_duplicates(none).count() == 0
    assert passages.repeated_passages(none).count() == 0
    assert decontamination.contamination(none, items).count() == 0
    assert packing.pack_documents(none, tokenizer_path("word_bpe_49k.json")).count() == 0
