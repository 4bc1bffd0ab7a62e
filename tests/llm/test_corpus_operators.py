"""Corpus operators on small tables with odd rows, against plain computations.
All texts, pages and labels are made up for the tests."""

import os
import zlib
from collections import Counter

import numpy as np
import pytest

from feedweave.llm import (exact_dedup, html_extraction, language_model, packing, piece_encoding,
                           quality_classifier, quality_rules, recurrent, simhash_dedup, token_counts,
                           url_filters, vocabulary)

LONG = "alpha beta gamma delta " * 3000
PROSE = " ".join(f"word{i % 97} and{i}" for i in range(80))
ROWS = [(1, "a b c"), (2, None), (3, ""), (4, "a b c"), (5, LONG), (6, PROSE), (7, PROSE + " end"), (8, "é\n\n<|endoftext|>  x"),
        (None, "no id"), (4, "a b c")]


@pytest.fixture(scope="module")
def docs(spark):
    # Extra columns with names that the operators use themselves.
    return spark.createDataFrame([(i, t, "x", 1) for i, t in ROWS],
                                 "doc_id long, text string, digest string, row int").repartition(3)


@pytest.fixture(scope="module")
def path():
    return vocabulary.default_path("byte_bpe_50k.json")


def library_ids(path, text):
    from tokenizers import Tokenizer
    return Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids


def test_exact_copies(docs):
    marked = [r.asDict() for r in exact_dedup.mark_copies(docs).collect()]
    assert len(marked) == len(ROWS)
    by_id = {r["doc_id"]: r for r in marked}
    assert by_id[1] | {"text_sha256": 0} == {"doc_id": 1, "keep_id": 4, "group_size": 3, "kept": False, "text_sha256": 0}
    assert by_id[2]["keep_id"] == 3 and by_id[3]["kept"] and by_id[None]["kept"]
    left = exact_dedup.drop_copies(docs)
    assert left.columns == docs.columns
    assert Counter(r.doc_id for r in left.collect()) == Counter([3, 4, 5, 6, 7, 8, None])
    assert exact_dedup.mark_copies(docs.limit(0)).count() == exact_dedup.drop_copies(docs.limit(0)).count() == 0


def test_token_counts_equal_the_library(docs, path, monkeypatch):
    monkeypatch.setattr(vocabulary, "SEGMENT_CHARS", 50)
    for r in token_counts.count_tokens(docs, path).collect():
        assert r.n_tokens == len(library_ids(path, r.text)) and r.n_bytes == len((r.text or "").encode())


def test_segments_rejoin_and_keep_tokens(path):
    text = "it 's  a   b\n c d" * 40
    parts = list(vocabulary.segments(text, 7))
    assert "".join(parts) == text and len(parts) > 20
    assert [i for p in parts for i in library_ids(path, p)] == library_ids(path, text)


def test_packing_round_trip(docs, path):
    pieces = packing.cut_into_pieces(docs, path, capacity=64)
    rows = packing.pack(pieces, capacity=64).collect()
    sequences = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sum(sequences.get(r.sequence_id, [])), "gap or overlap"
        sequences.setdefault(r.sequence_id, []).append(r.length)
    assert max(map(sum, sequences.values())) <= 64
    assert len(sequences) <= -(-sum(r.length for r in rows) // 64) + 1
    whole = sorted((r for r in rows if r.doc_id == 5), key=lambda r: r.piece)
    assert all(r.length == 64 for r in whole[1:])
    ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in whole])
    assert ids.tolist() == [*library_ids(path, LONG), 2]
    assert packing.pack(pieces.limit(0)).count() == 0


def test_plan_holds_every_piece():
    rng = np.random.default_rng(3)
    wanted = Counter(rng.integers(1, 101, 120_000).tolist())
    plan = packing.plan_sequences(wanted, 100)
    held = Counter()
    for found, times in plan:
        assert sum(n * c for n, c in found.items()) <= 100
        held.update({n: c * times for n, c in found.items()})
    assert held == wanted
    assert sum(t for _, t in plan) <= 1.02 * sum(n * c for n, c in wanted.items()) / 100


def test_near_duplicates_equal_all_pairs(spark):
    rng = np.random.default_rng(4)
    words = [f"w{i}" for i in range(300)]
    texts = []
    for i in range(60):
        base = list(rng.choice(words, 200))
        for _ in range(3):
            base[int(rng.integers(200))] = "changed"
            texts.append(" ".join(base))
    rows = [*enumerate(texts), (900, None), (901, ""), (902, "one two"), (None, texts[0])]
    found = simhash_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    prints = [(r.doc_id, r.fp & (1 << 64) - 1) for r in found]
    smallest = {i: i for i, _ in prints if i is not None}
    for _ in range(len(smallest)):
        before = dict(smallest)
        for a, x in prints:
            for b, y in prints:
                if None not in (a, b) and (x ^ y).bit_count() <= 4:
                    smallest[a] = min(smallest[a], smallest[b])
        if before == smallest:
            break
    assert {r.doc_id: r.component_id for r in found if r.doc_id is not None} == smallest
    assert smallest[901] == 900 and len(set(smallest.values())) < len(smallest)


def test_url_rules(spark):
    rules = url_filters.rule_table(spark, [("allow", "com", "/"), ("block", "example.com", "/en/"),
                                           ("allow", "www.example.com", "/en/"), ("block", "net", "/e")])
    urls = {"http://a.Example.COM/en/x?q": "example.com/en/", "https://www.example.com/en/": "www.example.com/en/",
            "http://example.com": None, "http://notexample.com/en/": "com/", "http://x.net/es": "net/e",
            "no scheme": None, None: None, "": None}
    pages = spark.createDataFrame([(u, 1) for u in [*urls, *urls]], "url string, host int")
    judged = url_filters.judge_urls(pages, rules).collect()
    assert len(judged) == 2 * len(urls)
    for r in judged:
        assert r.rule == urls[r.url], r
        assert r.verdict == ("block" if r.rule in ("example.com/en/", "net/e") else "allow")
    assert url_filters.judge_urls(pages, rules.limit(0)).where("verdict = 'allow'").count() == len(judged)


def test_page_text_and_template_text(spark):
    def page(i, middle):
        return (i, "http://a.b/", f'<html><body><nav>Menu</nav><div>Follow our news</div>{middle}'
                                  f'<div class="comment-list">nice</div><footer>end</footer></body></html>')
    pages = [page(i, f"<div><p>Story {i} &amp;\n more<p>second</div>") for i in range(12)]
    pages += [page(20, "<article><h1>T</h1><p>Follow our news<br></article>"), (21, None, None), (22, "x", "a < b")]
    text = {r.page_id: r.text for r in html_extraction.extract_text(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert text[20] == "T\nFollow our news" and text[21] == "" and text[22] == "a < b"
    only = html_extraction.extract_text(spark.createDataFrame(pages[:12], "page_id long, url string, html string"))
    for r in only.collect():
        assert "Follow" not in r.text and r.text.startswith(f"Story {r.page_id} & more"), r.text


STORY = "<p>A long story about the town.</p><p>It ends well.</p>"


@pytest.mark.parametrize("page,text", [
    (f'<div class="layout has-sidebar"><article>{STORY}</article></div>', None),
    (f'<form action="/"><nav>Menu</nav><article>{STORY}</article><input></form>', None),
    (f'<form action="/"><div>{STORY}</div></form>', None),
    (f'<div class="banner-wrapper"><article>{STORY}</article></div>', None),
    ('<article><p>Type:<pre>x = 1 <span class="comment"># set x</span></pre></article>', "Type:\nx = 1 # set x"),
    ('<article><p>Today<div class="share-price">Shares rose 5%</div></article>', "Today\nShares rose 5%"),
    (f'<article>{STORY}</article><article class="comment">I was there and it was nothing like that at all, believe me.</article>', None),
    (f'<article>{STORY}<div class="comment-list">No!</div><form>Your name</form></article>', None),
    (f'<div>{STORY}</div><article>Read this next</article>', None),
    ('', ""), ("<article>", "")])
def test_what_holds_the_article_is_kept(page, text):
    expected = "A long story about the town.\nIt ends well." if text is None else text
    assert html_extraction.main_text(f"<html><body>{page}<footer>end</footer></body></html>" if page else page) == expected


def test_template_text_inside_articles(spark):
    page = lambda i, story: f"<html><body><nav>{i}</nav><article><h2>Town news</h2><p>{story}</p></article></body></html>"
    pages = [(i, "http://a.b/", page(i, f"Story number {i} of this year")) for i in range(12)]
    pages += [(20 + i, "http://c.d/", page(i, "One story on every page")) for i in range(12)]
    pages += [(40, None, page(0, "Alone"))]
    found = html_extraction.extract_text(spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, host string"))
    text = {r.page_id: r.text for r in found.collect()}
    assert [text[i] for i in range(12)] == [f"Story number {i} of this year" for i in range(12)], "the template's slot"
    assert all(text[20 + i] == "Town news\nOne story on every page" for i in range(12)), "shown again, not a template"
    assert text[40] == "Town news\nAlone"
    assert html_extraction.extract_text(found.drop("text").limit(0)).count() == 0


def test_copied_pages_keep_their_text(spark):
    pages = [(i, "http://a.b/", "<html><body><div><p>The whole story</div></body></html>") for i in range(12)]
    found = html_extraction.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string"))
    assert [r.text for r in found.collect()] == ["The whole story"] * 12


def test_measures_and_cutoffs():
    n_words, chars, symbols, dup_lines, repeats, _, _ = quality_rules.measure_text("a b c #x\na b c #x\n\n \n")
    assert (n_words, chars, symbols, dup_lines, repeats) == (8, 10, 2, 1, 8)
    assert quality_rules.measure_text("")[:5] == (0, 0, 0, 0, 0)
    assert quality_rules.admissible_cutoff({0: 100}, 0.01, 1e-4) is None, "too few labels prove nothing"
    cutoff = quality_rules.admissible_cutoff({0: 9000, 5: 500, 50: 3}, 0.01, 1e-4)
    assert cutoff == 6
    assert abs(quality_rules.chance_of_at_most(1, 3, 0.5) - 0.5) < 1e-12


def test_cutoffs_need_no_more_labels_for_a_finer_grid(spark):
    measures = "named_struct('n_words', 300L, 'word_chars', 1000L, 'n_symbols', id % 20, 'n_dup_lines', 0L, " \
               "'n_repeat_words', 0L, 'n_lines', 9L, 'n_capitals', 30L) AS m"
    good = spark.range(1200).selectExpr(measures, "true AS good")
    cutoffs = quality_rules.choose_cutoffs(good)
    assert cutoffs == {("symbols", 1): 0.02, ("capitals", 1): 0.04,
                       ("repeated_lines", 1): 0.01, ("repeated_words", 1): 0.01}
    assert quality_rules.choose_cutoffs(good.limit(1000)) == {}, "too few labels prove nothing"


def labelled(spark, root):
    folder = os.path.join(root, "sf0.01")
    return [spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels")]


def test_classifier_on_held_out_rows(spark):
    docs, labels = labelled(spark, os.environ["TEST_DATA_DIR"])
    held_out = {r.doc_id: r.quality for r in labels.collect() if zlib.crc32(str(r.doc_id).encode()) % 5 == 0}
    model = quality_classifier.train(docs, labels.where(~labels.doc_id.isin(list(held_out))))
    scored = docs.select("doc_id", quality_classifier.quality_score(docs.text, model).alias("s")).collect()
    right = [(r.s >= 0.3) == held_out[r.doc_id] for r in scored if r.doc_id in held_out]
    assert np.mean(right) > 0.9 and all(0 <= r.s <= 1 for r in scored)
    empty = quality_classifier.train(docs.limit(0), labels)
    assert 0 <= empty.probability(quality_classifier.NGrams()("")) <= 1


def test_language_model_base_score_with_rare_words(docs, monkeypatch):
    monkeypatch.setattr(language_model, "FREQUENT_SHARE", 0.01)
    scored = language_model.score_documents(docs, docs.doc_id.isNotNull() & (docs.doc_id != 7)).collect()
    words = lambda t: [*(t or "").lower().split(), "\n"]
    counts = Counter(w for i, t in ROWS if i not in (None, 7) for w in words(t))
    total, distinct = counts.total(), len(counts)
    expected = sorted(round(sum(np.log10((counts[w] + 1) / (total + distinct + 1)) for w in words(t)), 6)
                      for _, t in ROWS)
    assert np.allclose(sorted(r.base_score for r in scored), expected)
    assert all(r.train_tokens == total and r.score < 0 for r in scored)


def test_recurrent_model_learns_from_every_document(spark):
    docs = spark.range(4000).selectExpr("id AS doc_id", "concat('red w', id % 700, ' blue') AS text").repartition(3)
    vocabulary = language_model.read_vocabulary(language_model.count_words(docs))
    model, seen = language_model.fit_recurrent(docs, vocabulary, "doc_id", "text")
    assert seen == vocabulary.total == 16_000
    words = [b"red", b"w1", b"blue", b"\n"]
    untrained = recurrent.GatedModel(vocabulary.entry_counts())
    texts = [vocabulary.numbers(words), vocabulary.numbers(words * 50), vocabulary.numbers([])]
    scores = model.score(texts)
    assert scores[0] > untrained.score(texts)[0] + 0.5 and scores[2] == 0
    assert np.allclose(scores, [model.score([t])[0] for t in texts], rtol=1e-4), "texts score alone as together"


def test_frequent_words_have_entries_of_their_own():
    vocabulary = language_model.Vocabulary([b"w%d" % i for i in range(8000)], [9] * 8000, 72_000, 8000)
    assert len(set(vocabulary.numbers([b"w%d" % i for i in range(8000)]).tolist())) == 8000


def test_pieces_equal_the_library_and_decode(spark):
    import sentencepiece
    path = vocabulary.default_path("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = ["Hello world, the  quick   foxes", " lead", "a\nb\n\nc", "日本語 naïve 𝄞", "", None, "<s> hi", " " * 3000 + "x",
             "unbroken" * 40 + "日本" * 50, "the the the", PROSE, LONG]
    pieces = piece_encoding.piece_table(spark, path)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts + texts)], "doc_id long, text string, piece string")
    encoded = piece_encoding.encode(docs, pieces)
    assert [r.ids for r in encoded.orderBy("doc_id").collect()] == [library.encode(t or "") for t in texts] * 2
    assert encoded.limit(0).count() == 0
    back = piece_encoding.decode(encoded, pieces, name="back").orderBy("doc_id").collect()
    assert [r.back for r in back] == [t or "" for t in texts] * 2
    first_byte = pieces.where("bytes = 'C3' and piece is null").first().id
    odd = spark.createDataFrame([(1, [first_byte]), (2, None), (3, [])], "doc_id int, ids array<int>")
    assert [r.text for r in piece_encoding.decode(odd, pieces).orderBy("doc_id").collect()] == ["\ufffd", "", ""]


def test_both_ways_to_join_pieces_agree(spark):
    joiner = piece_encoding.PieceJoiner(piece_encoding.piece_table(spark, vocabulary.default_path("piece_bpe_32k.model")).collect())
    rng = np.random.default_rng(8)
    words = ["".join(rng.choice(list("aeiournst▁é日Ω𝄞"), int(rng.integers(1, 40)))) for _ in range(2000)]
    assert joiner.join_all(words) == [joiner.join_long(w) for w in words]
    assert joiner.join_all([]) == [] and len(joiner.join_long("abcdefgh日" * 12_000)) > 0


def test_long_runs_of_spaces(spark, path):
    text = " " * 2_000_000 + "a"
    docs = spark.createDataFrame([(1, text), (2, "b c")], "doc_id long, text string")
    counts = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, path).collect()}
    assert counts == {1: len(library_ids(path, text)), 2: 2}
    pieces = packing.cut_into_pieces(docs, path, capacity=1 << 22).collect()
    assert {r.doc_id: r.length for r in pieces} == {i: n + 1 for i, n in counts.items()}
