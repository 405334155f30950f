import os
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from schemadrift.llm import html_text, language, merge_dropout, quality

PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
SCHEMA = "doc_id long, text string, lang string, bucket int, value string, ids string"


def prose(rng, syllables, n):
    return " ".join("".join(rng.choices(syllables, k=rng.randrange(1, 4))) for _ in range(n))


def documents(spark, rows):
    return spark.createDataFrame([(i, t, lang, 1, "clash", "clash") for i, t, lang in rows], SCHEMA)


SYLLABLES = {"aa": ["ta", "re", "shi"], "bb": ["gro", "un", "ß"], "cc": ["ые", "то", "да"]}
ODD = [(9000, None, "aa"), (9001, "", None), (9002, "12 - 3 !!", "bb"), (None, "tare shita re", None), (9003, "A", None)]


def test_languages_of_held_out_texts(spark):
    rng = random.Random(1)
    rows = [(i, prose(rng, SYLLABLES[lang], rng.choice([6, 300])), lang) for i, lang in enumerate(list(SYLLABLES) * 60)]
    model = language.fit_languages(documents(spark, rows[:90] + ODD))
    got = {r.doc_id: r for r in language.predict_languages(documents(spark, rows + ODD), model).collect()}
    assert np.mean([got[i].lang_pred == lang for i, _, lang in rows[90:]]) > 0.97
    assert [got[i].lang_pred for i in (9000, 9001, 9002, None)] == ["und", "und", "und", "aa"]
    assert got[9003].lang_pred in SYLLABLES
    assert all(0 <= r.score <= 1 for r in got.values())
    alone = language.predict_languages(documents(spark, [rows[100]]), model).first()
    assert (alone.lang_pred, alone.score) == (got[100].lang_pred, got[100].score)


def test_a_single_letter_alone_has_a_language():
    model = language.LanguageFilter.build({"aa": language.ngrams(["a", "b"])[0]})
    assert model.predict(["a"])[0] == model.predict(["a", "b"])[0][:1] == ["aa"]


def test_languages_without_labels(spark):
    none = documents(spark, [])
    assert language.predict_languages(documents(spark, ODD), language.fit_languages(none)).where("lang_pred <> 'und'").count() == 0
    assert language.predict_languages(none, language.fit_languages(none)).collect() == []


def test_masks_return_every_language_of_an_ngram():
    hashes = np.random.default_rng(3).integers(0, 1 << 63, 50_000).astype(np.uint64)
    grams = {"aa": hashes[:500], "bb": hashes[250:900]}
    model = language.LanguageFilter.build(grams, bits=12)
    for bit, name in enumerate(model.languages):
        assert (model.languages_of(grams[name])[:, 0] >> bit & 1).all()
    other = hashes[1000:]
    assert np.allclose([(model.languages_of(other)[:, 0] >> b & 1).mean() for b in (0, 1)], model.false, atol=0.01)


def test_quality_keeps_good_and_rejects_bad(spark):
    rng = random.Random(2)
    good = [(i, prose(rng, SYLLABLES["aa"], rng.choice([5, 200])).capitalize() + ".", None) for i in range(400)]
    bad = [(i, " ".join([prose(rng, SYLLABLES["aa"], 1).upper() + "!!"] * 60), None) for i in range(400, 460)]
    labels = spark.createDataFrame([(i, int(i < 400)) for i in range(0, 460, 2)] + [(None, 1), (7777, 1)], "doc_id long, quality int")
    got = quality.select_by_quality(documents(spark, good + bad + ODD), labels).collect()
    assert len(got) == len(good + bad + ODD)
    kept = {r.doc_id: r.kept for r in got}
    assert all(kept[i] for i in range(400)) and not any(kept[i] for i in range(400, 460))
    assert kept[9000] and kept[9001]
    assert quality.select_by_quality(documents(spark, []), labels).collect() == []
    assert quality.select_by_quality(documents(spark, good), labels.limit(0)).where("kept").count() == 400


def test_kth_largest_equals_sorting(spark):
    values = [float(np.float32(x)) for x in np.random.default_rng(1).standard_cauchy(3000)] + [0.5] * 40
    table = spark.createDataFrame([(v,) for v in values], "v double")
    for k in (1, 7, 1500, 3040):
        assert quality.kth_largest(table, "v", k) == sorted(values, reverse=True)[k - 1]


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="header-fixed">
<nav><ul><li><a href=x>Home</a><li><a>News, more news.</a></ul></nav><div class="cookie-notice">We use cookies, as all do.</div>
<article><h1>Head&nbsp;line</h1><p><b>First&amp; best</b>, said
 they.<br>Yes<p>Short.<script>var a="</p>";</script><div class="share">Tell others</div><ul><li>One<li>Two</ul>
<section id="comments"><p>Great article, I liked it, really, very much.</p></section></article>
<aside><p>Other things to read, with commas, and dots.</p></aside><footer>&copy; us</footer></body></html>"""


def test_slashes_in_class_names_do_not_hide_the_article():
    long, short = "A long paragraph, with marks, and words. " * 20, "A shorter one, with marks. " * 8
    page = f'<body><div class="w-1/2"><article><p>{long}</p><p>{short}</p></article></div></body>'
    assert html_text.main_text(page) == f"{long.strip()}\n{short.strip()}"


@pytest.mark.parametrize("wrap", ['div class="has-sidebar"', 'div id="content-sidebar-wrap"', "form"])
def test_names_on_an_element_around_the_article_are_ignored(wrap):
    text = "A paragraph, with marks, and words. " * 8
    page = f'<body><{wrap}><nav><a>Home</a></nav><div><p>{text}</p><p>{text}</p></div><div class="sidebar">Tags</div></{wrap.split()[0]}></body>'
    assert html_text.main_text(page) == f"{text.strip()}\n{text.strip()}"


def test_a_discussion_longer_than_the_article_is_left_out():
    text = "A paragraph, with marks, and words. " * 8
    page = f'<body><article><p>{text}</p></article><div class="comments"><p>{text}</p><p>{text}</p></div></body>'
    assert html_text.main_text(page) == text.strip()


@pytest.mark.parametrize("head", ["<header>{}</header>", '<div class="entry-header">{}</div>', "{}"])
def test_an_article_keeps_its_own_title(head):
    text = "A paragraph, with marks, and words. " * 8
    title = head.format("<h1>The title</h1>")
    page = f'<body><header><h1>A site</h1></header><div class="header">Sign in</div><article>{title}<p>{text}</p><p>{text}</p></article></body>'
    assert html_text.main_text(page) == f"The title\n{text.strip()}\n{text.strip()}"
    # Without an <article>, a header of the page stays out and one of the entry stays.
    page = f'<body><header><h1>A site</h1></header><div><div class="entry-header"><h1>The title</h1></div><p>{text}</p><p>{text}</p></div></body>'
    assert html_text.main_text(page) == f"The title\n{text.strip()}\n{text.strip()}"


@pytest.mark.parametrize("part", ["<b>x.", "<b ", '<a x="', "<div><b>a,</div>", "<script ", "</i><b>", "<!-- ", "</b <!", "<p><b></p></i>"])
def test_broken_and_deep_pages_take_little_time(part):
    page = part * (1_000_000 // len(part))
    before = time.process_time()
    text = html_text.main_text(page)
    assert time.process_time() - before < 20  # 2 seconds or so; hours if time grew with the square
    assert set(text) <= set("x.a,\n ")


def test_sections_of_unequal_length_are_one_article():
    long, short = ("A paragraph, with marks, and words. " * n for n in (25, 4))
    menu = "<ul>" + "<li><a>Another page</a></li>" * 9 + "</ul>"
    longs, shorts = f"<p>{long}</p>" * 3, f"<p>{short}</p>" * 3
    page = f"<body>{menu}<div><section id=a>{longs}</section><section id=b>{shorts}</section></div></body>"
    assert html_text.main_text(page).split("\n") == [long.strip()] * 3 + [short.strip()] * 3
    page = f"<body><div><p class=lead>{long}</p>{shorts}</div></body>"
    assert html_text.main_text(page).split("\n") == [long.strip()] + [short.strip()] * 3



def test_main_text_of_pages(spark):
    rows = [(1, PAGE, "u"), (2, None, "u"), (3, "", "u"), (4, "a < b &lt; c", None), (None, "<p>x</p><p>y", "u"), (5, "<nav>menu</nav>", "u"), (5, "<div <p <!-- ", "u")]
    pages = spark.createDataFrame([(*r, "clash") for r in rows], "page_id long, html string, url string, text string")
    got = [(r.page_id, r.text) for r in html_text.extract_main_text(pages).collect()]
    assert got[0] == (1, "Head line\nFirst& best, said they. Yes\nShort.\nOne\nTwo")
    assert got[1:6] == [(2, ""), (3, ""), (4, "a < b < c"), (None, "x\ny"), (5, "")]
    assert html_text.extract_main_text(pages.limit(0)).collect() == []


ODD_TEXTS = ["", " ", "  a  b ", "\t\n x", "日本 語", "😀 é́", "\x00a\r", "x" * 700 + " y", "ÊÊ Ŵx", "a b a b"]


def encode(encoder, texts):
    ids, ends = encoder.encode_all(texts)
    return [part.tobytes() for part in np.split(ids, ends[:-1])]


def test_pieces_without_dropout_are_the_models_own():
    own, mine = SentencePieceProcessor(model_file=PIECES), merge_dropout.DropoutEncoder(PIECES, 0.0, 0)
    for text, ids in zip(ODD_TEXTS, encode(mine, ODD_TEXTS)):
        assert np.frombuffer(ids, "<i4").tolist() == own.encode(text)


@pytest.mark.parametrize("dropout", [0.0, 0.2, 1.0])
def test_merging_many_words_equals_merging_one(dropout):
    rng, encoder = random.Random(3), merge_dropout.DropoutEncoder(PIECES, dropout, 9)
    encoder.encode_all([prose(rng, ["the", "ing", "Ê", "o", "n", "qu"], 500)] + ODD_TEXTS)
    bits = lambda skipped: iter([i for i in range(64) if skipped >> i & 1])
    kept = list(encoder.kept_ways())
    assert all(ids == encoder.ids(word, bits(skipped)) for word, skipped, ids in kept)
    assert len(kept) > 100 and any(skipped for _, skipped, _ in kept) == (dropout > 0)


def test_a_word_is_split_in_different_ways_within_one_run():
    encoder = merge_dropout.DropoutEncoder(PIECES, 0.1, 1)
    texts = ["the nothing " * 400, "nothing"]
    whole, other = encode(encoder, texts)
    assert encode(encoder, texts) == [whole, other]
    assert encoder.decode_all(np.frombuffer(whole + other, "<i4"), np.array([len(whole), len(whole + other)]) // 4).to_pylist() == texts
    own = len(encode(merge_dropout.DropoutEncoder(PIECES, 0.0, 1), texts)[0])
    assert own < len(whole) < 2 * own
    assert len({ids for word, _, ids in encoder.kept_ways() if word == "▁nothing"}) > 3


@pytest.mark.parametrize("dropout", [0.05, 0.3])
def test_the_share_of_skipped_candidates_is_the_dropout(dropout):
    encoder = merge_dropout.DropoutEncoder(PIECES, dropout, 2)
    met = skipped = 0
    for key in merge_dropout.mixed(np.arange(1, 8001, dtype=np.uint64)):
        skips = [s for s, _ in zip(encoder.skips(key), range(60))]
        _, n = encoder.word("▁misunderstanding", iter(skips))
        met, skipped = met + n, skipped + sum(s < n for s in skips)
    assert abs(skipped / met - dropout) < 0.05 * dropout


def test_words_are_split_where_their_places_skip():
    # Batches and caches give what each place alone gives, in short and in very long words.
    encoder, text = merge_dropout.DropoutEncoder(PIECES, 0.2, 3), " ".join(["understanding", "x", "of", "ununderstandable" * 9] * 50)
    key = np.uint64(merge_dropout.xxh3_64_intdigest(text.encode(), 3))
    keys = merge_dropout.mixed(key + np.arange(200, dtype=np.uint64) * merge_dropout.MIX)
    alone = [encoder.ids("▁" + word, encoder.skips(k)) for word, k in zip(text.split(), keys)]
    assert encode(encoder, [text]) == [b"".join(alone)]


def test_kept_words_stay_within_their_limit(monkeypatch):
    monkeypatch.setattr(merge_dropout, "MOST_CACHED", 1 << 20)
    encoder = merge_dropout.DropoutEncoder(PIECES, 0.1, 1)
    for i in range(60):  # lines without spaces are single words
        encoder.encode_all([" ".join(f"{'字' * 200}{i}-{j}" for j in range(20))])
        assert sum(len(ids) + 2 * len(word) for word, _, ids in encoder.kept_ways()) < 2 << 20


def test_dropout_round_trip_and_seeds(spark):
    rng = random.Random(5)
    rows = [(i, t, None) for i, t in enumerate(ODD_TEXTS + ["▁ mark ▁▁x"] + [prose(rng, ["the", "ing", "er"], 80) for _ in range(40)])]
    docs = documents(spark, rows + [(None, "no id", None), (500, None, None), (1, "again", None)])
    found = {}
    for seed in (1, 2):
        encoded = merge_dropout.encode_texts(docs, PIECES, 0.2, seed)
        texts = merge_dropout.decode_texts(encoded, PIECES).collect()
        assert sorted((r.doc_id or -1, r.text) for r in texts) == sorted((r.doc_id or -1, r.text or "") for r in docs.collect())
        assert sorted(r.ids for r in texts) == sorted(r.ids for r in encoded.collect())
        found[seed] = [r.ids for r in encoded.where("doc_id > 15").orderBy("doc_id").collect()]
    assert sum(a != b for a, b in zip(found[1], found[2])) > 30
    assert merge_dropout.encode_texts(docs.where(F.lit(False)), PIECES).collect() == []
