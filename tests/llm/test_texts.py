"""Language, quality, tokens and page texts; all sample texts are made up for the tests."""

import os
import random
import zlib

import numpy as np
import pytest
import sentencepiece

from kharcha.llm import language, pieces, quality, wrappers

WORDS = {"en": "the of and to in is that it was for".split(), "de": "der die und das nicht mit ist auf ein zu".split()}


def texts_of(lang, count, seed):
    pick = random.Random(seed)
    return [" ".join(pick.choices(WORDS[lang], k=pick.randrange(5, 60))) for _ in range(count)]


def test_language_of_held_out_texts(documents):
    texts = [(t, lang) for lang in WORDS for t in texts_of(lang, 200, lang)]
    odd = [(5000, None, "en"), (5001, "", "en"), (5002, "12 !?", "de"), (5003, "the and of " * 90_000, "en"), (None, "der und die", None)]
    docs = documents([(i, *t) for i, t in enumerate(texts)] + odd)
    found = {r.doc_id: r for r in language.identify(docs).collect()}
    held = [i for i in range(400) if zlib.crc32(str(i).encode()) % 5 == 0]
    assert all(found[i].held_out == (i in held) for i in range(400))
    assert sum(found[i].lang_pred == texts[i][1] for i in held) >= 0.97 * len(held)
    assert [found[i].lang_pred for i in (5000, 5001, 5002, 5003, None)] == ["und", "und", "und", "en", "de"]
    assert all(0 <= r.score <= 1 for r in found.values())
    assert language.with_known_language(docs).columns == docs.columns
    assert language.with_known_language(docs).count() == 402
    assert language.identify(docs.where("false")).count() == 0


def test_repeated_documents_count_once_in_the_sample(documents, monkeypatch):
    monkeypatch.setattr(language, "LanguageModel", lambda texts, langs: list(zip(texts, langs)))
    rows = [(i, f"number {'x' * i}", "en" if i % 2 else "de") for i in range(40)]
    learned = language.fit(documents(rows * 10), sample=5)
    assert len(learned) == len(set(learned)) == 10
    assert set(learned) <= {r[1:] for r in rows}


def test_quality_sorts_good_poor_and_toxic(spark, documents):
    pick = random.Random(3)
    rows, rated = [], []
    for i in range(900):
        words = pick.choices(WORDS["en"] + WORDS["de"], k=40)
        toxic, good = i % 5 == 0, i % 3 > 0
        words = words if good else [w + "$$$" for w in words]
        rows.append((i, " ".join(words[:20] + ["vilest"] * toxic + words[20:])))
        rated.append((i, int(good), int(toxic)))
    docs = documents(rows + [(None, None), (901, "")])
    labels = spark.createDataFrame(rated + [(None, 1, 1), (901, None, 0)], "doc_id long, quality int, toxic int")
    found = {r.doc_id: r for r in quality.grade_documents(docs, labels).collect()}
    assert len(found) == 902
    held = [(i, g, t) for i, g, t in rated if found[i].held_out]
    assert sum(found[i].keep == bool(g and not t) for i, g, t in held) >= 0.97 * len(held)
    assert all(r.p_not_toxic >= r.p_good for r in found.values())
    assert quality.grade_documents(docs, labels.where("false")).count() == 902


def test_pieces_equal_the_library():
    model = pieces.read_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    own = pieces.PieceCodec(model)
    pick = random.Random(6)
    vocabulary = [library.id_to_piece(i) for i in range(300, 32_000)]
    texts = ["", " ", "  a  b\n\tc ", "▁x", "<s>hi</s>", "a\x00b 😀 é", " " * 40, "x" * 5000]
    texts += ["".join(pick.choices(vocabulary, k=pick.randrange(1, 9))).replace("▁", " ") for _ in range(5000)]
    texts += ["".join(pick.choices("etaoin  shrdlu.,1", k=pick.randrange(40))) for _ in range(5000)]
    for text in texts:
        ids = library.encode(text, add_bos=True, add_eos=True)
        found = own.encode(text)
        assert np.frombuffer(found, "<u4").tolist() == ids, text
        assert own.decode(found) == library.decode(ids)


def test_encoded_table(documents):
    docs = documents([(1, "two words"), (1, "two words"), (None, None)])
    found = pieces.encode_documents(docs, pieces.read_model())
    assert sorted((r.doc_id or 0, r.decoded) for r in found.collect()) == [(0, ""), (1, "two words"), (1, "two words")]
    assert os.path.basename(pieces.MODEL_FILE) == pieces.MODEL_FILE


def page(body, extra=""):
    return (
        "<html><head><title>t</title><script>var t='</p>';</script></head><body><nav><a href=/>Home</a></nav>"
        f"<div class='site'><div class=top>Our paper</div><div class='story'><h2>Head</h2>{body}<p>Read on in our app</p></div>"
        f"<div class='comments'><p>First!</p></div></div>{extra}<footer>&copy; us</footer></body></html>"
    )


def test_names_inside_an_article_drop_no_text():
    parts = {
        '<h2 id="related-work">Related work</h2>': "Related work", '<h2 id="cookies">Baking cookies</h2>': "Baking cookies",
        '<section id="share-prices">Prices</section>': "Prices", '<p class="notice-period">A month</p>': "A month",
        '<section id="comments">First!</section>': None, '<div class="box related">More to read</div>': None, '<div class="share">Send</div>': None,
    }
    page = wrappers.Page(f'<div class="site-menu">Home</div><article><p>{"Long text. " * 20}</p>{"".join(parts)}</article>')
    assert [text for _, text in page.blocks][1:] == [text for text in parts.values() if text]


def test_page_texts(spark):
    pick = random.Random(8)
    bodies = [f"<p>{' '.join(pick.choices(WORDS['en'], k=60))}<p>Fish &amp;\n <b>chi</b>ps<br>{i}" for i in range(12)]
    rows = [(i, f"https://a.example/{i}", page(b)) for i, b in enumerate(bodies)]
    rows += [(50, None, page("<p>alone")), (51, "https://b.example/", None), (52, "not a url", "plain <form>x</form> text"), (0, rows[0][1], rows[0][2])]
    found = wrappers.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    text = {r.page_id: r.text for r in found}
    assert len(found) == len(rows)
    for i, body in enumerate(bodies):
        words = body.split("<p>")[1]
        assert text[i] == f"{words} Fish & chips {i}"
    assert text[50] == "Our paper Head alone Read on in our app"
    assert (text[51], text[52]) == ("", "plain text")
    assert all(r.n_chars == len(r.text) for r in found)


@pytest.mark.parametrize("html", [
    "<html><head><title>t</title><body><nav>Home</nav><p>{}</p></body></html>",
    "<title>t</title><head><meta charset=utf-8><p>{}</p>",
    "<body><form action=/><nav>Home</nav><div>{}</div><input><button>Go</button></form></body>",
    "<div class='content no-sidebar'><article><p>{}</p></article><div class=sidebar>Links</div></div>",
    "<article><div class='with-sidebar'><p>{}</p></div><div class=comments>First!</div></article>",
    "<div class='ad'>Buy many more of these than there are words in the article</div><article><p>{}</p></article>",
])
def test_marks_around_the_content_leave_its_text(html):
    assert wrappers.main_text(html.format("Fish and chips are back")) == "Fish and chips are back"


@pytest.mark.parametrize("html", [
    "<article><h1>Head {0}</h1><div class=lead>Lead {0}</div><div class=body><p>{1}</p></div></article>",
    "<div><h1>Head {0}</h1><p>Lead {0}</p></div><article><p>{1}</p></article>",
])
@pytest.mark.parametrize("count", [1, 8])
def test_headline_and_lead_stay(html, count):
    bodies = [" ".join(texts_of("en", 20, i)) for i in range(count)]
    pages = [f"<body><div>Our paper</div>{html.format(i, b)}</body>" for i, b in enumerate(bodies)]
    content, template = wrappers.induce(pages)
    ours = "Our paper " if count == 1 else ""
    for i, body in enumerate(bodies):
        assert wrappers.main_text(pages[i], content, frozenset(template)) == f"{ours}Head {i} Lead {i} {body}"


def test_copies_of_one_article_are_no_template():
    body = " ".join(texts_of("en", 3, 1))
    pages = [f"<script>var n={i}</script><nav>Menu {i}</nav><div>Offer {i}</div><article><p>{body}</p></article>" for i in range(8)]
    content, template = wrappers.induce(pages)
    assert all(body in wrappers.main_text(p, content, frozenset(template)) for p in pages)


def most_aligned(a, b):
    """Simple tree matching as it is defined, for small trees."""
    if a.label != b.label:
        return 0
    best = [[0] * (len(b.nodes) + 1) for _ in range(len(a.nodes) + 1)]
    for i, x in enumerate(a.nodes):
        for j, y in enumerate(b.nodes):
            best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + most_aligned(x, y))
    return best[-1][-1] + 1


def random_tree(pick, depth=4):
    if not depth:
        return "<p>" + pick.choice("abc")
    return "".join(
        f"<{tag}>{random_tree(pick, depth - 1)}</{tag}>" if tag != "p" else "<p>" + pick.choice("abc")
        for tag in pick.choices(["div", "section", "p", "h2"], k=pick.randrange(5))
    )


def test_tree_matching_aligns_in_order():
    a = wrappers.Page("<div><ul><li>1<li>2</ul><p>x</p></div>").root
    b = wrappers.Page("<div><p>y</p><ul><li>1</ul><p>z</p></div>").root
    pairs = list(wrappers.TreeMatching().align(a, b))
    assert len(pairs) == 5
    assert {(x.label, x.text.strip(), y.text.strip()) for x, y in pairs if x.text} in ({("li.", "1", "1"), ("p.", "x", "z")}, {("li.", "2", "1"), ("p.", "x", "z")})


def test_tree_matching_aligns_the_most_nodes():
    pick, matching = random.Random(4), wrappers.TreeMatching()
    for _ in range(400):
        a, b = (wrappers.Page(random_tree(pick)).root for _ in range(2))
        pairs = list(matching.align(a, b))
        assert len(pairs) == most_aligned(a, b)
        assert len({id(x) for x, _ in pairs}) == len({id(y) for _, y in pairs}) == len(pairs)
        partner = {id(x): y for x, y in pairs}
        for x, y in pairs:
            assert x.label == y.label
            places = [y.nodes.index(partner[id(n)]) for n in x.nodes if id(n) in partner]
            assert places == sorted(places)


def test_very_long_pages_are_aligned():
    def long_page(i):
        pick = random.Random(i)
        blocks = (f"<{tag}>{i} {j}</{tag}>" for j, tag in enumerate(pick.choices(["p", "p", "h2"], k=5000)))
        return f"<article>{''.join(blocks)}<p>Read on in our app</article>"

    content, template = wrappers.induce([long_page(i) for i in range(4)])
    assert content.endswith("article.") and len(template) == 1
