"""Classifiers on documents held out of learning, mixing rates against their targets, and the text of pages."""

import random
import time

import pytest

from cadenza.llm.page_text import Page, main_text
from cadenza.llm.quality_rules import apply_rules, document_statistics, fit_rules
from cadenza.llm.source_mixing import label_domains, mixing_rates
from cadenza.llm.subword_classifier import fit_quality, score_quality


@pytest.fixture(scope="module")
def labelled(spark):
    """Prose and shouted symbols, made up for the test, with their labels; every third label is withheld."""
    draw, rows = random.Random(4), []
    for i in range(240):
        words = ["".join(draw.choice("aeinorst") for _ in range(draw.randrange(2, 9))) for _ in range(80)]
        rows.append((i, " ".join(words) if i % 4 else " ".join(w.upper() + "!!" for w in words), int(i % 4 > 0), 0))
    docs = spark.createDataFrame([r[:2] for r in rows] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q, t) for i, _, q, t in rows if i % 3] + [(900, None, None)], "doc_id long, quality int, toxic int")
    return docs, labels, {i: q for i, _, q, _ in rows if i % 3 == 0}


def test_quality_of_documents_held_out(labelled):
    docs, labels, wanted = labelled
    found = {r["doc_id"]: r["score"] for r in score_quality(docs, fit_quality(docs, labels)).collect()}
    assert len(found) == 242 and all((found[i] >= 0.5) == bool(q) for i, q in wanted.items())
    statistics = document_statistics(docs)
    found = {r["doc_id"]: r["score"] for r in apply_rules(statistics, fit_rules(statistics, labels)).collect()}
    assert len(found) == 242 and all((found[i] >= 0.5) == bool(q) for i, q in wanted.items())


def test_a_score_depends_on_the_text_alone(spark, labelled):
    docs, labels, _ = labelled
    model = fit_quality(docs, labels)
    texts = ["good text", "alpha", "zebra zebra", "", None, "é", "zebra", "alpha beta", "go"]
    alone = {t: score_quality(spark.createDataFrame([(0, t)], "doc_id long, text string"), model).first()["score"] for t in texts}
    for order in (texts, texts[::-1], texts * 3):
        for parts in (1, 3):
            table = spark.createDataFrame(list(enumerate(order)), "doc_id long, text string").repartition(parts)
            assert all(r["score"] == alone[order[r["doc_id"]]] for r in score_quality(table, model).collect())


def test_models_without_labels_or_documents(labelled):
    docs, labels, _ = labelled
    none = labels.where("false")
    assert {r["score"] for r in score_quality(docs, fit_quality(docs, none)).collect()} == {0.5}
    assert {r["rate"] for r in mixing_rates(docs, label_domains(none)).collect()} == {1.0}
    assert mixing_rates(docs.where("false"), label_domains(labels)).count() == 0


def test_expected_tokens_meet_the_targets(labelled):
    docs, labels, _ = labelled
    rows = mixing_rates(docs, label_domains(labels), {"clean": 0.9, "poor": 0.1}).collect()
    total = sum(r["tokens"] for r in rows)
    share = sum(r["tokens"] * r["rate"] * r["domains"]["poor"] for r in rows) / total
    assert len(rows) == 242 and share == pytest.approx(0.1, abs=0.002) and min(r["rate"] for r in rows) >= 0


def test_pages_lose_what_their_site_repeats(spark):
    box = "<div>Join our  club today</div>"
    page = lambda i: f"<html><head><title>T</title></head><body><nav>Menu</nav>{box}<p>Story {i} &amp;\n <b>mo</b>re<p>End {i}<script>x = '</p>'</script><footer>F</footer>"
    rows = [(i, f"https://site.example/{i}", page(i), "old") for i in range(40)]
    rows += [(100, "http://other.example/", f"<body>{box}Rest</body>", ""), (101, None, None, ""), (102, None, "", ""), (103, "http://other.example/a", '<article>Main <div class="comments">no</div>text</article><aside>no</aside>', "")]
    found = {r["page_id"]: r["text"] for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()}
    assert all(found[i] == f"Story {i} & more End {i}" for i in range(40))
    assert (found[100], found[101], found[102], found[103]) == ("Join our club today Rest", "", "", "Main text")


def test_templates_of_part_of_a_site_and_of_small_sites_go(spark):
    menu, notice, quote = "<div><ul><li>Shop<li>Help</ul></div>", "<p>Prices may change.</p>", "<p>To be or not to be.</p>"
    rows = [(i, f"https://large.example/{i}", f"<body>{menu * (i % 5 == 0)}<p>Item {i}</p>{notice * (i % 2)}") for i in range(60)]
    rows += [(100 + i, f"https://small.example/{i}", f"<body>{menu}<p>Item {i}</p>{notice}") for i in range(4)]
    rows += [(200 + i, f"https://essays.example/{i}", f"<article><p>Essay {i}</p>{quote * (i % 2)}</article>") for i in range(60)]
    found = {r["page_id"]: r["text"] for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(found[i] == f"Item {i}" for i in range(60)) and all(found[100 + i] == f"Item {i}" for i in range(4))
    assert all(found[200 + i] == f"Essay {i}" + " To be or not to be." * (i % 2) for i in range(60))


def test_articles_stay_whatever_wraps_them(spark):
    pages = {
        '<body class="has-sidebar"><div class="content no-sidebar"><p>One <span class="share">shared</span> word.</p></div><div class="main-nav">Menu</div></body>': "One shared word.",
        '<div id="page" class="site header-fixed"><div class="site-header">Brand</div><p>The story itself.</p></div>': "The story itself.",
        '<div class="widget"><article><header><h1>Headline</h1></header><p>Text.</p><header>By A</header></article></div>': "Headline Text.",
        '<form action="/"><div class="menu">Menu</div><p>All of this page stands in a form.</p></form>': "All of this page stands in a form.",
        "<nav>Only a menu</nav>": "",
    }
    table = spark.createDataFrame([(i, f"https://site{i}.example/", html) for i, html in enumerate(pages)], "page_id long, url string, html string")
    for limit in (100, -1):
        assert [r["text"] for r in main_text(table, limit).orderBy("page_id").collect()] == list(pages.values())
    assert main_text(table.where("false")).count() == 0


def test_deeply_nested_pages_take_time_in_proportion():
    times = []
    for depth in (4_000, 16_000):
        page, start = Page("<div>x" * depth), time.process_time()
        assert len({h for h, _, _ in page.subtrees()}) == depth
        times.append(time.process_time() - start)
    assert times[1] < 12 * max(times[0], 0.02)
