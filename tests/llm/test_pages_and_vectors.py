"""Page and vector operators on small made-up tables, odd rows included."""

from __future__ import annotations

import numpy as np

from feedlake.llm import maintext, neighbours, veclinks, warc


def test_archives_round_trip(spark, scratch):
    pages = [(1, "http://a/1", "<p>café</p>"), (2, "http://a/2", None), (3, None, "x\r\n\r\nWARC/1.1\r\n\r\ny"), (4, "http://a/4", "<p>café</p>"), (5, "u", "")]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch}/warc")
    captures = warc.assemble_captures(warc.read_records(spark, f"{scratch}/warc")).collect()
    found = {int(bytes(c.metadata.payload).split()[1]): c for c in captures}
    assert {i: bytes(c.response.payload).decode() for i, c in found.items()} == {i: h or "" for i, _, h in pages}
    assert {i: c.response.type for i, c in found.items()} == {1: "revisit", 2: "revisit", 3: "response", 4: "response", 5: "response"}
    assert found[1].response.refers_to == found[4].record_id and found[3].request is not None


def test_main_text_by_template(spark):
    page = (
        "<html><body class=x><div class=menu>Home <a>News</a></div><div><h1>T{0}</h1><p>One &amp; two{0}<p>a<b>b</b>\n c<br>d"
        "<script>var s='</p>';</script></div><div>short</div><footer>foot</footer></body></html>"
    )
    rows = [(i, f"http://h.example/{i}", page.format(i)) for i in range(6)] + [(6, None, None), (7, "http://i.example/", "plain")]
    texts = {r.page_id: r.text for r in maintext.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert texts == {i: f"T{i} One & two{i} ab c d" for i in range(6)} | {6: "", 7: "plain"}


def _main_texts(spark, pages):
    rows = [(i, f"http://h.example/{i}", page) for i, page in enumerate(pages)]
    found = maintext.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r.text for r in sorted(found, key=lambda r: r.page_id)]


def test_main_text_keeps_all_parts_side_by_side(spark):
    section = "<section><p>Part {0} of page {1} tells a story.</p></section>"
    pages = ["<html><body><h1>Title {1}</h1><div class=content>".replace("{1}", str(i)) + "".join(section.format(k, i) for k in range(3 if i % 3 == 0 else 1)) + "</div></body></html>" for i in range(9)]
    assert _main_texts(spark, pages) == [" ".join([f"Title {i}", *(f"Part {k} of page {i} tells a story." for k in range(3 if i % 3 == 0 else 1))]) for i in range(9)]


def test_main_text_survives_names_that_hint_at_asides(spark):
    page = (
        "<html class='has-sidebar'><body><form><div class='content-with-sidebar'><div class='flex hidden lg:block'><h1>Title {0}</h1><p>Page {0} has a long enough story to tell.</p>"
        "{1}</div></div><div class='sidebar'>Also read {0}</div></form></body></html>"
    )
    own = "<h2 id='related-work'>Related work</h2><section id='social-policy'><p>On policy.</p></section>"
    texts = _main_texts(spark, [page.format(i, own if i == 2 else "") for i in range(6)])
    assert texts == [f"Title {i} Page {i} has a long enough story to tell." + " Related work On policy." * (i == 2) for i in range(6)]


def test_main_text_without_comments_and_adverts_on_any_host(spark):
    """Made-up pages, each alone on its host."""
    long = "words " * 200
    pages = [
        ("<article><p>Story one.</p><div class='promo big'>Buy!</div><p>Its end.</p><div class='comments'><p>" + long + "</p></div></article>", "Story one. Its end."),
        ("<body><article><p>Short.</p></article><div class='advert'>" + long + "</div></body>", "Short."),
        ("<article><p>On policy.</p><section id='comments-on-tax'><p>Tax.</p></section></article>", "On policy. Tax."),
        ("<body><div class='comment'><p>First post.</p></div><div class='comment'><p>Second post.</p></div></body>", "First post. Second post."),
    ]
    frame = spark.createDataFrame([(i, f"https://host{i}.example/a", html) for i, (html, _) in enumerate(pages)], "page_id long, url string, html string")
    assert [r.text for r in maintext.extract_main_text(frame).orderBy("page_id").collect()] == [text for _, text in pages]


def test_main_text_without_repeated_notices(spark):
    page = "<html><body><div><p>Story {0} begins here.</p><p>Read all our stories for free today.</p><div>Join us</div><p>Story {0} ends.</p></div></body></html>"
    assert _main_texts(spark, [page.format(i) for i in range(6)]) == [f"Story {i} begins here. Story {i} ends." for i in range(6)]
    copies = "<html><body><p>The same story at another address.</p><p>It goes on for some time.</p><p>And it has an end too.</p><p>And here is a last word.</p><p>Seen {0}</p></body></html>"
    assert all("The same story" in text and "a last word" in text for text in _main_texts(spark, [copies.format(i) for i in range(4)]))


def test_templates_are_described_by_what_most_pages_hold(spark, monkeypatch):
    describe = maintext._describe_template

    def limited(slot_share):
        run = describe(slot_share)

        def checked(group):
            assert group.num_rows < 10
            return run(group)

        return checked

    monkeypatch.setattr(maintext, "_describe_template", limited)
    name = lambda i: chr(97 + i % 26) + chr(97 + i // 26)
    pages = [f"<html><body><h2 id='about-{name(i)}'>About {name(i)}</h2><p>Text {i}</p></body></html>" for i in range(60)]
    assert _main_texts(spark, pages) == [f"About {name(i)} Text {i}" for i in range(60)]


def _vectors(spark):
    pick = np.random.default_rng(2)
    base = pick.standard_normal((300, 20))
    base[100:160] = base[5] * 3 + pick.standard_normal((60, 20)) * 0.25
    base[200] = base[201]
    rows = [(i, v.tolist()) for i, v in enumerate(base)]
    odd = [None, [0.0] * 20, [float("nan")] * 20, [None] * 20, [float("inf")] * 20]
    return base, spark.createDataFrame(rows + [(500 + i, v) for i, v in enumerate(odd)], "id long, v array<double>")


def test_links_equal_brute_force_in_many_cells(spark, monkeypatch):
    monkeypatch.setattr(veclinks, "BLOCK_VECTORS", 40)
    base, table = _vectors(spark)
    unit = base / np.linalg.norm(base, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.95) & ~np.eye(len(base), dtype=bool)
    label = np.arange(len(base))
    for _ in range(len(base)):
        label = np.minimum(label, np.where(linked, label, len(base)).min(1))
    rows = {r.id: r for r in veclinks.link_vectors(table, "id", "v").collect()}
    assert [(rows[i].n_links, rows[i].component_id) for i in range(300)] == list(zip(linked.sum(1).tolist(), label.tolist()))
    assert all(rows[i].n_links == 0 and rows[i].kept for i in range(500, 505))


def test_only_vectors_with_possible_partners_are_copied(spark, monkeypatch):
    monkeypatch.setattr(veclinks, "BLOCK_VECTORS", 50)
    pick = np.random.default_rng(4)
    base = pick.standard_normal((3000, 64))
    base[2000:2100] = base[:100] + pick.standard_normal((100, 64)) * 0.2
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(base)], "id long, vector array<double>")
    assert veclinks._gathered(veclinks._met(table, 0.95)).count() < len(base)
    rows = {r.id: r for r in veclinks.link_vectors(table, "id", "vector").collect()}
    assert len(rows) == 3000 and {i for i, r in rows.items() if r.n_links == 1} == {*range(100), *range(2000, 2100)}
    assert all(rows[2000 + i].component_id == i for i in range(100))


def test_links_of_vectors_of_few_dimensions(spark, monkeypatch):
    monkeypatch.setattr(veclinks, "BLOCK_VECTORS", 100)
    for width in (2, 3):
        base = np.random.default_rng(width).standard_normal((250, width))
        unit = base / np.linalg.norm(base, axis=1, keepdims=True)
        table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(base)], "id long, vector array<double>")
        found = {r.id: r.n_links for r in veclinks.link_vectors(table, "id", "vector").collect()}
        assert [found[i] for i in range(250)] == ((unit @ unit.T >= 0.95).sum(1) - 1).tolist()


def test_nearest_reach_the_true_ones(spark):
    base, table = _vectors(spark)
    found = neighbours.nearest(table, table.where("id % 10 = 0"), "id", "v", k=5).collect()
    products = base @ base.T
    np.fill_diagonal(products, -np.inf)
    hits = sum(r.id in np.argsort(-products[r.query_id])[:5] for r in found)
    assert len(found) == 30 * 5 and hits >= 0.9 * len(found)
    assert all(abs(r.score - products[r.query_id, r.id]) < 1e-9 for r in found)
