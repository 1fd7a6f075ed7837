"""Tests that full articles are extracted from synthetic HTML pages, without boilerplate."""

from __future__ import annotations

import html
import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyfold.llm.extraction import (
    extract_main_text,
    extract_host,
    select_content_paths,
)
from tallyfold.llm.jobs import main_texts
from tallyfold.llm.page_layout import Layout
from tests.llm.support import CONFLICTING_COLUMN_NAMES, LONG_TEXT, generate_text, table
from tests.support import multiset, collect_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"
MENU_HTML = "".join(f"<li><a href=/{n}>Section {n}</a>" for n in range(9))
FILLER_HTML = f"<p>{generate_text(1, 300)}</p>"
OPENING = generate_text(2, 40)
ENDING = generate_text(3, 30)
ARTICLE_HTML = f"<h1>Title</h1><p>{OPENING}</p><p>{ENDING}</p>"


def extract_single_page(page: str | None) -> str:
    return Layout(page).extract()


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<article><p>a &amp;lt; &#x263A;&nbsp; b\n<i>c</i>d<p><b>e<br>f",
            "a &lt; ☺ b cd\ne\nf",
        ),
        (
            "<title>t</title><script>'<p>x</p>'</script><!-- <p>y --><p title='a>b'>z 1 < 2",
            "z 1 < 2",
        ),
        (
            "<main>a<script>x</script>b <span hidden><span>x</span>y</span>c</main>",
            "ab c",
        ),
        (
            "<article><ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e</table>f",
            "a\nb\nc\nd\ne\nf",
        ),
        (
            "<header><h1>Site</h1></header><article><header><h1>T</h1></header>a</article>",
            "T\na",
        ),
        (
            "<article>a<div class='top-ad'>x</div><form><p>y</form>b<footer>z</footer></article>",
            "a\nb",
        ),
        (
            "<article><p>a <span class=sponsored>x</span>b<p class=notice>y<p>c</article>",
            "a b\nc",
        ),
        (
            f"<div class=post><p>a<ul>{MENU_HTML}</ul></div><div id=comments>{FILLER_HTML}</div>",
            "a",
        ),
        (
            f"<div class=post>a b</div><div id=comments><article>{FILLER_HTML}</article></div>",
            "a b",
        ),
        (
            f"<div class='has-sidebar'><article class=tag-social>a</article><aside>{FILLER_HTML}",
            "a",
        ),
        (
            f"<form><nav>{MENU_HTML}</nav><div class=content><p>a</p></div><footer>x</footer></form>",
            "a",
        ),
        (f"<nav>{MENU_HTML}</nav><article></article><footer><p>x</p></footer>", ""),
        (
            f"<article><h1>T</h1>a<section><article>{FILLER_HTML}</article></section>",
            "T\na",
        ),
        (
            f"<div><h1>Site</h1></div><div>{'<p>a b' * 3}</div><div><p>x<p>y</div>",
            "a b\na b\na b",
        ),
        ("plain </div> words <![endif]>", "plain words"),
        (f"a&#{'9' * 5000};b", "a\N{REPLACEMENT CHARACTER}b"),
    ],
)
def test_extracts_main_text_from_single_page(page, expected):
    assert extract_single_page(page) == expected


@pytest.mark.parametrize(
    "page",
    [
        f"<div class='layout sidebar-right'><div class=post>{ARTICLE_HTML}</div><div id=sidebar>x</div>",
        f"<div class=content-sidebar-wrap><div>{ARTICLE_HTML}</div><aside>x</aside></div><div>y</div>",
        f"<div class=nav-open><article class='post comments-open'>{ARTICLE_HTML}</article></div>",
        f"<form><div>{ARTICLE_HTML}</div></form>",
        f"<main><header><h1>Title</h1></header><p>{OPENING}<p>{ENDING}</main>",
        f"<div class=text><h1>Title</h1>{OPENING}</div><div>x</div><div class=text>{ENDING}</div>",
        f"<div>{ARTICLE_HTML}</div><div><div>{FILLER_HTML}</div></div>",
        f"<div>{ARTICLE_HTML}</div><div><h3>3 Comments</h3>{FILLER_HTML * 9}</div>",
        f"<div>{ARTICLE_HTML}</div><div class=sidebar><div class=text>{FILLER_HTML * 9}</div></div>",
        f"<article>{ARTICLE_HTML}<section><h3>Kommentare (2)</h3><div>{FILLER_HTML}</div></section></article>",
        f"<article><div>Advertisement<p>x</div>{ARTICLE_HTML}<div itemprop=comment>{FILLER_HTML}</article>",
    ],
    ids=lambda page: page[:40],
)
def test_extracts_same_article_from_different_layouts(page):
    assert extract_single_page(page) == f"Title\n{OPENING}\n{ENDING}"


def make_boilerplate_like_cases(seed: int) -> list[tuple[str, list[str]]]:
    """Return (HTML, expected blocks) pairs whose ids, classes or structure resemble boilerplate."""
    a = generate_text(seed, 40)
    b = generate_text(-seed, 30)
    slugs = ["chocolate-chip-cookies", "side-dishes", "christmas-menu", "cookies"]
    titled = [f"<article class=post id={slug}>" for slug in slugs] + [
        "<div class='post menu'>"
    ]
    untitled = [
        "<article class='post topic-social-media'>",
        "<div class='content tone-comment'>",
    ]
    sections = [
        f"<section id={slug}>"
        for slug in ("side-effects", "social-history", "related-work")
    ]
    cells = "".join(f"<td><a href=/{cell}>{cell}</a>" for cell in f"xy{seed}")
    entries = f"<article><h2>One</h2><p>{a}</article><article class=post><h2>Two</h2>{seed}</article>"
    make_content_div = "<div class=entry-content><p>{}<p>end</div>".format
    inline_boilerplate = "<a class=share href=/>Share</a> <span class=cookie-notice>We use cookies</span>"
    return [
        *[
            (f"{tag}<h1>T</h1><p>{a}<p>{b}", ["T", a, b])
            for tag in [*titled, "<div class=social>"]
        ],
        *[(f"{tag}<p>{a}<p>{b}", [a, b]) for tag in untitled],
        *[(f"<article><p>{b}</p>{tag}<p>{a}", [b, a]) for tag in sections],
        (f"<article><p>{a}<div id=a-menu><h2>A menu</h2>{b}", [a, "A menu", b]),
        (f"<article><p>{a}<table class=data><tr>{cells}</table>", [a, *f"xy{seed}"]),
        (f"<article>{entries}", ["One", a, "Two", str(seed)]),
        (
            f"{make_content_div(a)}<div class=ad>x</div>{make_content_div(b)}",
            [a, "end", b, "end"],
        ),
        (
            f"<article><p>{a} {inline_boilerplate}<p><span class=comment>{b}</span>",
            [a, b],
        ),
        (
            f"<article>{a}<div id=disqus-comments>{b}</div><div class=comment-by-bo>{b}",
            [a],
        ),
    ]


@pytest.mark.parametrize(
    ("page", "blocks"),
    make_boilerplate_like_cases(1),
    ids=range(len(make_boilerplate_like_cases(1))),
)
def test_keeps_content_that_resembles_boilerplate(page, blocks):
    assert extract_single_page(f"<nav>{MENU_HTML}</nav>{page}") == "\n".join(blocks)


def test_host_voting_keeps_content_that_resembles_boilerplate(frame):
    host_cases = [
        (f"{host}.example", *case)
        for n in range(1, 7)
        for host, case in enumerate(make_boilerplate_like_cases(n))
    ]
    result_df = extract_main_text(
        frame(PAGES_SCHEMA, *[(n, *row[:2]) for n, row in enumerate(host_cases)])
    )
    expected = [(n, "\n".join(row[2])) for n, row in enumerate(host_cases)]
    assert collect_rows(result_df, "page_id", "text") == multiset(*expected)


def test_host_voting_handles_page_specific_ids_and_classes(frame):
    def make_page_row(n: int, topic: str, num_words: int) -> tuple:
        article = (
            f"<div class='post {topic}'><p>{generate_text(n, num_words)}<p>end</div>"
        )
        return (
            n,
            "a.example",
            f"<div id={topic}x>{article}</div><div><p>{generate_text(0, 30)}<p>x</div>",
        )

    rows = [make_page_row(n, generate_text(n, 1), 90) for n in range(1, 9)]
    rows += [make_page_row(9, "cookies", 90), make_page_row(10, "brief", 3)]
    assert all(
        extract_single_page(row[2]).startswith(generate_text(0, 30))
        for row in rows[-2:]
    )
    assert collect_rows(
        extract_main_text(frame(PAGES_SCHEMA, *rows)), "text"
    ) == multiset(
        *[[f"{generate_text(n, 90 if n < 10 else 3)}\nend"] for n in range(1, 11)]
    )


def test_selected_paths_match_reference_vote_count_over_all_candidates(frame):
    rng = random.Random(4)
    votes = Counter()
    appearances = Counter()
    pages = []
    class_names = [f"k{n}" for n in range(14)]
    for _ in range(60):
        best, *others = dict.fromkeys(
            [rng.choice(class_names[:5]), *rng.sample(class_names, 12)]
        )
        votes.update([best])
        appearances.update([best, *others])
        sizes = [*((name, 2) for name in others), (best, 400)]
        pages.append(
            "".join(
                f"<div class={name}><p>{generate_text(0, n)}<p>x</div>"
                for name, n in sizes
            )
        )
    paths = {
        name: Layout(f"<div class={name}><p>a<p>b").ballot()[0].path
        for name in class_names
    }
    expected = sorted(
        (n / (appearances[name] + 1), paths[name])
        for name, n in votes.items()
        if n >= 12
    )
    (selected,) = select_content_paths(
        frame(PAGES_SCHEMA, *[(0, "a.example", page) for page in pages]), 0.2
    ).collect()
    assert 1 < len(expected) < 5 and len(selected.paths) == 2 * len(expected)
    assert selected.paths[: len(expected)] == [path for _, path in reversed(expected)]
    assert sum(not candidate.is_loose for candidate in Layout(pages[0]).ballot()) > 12


def test_keeps_headings_and_table_cells_with_boilerplate_keywords():
    page = (
        "<article><h2>Comments</h2><h2 id=social-history>a</h2><h2 class=section-header>b</h2>"
        "<section><header><h3>c</h3></header><table><tr><th>Replies</table></section></article>"
    )
    assert extract_single_page(page) == "Comments\na\nb\nc\nReplies"


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div </div> > < <li> <td> <table> <svg> </svg> <a </a> href= hidden x &# ; "
            "<!-- --> <![ <? <script> </script> <br/> ' </> <span </span> class=ad <h1>".split()
        )
    )
)
def test_malformed_html_yields_trimmed_non_empty_lines(fragments):
    text = extract_single_page(" ".join(fragments))
    assert all(
        line == " ".join(line.split()) != "" for line in text.split("\n") if text
    )


def test_host_voting_selects_article_over_longer_comments(frame, as_if_large):
    def make_page(n: int, num_words: int, template: str = "k1") -> str:
        article = (
            f"<div class='{template} item-{n}'><p>{generate_text(n, num_words)}</div>"
        )
        return f"<div><ul>{MENU_HTML}</ul></div>{article}<div class=k2><p>{generate_text(99, 30)}</div>"

    rows = [(n, f"https://a.example/{n}", make_page(n, 200)) for n in range(8)]
    rows += [(n, f"https://a.example/{n}", make_page(n, 200, "k3")) for n in (8, 9)]
    rows += [
        (10, "HTTP://A.example:80/", make_page(10, 5)),
        (11, "//a.example", make_page(11, 5, "k3")),
    ]
    rows += [
        (12, "a.example/", make_page(12, 0)),
        (13, "a.example", "<main>other layout</main>"),
    ]
    rows += [(14, "https://b.example/", make_page(14, 5))]
    actual = extract_main_text(frame(PAGES_SCHEMA, *rows)).orderBy("page_id").collect()
    assert [row.text for row in actual] == [
        *[generate_text(n, 200) for n in range(10)],
        *[
            generate_text(10, 5),
            generate_text(11, 5),
            "",
            "other layout",
            generate_text(99, 30),
        ],
    ]


def test_removes_site_wide_notices_and_ads(frame):
    def make_page(n: int) -> str:
        return (
            f"<div><div><h1>Title {n}</h1><h2 class=k1>Summary</h2><p class=k2>{generate_text(n, 40)}"
            f"<div class=k3>Become a member</div><div class=k4><a href=/>Offer {n}</a></div>"
            f"<p>The end</div><div><p>{generate_text(-n, 9)}<p>{generate_text(100 + n, 9)}</div></div>"
        )

    rows = [(n, "a.example", make_page(n)) for n in range(5)] + [
        (5, "b.example", make_page(5))
    ] * 5
    articles = [
        f"Title {n}\nSummary\n{generate_text(n, 40)}\nThe end" for n in range(5)
    ]
    # Detecting repeated boilerplate requires distinct articles, not duplicates of one page.
    articles += [
        f"Title 5\nSummary\n{generate_text(5, 40)}\nBecome a member\nThe end"
    ] * 5
    assert collect_rows(
        extract_main_text(frame(PAGES_SCHEMA, *rows)), "text"
    ) == multiset(*zip(articles))


def test_extracts_host_from_url(frame):
    urls = [
        "https://user:pw@Www.A.example:8080/x?y@z",
        "a.example#top",
        "http://[::1]/",
        "/x",
        None,
    ]
    actual = (
        frame("url string", *[(url,) for url in urls])
        .select(extract_host("url"))
        .collect()
    )
    assert [row[0] for row in actual] == [
        "www.a.example",
        "a.example",
        "[::1]",
        None,
        None,
    ]


def test_handles_edge_case_pages(frame, with_clashes):
    cases = [
        ((1, "https://a.example/", None), ""),
        ((2, "https://a.example/", ""), ""),
        ((None, None, "<article>no address</article>"), "no address"),
        ((3, "not a url", f"<article><p>{LONG_TEXT}</article>"), LONG_TEXT),
        ((4, "https://b.example/", "<div>" * 20_000 + "deep"), "deep"),
        *[
            (
                (5, "https://c.example/", "<main id=a>one</main><main id=b>two</main>"),
                "one",
            )
        ]
        * 2,
    ]
    result_df = extract_main_text(
        with_clashes(frame(PAGES_SCHEMA, *[row for row, _ in cases]))
    )
    assert collect_rows(result_df) == multiset(
        *[(*row, *CONFLICTING_COLUMN_NAMES, text) for row, text in cases]
    )
    assert extract_main_text(frame(PAGES_SCHEMA)).collect() == []


def test_job_extracts_article_from_each_sample_page(spark, corpus):
    def extract_expected_text(page: str) -> str:
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.S)[1]
        )
        return "\n".join(
            " ".join(html.unescape(b).split()) for b in blocks if b.strip()
        )

    expected = [
        (p.page_id, p.url, extract_expected_text(p.html))
        for p in table(corpus, "pages").itertuples()
    ]
    assert collect_rows(main_texts(spark, corpus)) == multiset(
        *[(*row, len(row[2])) for row in expected]
    )
