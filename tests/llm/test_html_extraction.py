"""Tests for HTML article extraction. All pages, ads and reader comments are synthetic."""

import re
from collections import Counter
from functools import reduce

import pytest

from staymart.llm.html_extraction import (
    extract_article_text,
    extract_articles,
    infer_wrappers,
)
from staymart.llm.html_tree import parse_page
from staymart.llm.wrappers import (
    MAX_NODES,
    Term,
    Wrapper,
    infer_pattern,
    generalize,
    iter_path_hashes,
)
from tests.llm.made_up import CONFLICTING_COLUMNS, sort_rows, prose, table

LAYOUTS = {
    "marked": """<!DOCTYPE html><html><head><title>{noise}</title><script>s = "</p>{noise}"</script></head><body>
        <header><h1>Site</h1></header><nav>{menu}</nav><div class="cookie-notice">{noise}</div>
        <main><article><h1>{title}</h1>{body}<div class="ad">{noise}</div><form>{noise}</form></article>
        <section id="comments"><article><p>{noise}</p></article></section></main>
        <aside><article>{noise}</article></aside><footer>{noise}</footer></body></html>""",
    "unmarked": """<div class="q1"><div class="qa">{menu}</div><div class="qb">{noise}</div>
        <div class="qc"><h1>{title}</h1>{body}<p>Tell a friend about us.</p></div>
        <div class="qd">{remarks}</div></div><div class="qe">All rights are reserved by the site.</div>""",
    "nameless": "<div>{menu}</div><div><h1>{title}</h1><div>{body}</div></div><div>{remarks}</div><div>{noise}</div>",
    "table": """<form><table><tr><td>Welcome to the site<tr><td>{menu}<td><h1>{title}</h1>{body}<td>{noise}
        </table></form>""",
    "untitled": """<form><nav>{menu}</nav><div class="qa">{noise}</div><div class="qb"><h2>{title}</h2>{body}</div>
        <div class="qc">{remarks}{remarks}{remarks}</div></form>""",
    "named": """<div class="content-sidebar-wrap"><article><div class="entry-header"><h1>{title}</h1>{noise}</div>
        <div class="entry-content">{body}</div></article><div class="qa">{noise} {noise} {noise}</div></div>""",
    "split": """<div class="page with-sidebar"><div class="top"><h1>{title}</h1></div><div class="text">{body}</div>
        <div class="sideBar widget">{noise}</div></div>""",
}


def page(rng, layout):
    """Generate a page in the given layout and return its HTML and expected article text."""
    title = prose(rng, 5)
    paragraphs = [prose(rng, rng.randrange(1, 60)) for _ in range(rng.randrange(1, 7))]
    templates = [
        "<p>{}</p>",
        "<p><b>{}<br>",
        "<h2>{}</h2>",
        "<ul><li>{}</ul>",
        "<blockquote><p>{}</blockquote>",
    ]
    html = LAYOUTS[layout].format(
        title=title,
        body="".join(rng.choice(templates).format(text) for text in paragraphs),
        noise=prose(rng, 15),
        menu="<ul>"
        + "".join(
            f"<li><a href=/x>{prose(rng, 2)}</a>" for _ in range(rng.randrange(2, 6))
        )
        + "</ul>",
        remarks="".join(
            f"<div><b>Reader</b><p>{prose(rng, 30)}</p></div>"
            for _ in range(rng.randrange(8))
        ),
    )
    return html, " ".join([title, *paragraphs])


def make_page_with_unique_ids(rng):
    """Return the HTML and expected article text of a page with unique heading IDs and a unique ad class."""
    title = prose(rng, 5)
    sections = [(prose(rng, 4), prose(rng, 30)) for _ in range(3)]
    body = "".join(
        f'<h2 id="{heading.replace(" ", "-")}">{heading}</h2><p>{text}</p>'
        for heading, text in sections
    )
    html = f"""<div class="qb">{prose(rng, 8)}</div><div class="qc"><h1>{title}</h1>{body}
        <p>Tell a friend about us.</p><div class="ad {title.replace(" ", "-")}">Buy this</div></div>"""
    return html, " ".join([title, *(text for section in sections for text in section)])


def as_regex(pattern):
    def format_term(term):
        return term.kind + ("", "?", "+", "*")[term.is_optional + 2 * term.is_repeated]

    return "".join(
        f"(?:{''.join(map(format_term, group))}){'+' * (len(group) > 1)}"
        for group in pattern
    )


def test_mismatches_become_optional_terms_and_repeated_groups():
    def infer_regex(*pages):
        return as_regex(
            reduce(generalize, (infer_pattern(map(Term, kinds)) for kinds in pages))
        ).replace("?:", "")

    assert infer_regex("hpf", "hapf", "hpppf") == "(h)(a?)(p+)(f)"
    assert infer_regex("htdf", "htdtdtdf") == "(h)(td)+(f)"
    assert infer_regex("tdtd", "tdxtd") == "(tdx?)+"


def test_inferred_pattern_matches_all_input_sequences(rng):
    for _ in range(2000):
        pages = ["".join(rng.choices("abcde", k=rng.randrange(6))) for _ in range(4)]
        patterns = [infer_pattern(map(Term, kinds)) for kinds in pages]
        pattern = generalize(generalize(*patterns[:2]), generalize(*patterns[2:]))
        assert all(re.fullmatch(as_regex(pattern), kinds) for kinds in pages), (
            pages,
            as_regex(pattern),
        )


def test_independent_wrappers_merge_and_size_stays_bounded():
    left, right = (
        Wrapper.of(parse_page(html))
        for html in ("<nav>a</nav><p>b<p>c", "<p>d</p><footer>e</footer>")
    )
    left.merge(Wrapper.from_json(right.to_json()))
    assert (left.pages, left.expression()) == (2, "nav? p(#text)+ footer?")
    class_names = [
        str(i).translate(str.maketrans("0123456789", "qwzxyjkvbf"))
        for i in range(MAX_NODES)
    ]
    wide_page = parse_page(
        "<main>" + "".join(f"<p class={name}>w" for name in class_names)
    )
    wrapper = Wrapper()
    wrapper.learn(wide_page, shared=set(iter_path_hashes(parse_page("<main>"))))
    assert wrapper.expression() == "main" and extract_article_text(
        wide_page, wrapper
    ) == " ".join("w" * MAX_NODES)


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("plain \t text, 1 < 2", "plain text, 1 < 2"),
        (
            "<P title='a>b'>un<B>bro</b>ken<br/>a&amp;lt;b &#233;&#x41;&nbsp;&copy;</P>",
            "unbroken a&lt;b éA\u00a0©",
        ),
        (
            "<p>a<!-- <p>no --><style>p{}</style><span class=ad>no <span>no</span> no</span> b<p hidden>no",
            "a b",
        ),
        (
            "<article><header><h1>Title</h1><p>by nobody</header><p>see <a href=x>this</a></article>",
            "Title see this",
        ),
        (
            "<h1>a</h1><div class=part><p>the longest</div><div class=part><h2>b</h2></div><div>no",
            "a the longest b",
        ),
        ("<article><p>open<script>never closed", "open"),
        ("<nav><a href=x>only a menu</a></nav>", ""),
        ("<div>" * 5000 + "deep" + "</div>" * 5000, "deep"),
        ("<p>end" + "<a <a b='" * 20_000, "end"),
        ("&#" + "9" * 5000 + ";", "\ufffd"),
    ],
    ids=range(10),
)
def test_extracts_text_with_single_page_wrapper(html, text):
    assert extract_article_text(parse_page(html), Wrapper.of(parse_page(html))) == text


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_extracts_articles_from_every_layout(spark, settings, rng, broadcast_limit):
    cases = [
        (f"https://{layout}.example/{i}", *page(rng, layout))
        for layout in LAYOUTS
        for i in range(40)
    ]
    cases += [
        ("//me@MIXED.example:80/", *page(rng, layout))
        for layout in ("marked", "unmarked")
        for _ in range(20)
    ]
    cases += [("http://copies.example/", *page(rng, "marked"))] * 9
    long_text = prose(rng, 100_000)
    cases += [
        (None, *page(rng, "marked")),
        ("no url", f"<p>{long_text}", long_text),
        ("//marked.example", None, ""),
    ]
    rng.shuffle(cases)
    rows = [(page_id or None, *case) for page_id, case in enumerate(cases)]
    pages = table(
        spark, "page_id url html", rows, [*CONFLICTING_COLUMNS, "text", "wrapper"]
    )
    with settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        wrappers = infer_wrappers(pages)
        actual = extract_articles(pages, wrappers).collect()
    assert sort_rows(actual) == sort_rows(
        (page_id, url, text, len(text)) for page_id, url, _, text in rows
    )
    assert sorted(row.pages for row in wrappers.collect()) == [
        9,
        *[40] * (len(LAYOUTS) + 1),
    ]


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_hosts_above_and_below_node_limit_extract_same_text(
    spark, settings, rng, broadcast_limit
):
    cases = [make_page_with_unique_ids(rng) for _ in range(700)]
    # A rare layout's template can only be detected by aggregating pages across all tasks.
    rare = [
        (f"<div class=qr><p>{text}<p>Printed on paper.</div>", text)
        for text in (prose(rng, 20) for _ in range(4))
    ]
    large_cases = [rare[0], *cases[:350], rare[1], *cases[350:], *rare[2:]]
    all_cases = [("//large.example", *case) for case in large_cases] + [
        ("//small.example", *case) for case in cases[:20] + rare
    ]
    rows = [(page_id, *case) for page_id, case in enumerate(all_cases)]
    pages = table(spark, "page_id url html", rows)
    with settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        wrappers = infer_wrappers(pages)
        text_by_page_id = dict(
            extract_articles(pages, wrappers).select("page_id", "text").collect()
        )
    assert sum(text_by_page_id[page_id] == text for page_id, _, _, text in rows) == len(
        rows
    )
    wrapper_by_host = {
        row.host: Wrapper.from_json(row.wrapper) for row in wrappers.collect()
    }
    assert (
        wrapper_by_host["large.example"].pages == len(large_cases)
        and wrapper_by_host["large.example"].size() < 20
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_pruning_single_page_paths_preserves_extracted_text(rng, layout):
    def maybe_add_id(tag_match):
        return (
            f"{tag_match[0]} id={''.join(rng.choices('qwzxyjk', k=12))}"
            if rng.random() < 0.2
            else tag_match[0]
        )

    pages = [
        parse_page(re.sub(r"<(?:div|h2|p|ul|td)\b", maybe_add_id, page(rng, layout)[0]))
        for _ in range(60)
    ]
    counts = Counter(
        path_hash for tree in pages for path_hash in set(iter_path_hashes(tree))
    )
    shared_paths, full, pruned = (
        {path_hash for path_hash, count in counts.items() if count > 1},
        Wrapper(),
        Wrapper(),
    )
    for tree in pages:
        full.learn(tree)
        pruned.learn(tree, shared_paths)
    pruned = Wrapper.from_json(pruned.to_json())
    assert pruned.size() == len(shared_paths) < full.size()
    assert [extract_article_text(tree, pruned) for tree in pages] == [
        extract_article_text(tree, full) for tree in pages
    ]


def test_empty_input_returns_no_rows(spark):
    assert extract_articles(table(spark, "page_id url html", [])).collect() == []
