"""Test HTML extraction on held-out layouts, and the linear-chain CRF against brute-force enumeration."""

import html
import re
import time
from itertools import product

import numpy as np
import pytest

from assaylake.llm import jobs
from assaylake.llm.chain_crf import ChainModel, expectations
from assaylake.llm.corpus import read_corpus_table
from assaylake.llm.extraction import (
    bootstrap_extractor,
    extract_main_text,
    train_extractor,
)
from assaylake.llm.html_blocks import parse_leaf_blocks
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    sorted_rows,
    pages,
    random_text,
    with_clashing_columns,
)

# Synthetic page layouts held out from training. The article is {title} and the paragraphs {a}, {b} and {c}.
LAYOUTS = [
    """<header><h1><a href=/>Site</a></h1><nav><a href=/a>Home</a></nav></header><div class="cookie-banner">{x}</div>
    <main><article><h1>{title}</h1><p>{a}<div class="ad-slot">{x}</div><p>{b}</p><p>{c}</p></article>
    <section id=comments><h2>2 comments</h2><article><p>{x}</p></article><article><p>{y}</p></article></section></main>
    <aside><p>{y}</p></aside><footer><p>{x}</footer>""",
    """<body class="has-sidebar"><div id=top><ul><li><a href=1>One</a><li><a href=2>Two</a></ul></div><div id=wrap>
    <div class=entryContent><h1>{title}</h1><p>{a}</p><blockquote>{b}</blockquote><ul><li>{c}</ul></div>
    <div class=sideBar><h3>About</h3><p>{y}</p></div></div>
    <form><label>Name</label><input><button>Send</button></form>""",
    """<div><a href=1>One</a> <a href=2>Two</a></div><div><h1>{title}</h1><p>{a}</p><p>{b}</p><p>{c}</p></div>
    <div><h3>Comments</h3><div><b>kim</b> wrote:<p>{x}</p></div></div><div>&copy; 2024 Example</div>""",
    """<table><tr><td><a href=1>One</a><br><a href=2>Two</a><td><h1>{title}</h1><p>{a}<p>{b}<p>{c}
    <tr><td>Copyright Example</table>""",
    """<form id=page><div class=menu><a href=1>One</a></div><div role=main><h1>{title}</h1>
    <div>{a}<br>{b}<br><br>{c}</div></div><div class=footer>{x}</div></form>""",
    """<article><header><h1>{title}</h1></header><p>{a}</p><aside>{x}</aside><p>{b}<script>ad("</p>")</script></p>
    <p hidden>{y}</p><p>{c}</p><footer><a href=t>Tag</a></footer></article>""",
]

# Harder synthetic layouts: misleading class names, related articles, a split article body, and unmarked comments.
HARD_LAYOUTS = [
    """<div class="layout with-sidebar"><article class="post tag-social category-reviews"><header class=entry-header>
    <h2>{title}</h2></header><div class=entry-content><p>{a}<p>{b}<p>{c}</div></article><aside>{y}</aside></div>""",
    """<nav><a href=1>One</a></nav><div class=story><h1>{title}</h1><p>{a}<p>{b}<p>{c}</div><div class=more>
    <article><h3><a href=1>First one</a></h3><p>{x}</article><article><h3><a href=2>Next</a></h3><p>{y}</article>""",
    """<div class=k1><a href=1>One</a> <a href=2>Two</a></div><div class=k2><h1>{title}</h1><div><p>{a}</div>
    <div class=ad>{x}</div><div><p>{b}<p>{c}</div></div><div class=k3><a href=3>Imprint</a></div>""",
    """<main><div><a href=1>One</a> &gt; <a href=2>Two</a></div><div><h1>{title}</h1><p>{a}<p>{b}<p>{c}</div>
    <div><div><a href=u>kim</a><p>{x}</div><div><a href=v>lee</a><p>{y}</div></div></main>""",
    """<header><h1>Site name</h1><nav><a href=1>One</a></nav></header><main><h2>{title}</h2><section><p>{a}</section>
    <section><p>{b}<p>{c}</section></main><footer>{x}</footer>""",
    """<div><p>{x}</p><button>Agree</button></div><div><h1>{title}</h1><p>{a}<p>{b}<p>{c}</div>
    <div><p>{y}<p>{x}<p>{y}<p>{x}<p>{y}<p>{x}<p>{y}</div>""",
]


@pytest.fixture(scope="module")
def extractor(spark, sample_dir):
    return bootstrap_extractor(read_corpus_table(spark, sample_dir, "pages"))


def filled(layout, seed):
    word_counts = {"title": 6, "a": 60, "b": 4 + seed * 9, "c": 35, "x": 14, "y": 30}
    parts = {
        name: random_text(count, (name, seed)).replace("\n", " ")
        for name, count in word_counts.items()
    }
    return layout.format(**parts), "\n".join(
        parts[name] for name in ("title", "a", "b", "c")
    )


def test_extracts_articles_from_unseen_layouts(spark, extractor):
    cases = [filled(layout, seed) for layout in LAYOUTS for seed in range(4)]
    result_df = extract_main_text(
        pages(spark, [(n, None, markup) for n, (markup, _) in enumerate(cases)]),
        extractor,
    )
    assert [row.text for row in sorted(result_df.collect())] == [
        text for _, text in cases
    ]


def test_extracts_most_articles_exactly_from_hard_layouts(spark, extractor):
    cases = [filled(layout, seed) for layout in HARD_LAYOUTS for seed in range(10)]
    result_df = extract_main_text(
        pages(spark, [(n, None, markup) for n, (markup, _) in enumerate(cases)]),
        extractor,
    )
    mismatched_ids = [
        row.page_id for row in result_df.collect() if row.text != cases[row.page_id][1]
    ]
    assert len(mismatched_ids) <= 0.1 * len(cases), mismatched_ids


def test_extracts_articles_from_sample_pages(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    html_by_id = dict(
        read_corpus_table(spark, data_dir, "pages").select("page_id", "html").collect()
    )
    actual = jobs.page_texts(spark, data_dir).collect()
    assert len(actual) == len(html_by_id)
    for page_id, _, text, n_chars in actual:
        parts = re.split(
            "<[^>]*>",
            re.search("<article>(.*)</article>", html_by_id[page_id], re.DOTALL)[1],
        )
        assert text == "\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )
        assert n_chars == len(text)


def test_handles_edge_case_pages(spark, extractor):
    paragraphs = random_text(40_000, "long").split("\n")
    cases = [
        (1, None, ""),
        (2, "", ""),
        (
            None,
            "<article><h1>A &amp;amp; B</h1><p>x\n\t<i>y</i>z&nbsp;&#x1F600;&#233;",
            "A &amp; B\nx yz 😀é",
        ),
        *[(3, "<article><h1>Twice</h1><p>The same row.", "Twice\nThe same row.")] * 2,
        (
            4,
            "<article><h1>Long</h1><p>" + "<p>".join(paragraphs),
            "\n".join(["Long", *paragraphs]),
        ),
        (
            5,
            "<div>" * 20_000 + "<article><h1>Deep</h1><p>Down here.</b></i></span>",
            "Deep\nDown here.",
        ),
        (
            6,
            "<![odd[ x ]]><article><h1>&#"
            + "9" * 5000
            + ";</h1><p>Still read.</article><a href='",
            "�\nStill read.",
        ),
    ]
    pages_df = with_clashing_columns(
        pages(spark, [(page_id, None, markup) for page_id, markup, _ in cases])
    )
    result_df = extract_main_text(
        pages_df.withColumn("text", pages_df["url"]), extractor
    )
    assert set(result_df.columns) == {"page_id", "url", "text", *CLASHING_COLUMNS}
    assert sorted_rows(result_df.select("page_id", "text").collect()) == sorted_rows(
        (page_id, text) for page_id, _, text in cases
    )


def test_training_labels_determine_extracted_text(spark):
    def make_labelled_page(seed):
        quote = random_text(20, seed)
        return (
            f"<article><p>{random_text(20, (seed, 1))}</p><blockquote>{quote}</blockquote></article>",
            quote,
        )

    labelled_df = spark.createDataFrame(
        [make_labelled_page(seed) for seed in range(30)], ["html", "text"]
    )
    quote_extractor = train_extractor(labelled_df, layouts=0)
    markup, quote = make_labelled_page("new")
    assert (
        extract_main_text(pages(spark, [(1, None, markup)]), quote_extractor)
        .first()
        .text
        == quote
    )


def test_empty_table(spark):
    empty_df = pages(spark, [])
    assert (
        extract_main_text(empty_df, bootstrap_extractor(empty_df, layouts=0)).collect()
        == []
    )


def test_parser_handles_implied_end_tags():
    _, blocks = parse_leaf_blocks(
        "<ul><li>a<li><a href=x>b</a> c</ul><p>d<div>e</div>f<title>no</title>"
    )
    actual = [(block.text, block.element.tag) for block in blocks]
    assert actual == [
        ("a", "li"),
        ("b c", "li"),
        ("d", "p"),
        ("e", "div"),
        ("f", "html"),
    ]


def test_parser_tokenizes_html_like_a_browser():
    markup = """<P title='a>b' x = "c>">1 < 2 <!-- <p>no --> &lt;b&gt; <SCRIPT>"<p>no"</Script ><svg/>end<br/>&eacute"""
    assert [block.text for block in parse_leaf_blocks(markup)[1]] == [
        "1 < 2 <b> end",
        "é",
    ]


@pytest.mark.parametrize(
    "opening",
    ["<a ", "<a b='", '<a b="c ', "<!--", "<![", "<?", "</", "<script>", "<a b= "],
)
def test_parses_unclosed_markup_in_linear_time(opening):
    start_time = time.process_time()
    assert [
        block.text for block in parse_leaf_blocks("<p>kept" + opening * 200_000)[1]
    ] == ["kept"]
    assert time.process_time() - start_time < 10


def test_viterbi_and_marginals_match_brute_force():
    rng = np.random.default_rng(3)
    for length in range(1, 8):
        scores, transitions = rng.normal(size=length), rng.normal(size=(3, 2, 2))
        edge_types = rng.integers(3, size=length)
        paths = np.array(list(product([0, 1], repeat=length)))
        path_scores = paths @ scores + transitions[
            edge_types[1:], paths[:, :-1], paths[:, 1:]
        ].sum(axis=1)
        model = ChainModel(
            {str(i): score for i, score in enumerate(scores)}, transitions.tolist()
        )
        assert (
            model.viterbi([[str(i)] for i in range(length)], edge_types)
            == paths[path_scores.argmax()].tolist()
        )

        path_probs = np.exp(path_scores) / np.exp(path_scores).sum()
        transition_counts = np.zeros((3, 2, 2))
        for path, prob in zip(paths, path_probs):
            np.add.at(transition_counts, (edge_types[1:], path[:-1], path[1:]), prob)
        actual = expectations(
            np.tile(scores, 2),
            transitions,
            np.tile(edge_types, 2),
            np.array([length, length]),
        )
        assert actual[0] == pytest.approx(np.tile(path_probs @ paths, 2)) and actual[
            1
        ] == pytest.approx(2 * transition_counts)
