"""Extract the main text of web pages with a conditional random field over their leaf blocks."""

from collections.abc import Sequence
from difflib import SequenceMatcher
from functools import partial
from itertools import compress

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length

from assaylake.llm.chain_crf import Chain, ChainModel, fit_chain_model
from assaylake.llm.corpus import bounded_sample
from assaylake.llm.html_features import EDGE_KINDS, Page
from assaylake.llm.page_layouts import generate_synthetic_pages
from assaylake.llm.texts import map_texts, sanitize_text

MAX_PAGES = 300
MAX_PAGE_BYTES = 200_000
NUM_SYNTHETIC_LAYOUTS = 1200


def train_extractor(
    labelled: DataFrame,
    max_pages: int = MAX_PAGES,
    max_page_bytes: int = MAX_PAGE_BYTES,
    layouts: int = NUM_SYNTHETIC_LAYOUTS,
) -> ChainModel:
    """Train an extractor on pages with ``html`` and the expected ``text``, one block per line.

    Samples by hash up to ``max_pages`` pages of at most ``max_page_bytes`` each. The sample is augmented with
    ``layouts`` synthetic pages built from the same articles; see :mod:`page_layouts`. Nulls are treated as empty.
    """
    pages = labelled.select(
        sanitize_text("html").alias("html"), sanitize_text().alias("text")
    )
    sample = bounded_sample(
        pages.filter(octet_length("html") <= max_page_bytes), max_pages, "html"
    )
    return _fit_extractor(sample.collect(), layouts)


def bootstrap_extractor(
    pages: DataFrame,
    max_pages: int = MAX_PAGES,
    max_page_bytes: int = MAX_PAGE_BYTES,
    layouts: int = NUM_SYNTHETIC_LAYOUTS,
) -> ChainModel:
    """Train like :func:`train_extractor`, deriving labels from the pages' own ``article`` or ``main`` tags."""
    tagged_pages = pages.select(sanitize_text("html").alias("html")).filter(
        col("html").rlike(r"(?i)<(article|main)\b")
    )
    sample = bounded_sample(
        tagged_pages.filter(octet_length("html") <= max_page_bytes), max_pages, "html"
    )
    labelled = [
        (row.html, _extract_tagged_article(Page(row.html))) for row in sample.collect()
    ]
    return _fit_extractor([(html, text) for html, text in labelled if text], layouts)


def extract_main_text(pages: DataFrame, extractor: ChainModel) -> DataFrame:
    """Replace the ``html`` column with ``text``: the article's blocks in document order, one per line.

    Character references are decoded, and whitespace within a block is collapsed; ``br`` ends a block. The whole page
    is parsed, however long or malformed its markup. A null page, or one without an article, yields empty text. All
    rows and other columns are preserved, except that an existing ``text`` column is overwritten.
    """
    return pages.withColumn(
        "text", map_texts(partial(_extract_text_batch, extractor), "string", "html")
    ).drop("html")


def _extract_text_batch(extractor: ChainModel, markup: pa.Array) -> pa.Array:
    pages = map(Page, markup.to_pylist())
    return pa.array(
        [
            _join_selected_blocks(
                page, extractor.viterbi(page.features(), page.edges())
            )
            for page in pages
        ],
        pa.string(),
    )


def _join_selected_blocks(page: Page, labels: Sequence[bool]) -> str:
    return "\n".join(block.text for block in compress(page.blocks, labels))


def _extract_tagged_article(page: Page) -> str:
    """Return the headline's section without boilerplate, or an empty string if it is not tagged as the article."""
    excluded = [
        not ancestry.below_section
        or ancestry.is_furniture
        or "inner article" in ancestry.tags
        for ancestry in page.ancestries
    ]
    labels = [
        block is page.headline or not is_excluded
        for block, is_excluded in zip(page.blocks, excluded)
    ]
    is_tagged = all(
        ancestry.tags & {"article", "main"}
        for ancestry in compress(page.ancestries, labels)
    )
    return (
        _join_selected_blocks(page, labels)
        if is_tagged and page.landmarks_agree
        else ""
    )


def _fit_extractor(examples: Sequence[tuple[str, str]], layouts: int) -> ChainModel:
    synthetic = generate_synthetic_pages(
        [text.splitlines() for _, text in examples], layouts
    )
    return fit_chain_model(
        [_build_labelled_chain(html, text) for html, text in [*examples, *synthetic]],
        EDGE_KINDS,
    )


def _build_labelled_chain(html: str, text: str) -> Chain:
    page = Page(html)
    labels = [False] * len(page.blocks)
    lines = [" ".join(line.split()) for line in text.splitlines()]
    matcher = SequenceMatcher(
        None, [block.text for block in page.blocks], lines, autojunk=False
    )
    for start, _, size in matcher.get_matching_blocks():
        labels[start : start + size] = [True] * size
    return Chain(page.features(), page.edges(), labels)
