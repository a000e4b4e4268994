"""Extract the main text of web pages by two passes of rules over their blocks.

The first pass decides what it can from a block alone: its length, link density and stop-word density. The
second gives each undecided block the label of its nearest decided neighbours. The scheme is that of
Pomikálek, "Removing Boilerplate and Duplicate Content from Web Corpora" (2011). Since adverts, notices and
comments read like prose, the markup is heard too. Python only cuts the page into blocks; both passes are
expressions on that array, so pages are never shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.batches import batch_udf
from tillwise.llm.expressions import expand_struct, bind, matches
from tillwise.llm.html_blocks import FURNITURE, HEADINGS, UNMARKED, cut_blocks
from tillwise.llm.stop_words import ALL_STOP_WORDS

BLOCKS_TYPE = pa.list_(
    pa.struct(
        {
            "text": pa.string(),
            "link_chars": pa.int32(),
            "tag": pa.string(),
            "region": pa.int32(),
        }
    )
)
PROSE_TAGS = sorted(HEADINGS | {"blockquote", "p", "pre"})

# A likely block needs one good neighbour to be kept, and a short one needs two.
GOOD, BAD, LIKELY, SHORT = "G", "B", "l", "s"


@dataclass(frozen=True)
class BlockRules:
    """Thresholds of the first pass. Link density is a share of characters, stop-word density one of words."""

    short_chars: int = 70
    long_chars: int = 200
    low_stop_density: float = 0.1
    high_stop_density: float = 0.2
    low_link_density: float = 0.25
    high_link_density: float = 0.7
    stop_words: Sequence[str] = ALL_STOP_WORDS


def _classify_block(block: Column, in_article: Column, rules: BlockRules) -> Column:
    """A block's label from its own figures. In an article, only links can make a block bad."""
    tokens = F.split(F.lower(block["text"]), " ")
    stop_density = bind(
        tokens,
        lambda t: F.size(F.filter(t, lambda word: word.isin(*rules.stop_words)))
        / F.size(t),
    )

    def label(length: Column, stops: Column) -> Column:
        links = block["link_chars"] / length
        few_links = links <= rules.low_link_density
        return (
            F.when(block["region"] == FURNITURE, BAD)
            .when(in_article & (block["tag"] == "h1"), GOOD)
            .when(links > rules.high_link_density, BAD)
            .when(
                few_links
                & (length >= rules.long_chars)
                & (stops >= rules.high_stop_density),
                GOOD,
            )
            .when(in_article, LIKELY)
            .when(block["text"].contains("©"), BAD)
            .when(few_links & block["tag"].isin(*PROSE_TAGS), LIKELY)
            .when(
                few_links
                & (length >= rules.short_chars)
                & (stops >= rules.low_stop_density),
                LIKELY,
            )
            .otherwise(SHORT)
        )

    return bind(
        F.length(block["text"]),
        lambda length: bind(stop_density, lambda stops: label(length, stops)),
    )


def _classify_in_context(labels: Column, edge: Column) -> Column:
    """Whether each block is kept. Beyond both ends stands a block labelled ``edge``."""

    def settle(runs: Column) -> Column:
        def inherit(run: Column, i: Column) -> Column:
            before, after = (
                F.coalesce(F.get(runs, i + step), edge) == GOOD for step in (-1, 1)
            )
            return F.transform(
                F.split(run, ""),
                lambda own: (own == GOOD)
                | ((own == LIKELY) & (before | after))
                | ((own == SHORT) & before & after),
            )

        return F.flatten(F.transform(runs, inherit))

    # Every decided block is a run by itself, so the runs next to an undecided one are its nearest decided blocks.
    return bind(matches(F.concat_ws("", labels), f"[{LIKELY}{SHORT}]+|."), settle)


def _promote_fallback_blocks(labels: Column, blocks: Column) -> Column:
    """On a page without a good block, the longest likely ones become good."""
    lengths = F.zip_with(
        labels,
        blocks,
        lambda label, block: F.when(label == LIKELY, F.length(block["text"])),
    )
    promoted = bind(
        F.array_max(lengths),
        lambda longest: F.zip_with(
            labels,
            lengths,
            lambda label, n: F.when(n == longest, GOOD).otherwise(label),
        ),
    )
    return F.when(F.array_contains(labels, GOOD), labels).otherwise(promoted)


def _select_article_blocks(blocks: Column) -> Column:
    """The blocks that the markup calls the article, or null unless they hold a headline or much of the prose."""

    def prose(some: Column) -> Column:
        wanted = F.filter(some, lambda block: block["region"] != FURNITURE)
        return F.aggregate(
            wanted,
            F.lit(0),
            lambda n, block: n + F.length(block["text"]) - block["link_chars"],
        )

    def if_credible(marked: Column) -> Column:
        has_headline = F.exists(marked, lambda block: block["tag"] == "h1")
        return F.when(has_headline | (prose(marked) > prose(blocks) / 4), marked)

    innermost = F.greatest(F.array_max(blocks["region"]), F.lit(UNMARKED + 1))
    return bind(
        innermost,
        lambda region: bind(
            F.filter(blocks, lambda b: b["region"] == region), if_credible
        ),
    )


def _build_main_text(blocks: Column, in_article: Column, rules: BlockRules) -> Column:
    labels = F.transform(
        blocks, lambda block: _classify_block(block, in_article, rules)
    )
    anchored = bind(labels, lambda found: _promote_fallback_blocks(found, blocks))
    kept = _classify_in_context(anchored, F.when(in_article, GOOD).otherwise(BAD))
    return F.concat_ws(
        "\n", F.zip_with(blocks, kept, lambda block, keep: F.when(keep, block["text"]))
    )


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Add ``text``: the main blocks of each page's ``html`` in page order, one per line.

    Each row is handled by itself, whole. A null or empty page, or one without main text, gives the empty
    text. Unclosed and stray tags are tolerated. Where the markup points out the article, the rules run on its
    blocks, and its edges count as good neighbours; otherwise they run on the whole page, whose edges are bad.
    """
    cut = batch_udf(
        lambda html: pa.array(map(cut_blocks, html.to_pylist()), BLOCKS_TYPE),
        BLOCKS_TYPE,
    )

    def extract(blocks: Column, article: Column) -> Column:
        return bind(
            F.coalesce(article, blocks),
            lambda chosen: _build_main_text(chosen, article.isNotNull(), rules),
        )

    text = bind(
        cut("html"),
        lambda blocks: bind(
            _select_article_blocks(blocks), lambda article: extract(blocks, article)
        ),
    )
    return expand_struct(pages, F.struct(text.alias("text")))
