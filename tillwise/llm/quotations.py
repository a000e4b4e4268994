"""Reconstruct conversations from email or forum messages whose only link to their parent is quoted text.

Lines that begin with ``>`` are quotes, and the number of markers is the quote level. Quoted and original text
are hashed ignoring case and whitespace, so that rewrapped quotes still match. A quoted paragraph is one passage
if it matches an earlier paragraph exactly; a trimmed one is split into one passage per sentence. The parent is
the earlier message that covers most of a quote. Candidates are searched newest first, and only while an older
one could still rank higher, so a footer shared by a million messages does not cause a quadratic join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.llm.expressions import bind, count_characters, matches, coalesce_empty
from tillwise.llm.ordered import with_row_index, with_exclusive_cumsum
from tillwise.operators.frames import alias_columns
from tillwise.sources.storage import checkpoint_as_parquet

QUOTE_PREFIX_PATTERN = r"(?md)^(?:[ \t]*+>)++"
# Consecutive lines with the same quote prefix.
QUOTE_PATTERN = r"(?md)^((?:[ \t]*+>)++).*+(?:\n\1(?![ \t]*+>).*+)*+"
# Quoted lines of any level, including the surrounding blank lines.
QUOTED_BLOCK_PATTERN = r"(?md)(?:^\n)?(?:^[ \t]*+>.*+\n?)++\n*+"
# An attribution line such as "On Monday, Sam wrote:" before a quote, in English, German, French or Spanish.
ATTRIBUTION_PATTERN = r"(?md)^(?=.*+(?<=:|: )\n\n?[ \t]*+>).*? (?:wrote|writes|said|schrieb|a écrit|escribió)[ :].*+\n"
SENTENCE_PATTERN = r"[^.!?]++"
TURN_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"
# The lookback of the parent search grows by this factor in each iteration. It does not affect the result.
SEARCH_GROWTH_FACTOR = 8


def _strip_attributions(text: Column | str) -> Column:
    return F.regexp_replace(
        F.replace(coalesce_empty(text), F.lit("\r\n"), F.lit("\n")),
        ATTRIBUTION_PATTERN,
        "",
    )


def _strip_quotes(body: Column) -> Column:
    return F.btrim(F.regexp_replace(body, QUOTED_BLOCK_PATTERN, "\n"), F.lit(" \t\n"))


def _parse_paragraphs(body: Column, scope: Sequence[str]) -> Column:
    """Return each paragraph's quote ``level`` (0 for original text) and its sentence hashes and lengths."""

    def hash_paragraphs(text: Column, level: Column) -> Column:
        def to_paragraph_struct(sentences: Column) -> Column:
            hashes = F.transform(
                sentences, lambda sentence: F.xxhash64(sentence, *scope)
            )
            return F.struct(
                *alias_columns(
                    level=level, hashes=hashes, lengths=F.transform(sentences, F.length)
                )
            )

        paragraphs = F.split(
            F.lower(F.replace(F.replace(text, F.lit(" ")), F.lit("\t"))), "\n\n"
        )
        sentence_arrays = F.transform(
            paragraphs,
            lambda paragraph: matches(
                F.replace(paragraph, F.lit("\n")), SENTENCE_PATTERN
            ),
        )
        return F.transform(
            F.filter(sentence_arrays, lambda sentences: F.size(sentences) > 0),
            to_paragraph_struct,
        )

    def hash_quote(quote: Column, prefix: Column) -> Column:
        unquoted_text = F.replace(
            F.concat(F.lit("\n"), quote), F.concat(F.lit("\n"), prefix), F.lit("\n")
        )
        return hash_paragraphs(unquoted_text, count_characters(prefix, ">"))

    def parse_quote(quote: Column) -> Column:
        return bind(
            F.regexp_extract(quote, QUOTE_PREFIX_PATTERN, 0),
            lambda prefix: hash_quote(quote, prefix),
        )

    return F.concat(
        hash_paragraphs(_strip_quotes(body), F.lit(0)),
        F.flatten(F.transform(matches(body, QUOTE_PATTERN), parse_quote)),
    )


def _deduplicate_messages(messages: DataFrame, **derived_columns: Column) -> DataFrame:
    """Return one row per message id, with the ``sent_at`` and ``derived_columns`` of its earliest version."""
    version = F.struct(
        F.isnull("sent_at"),
        "sent_at",
        F.xxhash64("text"),
        *alias_columns(**derived_columns),
    )
    versions = messages.filter(F.isnotnull("message_id")).select(
        "message_id", version.alias("version")
    )
    earliest = versions.groupBy("message_id").agg(F.min("version").alias("version"))
    return earliest.select(
        "message_id", *(f"version.{name}" for name in ("sent_at", *derived_columns))
    )


def _extract_quoted_passages(
    original_paragraphs: DataFrame, quoted_paragraphs: DataFrame
) -> DataFrame:
    """Return ``moment``, ``level``, ``passage`` and ``chars`` for each quoted passage.

    A paragraph that exactly matches an earlier original is one passage; any other is split into sentences.
    """
    first_occurrences = (
        original_paragraphs.filter(F.size("hashes") > 1)
        .groupBy("paragraph")
        .agg(F.min("moment").alias("first_said"))
    )
    total_chars = F.aggregate("lengths", F.lit(0), lambda acc, length: acc + length)
    paragraph_passage = F.array(
        F.struct(*alias_columns(passage=F.col("paragraph"), chars=total_chars))
    )
    sentence_passages = F.zip_with(
        "hashes",
        "lengths",
        lambda key, length: F.struct(*alias_columns(passage=key, chars=length)),
    )
    passages = F.when(
        F.col("first_said") < F.col("moment"), paragraph_passage
    ).otherwise(sentence_passages)
    joined = quoted_paragraphs.join(
        checkpoint_as_parquet(first_occurrences, "paragraphs-said"), "paragraph", "left"
    )
    return joined.select("moment", "level", F.inline(passages))


def _select_probe_passages(quotes: DataFrame, min_share: float) -> DataFrame:
    """Select the passages of each quote to probe for messages that match the ``needed`` characters (prefix filtering).

    A message is always found through the rarest passage it shares with the quote, so ``at_most``, the length of
    that passage plus all more frequent ones, is an upper bound on its overlap. ``untried`` counts the earlier
    messages that contain the passage.
    """
    quote_window = Window.partitionBy("moment", "level")
    max_overlap = F.sum("chars").over(
        quote_window.orderBy(F.desc("said_before"), "passage")
    )
    bounds = alias_columns(
        untried=F.col("said_before"),
        at_most=max_overlap,
        needed=min_share * F.sum("chars").over(quote_window),
    )
    probes = quotes.select("moment", "level", "passage", *bounds)
    return probes.filter(
        (F.col("untried") > 0) & (F.col("at_most") >= F.col("needed"))
    ).distinct()


def _parent_rank_key(overlap_column: str) -> Column:
    """Build the ranking key for candidate parents: shallowest quote level, then largest overlap, then latest."""
    return F.struct(
        *alias_columns(nearness=-F.col("level"), said=F.col(overlap_column)), "origin"
    )


def _find_best_parents(occurrences: DataFrame, min_share: float) -> DataFrame:
    """Return, per quoting ``moment``, the ``best`` ranking key among earlier messages that cover enough of a quote."""
    quotes = occurrences.filter(~F.col("own"))
    originals = occurrences.filter("own").select(
        "passage", *alias_columns(origin=F.col("moment"), position=F.col("said_before"))
    )
    probes = _select_probe_passages(quotes, min_share)
    best_parents = None
    lookback = 1
    while best_parents is None or not probes.isEmpty():
        min_position = F.greatest(F.col("untried") - lookback, F.lit(0))
        positions = probes.withColumn(
            "position", F.explode(F.sequence(min_position, F.col("untried") - 1))
        )
        candidates = checkpoint_as_parquet(
            positions.join(originals, ["passage", "position"]), "origins-tried"
        )
        scored_candidates = (
            candidates.select("moment", "level", "needed", "origin")
            .distinct()
            .join(quotes, ["moment", "level"])
            .join(originals, ["origin", "passage"], "left_semi")
            .groupBy("moment", "level", "needed", "origin")
            .agg(F.sum("chars").alias("said"))
            .filter(F.col("said") >= F.col("needed"))
            .select("moment", _parent_rank_key("said").alias("best"))
        )
        combined = (
            scored_candidates
            if best_parents is None
            else scored_candidates.unionByName(best_parents)
        )
        best_parents = checkpoint_as_parquet(
            combined.groupBy("moment").agg(F.max("best").alias("best")), "best-origins"
        )
        remaining_probes = (
            candidates.filter(
                (F.col("position") == min_position) & (F.col("position") > 0)
            )
            .join(best_parents, "moment", "left")
            .filter(F.isnull("best") | (_parent_rank_key("at_most") > F.col("best")))
        )
        probes = checkpoint_as_parquet(
            remaining_probes.withColumn("untried", F.col("position")).select(
                probes.columns
            ),
            "leads",
        )
        lookback *= SEARCH_GROWTH_FACTOR
    return best_parents


def link_replies(
    messages: DataFrame, scope: Sequence[str] = (), min_share: float = 0.5
) -> DataFrame:
    """Return ``sent_at``, ``message_id``, ``parent_id`` and ``quote_level`` for messages that quote an earlier one.

    The parent's original text must cover at least ``min_share`` of the characters quoted at one level. The
    shallowest such level is used, so if the direct parent is missing, a nested quote links to the grandparent.
    Among several candidates, the one with the largest overlap is chosen, and then the latest.
    """
    parsed = bind(
        _strip_attributions("text"), lambda body: _parse_paragraphs(body, scope)
    )
    paragraphs = (
        checkpoint_as_parquet(
            _deduplicate_messages(messages, paragraphs=parsed).filter(
                F.isnotnull("sent_at")
            ),
            "paragraphs",
        )
        .select(
            F.struct("sent_at", "message_id").alias("moment"), F.inline("paragraphs")
        )
        .withColumn("paragraph", F.xxhash64("hashes"))
    )
    original_paragraphs = paragraphs.filter(F.col("level") == 0)
    quotes = checkpoint_as_parquet(
        _extract_quoted_passages(
            original_paragraphs, paragraphs.filter(F.col("level") > 0)
        ),
        "quoted-passages",
    )
    original_passages = original_paragraphs.select(
        "moment",
        F.explode(F.array_append("hashes", F.col("paragraph"))).alias("passage"),
    )
    originals = original_passages.join(
        checkpoint_as_parquet(quotes.select("passage").distinct(), "passages-wanted"),
        "passage",
        "left_semi",
    )
    occurrences = quotes.unionByName(
        originals.distinct(), allowMissingColumns=True
    ).withColumn("own", F.isnull("level"))
    with_prior_counts = with_exclusive_cumsum(
        occurrences,
        "passage",
        ["moment", "own"],
        F.col("own").cast("int"),
        "said_before",
    )
    return _find_best_parents(
        checkpoint_as_parquet(with_prior_counts, "mentions"), min_share
    ).select(
        "moment.*",
        *alias_columns(
            parent_id=F.col("best.origin.message_id"),
            quote_level=-F.col("best.nearness"),
        ),
    )


def _find_thread_roots(replies: DataFrame) -> DataFrame:
    """Find each reply's ``root`` and ``depth`` by pointer jumping, which doubles the distance covered per iteration."""
    paths = replies.select(
        "message_id",
        *alias_columns(root=F.col("parent_id"), depth=F.lit(1), arrived=F.lit(False)),
    )
    while not (unresolved := paths.filter(~F.col("arrived"))).isEmpty():
        ancestors = paths.select(
            F.col("message_id").alias("root"),
            F.struct("root", "depth", "arrived").alias("above"),
        )
        extended_paths = unresolved.join(ancestors, "root", "left").select(
            "message_id",
            F.coalesce("above.root", "root").alias("root"),
            (F.col("depth") + F.coalesce("above.depth", F.lit(0))).alias("depth"),
            F.coalesce("above.arrived", F.lit(True)).alias("arrived"),
        )
        paths = checkpoint_as_parquet(
            paths.filter("arrived").unionByName(extended_paths), "reply-paths"
        )
    return paths.drop("arrived")


def build_conversations(
    messages: DataFrame,
    scope: Sequence[str] = (),
    min_share: float = 0.5,
    template: str = TURN_TEMPLATE,
) -> DataFrame:
    """Return one row per message, assigned to its conversation and stripped of quotes.

    ``messages`` has ``message_id``, ``sent_at`` (of any orderable type), ``role`` and ``text``. Quotes match only
    between messages with equal ``scope`` columns, such as the mailing list. The output has ``conversation_id``
    (the root message's id), a zero-based ``turn``, ``depth``, ``message_id``, ``parent_id``, ``quote_level``,
    ``role``, ``text`` and ``chat_text`` (the role and text formatted with ``template``). Turns are ordered by depth,
    then time, so each comes after its parent. They remain separate rows because conversation length is unbounded.

    Timestamp ties are broken by id. Rows with a null id are dropped, and duplicate ids keep the earliest row.
    A message with a null ``sent_at`` forms its own conversation. A null text or role is empty in ``chat_text``.
    """
    replies = checkpoint_as_parquet(link_replies(messages, scope, min_share), "replies")
    threaded_replies = replies.join(_find_thread_roots(replies), "message_id")
    indexed_replies = with_row_index(
        threaded_replies, "root", ["depth", "sent_at", "message_id"], "replies_before"
    ).drop("sent_at")
    turns = _deduplicate_messages(
        messages, role=F.col("role"), text=_strip_quotes(_strip_attributions("text"))
    )
    return turns.join(indexed_replies, "message_id", "left").select(
        F.coalesce("root", "message_id").alias("conversation_id"),
        F.coalesce(F.col("replies_before") + 1, F.lit(0)).alias("turn"),
        F.coalesce("depth", F.lit(0)).alias("depth"),
        "message_id",
        "parent_id",
        "quote_level",
        "role",
        "text",
        F.format_string(template, coalesce_empty("role"), "text").alias("chat_text"),
    )
