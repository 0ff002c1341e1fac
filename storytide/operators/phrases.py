"""Multi-word stop phrase removal. A phrase's words are removed only where the whole phrase matches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    expr,
    get,
    lit,
    nullif,
    size,
    when,
    xxhash64,
)

from storytide.functions.markup import paragraph_text
from storytide.functions.text import clean_text, words
from storytide.operators.joins import lookup
from storytide.operators.sieve import BloomFilter
from storytide.operators.terms import collect_ordered_list
from storytide.sources.scratch import materialize


def mark_phrase_matches(stories: DataFrame, phrase_list: DataFrame) -> DataFrame:
    """Tokenize deduplicated stories as ``terms.extract_body_words`` does, and flag phrase matches.

    A phrase is a ``word`` in ``phrase_list`` with more than one token, and matches only that exact
    token sequence. ``match_length`` is the length of the longest match starting at a token, or null
    if there is none. ``in_phrase`` is true if any match covers the token.

    The cost per token does not grow with the list: each token is first joined on the bigram it
    starts, then checked only at the lengths of the phrases with that prefix.
    """
    tokenized_entries = phrase_list.select(words(col("word")).alias("phrase"))
    phrases = materialize(tokenized_entries.filter("size(phrase) > 1").distinct())
    max_length = phrases.agg(F.max(size("phrase"))).first()[0] or 0
    by_prefix = phrases.groupBy(
        expr("phrase[0] AS token"), expr("phrase[1] AS next_token")
    )
    lengths_by_prefix = by_prefix.agg(collect_set(size("phrase")).alias("lengths"))
    bloom_filter = BloomFilter.of(
        phrases.selectExpr("xxhash64(phrase[0], phrase[1]) AS hash"), "hash"
    )
    next_token = get("text", col("at") + 1)
    may_start_phrase = bloom_filter.may_hold(xxhash64("token", next_token))

    body_tokens = words(clean_text(paragraph_text(col("body"))))
    tokenized_stories = stories.select("story_id", body_tokens.alias("text"))
    tokens = tokenized_stories.selectExpr(
        "*", "posexplode_outer(text) AS (at, token)"
    ).select(
        "story_id",
        (col("at") + 1).alias("token_position"),
        "token",
        next_token.alias("next_token"),
        when(may_start_phrase, F.slice("text", col("at") + 1, max_length)).alias(
            "ahead"
        ),
    )
    candidates = (
        lookup(tokens, lengths_by_prefix, ["token", "next_token"], "left")
        .selectExpr("*", "posexplode_outer(lengths) AS (attempt, length)")
        .withColumn("phrase", array_join(F.slice("ahead", 1, col("length")), " "))
    )
    phrase_lookup = phrases.selectExpr(
        "array_join(phrase, ' ') AS phrase", "size(phrase) AS matched"
    )
    token_cols = ["story_id", "token_position", "token"]
    matches = lookup(candidates, phrase_lookup, ["phrase"], "left").select(
        *token_cols, "attempt", "matched"
    )
    # A token's candidate rows are peers in the window, which avoids a groupBy over all tokens.
    position = col("token_position")
    running_window = Window.partitionBy("story_id").orderBy(position)
    peer_window = running_window.rangeBetween(Window.currentRow, Window.currentRow)
    max_match_end = F.max(position + col("matched")).over(running_window)
    match_cols = {
        "match_length": F.max("matched").over(peer_window),
        "in_phrase": coalesce(max_match_end > position, lit(False)),
    }
    return (
        matches.withColumns(match_cols)
        .filter("zeroifnull(attempt) = 0")
        .select(*token_cols, *match_cols)
    )


def remove_phrases(
    stories: DataFrame, phrase_list: DataFrame, stop_list: DataFrame
) -> DataFrame:
    """Return each story's ``story_text`` with matched phrases and then stop words removed.

    ``phrase_matches`` counts the tokens that start a match, and ``phrase_words`` the tokens covered
    by one. Removal does not create new matches. The text is null if no tokens remain.
    """
    stop_words = stop_list.selectExpr("word AS token", "true AS stopped").distinct()
    flagged = lookup(
        mark_phrase_matches(stories, phrase_list), stop_words, ["token"], "left"
    )
    masked = flagged.withColumn("kept", expr("if(in_phrase OR stopped, null, token)"))
    text = array_join(collect_ordered_list("kept", "token_position"), " ")
    return masked.groupBy("story_id").agg(
        count("match_length").alias("phrase_matches"),
        count_if("in_phrase").alias("phrase_words"),
        nullif(text, lit("")).alias("story_text"),
        count("kept").alias("token_count"),
    )
