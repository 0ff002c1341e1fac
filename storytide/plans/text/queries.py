"""Text processing queries on the current version of each story, from HTML to TF-IDF."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, desc, row_number

from storytide.functions.markup import join_paragraphs, paragraph_text, paragraphs
from storytide.functions.text import (
    LETTERS,
    LETTERS_AND_DIGITS,
    clean_text,
    keep_characters,
)
from storytide.models.word_breaks import count_segmented_terms, segment_body_words
from storytide.operators import corpus, terms
from storytide.operators.phrases import remove_phrases
from storytide.operators.ranking import top_n_per_group
from storytide.operators.sentiment import compute_sentiment_scores
from storytide.operators.stemming import count_stems
from storytide.operators.stories import get_current_versions
from storytide.sources.inputs import Inputs
from storytide.sources.schemas import WORD_LIST
from storytide.sources.scratch import materialize, create_small_df
from storytide.statements import run_sql

WORDS_PER_SITE = 10
# The newsroom's boilerplate footer, as it appears after text cleaning.
FOOTER_PHRASES = (
    "contact the newsroom",
    "contact the newsroom at deskexample",
    "deskexample syndication",
)

WORD_IN_CONTEXT_SQL = """
WITH cleaned AS (
    SELECT story_id, headline, clean_text(paragraph_text(body)) AS text FROM current_stories
), split AS (
    SELECT *, words(text) AS pieces FROM cleaned
), uses AS (
    SELECT story_id, token_position, headline,
        array_join(
            slice(pieces, greatest(token_position - :width, 1), least(token_position - 1, :width)),
            ' '
        ) AS words_before,
        array_join(slice(pieces, token_position + 1, :width), ' ') AS words_after
    FROM split, LATERAL numbered_words(text)
    WHERE token = :word
)
SELECT *, count(*) OVER (PARTITION BY story_id) AS mentions FROM uses
"""


def html_paragraph_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the paragraph text and paragraph count from each story's HTML body."""
    stories = get_current_versions(Inputs(spark, folder).metadata)
    return stories.withColumn("contents", paragraphs(col("body"))).select(
        "story_id",
        join_paragraphs(col("contents")).alias("paragraph_text"),
        array_size("contents").alias("paragraphs"),
    )


def clean_story_text(spark: SparkSession, folder: str) -> DataFrame:
    """Lowercase each story's paragraph text and strip handles, punctuation, digits and links."""
    stories = get_current_versions(Inputs(spark, folder).metadata)
    return stories.select(
        "story_id", clean_text(paragraph_text(col("body"))).alias("clean_text")
    )


def story_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Return each story's tokens and their positions, excluding standard and custom stop words."""
    inputs = Inputs(spark, folder)
    return terms.extract_body_tokens(
        get_current_versions(inputs.metadata), inputs.stop_list
    )


def story_phrase_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Return each story's tokens with the boilerplate footer and custom stop phrases removed."""
    inputs = Inputs(spark, folder)
    footer_phrases = create_small_df(
        spark, WORD_LIST, [{"word": phrase} for phrase in FOOTER_PHRASES]
    )
    stop_phrases = inputs.custom_stop_words.union(footer_phrases)
    return remove_phrases(
        get_current_versions(inputs.metadata), stop_phrases, inputs.stop_list
    )


def story_word_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each story's top six terms after word segmentation, plus all unspaced-script terms."""
    inputs = Inputs(spark, folder)
    counts = count_segmented_terms(
        segment_body_words(get_current_versions(inputs.metadata)), inputs.stop_list
    )
    rank_window = Window.partitionBy("story_id").orderBy(desc("occurrences"), "term")
    ranked = counts.withColumn("word_rank", row_number().over(rank_window))
    flagged = ranked.withColumn(
        "topic_word", col("word_rank") <= terms.TOPIC_WORDS_LIMIT
    )
    return flagged.filter("topic_word OR unspaced").withColumnRenamed("term", "token")


def sql_word_in_context(spark: SparkSession, folder: str) -> DataFrame:
    """Find each occurrence of 'bond' with five words on either side, using parameterized SQL."""
    return run_sql(
        spark, WORD_IN_CONTEXT_SQL, {"word": "bond", "width": 5}, inputs=folder
    )


def document_term_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Build the sparse document-term matrix, including each story's total term count."""
    story_total = F.sum("occurrences").over(Window.partitionBy("story_id"))
    return _load_term_counts(spark, folder).withColumn("story_terms", story_total)


def story_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Return each story's six most frequent terms, which the dashboards use as topics."""
    return terms.frequent_words(_load_term_counts(spark, folder))


def story_stem_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count word stems per story, so that inflected forms of a word are counted together."""
    return count_stems(story_tokens(spark, folder))


def story_tfidf(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the TF-IDF weight of each term in each story."""
    return corpus.with_tfidf(materialize(_load_term_counts(spark, folder)))


def story_tfidf_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Return each story's top six terms by TF-IDF."""
    keywords = corpus.distinctive_words(materialize(_load_term_counts(spark, folder)))
    return keywords.select("story_id", "token", "occurrences", "tfidf", "word_rank")


def story_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each story's lexicon-based sentiment score and tone."""
    inputs = Inputs(spark, folder)
    stories = get_current_versions(inputs.metadata)
    return compute_sentiment_scores(stories, inputs.stop_list, inputs.sentiment_lexicon)


def corpus_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Index all terms by document frequency and flag candidates for the custom stop list."""
    return corpus.build_vocabulary_report(materialize(_load_term_counts(spark, folder)))


def approx_frequent_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate counts for terms that make up about 0.1% or more of the corpus."""
    return corpus.estimate_frequent_terms(
        terms.filter_terms(story_tokens(spark, folder))
    )


def top_words_by_site(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most frequent terms for each primary site, including ties."""
    inputs = Inputs(spark, folder)
    stories = get_current_versions(inputs.metadata)
    counts = terms.term_counts(stories, inputs.stop_list, ["story_id", "primary_site"])
    totals = corpus.aggregate_term_totals(counts, "primary_site")
    order_by = [desc("occurrences")]
    top_terms = top_n_per_group(
        totals, ["primary_site"], order_by, WORDS_PER_SITE, "word_rank", keep_ties=True
    )
    return top_terms.select(
        "primary_site", "term", "occurrences", "stories", "word_rank"
    )


def headline_character_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Build letters-only and alphanumeric match keys from the headline of each raw metadata row."""
    headline = col("headline")
    return Inputs(spark, folder).metadata.select(
        "story_id",
        keep_characters(headline, LETTERS).alias("letters"),
        keep_characters(headline, LETTERS_AND_DIGITS).alias("letters_and_digits"),
    )


def _load_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    return terms.get_current_term_counts(inputs.metadata, inputs.stop_list)
