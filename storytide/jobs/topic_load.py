"""Topic load: extract topic words for stored stories that have not been processed yet."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, zeroifnull

from storytide.functions.dates import utc_now
from storytide.jobs import gates
from storytide.jobs.gates import GateResult
from storytide.jobs.timing import StepTimer
from storytide.models.single_story import own_model_words
from storytide.models.topics import NUM_TOPICS, likely_words
from storytide.models.word_breaks import count_segmented_terms, segment_body_words
from storytide.operators.audit import MAX_MISSING_RATE
from storytide.operators.corpus import distinctive_words
from storytide.operators.joins import union_by_name
from storytide.operators.stemming import count_stems
from storytide.operators.stories import repartition_stories
from storytide.operators.terms import (
    extract_body_tokens,
    count_terms,
    frequent_words,
    filter_terms,
)
from storytide.sources import tables
from storytide.sources.scratch import materialize, create_small_df, temporary_scratch
from storytide.sources.store import Store

# Input columns: story_id, term, occurrences. Output columns: story_id, token, occurrences,
# word_rank, and optionally each word's score and its story's dominant topic.
Extractor = Callable[[DataFrame], DataFrame]

MODEL_EXTRACTORS = {"model": likely_words, "story-model": own_model_words}
EXTRACTORS = MODEL_EXTRACTORS | {"counts": frequent_words, "tfidf": distinctive_words}


def get_extractor(name: str, topics: int = NUM_TOPICS) -> Extractor:
    """Look up an extractor in ``EXTRACTORS``, binding the number of topics if it fits a model."""
    extractor = EXTRACTORS[name]
    return partial(extractor, topics=topics) if name in MODEL_EXTRACTORS else extractor


@dataclass(frozen=True)
class TopicOptions:
    """Options for story selection, tokenization and the tolerated rate of missing topics.

    If ``story_type`` is set, stories of other types are skipped and never count as missing.
    ``stemmed`` reduces terms to their stems; alternatively, ``word_breaks`` applies word
    segmentation to scripts without spaces. For ``join_words``, see ``functions.text.clean_text``.
    """

    story_type: str | None = None
    stemmed: bool = False
    join_words: bool = True
    max_missing_rate: float = MAX_MISSING_RATE
    word_breaks: bool = False

    def __post_init__(self) -> None:
        if self.stemmed and self.word_breaks:
            raise ValueError(
                "stems are for English text, and do not go with word breaks"
            )

    def term_counts(self, stories_df: DataFrame, stop_list: DataFrame) -> DataFrame:
        if self.word_breaks:
            words_df = segment_body_words(stories_df, self.join_words)
            return count_segmented_terms(words_df, stop_list).drop("unspaced")
        tokens_df = extract_body_tokens(
            stories_df, stop_list, join_words=self.join_words
        )
        if not self.stemmed:
            return count_terms(tokens_df)
        stems_df = filter_terms(
            count_stems(tokens_df).withColumnRenamed("stem", "token")
        )
        return stems_df.selectExpr("story_id", "token AS term", "occurrences")


@dataclass(frozen=True)
class TopicLoadResult:
    """Result of a topic load. ``job_number`` is the logged job, or None if the input gate failed."""

    job_number: int | None
    gates: list[GateResult]

    @property
    def promoted(self) -> bool:
        return gates.all_passed(self.gates)


@temporary_scratch()
def run_topic_load(
    store: Store,
    stop_list: DataFrame,
    extractor: Extractor = likely_words,
    run_time: datetime | None = None,
    options: TopicOptions = TopicOptions(),
) -> TopicLoadResult:
    """Extract topics for the stories of all jobs since the last successful topic load.

    A story whose body yields no words counts as missing. The log row is written last and records
    the last job covered, or on failure the first job attempted. A run interrupted before that
    write is safe to retry: the retry replaces any rows already published.
    """
    timer = StepTimer()
    run_time = run_time or utc_now()
    last_completed_job = (
        store.read(tables.TOPIC_LOG)
        .filter("flag = 1")
        .agg(F.max("job_number"))
        .first()[0]
    )
    first_job = (last_completed_job or 0) + 1
    is_pending = (
        lit(True)
        if last_completed_job is None
        else col("job_number") > last_completed_job
    )
    attempt_name = f"topics-at-{run_time.isoformat()}"

    pending_df = store.read(tables.STORIES).filter(is_pending)
    is_eligible = lit(options.story_type is None) | (
        col("story_type") == options.story_type
    )
    pending_count, eligible_count = pending_df.agg(
        count("*"), count_if(is_eligible)
    ).first()
    eligible_df = pending_df.filter(is_eligible)
    agg_exprs = [zeroifnull(F.sum("distinct_story_load")), F.max("job_number")]
    ledger_count, last_job = (
        store.read(tables.LEDGER).filter(is_pending).agg(*agg_exprs).first()
    )
    results = [gates.topic_input(pending_count, ledger_count)]
    if not gates.all_passed(results):
        gates.record_gates(store, results, attempt_name, first_job, run_time)
        return TopicLoadResult(None, results)

    with timer.step("body_run_time"):
        term_counts_df = materialize(
            options.term_counts(repartition_stories(eligible_df), stop_list)
        )
    with timer.step("lda_run_time"):
        story_jobs_df = eligible_df.groupBy("story_id").agg(
            F.max("job_number").alias("job_number")
        )
        topic_words_df = extractor(term_counts_df).join(story_jobs_df, "story_id")
        schema = tables.TOPIC_STAGING.schema
        conformed_df = union_by_name(
            create_small_df(store.spark, schema, []), topic_words_df
        ).select(*schema.names)
        store.overwrite(tables.TOPIC_STAGING, conformed_df)

    staged_df = store.read(tables.TOPIC_STAGING)
    loaded_count = staged_df.select("story_id").distinct().count()
    results.append(
        gates.missing_topics(
            pending_count,
            loaded_count,
            options.max_missing_rate,
            pending_count - eligible_count,
        )
    )
    results.append(gates.check_duplicate_topics(staged_df))
    promoted = gates.all_passed(results)
    if promoted:
        topics_df = staged_df.select(*tables.TOPICS.schema.names)
        store.append(tables.TOPICS, topics_df, f"from-job-{first_job}")

    job_number = last_job if promoted else first_job
    gates.record_gates(store, results, attempt_name, job_number, run_time)
    log_entry = dict(
        job_number=job_number,
        input_count=pending_count,
        output_count=loaded_count,
        flag=int(promoted),
    )
    log_entry.update(timer.log_fields(), sys_run_time=run_time)
    store.log(
        tables.TOPIC_LOG,
        [log_entry],
        _format_promotion_name(run_time) if promoted else attempt_name,
    )
    return TopicLoadResult(job_number, results)


def was_promoted(store: Store, run_time: datetime) -> bool:
    """Return whether a topic load with this run time has already succeeded."""
    return _format_promotion_name(run_time) in store.loads(tables.TOPIC_LOG)


def _format_promotion_name(run_time: datetime) -> str:
    return f"promoted-at-{run_time.isoformat()}"
