"""Definitions of all stored tables."""

from storytide.sources import schemas
from storytide.sources.schemas import (
    BINARY,
    BOOLEAN,
    DATE,
    DOUBLE,
    INT,
    LONG,
    PLACE_FIELDS,
    STORY_FIELDS,
    TEXT,
    TIMESTAMP,
    build_struct,
)
from storytide.sources.store import Table

DAILY_STEPS = (
    "stage_facts",
    "audit_facts",
    "publish_facts",
    "reconcile_facts",
    "stage_stories",
    "publish_stories",
    "extend_ledger",
)

_VISITOR_FIELDS = dict(visit_date=TEXT, full_visitor_id=TEXT)
_READ_FIELDS = dict(session_id=LONG, story_id=TEXT, visit_start=TIMESTAMP)
_COUNT_FIELDS = dict(
    **PLACE_FIELDS, functional_area=TEXT, uvs=LONG, uvs_by_fa=LONG, story_id=TEXT
)
_KEYWORD_FIELDS = dict(story_id=TEXT, token=TEXT, occurrences=LONG, word_rank=INT)
_TOPIC_FIELDS = dict(**_KEYWORD_FIELDS, job_number=LONG)

# Staging: overwritten by every load, and kept for inspection when a quality gate fails.
FACT_STAGING = Table("staging", "facts", schemas.FACT_HISTORY)
STORY_STAGING = Table("staging", "stories", schemas.BODY_HISTORY)
TOPIC_STAGING = Table(
    "staging",
    "topics",
    build_struct(
        **_TOPIC_FIELDS, score=DOUBLE, topic=INT, required=("story_id", "token")
    ),
)

# Production: data accepted by the daily loads.
SESSIONS = Table("production", "sessions", schemas.WEB_SESSIONS, split_by="visit_date")
FACTS = Table("production", "facts", schemas.FACT_HISTORY, split_by="date_key")
STORIES = Table("production", "stories", schemas.BODY_HISTORY)
TOPICS = Table(
    "production",
    "topics",
    build_struct(**_TOPIC_FIELDS, required=("story_id", "token")),
)

# Audit: all state persisted between runs.
LOAD_AUDIT = Table("audit", "loads", schemas.LOAD_AUDIT)
RECONCILIATION = Table(
    "audit",
    "reconciliation",
    build_struct(
        job_number=LONG,
        date_key=INT,
        sys_run_time=TIMESTAMP,
        entry=LONG,
        job_success=INT,
    ),
)
FACT_TALLIES = Table(
    "audit",
    "fact_tallies",
    build_struct(
        origin=TEXT, stamp=TEXT, date_key=INT, sys_run_time=TIMESTAMP, entry=LONG
    ),
)
LEDGER = Table(
    "audit",
    "story_ledger",
    build_struct(
        job_number=LONG,
        distinct_story_load=LONG,
        accumulated_story_load=LONG,
        previous_load=LONG,
        story_load_success=INT,
        required=("job_number", "distinct_story_load", "accumulated_story_load"),
    ),
)
TOPIC_LOG = Table(
    "audit",
    "topic_runs",
    build_struct(
        job_number=LONG,
        run_time_start=TIMESTAMP,
        run_time_end=TIMESTAMP,
        body_run_time=DOUBLE,
        lda_run_time=DOUBLE,
        input_count=LONG,
        output_count=LONG,
        flag=INT,
        sys_run_time=TIMESTAMP,
        required=("job_number", "input_count", "output_count", "flag"),
    ),
)
GATE_LOG = Table(
    "audit",
    "gates",
    build_struct(
        sys_run_time=TIMESTAMP,
        job_number=LONG,
        code=TEXT,
        passed=BOOLEAN,
        violations=LONG,
        message=TEXT,
        checked=LONG,
        accepted=LONG,
    ),
)
ACCEPTED_FAULTS = Table(
    "audit",
    "accepted_faults",
    build_struct(
        name=TEXT,
        figures=TEXT,
        reason=TEXT,
        accepted_at=TIMESTAMP,
        required=("reason",),
    ),
)
FACT_SEALS = Table(
    "audit",
    "fact_seals",
    build_struct(
        level=TEXT,
        sys_run_time=TIMESTAMP,
        date_key=INT,
        id_range=TEXT,
        fact_rows=LONG,
        fingerprint=TEXT,
        facts_version=LONG,
    ),
    split_by="level",
)
CHANGED_RANGES = Table(
    "audit",
    "changed_ranges",
    build_struct(
        sys_run_time=TIMESTAMP,
        date_key=INT,
        id_range=TEXT,
        old_rows=LONG,
        new_rows=LONG,
        counts_agree=BOOLEAN,
    ),
)
ROLLBACKS = Table(
    "audit",
    "rollbacks",
    build_struct(job_number=LONG, removed_facts=LONG, removed_stories=LONG),
)
RUN_TIME_LOG = Table(
    "audit",
    "run_times",
    build_struct(
        job_number=LONG,
        run_time_start=TIMESTAMP,
        run_time_end=TIMESTAMP,
        **dict.fromkeys(DAILY_STEPS, DOUBLE),
        total_run_time=DOUBLE,
    ),
)
RUN_LOG = Table(
    "audit",
    "runs",
    build_struct(
        run_no=INT,
        run_time=TIMESTAMP,
        outcome=TEXT,
        job_number=LONG,
        succeeded=BOOLEAN,
        message=TEXT,
    ),
)

# Published: derived tables for dashboards and other teams.
RANKINGS = Table(
    "published",
    "rankings",
    build_struct(
        visit_date=TEXT, **PLACE_FIELDS, story_id=TEXT, uvs=LONG, daily_rank=LONG
    ),
    split_by="visit_date",
)
MERGED_STORIES = Table(
    "published",
    "merged_stories",
    build_struct(
        **STORY_FIELDS, job_number=LONG, merge_action=TEXT, required=("story_id",)
    ),
)
STORY_TEXT = Table(
    "published",
    "story_text",
    build_struct(
        story_id=TEXT,
        primary_site=TEXT,
        published_at=TIMESTAMP,
        headline=TEXT,
        story_text=TEXT,
        token_count=LONG,
        topics=TEXT,
        required=("story_id", "token_count"),
    ),
)
KEYWORDS = Table("published", "keywords", build_struct(**_KEYWORD_FIELDS))
TOPIC_WEIGHTS = Table(
    "published", "topic_weights", build_struct(topic=INT, term=TEXT, beta=DOUBLE)
)
TOPIC_STAR = Table(
    "published",
    "topic_star",
    build_struct(
        date_key=INT,
        **PLACE_FIELDS,
        functional_area=TEXT,
        story_id=TEXT,
        primary_site=TEXT,
        uvs=LONG,
        uvs_by_fa=LONG,
        daily_rank=LONG,
        token=TEXT,
        word_rank=INT,
    ),
    split_by="date_key",
)
TOPIC_READER_SKETCHES = Table(
    "published",
    "topic_reader_sketches",
    build_struct(token=TEXT, visit_date=TEXT, sketch=BINARY),
    split_by="visit_date",
)
ARCHIVE_FILES = Table(
    "published",
    "archive_files",
    build_struct(
        content=TEXT, path=TEXT, first_key=TEXT, last_key=TEXT, rows_before=LONG
    ),
)
STAR_LAYOUT = Table("published", "star_layout", build_struct(folder=TEXT, buckets=INT))

# Live: maintained by streaming queries. Tables with a ``revision`` are changelogs, not snapshots.
LIVE_READS = Table(
    "live",
    "reads",
    build_struct(
        session_id=LONG,
        story_id=TEXT,
        full_visitor_id=TEXT,
        visit_date=TEXT,
        country=TEXT,
        city=TEXT,
        page_views=LONG,
        first_read_at=TIMESTAMP,
    ),
    split_by="visit_date",
)
LIVE_PAGE_DIMENSIONS = Table(
    "live",
    "page_dimensions",
    build_struct(**_VISITOR_FIELDS, **PLACE_FIELDS, dim_index=INT, dim_value=TEXT),
    split_by="visit_date",
    sorted_by="full_visitor_id",
    ranged=True,
)
LIVE_FACTS = Table(
    "live",
    "fact_changes",
    build_struct(visit_date=TEXT, **_COUNT_FIELDS, revision=LONG),
    split_by="visit_date",
    sorted_by="story_id",
    ranged=True,
)
LIVE_FACT_LABELS = Table(
    "live",
    "fact_label_changes",
    build_struct(
        story_id=TEXT,
        primary_site=TEXT,
        published_at=TIMESTAMP,
        headline=TEXT,
        revision=LONG,
    ),
    sorted_by="story_id",
)
LIVE_CITY_READERS = Table(
    "live",
    "city_readers",
    build_struct(
        window_start=TIMESTAMP,
        window_end=TIMESTAMP,
        country=TEXT,
        city=TEXT,
        primary_site=TEXT,
        readers=LONG,
        last_visit=TIMESTAMP,
        sketch=BINARY,
        start_day=INT,
    ),
    split_by="start_day",
)
LIVE_NEW_STORIES = Table(
    "live",
    "new_story_changes",
    build_struct(
        story_id=TEXT,
        headline=TEXT,
        primary_site=TEXT,
        first_session_id=LONG,
        first_visit_start=TIMESTAMP,
        first_city=TEXT,
        revision=LONG,
    ),
    sorted_by="story_id",
)
LIVE_STORY_VERSIONS = Table(
    "live", "story_versions", build_struct(**STORY_FIELDS, week=TEXT), split_by="week"
)
LIVE_STORY_DATES = Table(
    "live",
    "story_dates",
    build_struct(story_id=TEXT, published_at=TIMESTAMP),
    sorted_by="story_id",
)
LIVE_KEYWORDS = Table(
    "live",
    "keyword_changes",
    build_struct(**_KEYWORD_FIELDS, published_at=TIMESTAMP, revision=LONG),
    sorted_by="story_id",
)
LIVE_CITY_READS = Table(
    "live",
    "city_reads",
    build_struct(
        visit_date=TEXT, country=TEXT, city=TEXT, full_visitor_id=TEXT, story_id=TEXT
    ),
    split_by="visit_date",
)
LIVE_TOPIC_READERS = Table(
    "live",
    "topic_readers",
    build_struct(visit_date=TEXT, country=TEXT, city=TEXT, token=TEXT, readers=LONG),
    split_by="visit_date",
)
LIVE_TOPIC_TOTALS = Table(
    "live",
    "topic_totals",
    build_struct(country=TEXT, city=TEXT, token=TEXT, readers=LONG, bucket=INT),
    split_by="bucket",
)
LIVE_ALERTS = Table(
    "live",
    "alerts",
    build_struct(
        country=TEXT,
        city=TEXT,
        token=TEXT,
        observed=LONG,
        expected=DOUBLE,
        p_value=DOUBLE,
    ),
)
CLOSED_HOURS = Table(
    "live",
    "closed_hours",
    build_struct(
        window_start=TIMESTAMP, story_id=TEXT, punctual_sessions=LONG, day=INT
    ),
    split_by="day",
)
HOUR_CORRECTIONS = Table(
    "live",
    "hour_corrections",
    build_struct(window_start=TIMESTAMP, story_id=TEXT, session_id=LONG, day=INT),
    split_by="day",
)
HOUR_RECEIPTS = Table(
    "live", "hour_receipts", build_struct(session_id=LONG, day=INT), split_by="day"
)
HOUR_PROGRESS = Table(
    "live",
    "hour_progress",
    build_struct(
        batch_id=LONG, watermark=TIMESTAMP, released_counts=LONG, released_reads=LONG
    ),
    sorted_by="batch_id",
)
LIVE_SHARES = Table(
    "live",
    "shares",
    build_struct(
        visit_date=TEXT, session_id=LONG, story_id=TEXT, country=TEXT, city=TEXT
    ),
    split_by="visit_date",
    sorted_by="session_id",
)
EPISODE_EVENTS = Table(
    "live",
    "episode_events",
    build_struct(
        country=TEXT,
        city=TEXT,
        token=TEXT,
        event=TEXT,
        opened_date=DATE,
        alert_days=INT,
        peak_date=DATE,
        peak_observed=LONG,
        peak_expected=DOUBLE,
    ),
    sorted_by="token",
)
ARRIVED_READS = Table(
    "live", "arrived_reads", build_struct(**_READ_FIELDS, part=TEXT), split_by="part"
)
ARRIVED_VERSIONS = Table(
    "live", "arrived_versions", build_struct(**STORY_FIELDS, part=TEXT), split_by="part"
)
READ_MATCHES = Table(
    "live",
    "read_matches",
    build_struct(**_READ_FIELDS, published_at=TIMESTAMP, day=INT),
    split_by="day",
)
UNMATCHED_READS = Table(
    "live", "unmatched_reads", build_struct(**_READ_FIELDS, day=INT), split_by="day"
)
MATCH_PROGRESS = Table(
    "live",
    "match_progress",
    build_struct(batch_id=LONG, visit_start=TIMESTAMP, published_at=TIMESTAMP),
    sorted_by="batch_id",
)
