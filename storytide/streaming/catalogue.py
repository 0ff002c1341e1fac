"""Registry of stream factories, each of which prepares its static data once from the inputs."""

from __future__ import annotations

from functools import partial

from storytide.operators.facts import FACT_LABEL_COLUMNS
from storytide.operators.joins import anti_join
from storytide.operators.stories import get_current_labels
from storytide.operators.terms import get_current_keywords
from storytide.sources.inputs import Inputs
from storytide.sources.scratch import materialize
from storytide.sources.store import Store
from storytide.streaming import episodes, hours, matching, sessions, stories
from storytide.streaming.feeds import StreamStarter


def reads(store: Store, _: Inputs) -> StreamStarter:
    return partial(sessions.start_reads, store)


def facts(store: Store, inputs: Inputs) -> StreamStarter:
    labels_df = materialize(get_current_labels(inputs.metadata, *FACT_LABEL_COLUMNS))
    return partial(
        sessions.start_facts, store, reader_areas=inputs.reader_areas, labels=labels_df
    )


def city_readers(store: Store, inputs: Inputs) -> StreamStarter:
    sites_df = materialize(get_current_labels(inputs.metadata, "primary_site"))
    return partial(sessions.start_city_readers, store, sites=sites_df)


def new_stories(store: Store, inputs: Inputs) -> StreamStarter:
    labels_df = get_current_labels(inputs.metadata, "headline", "primary_site")
    new_stories_df = materialize(anti_join(labels_df, inputs.body_history, "story_id"))
    return partial(sessions.start_new_stories, store, unstored=new_stories_df)


def alerts(store: Store, inputs: Inputs) -> StreamStarter:
    keywords_df = materialize(get_current_keywords(inputs.metadata, inputs.stop_list))
    return partial(sessions.start_topic_alerts, store, keywords=keywords_df)


def keywords(store: Store, inputs: Inputs) -> StreamStarter:
    return partial(stories.start_keywords, store, stop_list=inputs.stop_list)


def hourly_readership(store: Store, _: Inputs) -> StreamStarter:
    return partial(hours.start_hours, store)


def alert_episodes(store: Store, inputs: Inputs) -> StreamStarter:
    keywords_df = materialize(get_current_keywords(inputs.metadata, inputs.stop_list))
    return partial(episodes.start_episodes, store, keywords=keywords_df)


def matched_reads(store: Store, _: Inputs) -> StreamStarter:
    """Return a starter that takes two sources: sessions first, then story versions."""
    return partial(matching.start_matching, store)


# Stream factories, keyed by the name of the live table that each stream maintains.
STREAMS = {
    "reads": reads,
    "facts": facts,
    "city_readers": city_readers,
    "new_stories": new_stories,
    "alerts": alerts,
    "keywords": keywords,
    "hourly_readership": hourly_readership,
    "alert_episodes": alert_episodes,
    "matched_reads": matched_reads,
}

# Live tables computed at read time. Each function takes the store and returns a DataFrame.
VIEWS = {
    "facts": sessions.current_facts,
    "new_stories": sessions.NEW_STORY_CHANGELOG.current,
    "keywords": stories.live_keywords,
    "hourly_readership": hours.hourly_readership,
    "alert_episodes": episodes.alert_episodes,
    "matched_reads": matching.matched_reads,
}
