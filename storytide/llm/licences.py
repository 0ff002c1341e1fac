"""Detect licences with a trained paragraph classifier and confirm the findings against templates.

A multinomial lasso logistic regression over word unigrams and bigrams classifies each paragraph as
a known licence family, an unknown licence or ordinary text. The weights are sparse, so the model
compiles into a column expression and a scan needs no Python UDF and no shuffle.

A family's standard sentences confirm it anywhere in a paragraph. Its name alone confirms it only
in a grant ("under the ...") or a caption. Matches in negated clauses are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import product

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_min,
    array_position,
    array_prepend,
    array_union,
    coalesce,
    col,
    concat,
    exists,
    exp,
    explode,
    expr,
    flatten,
    get,
    inline,
    lit,
    log,
    lower,
    pmod,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from storytide.llm.documents import presample_by_hash, text_or_empty
from storytide.llm.expressions import nested_literal, let
from storytide.llm.licence_texts import (
    LICENCE_FAMILIES,
    NO_LICENCE,
    UNKNOWN,
    generate_labelled_examples,
)
from storytide.sources.scratch import materialize, temporary_scratch

CLASSES = [NO_LICENCE, UNKNOWN, *LICENCE_FAMILIES]

BACKGROUND_PARAGRAPHS = 2000
REG_PARAM = 0.0001
SEED = 1234
# One fold of the wordings is held out to tune the temperature and the unknown-class bias.
CALIBRATION_FOLDS = 5
TEMPERATURES = (0.5, 0.7, 1.0, 1.4, 2.0)
UNKNOWN_BIASES = (-2.0, -1.0, -0.5, 0.0, 0.5, 1.0, 2.0)

MIN_PROBABILITY = 0.5
MIN_SIMILARITY = 0.75

# A blank line, or a line break after the end of a sentence. Wrapped sentences stay together.
PARAGRAPH_BREAK = r"\n(?:\s*\n|(?<=[.!?]\n)|(?<=[.!?]\r\n))"
# Any character that does not end a clause. A dot inside a version number is not a terminator.
CLAUSE_CHARACTER = r"(?:[^.;!?]|\.(?=\S))"
NEGATION_PATTERN = (
    r"(?i)(?:\b(?:not|never|no longer|neither)|n['’]t)\s+(?:\w+\s+){0,3}?"
    r"(?:under|covered|governed|subject|in the public)\b"
    rf"(?:(?!,|\bbut\b){CLAUSE_CHARACTER}){{0,150}}"
)
GRANT_PATTERN = (
    r"(?i)\b(?:under|covered by|governed by|subject to|accordance with|carr(?:y|ies)|licen[sc]ed"
    rf"|licen[sc]e(?=:)|identifier)\b{CLAUSE_CHARACTER}{{0,150}}"
)
# A short paragraph without the common verbs, pronouns and prepositions that indicate prose.
CAPTION_PATTERN = (
    r"(?is)\A(?!.{200})(?!.*\b(?:is|are|was|were|has|have|can|may|does|allows|requires|than|like"
    r"|unlike|about|versus|we|i|you|they)\b)"
)
CONJUNCTION_PATTERN = r"(?i)\s(?:or|and)\s"
# Corpus paragraphs with these keywords might be licences, so they are not used as negative examples.
LEGAL_KEYWORD_PATTERN = (
    r"(?i)licen|copyright|right|recht|droit|derecho|permi|domain|commons|\bcc|gpl|mpl"
)
# N-grams that consist only of stop words and numbers are dropped.
STOP_WORDS = """
a an and any are as at be by can for from has have if in into is it no not of on one or that the
this to was with you los
""".split()


@dataclass(frozen=True)
class LicenceModel:
    """Classifier weights per n-gram and class in ``CLASSES``, plus the n-grams of each template."""

    weights: dict[str, list[float]]
    intercepts: list[float]
    templates: dict[str, dict[str, list[list[str]]]]

    def logits(self, ngrams: Column) -> Column:
        weights = nested_literal(self.weights, "map<string, array<double>>")
        return aggregate(
            F.filter(ngrams, lambda ngram: ngram.isin(list(self.weights))),
            nested_literal(self.intercepts, "array<double>"),
            lambda acc, ngram: zip_with(acc, weights[ngram], lambda a, b: a + b),
        )

    def best_match(self, ngrams: Column, family: Column, kind: str) -> Column:
        """Score ``ngrams`` against a family's 'names' or 'sentences' templates.

        ``similarity`` is the highest fraction of any template's n-grams that are present.
        ``evidence`` is the highest matched n-gram count among templates reaching ``MIN_SIMILARITY``.
        """

        def score_template(template: Column) -> Column:
            overlap = size(array_intersect(template, ngrams))
            return struct(
                (overlap / size(template)).alias("share"), overlap.alias("present")
            )

        def get_best_scores(matches: Column) -> Column:
            similar_matches = F.filter(
                matches, lambda match: match["share"] >= MIN_SIMILARITY
            )
            return struct(
                zeroifnull(array_max(matches["share"])).alias("similarity"),
                zeroifnull(array_max(similar_matches["present"])).alias("evidence"),
            )

        templates = nested_literal(
            self.templates[kind], "map<string, array<array<string>>>"
        )[family]
        return let(transform(templates, score_template), get_best_scores)

    def calibrated(self, temperature: float, unknown_bias: float) -> LicenceModel:
        intercepts = [value / temperature for value in self.intercepts]
        intercepts[CLASSES.index(UNKNOWN)] += unknown_bias
        weights = {
            ngram: [w / temperature for w in row] for ngram, row in self.weights.items()
        }
        return replace(self, weights=weights, intercepts=intercepts)


@temporary_scratch()
def learn_licences(
    documents: DataFrame, background: int = BACKGROUND_PARAGRAPHS
) -> LicenceModel:
    """Train on the built-in licence examples, with paragraphs of ``documents`` as negatives.

    At most ``background`` paragraphs are sampled by hash; ``documents`` may be empty. Calibration
    uses wordings held out from an initial fit, and the final model is fitted on all examples.
    """
    built_in_df = _create_examples_df(
        documents, list(generate_labelled_examples(SEED, CALIBRATION_FOLDS))
    )
    background_df = _sample_background_paragraphs(documents, background)
    examples = (
        built_in_df.withColumn("built_in", lit(True))
        .unionByName(background_df, True)
        .select(
            (array_position(lit(CLASSES), col("family")) - 1).alias("label"),
            let(_tokenize(col("text")), _extract_ngrams).alias("ngrams"),
            expr(
                f"coalesce(held_out, pmod(xxhash64(text), {CALIBRATION_FOLDS}) = 0) AS held_out"
            ),
            "built_in",
        )
    )
    examples = materialize(
        examples.repartition(1).sortWithinPartitions(*examples.columns)
    )
    initial_model = LicenceModel(*_fit(examples.filter("NOT held_out").coalesce(1)), {})
    templates = {
        kind: _build_template_ngrams(documents, kind) for kind in ("names", "sentences")
    }
    model = LicenceModel(*_fit(examples.coalesce(1)), templates)
    return model.calibrated(
        *_fit_calibration(initial_model, examples.filter("held_out"))
    )


def scan_licences(documents: DataFrame, model: LicenceModel) -> DataFrame:
    """Scan every paragraph and add ``findings``, ``licence`` and ``licences`` columns to each row.

    A finding holds the zero-based ``paragraph`` index, its ``text``, the ``family``, its calibrated
    ``probability``, the ``similarity`` to the family's templates, a ``confirmed`` flag and the
    number of confirming n-grams as ``evidence``. The family is ``unknown`` if no probability
    exceeds 0.5, which includes ties. A multi-licence grant produces one finding per licence.

    ``licences`` lists the confirmed families sorted by name. ``licence`` is the one with the most
    total evidence, with ties broken by ascending name. It falls back to ``unknown`` if no finding
    is confirmed, or ``none`` if there are no findings, as for null and empty texts. Duplicate rows
    and other columns are preserved; existing columns with the three output names are overwritten.
    """
    confirmed_findings = F.filter("findings", lambda finding: finding["confirmed"])

    def build_sort_key(family: Column) -> Column:
        family_findings = F.filter(
            confirmed_findings, lambda finding: finding["family"] == family
        )
        negated_evidence = aggregate(
            family_findings["evidence"], lit(0), lambda acc, x: acc - x
        )
        return struct(negated_evidence, family.alias("family"))

    sort_keys = transform(array_distinct(confirmed_findings["family"]), build_sort_key)
    fallback = when(size("findings") > 0, UNKNOWN).otherwise(NO_LICENCE)
    return documents.withColumn(
        "findings", _extract_findings(text_or_empty(), model)
    ).withColumns(
        {
            "licence": coalesce(array_min(sort_keys)["family"], fallback),
            "licences": sort_array(array_distinct(confirmed_findings["family"])),
        }
    )


def _extract_findings(text: Column, model: LicenceModel) -> Column:
    # Every weighted n-gram contains one of these words, so paragraphs without any can be skipped.
    keywords = sorted(
        {
            word
            for ngram in model.weights
            for word in ngram.split()
            if _is_content_word(word)
        }
    )

    def classify_passage(passage: Column, paragraph_index: Column) -> Column:
        def logits_to_finding(logits: Column) -> Column:
            is_licence = array_max(logits) > logits[CLASSES.index(NO_LICENCE)]
            return when(is_licence, let(_predict_class(logits), build_finding))

        def build_finding(prediction: Column) -> Column:
            location = struct(paragraph_index.alias("paragraph"), passage.alias("text"))
            return _confirm_with_templates(
                location,
                prediction,
                regexp_replace(passage, NEGATION_PATTERN, ""),
                model,
            )

        return let(
            model.logits(let(_tokenize(passage), _extract_ngrams)), logits_to_finding
        )

    def scan_paragraph(paragraph: Column, paragraph_index: Column) -> Column:
        def deduplicate_by_family(findings: Column) -> Column:
            confirmed = F.filter(findings, lambda finding: finding["confirmed"])
            deduplicated = F.filter(
                confirmed, lambda x, i: array_position(confirmed.family, x.family) > i
            )
            return when(size(confirmed) > 0, deduplicated).otherwise(
                F.slice(findings, 1, 1)
            )

        passages = array_prepend(_split_multi_licence_grant(paragraph), paragraph)
        findings = transform(
            passages, lambda passage: classify_passage(passage, paragraph_index)
        )
        has_keyword = exists(_tokenize(paragraph), lambda word: word.isin(keywords))
        return when(has_keyword, let(findings, deduplicate_by_family)).otherwise(
            array()
        )

    return array_compact(
        flatten(transform(split(text, PARAGRAPH_BREAK), scan_paragraph))
    )


def _split_multi_licence_grant(paragraph: Column) -> Column:
    """Split grants that name several licences into one grant per licence."""
    grants = regexp_extract_all(
        regexp_replace(paragraph, NEGATION_PATTERN, ""), lit(GRANT_PATTERN), 0
    )
    split_grants = transform(grants, lambda grant: split(grant, CONJUNCTION_PATTERN))
    parts = flatten(F.filter(split_grants, lambda grant_parts: size(grant_parts) > 1))
    return transform(parts, lambda part: concat(lit("Under "), part, lit(" license")))


def _confirm_with_templates(
    location: Column, prediction: Column, non_negated_text: Column, model: LicenceModel
) -> Column:
    """Build a finding by matching ``non_negated_text`` against the predicted family's templates."""

    def build_finding(matches: Column) -> Column:
        fields = {
            "family": prediction["family"],
            "probability": prediction["probability"],
            "similarity": array_max(matches["similarity"]),
            "confirmed": array_max(matches["evidence"]) > 0,
            "evidence": array_max(matches["evidence"]),
        }
        return reduce(
            lambda acc, field: acc.withField(*field), fields.items(), location
        )

    grants = array_join(
        regexp_extract_all(non_negated_text, lit(GRANT_PATTERN), 0), " "
    )
    caption_or_grants = when(
        non_negated_text.rlike(CAPTION_PATTERN), non_negated_text
    ).otherwise(grants)
    best_match = partial(model.best_match, family=prediction["family"])
    matches = [
        let(let(_tokenize(text), _extract_ngrams), partial(best_match, kind=kind))
        for kind, text in (
            ("names", caption_or_grants),
            ("sentences", non_negated_text),
        )
    ]
    return let(array(*matches), build_finding)


def _predict_class(logits: Column) -> Column:
    def select_class(probs: Column) -> Column:
        argmax = array_position(probs, array_max(probs)).cast("int") - 1
        label = when(probs[argmax] > MIN_PROBABILITY, argmax).otherwise(
            CLASSES.index(UNKNOWN)
        )
        return struct(
            lit(CLASSES)[label].alias("family"), probs[label].alias("probability")
        )

    return let(_softmax(logits), select_class)


def _softmax(logits: Column) -> Column:
    exp_logits = let(
        array_max(logits),
        lambda max_logit: transform(logits, lambda z: exp(z - max_logit)),
    )
    total = aggregate(exp_logits, lit(0.0), lambda a, b: a + b)
    return let(
        total, lambda denominator: transform(exp_logits, lambda x: x / denominator)
    )


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(r"[a-z\p{L}\p{N}]+"), 0)


def _is_content_word(word: str) -> bool:
    return word not in STOP_WORDS and word >= "a"


def _extract_ngrams(words: Column) -> Column:
    """Return the distinct unigrams and bigrams with a word that satisfies ``_is_content_word``."""

    def is_content_word(word: Column) -> Column:
        return ~word.isin(STOP_WORDS) & (word >= "a")

    def build_bigram(word: Column, index: Column) -> Column:
        next_word = get(words, index + 1)
        return when(
            is_content_word(word) | is_content_word(next_word),
            concat(word, lit(" "), next_word),
        )

    return array_union(
        F.filter(words, is_content_word), array_compact(transform(words, build_bigram))
    )


def _create_examples_df(df: DataFrame, examples: list[tuple]) -> DataFrame:
    records = [
        dict(zip(("family", "text", "held_out"), example)) for example in examples
    ]
    records_literal = nested_literal(
        records, "array<struct<family: string, text: string, held_out: boolean>>"
    )
    return df.sparkSession.range(1, numPartitions=1).select(inline(records_literal))


def _sample_background_paragraphs(documents: DataFrame, limit: int) -> DataFrame:
    paragraphs = split(text_or_empty(), PARAGRAPH_BREAK)
    sampled_paragraph = let(paragraphs, lambda arr: arr[pmod(F.hash(arr), size(arr))])
    presampled_df = presample_by_hash(
        documents.select(text_or_empty().alias("text")), limit, "text"
    )
    sample_df = (
        presampled_df.withColumn("text", sampled_paragraph)
        .distinct()
        .orderBy("draw")
        .limit(limit)
    )
    background_df = sample_df.filter(~col("text").rlike(LEGAL_KEYWORD_PATTERN))
    return background_df.select(lit(NO_LICENCE).alias("family"), "text").distinct()


def _build_template_ngrams(df: DataFrame, kind: str) -> dict[str, list[list[str]]]:
    pairs = [
        (name, text)
        for name, spec in LICENCE_FAMILIES.items()
        for text in getattr(spec, kind)
    ]
    templates = {family: [] for family in CLASSES}
    ngrams_df = _create_examples_df(df, pairs).select(
        "family", let(_tokenize(col("text")), _extract_ngrams)
    )
    for family, ngrams in ngrams_df.collect():
        templates[family].append(ngrams)
    return templates


def _fit(examples: DataFrame) -> tuple[dict[str, list[float]], list[float]]:
    """Fit the classifier, using only n-grams from the built-in examples to bound the model size."""
    vectorizer = CountVectorizer(inputCol="ngrams", outputCol="features", minDF=2)
    vocabulary = sorted(vectorizer.fit(examples.filter("built_in")).vocabulary)
    vectorizer_model = CountVectorizerModel.from_vocabulary(
        vocabulary, "ngrams", "features"
    )
    lasso = LogisticRegression(
        family="multinomial",
        regParam=REG_PARAM,
        elasticNetParam=0.8,
        standardization=False,
    )
    lasso_model = lasso.fit(vectorizer_model.transform(examples))
    rows = zip(vocabulary, lasso_model.coefficientMatrix.toArray().T.round(3).tolist())
    return {ngram: row for ngram, row in rows if any(row)}, list(
        lasso_model.interceptVector.toArray()
    )


def _fit_calibration(
    model: LicenceModel, held_out_df: DataFrame
) -> tuple[float, float]:
    """Grid search for the temperature and unknown-class bias that minimize log loss."""
    grid = [list(setting) for setting in product(TEMPERATURES, UNKNOWN_BIASES)]
    temperature = col("setting")[0]
    bias = col("setting")[1]
    calibrated_logits = transform(
        "logits",
        lambda z, i: z / temperature
        + when(i == CLASSES.index(UNKNOWN), bias).otherwise(0.0),
    )
    trials = held_out_df.select(
        "label", model.logits(col("ngrams")).alias("logits")
    ).withColumn("setting", explode(nested_literal(grid, "array<array<double>>")))
    loss = -log(let(calibrated_logits, _softmax)[col("label").cast("int")])
    losses = trials.groupBy("setting").agg(F.sum(loss).alias("loss"))
    return tuple(losses.orderBy("loss", "setting").first().setting)
