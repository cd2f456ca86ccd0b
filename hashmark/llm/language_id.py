"""Identify languages with Bayes' rule from four signals: text, declared language, top-level domain (TLD) and host.

    P(language | page)  ∝  P(text | language) · P(declared language | language) · P(language | host)

The last two factors are estimated from the input pages by aggregating their text likelihoods. Priors are smoothed
hierarchically: the host's towards its domain's, the domain's towards its TLD's, and the TLD's towards the corpus
distribution and the primary language of its country.

Languages unknown to the text model share one class, `und`, which any signal can support.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashmark.llm.language_model import LanguageModel, text_likelihoods
from hashmark.llm.tables import column, typed_literal
from hashmark.toolkit.joins import broadcast_if_small, null_safe_join
from hashmark.toolkit.scratch import materialize

PRIOR_PAGES = 5.0
DECLARED_ACCURACY = 0.9
# Maps each country-code TLD to the majority language of its pages.
SUFFIX_LANGUAGES = {
    "ar": "es",
    "at": "de",
    "au": "en",
    "br": "pt",
    "cl": "es",
    "cn": "zh",
    "cz": "cs",
    "de": "de",
    "dk": "da",
    "es": "es",
    "fi": "fi",
    "fr": "fr",
    "gr": "el",
    "hu": "hu",
    "ie": "en",
    "it": "it",
    "jp": "ja",
    "kr": "ko",
    "mx": "es",
    "nl": "nl",
    "no": "no",
    "nz": "en",
    "pl": "pl",
    "pt": "pt",
    "ro": "ro",
    "ru": "ru",
    "se": "sv",
    "tr": "tr",
    "tw": "zh",
    "ua": "uk",
    "uk": "en",
    "us": "en",
    "vn": "vi",
}
_PRIOR_LEVELS = ("suffix", "domain", "host")
_ADDED_COLUMNS = ("host", "declared", "text_lang", "lang", "confidence")
_NON_CONTENT_PATTERN = r"(?is)<(?:!--.*?(?:-->|\z)|(script|style|nav|footer)[\s>].*?(?:</\1\s*>|\z)|[^<>]*+>)|&#?\w{1,10};"


def extract_language_signals(pages: DataFrame) -> DataFrame:
    """Return `page_id`, the `text` and root-element `declared` language from `html`, and the `host` from `url`."""
    declared_lang = F.regexp_extract(
        "html", r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]{2,3})(?![a-z])""", 1
    )
    return pages.select(
        "page_id",
        F.regexp_replace("html", _NON_CONTENT_PATTERN, " ").alias("text"),
        F.nullif(F.lower(declared_lang), F.lit("")).alias("declared"),
        F.nullif(
            F.lower(F.regexp_extract("url", r"://(?:[^/?#@]*+@)?([^/?#:]*)", 1)),
            F.lit(""),
        ).alias("host"),
    )


def identify_languages(
    df: DataFrame,
    model: LanguageModel,
    keep: Sequence[str],
    prior_pages: float = PRIOR_PAGES,
) -> DataFrame:
    """Return each row's `keep` columns, predicted `lang`, posterior `confidence` and text-only `text_lang`.

    The input needs `text`, `declared` and `host` columns; the last two are passed through. Each level's prior is
    weighted as `prior_pages` pseudo-counts at the level below. To avoid double counting, each level excludes the
    pages counted by the next level, and the host level excludes the row itself.

    Null or empty signals are ignored, as is text without letters, for which `text_lang` is null. A declared language
    or TLD whose language is unknown to the model counts towards `und`. Text is never truncated. Ties are broken
    alphabetically, with `und` last. Duplicate rows are each counted and returned. Output columns replace `keep`
    columns of the same name. Other columns are ignored, and empty input yields empty output.
    """
    languages = F.lit(list(model.languages))
    host = F.rtrim(F.col("host"), F.lit("."))
    passthrough_cols = (
        column(name) for name in keep if name.lower() not in _ADDED_COLUMNS
    )
    signals_df = materialize(
        df.select(
            F.struct(*passthrough_cols, "host", "declared").alias("item"),
            _language_index(languages, F.col("declared")).alias("declared_no"),
            F.substring_index(host, ".", -1).alias("suffix"),
            F.substring_index(host, ".", -2).alias("domain"),
            host.alias("host"),
            text_likelihoods(df.sparkSession, model, "text").alias("by_text"),
        ),
        "language-evidence",
    )
    text_likelihood = F.col("by_text")
    has_text_signal = F.array_max(text_likelihood) > F.array_min(text_likelihood)
    zero_votes = F.array_repeat(F.lit(0.0), len(model.languages))
    signals_df = signals_df.withColumn(
        "votes", F.when(has_text_signal, text_likelihood).otherwise(zero_votes)
    )
    total_votes = F.array(
        *(
            F.sum(F.col("votes")[lang_index])
            for lang_index in range(len(model.languages))
        )
    )

    declared_votes = np.zeros((len(model.languages) + 1, len(model.languages)))
    for declared_index, votes in (
        signals_df.groupBy("declared_no").agg(total_votes).collect()
    ):
        declared_votes[declared_index] = votes

    priors_df = signals_df.withColumn(
        "prior", _suffix_prior(languages, declared_votes.sum(axis=0))
    )
    for level in _PRIOR_LEVELS:
        totals_df = (
            signals_df.filter(F.isnotnull(level))
            .groupBy(level)
            .agg(total_votes.alias(f"{level}_votes"))
        )
        priors_df = null_safe_join(
            priors_df, broadcast_if_small(totals_df), [level], "left"
        )
    vote_cols = [*(f"{level}_votes" for level in _PRIOR_LEVELS), "votes"]
    for votes, child_votes in zip(vote_cols, vote_cols[1:]):
        sibling_votes = F.zip_with(
            votes,
            child_votes,
            lambda total, child: F.greatest(total - child, F.lit(0.0)),
        )
        smoothed = F.zip_with(
            sibling_votes,
            "prior",
            lambda observed, prior: observed + prior_pages * prior,
        )
        priors_df = _normalize_probabilities(
            priors_df.withColumn("prior", F.coalesce(smoothed, "prior")), "prior"
        )

    declared_likelihood = _array_literal(
        _declared_likelihoods(declared_votes[1:], prior_pages)
    )[F.col("declared_no")]
    joint = F.zip_with(
        F.zip_with(text_likelihood, declared_likelihood, lambda a, b: a * b),
        "prior",
        lambda a, b: a * b,
    )
    return _normalize_probabilities(
        priors_df.withColumn("posterior", joint), "posterior"
    ).select(
        "item.*",
        F.when(
            has_text_signal, _most_likely_language(languages, text_likelihood)
        ).alias("text_lang"),
        _most_likely_language(languages, F.col("posterior")).alias("lang"),
        F.array_max("posterior").alias("confidence"),
    )


def _array_literal(values: np.ndarray) -> Column:
    return typed_literal(
        values.tolist(), "array<" * values.ndim + "double" + ">" * values.ndim
    )


def _language_index(languages: Column, language: Column) -> Column:
    """Return the 1-based index of `language`, the index of `und` if it is unknown, or 0 if it is null or empty."""
    position = F.coalesce(
        F.nullif(F.array_position(languages, language), F.lit(0)), F.size(languages)
    )
    return F.when(language != "", position).otherwise(0).cast("int")


def _suffix_prior(languages: Column, corpus_votes: np.ndarray) -> Column:
    """Return the corpus language distribution, with half the mass moved to the TLD's primary language, if any."""
    corpus_prior = _array_literal((corpus_votes + 1) / (corpus_votes + 1).sum())
    language_by_suffix = F.map_from_arrays(
        F.lit([*SUFFIX_LANGUAGES]), F.lit([*SUFFIX_LANGUAGES.values()])
    )
    primary_index = _language_index(
        languages, F.try_element_at(language_by_suffix, "suffix")
    )
    blended_prior = F.transform(
        corpus_prior,
        lambda prob, index: (prob + (index + 1 == primary_index).cast("double")) / 2,
    )
    return F.when(primary_index > 0, blended_prior).otherwise(corpus_prior)


def _declared_likelihoods(votes: np.ndarray, prior_pages: float) -> np.ndarray:
    """Return P(declared | language), one row per declared language. Row 0 is all ones, for pages that declare none."""
    expected = DECLARED_ACCURACY * np.eye(len(votes)) + (1 - DECLARED_ACCURACY) / len(
        votes
    )
    smoothed = votes + prior_pages * expected
    return np.vstack((np.ones(len(votes)), smoothed / smoothed.sum(axis=0)))


def _normalize_probabilities(df: DataFrame, col_name: str) -> DataFrame:
    totals = F.array_repeat(
        F.aggregate(col_name, F.lit(0.0), lambda acc, x: acc + x), F.size(col_name)
    )
    return df.withColumn(
        col_name, F.zip_with(col_name, totals, lambda value, total: value / total)
    )


def _most_likely_language(languages: Column, probabilities: Column) -> Column:
    return F.element_at(
        languages,
        F.array_position(probabilities, F.array_max(probabilities)).cast("int"),
    )
