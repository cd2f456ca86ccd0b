import math
import re
from collections import Counter

import numpy as np
import pytest

from hashmark.llm.language_id import identify_languages, extract_language_signals
from hashmark.llm.language_model import fit_language_model
from hashmark.llm.queries import read_documents
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, to_sorted_rows

# The three "languages" are synthetic.
SYLLABLES = {
    "de": "sch ung ei ber ach",
    "en": "th ing ea ly ou",
    "fr": "eau ç ment oi ée",
}
ITEMS_SCHEMA = "number long, text string, declared string, host string"


def written_in(lang, seed=0, n_words=60):
    return generate_text(seed, n_words, SYLLABLES[lang])


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, written_in(lang, n, 300), lang)
        for lang in SYLLABLES
        for n in range(100, 110)
    ]
    return fit_language_model(
        make_df(
            spark,
            DOCUMENTS_SCHEMA,
            [*rows, (1, None, "it"), (2, "unlabelled", None), (3, "", "pl")],
        )
    )


def run_language_id(spark, model, items):
    df = with_conflicting_columns(
        make_df(spark, ITEMS_SCHEMA, [(i, *item) for i, item in enumerate(items)])
    )
    return (
        identify_languages(df, model, ["number"])
        .toPandas()
        .set_index("number")
        .sort_index()
    )


def test_identifies_held_out_documents_from_text(spark, medium_dir):
    docs_df = read_documents(spark, medium_dir)
    held_out_df = docs_df.where("doc_id % 2 = 1").selectExpr(
        "lang AS label", "text", "string(NULL) declared", "source host"
    )
    result = identify_languages(
        held_out_df, fit_language_model(docs_df.where("doc_id % 2 = 0")), ["label"]
    ).toPandas()
    assert len(result) > 400 and (result.lang == result.label).mean() >= 0.98


def test_metadata_signals_decide_unless_text_is_conclusive(spark, model):
    background = [(written_in("en", n), "en", f"site{n}.com") for n in range(40)]
    background += [(written_in("fr", n), "fr", "www.journal.org") for n in range(15)]
    background += [(written_in("de", n), "de", "bonn.journal.org") for n in range(8)]
    cases = {
        ("123", None, None): "en",
        ("123", "de", "new.net"): "de",
        (None, None, "new.de"): "de",
        ("", None, "bonn.journal.org"): "de",
        ("", "xx", "new.journal.org"): "fr",
        (written_in("en", 99, 200), "fr", "www.journal.org"): "en",
    }
    result = run_language_id(spark, model, [*cases, *background])[: len(cases)]
    assert list(result.lang) == list(cases.values())
    assert list(result.text_lang) == [None] * 5 + ["en"]


def test_host_prior_is_smoothed_hierarchically(spark, model):
    same_host = [(written_in("fr"), None, "a.x.org")] * 3
    same_domain = [(written_in("de"), None, "b.x.org")] * 2
    items = [("", None, "a.x.org"), *same_host, *same_domain]
    corpus_prior = (3 + 1) / (5 + 4)
    domain_prior = (0 + 5 * corpus_prior) / (2 + 5)
    first_row = run_language_id(spark, model, items).iloc[0]
    assert (first_row.lang, first_row.confidence) == (
        "fr",
        pytest.approx((3 + 5 * domain_prior) / (3 + 5)),
    )


def test_unseen_languages_are_undetermined_for_every_signal(spark, medium_dir):
    russian = "Сегодня в городе тёплая погода, и дети играют в парке."
    japanese = "今日は天気が良いので、公園で遊んでいます。"
    items = [
        (russian, "ru", "a.ru"),
        (japanese, "ja", "b.jp"),
        (russian, None, None),
        (japanese, "en", "c.com"),
    ]
    items += [("", "ko", None), ("", None, "d.cn")]
    docs_df = read_documents(spark, medium_dir)
    background = [
        (text, lang, "e.org")
        for text, lang in to_sorted_rows(
            docs_df.where("doc_id % 25 = 0"), "text", "lang"
        )
    ]
    assert set(
        run_language_id(spark, fit_language_model(docs_df), items + background).lang[
            : len(items)
        ]
    ) == {"und"}


def reference_likelihoods(text):
    """Return normalized naive Bayes likelihoods based on the `model` fixture's training texts, with `und` last."""

    def hash_ngrams(text):
        letters = re.sub(rb"[^a-z\x80-\xff]", b" ", f"   {text}   ".encode().lower())
        ngrams = [
            letters[i : i + order]
            for order in (2, 4)
            for i in range(len(letters) - order + 1)
        ]
        return [
            int.from_bytes(ngram) * 0x9E3779B1 % 2**32 >> 16
            for ngram in ngrams
            if ngram.strip()
        ]

    bucket_counts = [
        Counter(
            b for n in range(100, 110) for b in hash_ngrams(written_in(lang, n, 300))
        )
        for lang in SYLLABLES
    ]
    log_likelihoods = np.zeros(4)
    for bucket in hash_ngrams(text):
        probs = np.array(
            [
                (counts[bucket] + 0.5) / (counts.total() + 2**15)
                for counts in [*bucket_counts, Counter()]
            ]
        )
        log_likelihoods += [
            math.log(0.95 * prob + 0.05 * probs.mean()) / 6 for prob in probs
        ]
    return np.exp(log_likelihoods) / np.exp(log_likelihoods).sum()


def test_posteriors_match_reference_when_signals_conflict(spark, model):
    items = [
        ("ei", "fr", "a.x.uk"),
        ("th", "de", "a.x.uk"),
        ("ou", "ru", "b.x.uk"),
        ("ée", "en", "y.uk"),
    ]
    items += [
        ("ea", None, "z.ru"),
        ("ж", "de", "w.de"),
        ("ber", "en", "w.de"),
        ("oi", "fr", "v.com"),
    ]
    languages = ["de", "en", "fr", "und"]
    likelihoods = np.array([reference_likelihoods(text) for text, *_ in items])
    lang_by_code = {"de": "de", "en": "en", "uk": "en", "fr": "fr", "ru": "und"}
    for i, result in run_language_id(spark, model, items).iterrows():
        _, declared, host = items[i]
        prior = (likelihoods.sum(axis=0) + 1) / (len(items) + 4)
        if tld_lang := lang_by_code.get(host.split(".")[-1]):
            prior = (prior + np.equal(languages, tld_lang)) / 2
        level_masks = [
            [other.split(".")[-n:] == host.split(".")[-n:] for *_, other in items]
            for n in (1, 2, 9)
        ]
        for parent_mask, child_mask in zip(
            level_masks, [*level_masks[1:], np.arange(len(items)) == i]
        ):
            prior = (
                likelihoods[np.greater(parent_mask, child_mask)].sum(axis=0)
                + 5 * prior / prior.sum()
            )
        joint = likelihoods[i] * prior
        if declared:
            matching_counts = likelihoods[
                [lang_by_code.get(item[1]) == lang_by_code[declared] for item in items]
            ].sum(axis=0)
            declared_counts = likelihoods[[item[1] is not None for item in items]].sum(
                axis=0
            )
            joint *= (
                matching_counts
                + 5 * (0.9 * np.equal(languages, lang_by_code[declared]) + 0.025)
            ) / (declared_counts + 5)
        assert result.lang == languages[joint.argmax()]
        assert result.confidence == pytest.approx(joint.max() / joint.sum(), rel=1e-4)


def test_output_column_overwrites_passthrough_column_with_same_name(spark, model):
    df = with_conflicting_columns(
        make_df(spark, ITEMS_SCHEMA, [(0, written_in("fr"))])
    ).selectExpr("*", "'mine' AS lang")
    result_df = identify_languages(df, model, ["lang", "host", "meta.url"])
    assert to_sorted_rows(result_df, "lang", "`meta.url`") == [("fr", "mine")]


def test_handles_edge_case_duplicate_and_very_long_rows(spark, model):
    long_text = "1 " * 300_000 + written_in("fr", n_words=100_000)
    result = run_language_id(
        spark,
        model,
        [(long_text, None, None)] * 2 + [(text, "", ".") for text in EDGE_CASE_TEXTS],
    )
    assert list(result.lang[:2]) == ["fr", "fr"] and len(result) == 2 + len(
        EDGE_CASE_TEXTS
    )
    assert result.confidence.between(1 / len(model.languages), 1).all()


def test_tie_picks_first_language_and_untrained_model_returns_undetermined(
    spark, model
):
    assert run_language_id(spark, model, [(None, None, None)]).lang[0] == "de"
    untrained_model = fit_language_model(make_df(spark, DOCUMENTS_SCHEMA, []))
    assert (
        run_language_id(spark, untrained_model, [("some text", "en", "a.de")]).lang[0]
        == "und"
    )


def test_extracts_signals_from_html_and_url(spark):
    html = "<HTML class=a xml:lang='FR-ca'><script>x='</p>'</script>"
    html += "<!-- b > c --><nav>menu</nav><p>un&nbsp;deux<style>z"
    rows = [
        (1, "https://me@WWW.Example.FR:80/a?b", html),
        (2, None, None),
        (3, "nowhere", "<p lang=de>a < b"),
    ]
    signals = to_sorted_rows(
        extract_language_signals(
            make_df(spark, "page_id long, url string, html string", rows)
        )
    )
    assert [(text and text.split(), *rest) for _, text, *rest in signals] == [
        (["un", "deux"], "fr", "www.example.fr"),
        (None, None, None),
        (["a", "<", "b"], None, None),
    ]
