"""Bayesian language identification from a page's text, declared language and hostname.

For every language, and for *unknown*, the posterior is proportional to the product of:

- the likelihood of the text under a naive Bayes model of byte trigrams;
- a hierarchical prior from the other texts on the host. Each level is smoothed towards its parent:
  host to domain, domain to TLD, and TLD to the corpus and the TLD's national language;
- the likelihood of the declared language. Declaration accuracy is estimated over the same hierarchy,
  so declarations are discounted on a site whose template hardcodes one language for all pages.

Group totals sum the text model's own posteriors, and each text is excluded from its own prior.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, struct

from watchbook.llm.batches import (
    Batches,
    Columns,
    batch_to_columns,
    map_batches,
    slice_text_batches,
)
from watchbook.llm.hierarchy import hierarchical_totals, vector_sum
from watchbook.llm.pages import extract_domain, extract_tld
from watchbook.llm.words import ALPHABETIC, TokenizedBatch
from watchbook.operators.skew import LookupTable
from watchbook.workspace import materialize

UNKNOWN_LANGUAGE = "und"

# Primary language by country-code TLD. In the first group, the TLD is also the language code.
TLD_LANGUAGES = {
    **{code: code for code in "de es fi fr hu id it nl pl pt ro ru th tr".split()},
    **{
        "ar": "es",
        "at": "de",
        "au": "en",
        "br": "pt",
        "cn": "zh",
        "cz": "cs",
        "dk": "da",
    },
    **{
        "gr": "el",
        "jp": "ja",
        "kr": "ko",
        "mx": "es",
        "se": "sv",
        "uk": "en",
        "us": "en",
    },
}

_BUCKET_BITS = 16
# Fraction of each language's probability mass that is spread uniformly over all trigrams.
_SMOOTHING = 0.01
# Each byte appears in three trigrams, so scale log-likelihoods to avoid triple-counting it.
_TEMPERATURE = 3
_TRIGRAM_BATCH_SIZE = 2**16
_LEVELS = ("suffix", "domain", "host")
_DECLARED_ACCURACY_PRIOR = 0.9
_OUTPUT_COLUMNS = ("language", "probability", "text_language")

# A text's contribution to its group totals: whether it declares a language, the probability that
# the declaration is correct, and the probability of each language.
_VOTE_SQL = """
    array(double(declared IS NOT NULL AND array_max(by_text) > 0), nvl(by_text[declared], 0))
    || by_text AS vote
"""


def extract_primary_tags(tags: pa.Array) -> pa.Array:
    """Extract primary language subtags (``en`` from ``en-GB`` or ``EN``); null for invalid tags."""
    matches = pc.extract_regex(
        pc.ascii_lower(tags), r"^\s*(?P<tag>[a-z]{2,8})(?:[^a-z]|$)"
    )
    return pc.struct_field(matches, "tag")


def _numbers(tags: pa.Array, languages: Sequence[str]) -> pa.Array:
    return pc.index_in(extract_primary_tags(tags), pa.array(languages, pa.string()))


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return trigram hashes and per-text offsets, after normalizing to letters and single spaces."""
    words = TokenizedBatch(texts, ALPHABETIC)
    content, offsets = words.spaced()
    data = np.frombuffer(b" " + content + b" ", np.uint8).astype(np.uint32)
    hashes = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(0x9E3779B1)
    # Drop the trigram centered on each text's trailing space, since it overlaps the next text.
    bounds = offsets[words.first]
    has_words = words.counts > 0
    hashes = np.delete(hashes >> (32 - _BUCKET_BITS), bounds[1:][has_words] - 1)
    return hashes, bounds - np.append(0, np.cumsum(has_words))


def _count_trigrams(batches: Batches, languages: Sequence[str]) -> Iterator[Columns]:
    counts = np.zeros((len(languages), 2**_BUCKET_BITS), np.int64)
    for batch in slice_text_batches(batches):
        lang_ids = _numbers(batch["lang"], languages)
        for lang_id in pc.unique(lang_ids).drop_null().to_pylist():
            hashes, _ = _hash_trigrams(
                batch["text"].filter(pc.equal(lang_ids, lang_id))
            )
            counts[lang_id] += np.bincount(hashes, minlength=2**_BUCKET_BITS)
    lang_ids, buckets = counts.nonzero()
    yield {"number": lang_ids, "bucket": buckets, "n": counts[lang_ids, buckets]}


def _normalize(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class TextModel:
    """Trigram log-probabilities, one column per language. The last column (unknown) is uniform."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return each full text's posterior under a uniform prior, or zeros if it has no letters."""
        hashes, bounds = _hash_trigrams(texts)
        log_likelihoods = np.zeros((len(texts), len(self.languages)))
        for row, text_hashes in zip(log_likelihoods, np.split(hashes, bounds[1:-1])):
            for start in range(0, len(text_hashes), _TRIGRAM_BATCH_SIZE):
                log_probs = self.log_probabilities.take(
                    text_hashes[start : start + _TRIGRAM_BATCH_SIZE], axis=0
                )
                row += np.einsum("ij->j", log_probs, dtype=np.float64)
        likelihoods = np.exp(
            (log_likelihoods - log_likelihoods.max(axis=1, keepdims=True))
            / _TEMPERATURE
        )
        has_letters = np.diff(bounds)[:, None] > 0
        return _normalize(likelihoods) * has_letters


def _with_primary_tags(batches: Batches) -> Iterator[Columns]:
    return (
        {**batch_to_columns(batch), "tag": extract_primary_tags(batch["lang"])}
        for batch in batches
    )


def fit_text_model(examples: DataFrame, max_languages: int = 256) -> TextModel:
    """Fit a trigram model for the ``max_languages`` most frequent languages in ``examples``.

    Uses all examples (``text``, ``lang``) of those languages. Rows with a null in either column
    contribute no trigrams. The model takes 256 KiB per language.
    """
    labelled = examples.select("text", col("lang").cast("string"))
    tags = map_batches(
        labelled.groupBy("lang").count(), _with_primary_tags, ["count"], "tag string"
    )
    totals = (
        tags.filter(col("tag") != UNKNOWN_LANGUAGE)
        .groupBy("tag")
        .agg(F.sum("count").alias("n"))
    )
    languages = sorted(
        row.tag for row in totals.orderBy(desc("n"), "tag").take(max_languages)
    )
    count_fn = partial(_count_trigrams, languages=languages)
    partial_counts = map_batches(
        labelled, count_fn, [], "number short, bucket int, n long"
    )
    lang_ids, buckets, totals = (
        partial_counts.groupBy("number", "bucket").sum("n").toArrow().columns
    )
    counts = np.zeros((2**_BUCKET_BITS, len(languages) + 1), np.float32)
    counts[buckets.to_numpy(), lang_ids.to_numpy()] = totals.to_numpy()
    counts[:, -1] = 1
    frequencies = counts / np.maximum(counts.sum(axis=0, dtype=np.float64), 1).astype(
        np.float32
    )
    smoothed = (1 - _SMOOTHING) * frequencies + _SMOOTHING / len(counts)
    return TextModel((*languages, UNKNOWN_LANGUAGE), np.log(smoothed))


def _score_texts(batches: Batches, model: TextModel) -> Iterator[Columns]:
    for batch in slice_text_batches(batches):
        yield {
            **batch_to_columns(batch),
            "declared": _numbers(batch["declared"], model.languages[:-1]),
            "by_text": model.score(batch["text"]).tolist(),
        }


def _compute_priors(
    batch: pa.RecordBatch, languages: Sequence[str], corpus: np.ndarray, strength: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's language prior and the probability that its declaration is correct."""

    def update_prior(prior: np.ndarray, accuracy: np.ndarray, votes: np.ndarray):
        n_declared, n_correct, lang_counts = np.split(
            np.maximum(votes, 0), [1, 2], axis=-1
        )
        accuracy = (n_correct + strength * accuracy) / (n_declared + strength)
        return _normalize(lang_counts + strength * prior), accuracy

    prior, accuracy = update_prior(
        _normalize(np.ones(len(languages))), _DECLARED_ACCURACY_PRIOR, corpus
    )
    tld_languages = [
        [TLD_LANGUAGES.get(tld, "")] for tld in batch["suffix"].to_pylist()
    ]
    prior = _normalize(prior + (np.array(tld_languages) == np.array(languages)))
    total_cols = [*(f"{level}_total" for level in _LEVELS), "vote"]
    totals = [
        batch[name].flatten().to_numpy().reshape(len(batch), -1) for name in total_cols
    ]
    for level, (parent_total, child_total) in zip(_LEVELS, pairwise(totals)):
        is_known = np.asarray(batch[level].is_valid())[:, None]
        prior, accuracy = update_prior(
            prior, accuracy, (parent_total - child_total) * is_known
        )
    return prior, accuracy


def _compute_posteriors(
    batches: Batches, languages: Sequence[str], corpus: np.ndarray, strength: float
) -> Iterator[Columns]:
    tags = pa.array(languages)
    lang_ids = np.arange(len(languages))
    for batch in filter(len, batches):
        prior, accuracy = _compute_priors(batch, languages, corpus, strength)
        declared = batch["declared"].fill_null(-1).to_numpy()[:, None]
        mislabel_prob = np.maximum(1 - accuracy, 1e-6) / max(len(languages) - 1, 1)
        text_probs = batch["by_text"].flatten().to_numpy().reshape(len(batch), -1)
        text_probs = np.where(
            text_probs.any(axis=1, keepdims=True), text_probs, lang_ids == lang_ids[-1]
        )
        posterior = _normalize(
            prior * np.where(declared == lang_ids, accuracy, mislabel_prob) * text_probs
        )
        yield {
            **batch_to_columns(batch),
            "language": tags.take(posterior.argmax(axis=1)),
            "probability": posterior.max(axis=1),
            "text_language": tags.take(text_probs.argmax(axis=1)),
        }


def identify_language(
    texts: DataFrame,
    model: TextModel,
    keep: Sequence[str] = ("doc_id",),
    accepted: Sequence[str] | None = None,
    min_probability: float = 0.65,
    strength: float = 10.0,
) -> DataFrame:
    """Identify the language of each row of ``texts`` (``text``, ``declared``, ``host``).

    Returns one row per input row, including duplicates, with the ``keep`` columns plus the
    following, which replace any columns of the same name:

    - ``language``: the most probable language, with ties broken alphabetically.
    - ``probability``: its posterior probability.
    - ``text_language``: the language predicted from the text alone.
    - ``kept``: whether ``language`` is in ``accepted`` (by default, all of the model's known
      languages) and ``probability`` is at least ``min_probability``.

    A null or empty text, or one without letters, is classified as unknown. A null host, or a declared
    language that is null or not in the model, contributes no evidence.

    ``strength`` is the smoothing pseudo-count: a group outweighs its parent level's prior once it
    has more than that many texts.
    """
    row = struct(
        *(f"`{name}`" for name in keep if name.lower() not in _OUTPUT_COLUMNS)
    ).alias("row")
    inputs = texts.select(
        row, "text", *(col(name).cast("string") for name in ("declared", "host"))
    )
    score_fn = partial(_score_texts, model=model)
    scores = map_batches(
        inputs, score_fn, ["row", "host"], "declared int, by_text array<double>"
    )
    votes = materialize(scores).selectExpr("*", _VOTE_SQL)
    width = 2 + len(model.languages)

    hosts = votes.groupBy("host").agg(vector_sum(col("vote"), width).alias("vote"))
    hosts = hosts.withColumns(
        {"suffix": extract_tld("host"), "domain": extract_domain("host")}
    )
    totals = LookupTable(hierarchical_totals(hosts, _LEVELS, "vote", width), ["host"])
    corpus_total = np.array(
        totals.table.select(vector_sum(col("host_total"), width)).first()[0]
    )
    posterior_fn = partial(
        _compute_posteriors,
        languages=model.languages,
        corpus=corpus_total,
        strength=strength,
    )
    schema = "language string, probability double, text_language string"
    predictions = map_batches(totals.onto(votes), posterior_fn, ["row"], schema).select(
        "row.*", *_OUTPUT_COLUMNS
    )
    accepted = list(model.languages[:-1] if accepted is None else accepted)
    meets_threshold = col("probability") >= min_probability
    return predictions.withColumn(
        "kept", col("language").isin(accepted) & meets_threshold
    )
