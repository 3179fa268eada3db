"""Language identification that weighs the text against what its surroundings say."""

from __future__ import annotations

import functools
import operator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakecrawl.llm.bpe import row_slices
from lakecrawl.llm.scratch import materialize
from lakecrawl.llm.words import column_bytes
from lakecrawl.llm.workers import map_batches, map_column

FEATURES = 1 << 15
SAMPLE_ROWS = 4000
TRAINING_TASKS = 8
#: How many rows a label needs to be a language of the model.
LEAST_ROWS = 3
TEXT_WEIGHT = 60
PRIOR_WEIGHT = 20.0
FAR_BELOW = 4.0
LOWER = np.arange(256, dtype=np.uint32)
LOWER[65:91] += 32


def trigrams(raw: np.ndarray) -> np.ndarray:
    """A feature number for each run of three bytes, with A-Z in lower case."""
    b = LOWER[raw]
    return ((b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(2654435761)) >> np.uint32(17)


class Model(NamedTuple):
    """Languages, the log probability of each trigram feature in each of them, and what a
    language's own texts reach per trigram: their mean, the variance between texts and
    that between the trigrams of a text."""

    names: list[str]
    table: np.ndarray
    own: np.ndarray


def log_shares(counts: np.ndarray) -> np.ndarray:
    """Smoothed log probabilities of features in each row of counts."""
    return np.log((counts + 0.5) / (counts.sum(-1, keepdims=True) + 0.5 * FEATURES))


def sample_languages(labelled: DataFrame, rows: int, least: int = LEAST_ROWS) -> DataFrame:
    """About ``rows`` rows of each language chosen by a hash of their ids; all if it has
    fewer, and none if it has under ``least``."""
    sizes = materialize(labelled.groupBy("lang").count(), "language-sizes").where(F.col("count") >= least).select("lang", "count")
    labelled = labelled.join(sizes.select("lang"), "lang", "left_semi")
    large = {lang: n for lang, n in sizes.collect() if n > rows}
    if not large:
        return labelled
    size = F.try_element_at(F.create_map(*[F.lit(x) for pair in large.items() for x in pair]), F.col("lang"))
    return labelled.where(F.coalesce(F.pmod(F.xxhash64("id", F.lit("sample")), size) < rows, F.lit(True)))


def train(labelled: DataFrame, rows: int = SAMPLE_ROWS) -> Model:
    """A model of every language in ``labelled`` (id, text and lang).

    It comes from about ``rows`` rows of each language, so its cost grows with the
    number of languages but not with the table. A label on under ``LEAST_ROWS`` rows is
    taken for a slip and is no language. Each text is also compared with the
    others of its language, to know what the language's own texts usually reach.
    """
    chosen = sample_languages(labelled.where("lang IS NOT NULL AND octet_length(text) > 2"), rows)
    chosen = materialize(chosen.select("lang", "text"), "language-sample").coalesce(TRAINING_TASKS)

    def count(batches):
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                total[lang] = total.get(lang, 0) + np.bincount(trigrams(np.frombuffer(text.as_buffer(), np.uint8)), minlength=FEATURES)
        yield pa.RecordBatch.from_pydict({"lang": [*total], "counts": [x.astype("<i8").tobytes() for x in total.values()]}, pa.schema([("lang", pa.string()), ("counts", pa.binary())]))

    found: dict[str, np.ndarray] = {}
    for lang, counts in map_batches(chosen, count, "lang string, counts binary").toLocalIterator():
        found[lang] = found.get(lang, 0) + np.frombuffer(counts, "<i8")

    def compare(batches):
        for batch in batches:
            langs, means, spreads = batch.column(0), [], []
            for lang, text in zip(langs.to_pylist(), batch.column(1)):
                seen = trigrams(np.frombuffer(text.as_buffer(), np.uint8))
                others = found[lang][seen] - np.bincount(seen, minlength=FEATURES)[seen]
                reached = np.log((others + 0.5) / (found[lang].sum() - len(seen) + 0.5 * FEATURES))
                means.append(reached.mean())
                spreads.append(reached.var())
            yield pa.RecordBatch.from_arrays([langs, pa.array(means, pa.float64()), pa.array(spreads, pa.float64())], ["lang", "mean", "spread"])

    names = sorted(found)
    reached = map_batches(chosen, compare, "lang string, mean double, spread double").groupBy("lang").agg(F.avg("mean"), F.var_pop("mean"), F.avg("spread"))
    own = {r[0]: r[1:] for r in reached.collect()}
    counts = np.array([found[x] for x in names], float).reshape(len(names), FEATURES)
    return Model(names, log_shares(counts).astype(np.float32), np.array([own[x] for x in names]).reshape(len(names), 3))


def lowest_own(own: np.ndarray, trigrams_of: np.ndarray) -> np.ndarray:
    """The least log likelihood per trigram that passes for a text of each language.

    It lies ``FAR_BELOW`` standard deviations under the mean of the language's own texts,
    where each byte of a short text weighs in three trigrams, but never under that of
    trigrams drawn blindly.
    """
    mean, between, within = own.T
    return np.maximum(mean - FAR_BELOW * np.sqrt(between + 3 * within / np.maximum(trigrams_of, 1)[:, None]), -np.log(FEATURES))


def text_evidence(text: Column, model: Model) -> Column:
    """For each language the log likelihood of the whole text, relative to the best
    (``seen``), and whether the language's own texts can be as unlikely (``fits``).

    Neighbouring trigrams are not independent, so a long text counts as much as
    ``TEXT_WEIGHT`` trigrams. A text under three bytes gives null in both.
    """
    n = len(model.names)

    def scores(texts: pa.Array) -> pa.Array:
        raw, offsets = column_bytes(texts)
        out = np.zeros((len(offsets) - 1, n))
        for low, high in row_slices(offsets):
            if offsets[high] - offsets[low] < 3:
                continue
            found, at = trigrams(raw[offsets[low] : offsets[high]]), offsets[low : high + 1] - offsets[low]
            ends = np.maximum(at[1:] - 2, at[:-1])
            for k, table in enumerate(model.table):
                total = np.concatenate([[0], np.cumsum(table[found], dtype=float), [0, 0]])
                out[low:high, k] = (total[ends] - total[at[:-1]]) / np.maximum(ends - at[:-1], 1)
        size = np.diff(offsets) - 2
        fits = out >= lowest_own(model.own, size)
        out = (out - out.max(1, initial=-np.inf, keepdims=True)) * np.clip(size, 0, TEXT_WEIGHT)[:, None]
        lists = [pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), n).cast(pa.list_(t)) for x, t in ((out, pa.float64()), (fits, pa.bool_()))]
        short = pa.array(size < 1)
        return pa.StructArray.from_arrays([pc.if_else(short, pa.scalar(None, x.type), x) for x in lists], ["seen", "fits"])

    return map_column(scores, "struct<seen:array<double>,fits:array<boolean>>", text)


def _smoothed(votes: Column, parent: Column) -> Column:
    """Shares of the votes, drawn towards the parent's shares where votes are few."""
    total = F.aggregate(votes, F.lit(0.0), lambda a, b: a + b)
    return F.coalesce(F.zip_with(votes, parent, lambda v, p: (v + PRIOR_WEIGHT * p) / (total + PRIOR_WEIGHT)), parent)


def identify(docs: DataFrame, model: Model, text: Column, host: Column, declared: Column, suffix: Column, least: float = 0.5) -> DataFrame:
    """Adds ``language``, ``confidence`` and ``accepted`` to every row.

    Bayes' rule joins four kinds of evidence: the text's likelihood, the language that
    the markup declares, the address suffix, and the habits of the host. Host priors are
    shares of languages among the host's texts, smoothed towards those of its domain
    (the last two labels of its name) and these towards those of the whole table. How
    far a declaration or suffix can be trusted is counted in the same way. Missing
    evidence says nothing. ``accepted`` is false where no language reaches ``least``, the
    text is far less likely than the chosen language's own texts (as in a language that
    the model doesn't know) or has under three bytes. Texts that fit no language give
    their host no vote. New columns replace those of the same name.

    Votes are combined before the shuffle and there is one row per host, so a host with
    a third of all rows is no hot spot in counting. The votes for each context of host,
    declaration and suffix are put together without texts; then the rows meet them in one
    join, which Spark broadcasts or splits by its real sizes.
    """
    names = model.names
    n = len(names)
    if not n:
        return docs.withColumns({"language": F.lit(None).cast("string"), "confidence": F.lit(0.0), "accepted": F.lit(False)})
    evidence = [text_evidence(text, model).alias("text_evidence"), F.lower(host).alias("host"), F.lower(declared).alias("declared"), F.lower(suffix).alias("suffix")]
    derived = {"domain": F.substring_index("host", ".", -2), "guess": F.when(F.exists("text_evidence.fits", lambda x: x), F.array_position("text_evidence.seen", F.array_max("text_evidence.seen")) - 1)}
    small = docs.select(*evidence).withColumns(derived)
    votes = materialize(small.groupBy("host", "domain", "declared", "suffix", "guess").agg(F.count("*").cast("double").alias("n")), "language-votes")

    def by(key: str) -> DataFrame:
        counts = F.array(*[F.sum(F.when(F.col("guess") == k, F.col("n")).otherwise(0.0)) for k in range(n)])
        return votes.where(F.col(key).isNotNull() & F.col("guess").isNotNull()).groupBy(key).agg(counts.alias(f"{key}_votes"))

    all_votes = votes.groupBy("guess").agg(F.sum("n")).where("guess IS NOT NULL").collect()
    known = {int(k): v for k, v in all_votes}
    total = sum(known.values())
    world = [(known.get(k, 0) + 1) / (total + n) for k in range(n)]
    keys = ("host", "domain", "declared", "suffix")
    contexts = votes.select(*keys).distinct()
    for key in keys:
        # Rows without a key have no votes to meet, and would all meet in one task.
        known_key = contexts.where(F.col(key).isNotNull()).join(by(key), key, "left")
        contexts = known_key.unionByName(contexts.where(F.col(key).isNull()), allowMissingColumns=True)
    contexts = materialize(contexts.select(*[F.col(k).alias(f"{k}_known") for k in keys], *[f"{k}_votes" for k in keys]), "language-contexts")
    rows = docs.select(F.struct("*").alias("row"), *evidence).withColumns(derived)
    same = functools.reduce(operator.and_, [F.col(k).eqNullSafe(F.col(f"{k}_known")) for k in keys])
    rows = rows.join(contexts, same, "left")
    everywhere = F.array(*map(F.lit, world))
    prior = _smoothed(F.col("host_votes"), _smoothed(F.col("domain_votes"), everywhere))
    trust = lambda key: F.zip_with(_smoothed(F.col(f"{key}_votes"), everywhere), everywhere, lambda a, b: F.log(a / b))
    add = lambda a, b: F.zip_with(a, b, lambda x, y: x + y)
    flat = F.array(*[F.lit(0.0)] * n)
    score = add(add(F.coalesce("text_evidence.seen", flat), F.transform(prior, lambda p: F.log(p))), add(trust("declared"), trust("suffix")))
    rows = rows.withColumn("score", score).withColumn("odds", F.transform("score", lambda s: F.exp(s - F.array_max("score"))))
    confidence = 1 / F.aggregate("odds", F.lit(0.0), lambda a, b: a + b)
    best = (F.array_position("score", F.array_max("score")) - 1).cast("int")
    new = {
        "language": F.get(F.array(*map(F.lit, names)), best),
        "confidence": confidence, "accepted": F.coalesce(F.get("text_evidence.fits", best), F.lit(False)) & (confidence >= least),
    }
    kept = [F.col("row").getField(c).alias(c) for c in docs.columns if c not in new]
    return rows.select(*kept, *[v.alias(k) for k, v in new.items()])


def identify_documents(docs: DataFrame) -> DataFrame:
    """Languages of documents (doc_id, text, lang, source), trained on a sample of them.

    The source stands for the host and ``lang`` for the declared language; plain
    documents have no address.
    """
    model = train(docs.select(F.col("doc_id").alias("id"), "text", "lang"))
    return identify(docs, model, F.col("text"), F.col("source"), F.col("lang"), F.lit(None).cast("string"))


def visible_text(html: Column) -> Column:
    """Markup without scripts, styles, comments and tags."""
    return F.regexp_replace(F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->", " "), r"(?s)<[^>]*>", " ")


def identify_pages(pages: DataFrame, docs: DataFrame) -> DataFrame:
    """Languages of raw web pages (page_id, url, html), with a model trained on documents."""
    model = train(docs.select(F.col("doc_id").alias("id"), "text", "lang"))
    host = F.nullif(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit(""))
    declared = F.nullif(F.regexp_extract("html", r"""(?i)<html\b[^>]*?\blang\s*=\s*["']?([a-z]+)""", 1), F.lit(""))
    return identify(pages, model, visible_text(F.col("html")), host, declared, F.substring_index(host, ".", -1))
