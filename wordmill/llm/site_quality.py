"""Document quality from the text and from where it was found.

A classifier gives each document its own evidence. The documents of a site, and
of each section within it, then estimate how good that place is on the whole.
Places with few documents are drawn towards the level above them (section to
site, site to all documents); how strongly follows from how much the places of a
level really differ. A document's score joins its own evidence with what the
other documents of its section suggest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.llm.fitting import fit_logistic, labelled_sample, logistic, stored
from wordmill.llm.words import mix, slices, text_bytes, word_hashes
from wordmill.sources.storage import table_path

#: Labelled documents of each class that the text classifier is fitted on, at most.
FIT_ROWS = 5_000

_FEATURES = ("letters", "capitals", "digits", "frames", "symbols", "marks", "no_words", "word_length", "repeats", "distinct")


def _class_table() -> np.ndarray:
    """One row per counted kind of byte: lower-case or non-ASCII, capitals, digits, framing symbols, other symbols, marks."""
    codes = np.arange(256)
    text = [chr(code) for code in codes]
    return np.stack([
        (codes >= 128) | np.array([c.isascii() and c.islower() for c in text]),
        np.array([c.isascii() and c.isupper() for c in text]),
        np.array([c.isascii() and c.isdigit() for c in text]),
        np.isin(text, list("<=>[]^_`{|}~\\")),
        np.isin(text, list("!#$%&*+/@")),
        np.isin(text, list(".,;:?'\"()-")),
    ]).astype(np.uint8)


_CLASSES = _class_table()


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of numbers between about 0 and 2 per text, over the whole text."""
    data, at = text_bytes(texts)
    words, word_at = word_hashes(texts)
    sizes, n_words = np.diff(at), np.diff(word_at)
    kinds = np.zeros((len(sizes), len(_CLASSES)))
    for k, table in enumerate(_CLASSES):
        total = np.concatenate([[0], np.cumsum(table[data], dtype=np.int64)])
        kinds[:, k] = np.diff(total[at])
    visible = np.maximum(kinds.sum(axis=1), 1)
    doc = np.repeat(np.arange(len(sizes)), n_words)
    again = np.zeros(len(words), bool)
    again[1:] = (words[1:] == words[:-1]) & (doc[1:] == doc[:-1])
    repeats = np.bincount(doc[again], minlength=len(sizes))
    keyed = np.sort((words & np.uint64((1 << 40) - 1)) | (doc.astype(np.uint64) << np.uint64(40)))
    first = np.concatenate([[True], keyed[1:] != keyed[:-1]]) if len(keyed) else np.empty(0, bool)
    distinct = np.bincount((keyed[first] >> np.uint64(40)).astype(np.int64), minlength=len(sizes))
    some = np.maximum(n_words, 1)
    return np.column_stack([
        kinds / visible[:, None],
        n_words == 0,
        np.minimum(visible / some / 10, 2),
        repeats / some,
        # Longer texts repeat more words; the root makes lengths comparable.
        np.minimum(distinct / np.sqrt(some) / 20, 2),
    ])


def document_evidence(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, keep: dict[str, Column]) -> DataFrame:
    """``keep`` columns, ``doc_id`` and ``text_quality``, the probability that a text is good if even odds are given before."""
    sample = labelled_sample(labels, "quality", FIT_ROWS)
    chosen = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).join(F.broadcast(sample), "doc_id")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch.column(1)):
                part = batch.slice(start, end - start)
                rows = text_features(part.column(1))
                yield pa.record_batch([part.column(0), pa.array(list(rows), pa.list_(pa.float64()))], ["label", "features"])

    rows = chosen.select("label", "text").mapInArrow(features, "label int, features array<double>").toPandas()
    x = np.array(rows["features"].tolist(), float).reshape(len(rows), len(_FEATURES))
    given_labels = rows["label"].to_numpy(float)
    weights = fit_logistic(x, given_labels)
    if weights.any():
        # Take the sample's share of good texts out again: what remains is evidence at even odds.
        weights[-1] -= np.log(given_labels.mean() / (1 - given_labels.mean()))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch.column(0)):
                part = batch.slice(start, end - start)
                quality = pa.array(logistic(text_features(part.column(0)), weights))
                yield pa.record_batch([*part.columns[1:], quality], [*part.schema.names[1:], "text_quality"])

    given = docs.select(F.col(text_col).alias("text"), F.col(id_col).cast("long").alias("doc_id"), *(c.alias(name) for name, c in keep.items()))
    schema = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in given.schema.fields[1:])
    return given.mapInArrow(score, f"{schema}, text_quality double")


def _strength(groups: DataFrame, rate: str, above: str) -> float:
    """How many documents the level above counts for, from the places' spread around it (method of moments).

    ``groups`` has ``n``, and the rates of a place and of the level above it.
    """
    spread = F.pow(F.col(rate) - F.col(above), 2)
    noise = F.col(above) * (1 - F.col(above))
    row = groups.where("n > 0").agg(F.sum(F.col("n") * spread), F.sum(noise), F.sum(F.col("n") * noise), F.sum("n")).first()
    if not row[3]:
        return 1.0
    between = max((row[0] - row[1]) / row[3], 1e-6)
    return float(min(max(row[2] / row[3] / between, 1.0), 1e4))


def _logit(p: Column) -> Column:
    p = F.greatest(F.least(p, F.lit(1 - 1e-6)), F.lit(1e-6))
    return F.log(p / (1 - p))


def site_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    site: str = "source",
    section: str = "lang",
    threshold: float = 0.5,
) -> DataFrame:
    """One row per input row: ``doc_id``, ``text_quality``, ``site_quality``, ``section_quality``, ``score``, ``kept``.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1); without labels of both
    kinds every text counts as even. Null sites and sections are places of their
    own. Each document is left out of its own places' estimates.
    """
    place = {"site": F.coalesce(F.col(site).cast("string"), F.lit("")), "section": F.coalesce(F.col(section).cast("string"), F.lit(""))}
    rows = stored(document_evidence(docs, labels, id_col, text_col, place), "site_quality")
    sections = rows.groupBy("site", "section").agg(F.count("*").alias("n"), F.sum("text_quality").alias("good"))
    sections = stored(sections, "site_quality")
    sites = sections.groupBy("site").agg(F.sum("n").alias("site_n"), F.sum("good").alias("site_good"))
    total = sites.agg(F.sum("site_n"), F.sum("site_good")).first()
    overall = F.lit((total[1] or 0.5) / (total[0] or 1))
    site_k = _strength(sites.select(F.col("site_n").alias("n"), (F.col("site_good") / F.col("site_n")).alias("rate"), overall.alias("above")), "rate", "above")
    places = sections.join(sites, "site")
    rates = places.select("n", (F.col("good") / F.col("n")).alias("rate"), (F.col("site_good") / F.col("site_n")).alias("above"))
    section_k = _strength(rates, "rate", "above")

    own = F.col("text_quality")
    of_site = (F.col("site_good") - own + site_k * overall) / (F.col("site_n") - 1 + site_k)
    of_section = (F.col("good") - own + section_k * F.col("site_quality")) / (F.col("n") - 1 + section_k)
    return (
        rows.join(places, ["site", "section"])
        .withColumn("site_quality", of_site)
        .withColumn("section_quality", of_section)
        .withColumn("score", 1 / (1 + F.exp(-(_logit(own) + _logit(F.col("section_quality"))))))
        .select("doc_id", "text_quality", "site_quality", "section_quality", "score", (F.col("score") >= threshold).alias("kept"))
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of all documents, by text, source and language."""
    return site_quality(spark.read.parquet(table_path(tables_dir, "documents")), spark.read.parquet(table_path(tables_dir, "labels")))
