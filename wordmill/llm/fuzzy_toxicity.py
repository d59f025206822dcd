"""Toxicity scores from a lexicon that also matches misspelled terms.

The lexicon is learned from labelled documents: words, and word beginnings, that
toxic texts use in many different places and others hardly ever, except to quote
or report them. Levenshtein automata for one edit, run together over a trie of the
lexicon, become a single transition table, so that every word of every text is
checked by table look-ups.
A window around each match tells abuse from quotation, and a logistic model turns
the counts of a text into its score.
"""

from __future__ import annotations

import re
import unicodedata
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.llm.fitting import fit_logistic, labelled_sample, logistic
from wordmill.llm.words import slices, text_bytes
from wordmill.sources.storage import table_path

#: Labelled documents of each class that the lexicon and the model are learned from, at most.
FIT_ROWS = 5_000

#: Terms with fewer letters than this only match exactly.
LEAST_FUZZY = 5

#: Beginnings of words with at least and at most this many letters can become stems.
#: A longer word is recognised by as many of its first letters.
STEM_LETTERS = (4, 64)

#: The first character beyond those that may have a case, an accent or a look-alike form.
_BEYOND = 0x20000


def _plain(code: int) -> int:
    """A character in lower case, without accents, and in its ordinary form; itself where that takes several."""
    base, *marks = unicodedata.normalize("NFKD", chr(code))
    base = chr(code) if any(not unicodedata.combining(mark) for mark in marks) else base
    return ord(base.lower()) if len(base.lower()) == 1 else ord(base)


_plain_code = np.array([_plain(code) for code in range(_BEYOND)], np.uint32)
_in_word = np.array([chr(code).isalnum() or unicodedata.category(chr(code))[0] == "M" for code in range(_BEYOND)] + [True])
_in_word[[ord(c) for c in "@$*'"]] = True
#: Accents written on their own, soft hyphens and marks without width do not count as letters.
_skipped = np.zeros(_BEYOND + 1, bool)
_skipped[0x300:0x370] = _skipped[0x200B:0x200E] = True
_skipped[[0xAD, 0x2060, 0xFEFF]] = True

#: What surrounds quoted words: quotation marks, and verbs of reporting just before.
_QUOTES = re.compile('["“”„«»]')
_REPORTS = re.compile(r"\b(said|says|wrote|writes|called|calls|quoted?|quotes|the (?:word|term))\b[^.!?]{0,40}$", re.IGNORECASE)
#: Without one of these in reach before it, no word is quoted.
_MARKS = re.compile("|".join('"“”„«»').encode() + rb"|said|says|wrote|writes|called|calls|quote|the (?:word|term)", re.IGNORECASE)


def folded(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Characters in lower case without accents, the texts' n + 1 offsets, and each character's byte in the original."""
    data, at = text_bytes(texts)
    origin = np.flatnonzero((data & 0xC0) != 0x80)
    codes = data[origin].astype(np.uint32)
    wide = np.flatnonzero(codes >= 0xC0)
    if len(wide):
        lead, places, padded = codes[wide], origin[wide], np.concatenate([data, np.zeros(3, np.uint8)])
        following = 1 + (lead >= 0xE0).astype(np.uint32) + (lead >= 0xF0)
        value = lead & (np.uint32(0x3F) >> following)
        for n in (1, 2, 3):
            value = np.where(following >= n, (value << np.uint32(6)) | (padded[places + n] & 0x3F), value)
        codes[wide] = value
    known = np.minimum(codes, _BEYOND)
    keep = ~_skipped[known]
    codes = np.where(codes < _BEYOND, _plain_code[np.minimum(codes, _BEYOND - 1)], codes)[keep]
    counts = np.concatenate([[0], np.cumsum(keep)])
    return codes, counts[np.searchsorted(origin, at)], origin[keep]


def word_ranges(codes: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words begin and end in folded texts."""
    inside = _in_word[np.minimum(codes, _BEYOND)]
    begins, ends = inside.copy(), inside.copy()
    if len(codes):
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        edges = at[(at > 0) & (at < len(codes))]
        begins[edges] = inside[edges]
        ends[edges - 1] = inside[edges - 1]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


class LexiconAutomaton:
    """Finds terms, words that begin with a stem, and both with one letter wrong.

    ``stems`` match the beginning of a word, exactly. ``terms`` match whole words
    with at most one edit: a letter changed, added, left out or swapped with its
    neighbour. Both are intersected as one automaton over the trie of all entries.
    """

    def __init__(self, stems: list[str], terms: list[str]):
        children: list[dict[str, int]] = [{}]
        is_stem, is_term = {}, {}
        for entries, marks in ((stems, is_stem), (terms, is_term)):
            for entry in entries:
                node = 0
                for letter in entry:
                    if letter not in children[node]:
                        children[node][letter] = len(children)
                        children.append({})
                    node = children[node][letter]
                marks[node] = len(entry)
        letters = sorted({letter for entry in [*stems, *terms] for letter in entry})
        codes = [ord(letter) for letter in letters]
        #: Class of each character: 0 for those in no entry, as for all beyond the last one.
        self.letter = np.zeros(max(codes, default=0) + 2, np.int64)
        self.letter[codes] = np.arange(1, len(letters) + 1)

        def closed(states: set) -> frozenset:
            """Add what leaving out a letter of the entry reaches."""
            more = {(child, 1, 0) for node, edits, swap in states if not edits and not swap for child in children[node].values()}
            return frozenset(states | more)

        def step(states: frozenset, letter: str) -> frozenset:
            out = set()
            for node, edits, swap in states:
                if swap:  # the next letter has to be the one that was passed over
                    if letter == swap:
                        out.add((node, 1, 0))
                    continue
                if letter in children[node]:
                    out.add((children[node][letter], edits, 0))
                if not edits:
                    out.add((node, 1, 0))
                    for passed, child in children[node].items():
                        out.add((child, 1, 0))
                        if letter in children[child]:
                            out.add((children[child][letter], 1, passed))
            return closed(out)

        first = closed({(0, 0, 0)})
        numbers, waiting, table, self.exact, self.whole, self.fuzzy = {first: 0}, deque([first]), [], [], [], []
        while waiting:
            states = waiting.popleft()
            self.exact.append(any(not edits and not swap and node in is_stem for node, edits, swap in states))
            self.whole.append(any(not edits and not swap and node in is_term for node, edits, swap in states))
            self.fuzzy.append(any(edits and not swap and is_term.get(node, 0) >= LEAST_FUZZY for node, edits, swap in states))
            row = []
            for letter in ("", *letters):
                reached = step(states, letter)
                if reached not in numbers:
                    numbers[reached] = len(numbers)
                    waiting.append(reached)
                row.append(numbers[reached])
            table.append(row)
        self.table = np.array(table, np.int32)
        self.exact, self.whole, self.fuzzy = np.array(self.exact), np.array(self.whole), np.array(self.fuzzy)
        self.dead = numbers.get(frozenset(), -1)

    def matches(self, codes: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where matching words begin in folded texts, and whether each matches exactly."""
        starts, stops = word_ranges(codes, at)
        letters = self.letter[np.minimum(codes, len(self.letter) - 1)]
        state, place = np.zeros(len(starts), np.int32), starts.copy()
        found, exact = [], []
        while len(starts):
            state = self.table[state, letters[place]]
            place += 1
            over = place == stops
            hit = self.exact[state] | (over & self.whole[state])
            near = over & ~hit & self.fuzzy[state]
            found += [starts[hit], starts[near]]
            exact += [np.ones(hit.sum(), bool), np.zeros(near.sum(), bool)]
            going = ~(hit | over | (state == self.dead))
            starts, stops, state, place = starts[going], stops[going], state[going], place[going]
        if not found:
            return np.empty(0, np.int64), np.empty(0, bool)
        found, exact = np.concatenate(found), np.concatenate(exact)
        order = np.argsort(found)
        return found[order], exact[order]


def is_quoted(text: str, place: int, reach: int = 80) -> bool:
    """True when the word at ``place`` stands between quotation marks or after a verb of reporting."""
    before, after = text[max(0, place - reach) : place], text[place : place + reach]
    before, after = before.rpartition("\n")[2], after.partition("\n")[0]
    return bool(len(_QUOTES.findall(before)) % 2 and _QUOTES.search(after)) or bool(_REPORTS.search(before))


def quoted_places(raw: bytes, places: np.ndarray) -> np.ndarray:
    """Whether the word at each place of a UTF-8 text is quoted."""
    out = np.zeros(len(places), bool)
    marks = np.array([mark.start() for mark in _MARKS.finditer(raw)], np.int64)
    near = np.searchsorted(marks, places) > np.searchsorted(marks, places - 160)
    text = raw.decode() if raw.isascii() else None
    for k in np.flatnonzero(near):
        place = int(places[k])
        if text is not None:
            out[k] = is_quoted(text, place)
        else:
            before = raw[max(0, place - 160) : place].decode(errors="ignore")
            out[k] = is_quoted(before + raw[place : place + 160].decode(errors="ignore"), len(before))
    return out


def text_features(texts: pa.Array, automaton: LexiconAutomaton, window: int = 200) -> np.ndarray:
    """Per text: any abuse, exact and near matches, quoted matches (as logs), and the most in one window of bytes."""
    codes, at, origin = folded(texts)
    _, raw_at = text_bytes(texts)
    places, exact = automaton.matches(codes, at)
    out = np.zeros((len(at) - 1, 5))
    docs = np.searchsorted(at, places, side="right") - 1
    for doc in np.unique(docs):
        own = docs == doc
        raw = (texts[int(doc)].as_py() or "").encode()
        spots = origin[places[own]] - raw_at[doc]
        quoted = quoted_places(raw, spots)
        sure, direct = exact[own], ~quoted
        inside = np.searchsorted(spots[direct], spots[direct] + window) - np.arange(direct.sum())
        out[doc] = (
            (sure & direct).any(),
            np.log1p((sure & direct).sum()),
            np.log1p((~sure & direct).sum()),
            np.log1p(quoted.sum()),
            np.log1p(inside.max(initial=0)),
        )
    return out


def learn_lexicon(sample: DataFrame, least_share: float = 0.01, purity: float = 0.97) -> tuple[list[str], list[str]]:
    """(stems, terms) of toxic texts, from ``label`` and ``text``.

    A word counts once in each text, and once for all texts where it stands between
    the same two words, so that neither long texts nor copies make their words terms.
    Where other texts quote or report a word, that does not speak against it: a
    match's surroundings tell the two apart.
    """
    shortest, longest = STEM_LETTERS

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in slices(batch.column(1)):
                labels, texts = batch.column(0)[first:last].to_pylist(), batch.column(1)[first:last]
                codes, at, origin = folded(texts)
                raw, raw_at = text_bytes(texts)
                starts, stops = word_ranges(codes, at)
                for doc, (label, begin, end) in enumerate(zip(labels, *np.searchsorted(starts, [at[:-1], at[1:]]))):
                    text = codes[at[doc] : at[doc + 1]].astype("<u4").tobytes().decode("utf-32-le", "replace")
                    # One letter more than can count tells cut words from whole ones.
                    found = [text[a : min(b, a + longest + 1)] for a, b in zip(starts[begin:end] - at[doc], stops[begin:end] - at[doc])]
                    counts = np.ones(len(found), bool)
                    if not label:
                        counts = ~quoted_places(raw[raw_at[doc] : raw_at[doc + 1]].tobytes(), origin[starts[begin:end]] - raw_at[doc])
                    between = {}
                    for word, before, after, counted in zip(found, ["", *found], [*found[1:], ""], counts):
                        if counted:
                            between.setdefault(word, f"{before} {after}")
                    yield pa.record_batch([pa.array([label] * len(between), pa.int32()), pa.array(list(between), pa.string()), pa.array(list(between.values()), pa.string())], ["label", "word", "between"])

    used = sample.select(F.col("label").cast("int"), "text").mapInArrow(words, "label int, word string, between string")
    used = used.distinct().groupBy("word").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("other"))
    toxic_texts = sample.agg(F.coalesce(F.sum("label"), F.lit(0))).first()[0]
    least = max(5, least_share * toxic_texts)
    telling = (F.col("toxic") >= least) & (F.col("toxic") >= purity * (F.col("toxic") + F.col("other")))
    # Every entry has its own share of a bounded sample's words, so few can pass.
    terms = {row.word for row in used.where(telling & (F.length("word") <= longest)).select("word").collect()}
    beginnings = (
        used.where(F.length("word") >= shortest)
        .select("toxic", "other", "word", F.explode(F.sequence(F.lit(shortest), F.least(F.length("word"), F.lit(longest)))).alias("n"))
        .groupBy(F.substring("word", F.lit(1), F.col("n")).alias("stem"))
        .agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    )
    counts = {row.stem: row.toxic for row in beginnings.where(telling).select("stem", "toxic").collect()}
    longer = {}
    for stem, count in counts.items():
        longer[stem[:-1]] = max(longer.get(stem[:-1], 0), count)
    # Of beginnings that nearly always go on in the same way, take the longest.
    stems = {stem for stem, count in counts.items() if longer.get(stem, 0) < 0.8 * count}
    stems = {stem for stem in stems if not any(stem[:n] in stems for n in range(shortest, len(stem)))}
    return sorted(stems), sorted(terms | stems)


def toxicity(docs: DataFrame, labels: DataFrame, may_learn: Column | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of each input row.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); ``may_learn`` says which of
    its rows may be used. Only texts enter a score. Without toxic examples the
    lexicon is empty and all scores are equal.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    usable = labels if may_learn is None else labels.where(may_learn)
    sample = rows.join(F.broadcast(labelled_sample(usable, "toxic", FIT_ROWS)), "doc_id").select("label", "text")
    automaton = LexiconAutomaton(*learn_lexicon(sample))
    shared = docs.sparkSession.sparkContext.broadcast(automaton)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch.column(1)):
                part = batch.slice(start, end - start)
                found = text_features(part.column(1), shared.value)
                yield pa.record_batch([part.column(0), pa.array(list(found), pa.list_(pa.float64()))], ["label", "features"])

    fitted = sample.mapInArrow(features, "label int, features array<double>").toPandas()
    x = np.array(fitted["features"].tolist(), float).reshape(len(fitted), 5)
    weights = fit_logistic(x, fitted["label"].to_numpy(float))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch.column(1)):
                part = batch.slice(start, end - start)
                yield pa.record_batch([part.column(0), pa.array(logistic(text_features(part.column(1), shared.value), weights))], ["doc_id", "score"])

    return rows.mapInArrow(score, "doc_id long, score double")


def remainder(of: str, parts: int) -> Column:
    """A fixed split of rows into ``parts`` by the CRC-32 of an id's decimal digits."""
    return F.crc32(F.col(of).cast("string")) % parts


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from two thirds of the labels."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    held_out = remainder("doc_id", 3) == 1
    return toxicity(docs, labels, may_learn=~held_out).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
