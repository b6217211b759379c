"""How the sources of each language differ in the words they use.

A term is a run of letters, with A-Z in lower case.  A language keeps the terms found in
enough of its documents.  Each (language, source) group, and each language as a whole, gives
every kept term a share of one billion, smoothed so that absent terms have a share too:
``1 + floor(10^9 * (count + 5) / (N + 5 * V))`` for N occurrences of V kept terms.

* ``pair``: the distance of a source from every other source of its language, the sum of
  differences between their shares.
* ``term``: the terms that a source uses more than its language, by difference of shares.

The terms of a source are found by a dominance skyband.  A term that is more frequent in the
group, less frequent in the language and earlier in byte order ranks ahead whatever the
totals are.  So each task keeps only terms that fewer than k others dominate, tasks' bands
merge into one, and only its terms are ranked exactly.

Null texts, languages and sources count as empty.  Groups without terms have distances, but no
terms of their own.  Repeated rows count as often as they occur; an empty table gives no rows.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from encore.session import run_folder
from encore.sources.tables import materialize

DOCUMENTS_WITH_TERM = 30
TERMS_PER_SOURCE = 50
SMOOTHING = 5
BILLION = 1_000_000_000

# UTF-8 bytes with A-Z in lower case; letters and all bytes beyond ASCII stay, others part terms.
LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256)).lower()
# Distinct terms that a task counts at a time.
TERMS_HELD = 500_000
# Terms compared with a whole band at a time, and terms whose shares are compared at a time.
BAND_ROWS = 512
SHARE_ROWS = 4096


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term, count, documents`` of documents with ``lang, source, text``.

    Tasks count their own documents first, so a very common term costs one row a task; a task
    passes its counts on whenever it holds many.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple, tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

        def rows() -> Iterator[pa.RecordBatch]:
            for (lang, source), (counts, documents) in found.items():
                n = len(counts)
                yield pa.RecordBatch.from_pydict({
                    "lang": pa.repeat(lang, n), "source": pa.repeat(source, n),
                    "term": pa.array(list(counts), pa.binary()).cast(pa.string()),
                    "count": pa.array(list(counts.values()), pa.int64()),
                    "documents": pa.array([documents[t] for t in counts], pa.int64())})
            found.clear()

        for batch in batches:
            for lang, source, text in zip(*(batch.column(c) for c in ("lang", "source", "text"))):
                terms = text.as_buffer().to_pybytes().translate(LETTERS).split()
                counts, documents = found[lang.as_py(), source.as_py()]
                counts.update(terms)
                documents.update(set(terms))
            held = sum(len(counts) for counts, _ in found.values())
            if held > TERMS_HELD:
                yield from rows()
        yield from rows()

    return (docs.select("lang", "source", "text")
            .mapInArrow(count, "lang string, source string, term string, count long, documents long")
            .groupBy("lang", "source", "term")
            .agg(F.sum("count").alias("count"), F.sum("documents").alias("documents")))


def kept_terms(counts: DataFrame, documents: int = DOCUMENTS_WITH_TERM) -> DataFrame:
    """``lang, term, lang_count, held`` of terms in enough documents; ``held`` has a count a source."""
    return (counts.groupBy("lang", "term")
            .agg(F.sum("count").alias("lang_count"), F.sum("documents").alias("documents"),
                 F.collect_list(F.struct("source", "count")).alias("held"))
            .where(F.col("documents") >= documents).drop("documents"))


def share(count: str, total: str, terms: str = "V"):
    """A term's share of a billion; decimals keep the product exact."""
    return F.expr(f"1L + (CAST({BILLION} AS DECIMAL(19, 0)) * CAST({count} + {SMOOTHING} AS DECIMAL(19, 0)))"
                  f" div CAST({total} + {SMOOTHING} * {terms} AS DECIMAL(19, 0))")


def undominated(count: np.ndarray, whole: np.ndarray, k: int) -> np.ndarray:
    """Places of terms, in byte order, that fewer than ``k`` earlier ones dominate.

    A dominating term has a count as high or higher and a ``whole`` as low or lower.  Terms
    outside the band need not be compared: whatever they dominate, k of the band do too.
    """
    band = np.empty(0, np.int64)
    for first in range(0, len(count), BAND_ROWS):
        rows = np.arange(first, min(first + BAND_ROWS, len(count)))
        others = np.concatenate((band, rows))
        ahead = ((count[others] >= count[rows, None]) & (whole[others] <= whole[rows, None])
                 & (others < rows[:, None])).sum(axis=1)
        band = np.concatenate((band, rows[ahead < k]))
    return band


def skyband(terms: DataFrame, k: int) -> DataFrame:
    """Rows of ``lang, source, term, count, lang_count`` in the band of their group in each task."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands: dict[tuple, pa.Table] = {}
        for batch in batches:
            rows = pa.table(batch)
            groups = rows.select(["lang", "source"]).group_by(["lang", "source"]).aggregate([]).to_pylist()
            codes = {(g["lang"], g["source"]): i for i, g in enumerate(groups)}
            at = np.array([codes[key] for key in zip(rows["lang"].to_pylist(), rows["source"].to_pylist())])
            order = np.argsort(at, kind="stable")
            cuts = np.searchsorted(at[order], np.arange(len(groups) + 1))
            for key, i in codes.items():
                part = rows.take(pa.array(order[cuts[i]:cuts[i + 1]]))
                if key in bands:
                    part = pa.concat_tables([bands[key], part])
                part = part.sort_by("term").combine_chunks()
                band = undominated(part["count"].to_numpy(), part["lang_count"].to_numpy(), k)
                bands[key] = part.take(pa.array(band))
        for band in bands.values():
            yield from band.to_batches()

    return terms.mapInArrow(keep, terms.schema)


def distinctive_terms(terms: DataFrame, groups: DataFrame, langs: DataFrame,
                      most: int = TERMS_PER_SOURCE) -> DataFrame:
    """``lang, source, item, value, rank`` of terms with a higher share in the group than in its language."""
    band = skyband(skyband(terms, most).repartition("lang", "source"), most)
    shares = (band.join(groups, ["lang", "source"]).join(langs, "lang")
              .select("lang", "source", F.col("term").alias("item"),
                      (share("count", "N") - share("lang_count", "lang_N")).alias("value")))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), F.asc("item"))
    return (shares.where("value > 0").withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= most))


def source_distances(kept: DataFrame, groups: DataFrame, langs: DataFrame) -> DataFrame:
    """``lang, source, item, value``: the distance of every two sources of a language.

    Each task adds up differences over its terms.  The driver passes on one row a group; the
    result has one for every two groups of a language.
    """
    known: dict[str, list] = {}
    for row in groups.join(langs, "lang").withColumn("absent", F.when(F.col("V") > 0, share("0", "N"))).collect():
        known.setdefault(row.lang, []).append((row.source, row.N, row.V, row.absent or 0))
    sources = {lang: sorted(rows) for lang, rows in known.items()}

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = {lang: {row[0]: i for i, row in enumerate(rows)} for lang, rows in sources.items()}
        for batch in batches:
            by_lang: dict[str, list] = {}
            for lang, held in zip(batch.column("lang").to_pylist(), batch.column("held").to_pylist()):
                by_lang.setdefault(lang, []).append(held)
            for lang, terms in by_lang.items():
                rows = sources[lang]
                totals = [n + SMOOTHING * v for _, n, v, _ in rows]
                for first in range(0, len(terms), SHARE_ROWS):
                    part = terms[first:first + SHARE_ROWS]
                    shares = np.tile(np.array([row[3] for row in rows], np.int64), (len(part), 1))
                    for i, held in enumerate(part):
                        for entry in held:
                            at = places[lang][entry["source"]]
                            shares[i, at] = 1 + BILLION * (entry["count"] + SMOOTHING) // totals[at]
                    for at, row in enumerate(rows):
                        apart = np.abs(shares - shares[:, at:at + 1]).sum(axis=0)
                        yield pa.RecordBatch.from_pydict({
                            "lang": pa.repeat(lang, len(rows)), "source": pa.repeat(row[0], len(rows)),
                            "item": pa.array([r[0] for r in rows]), "value": pa.array(apart)})

    apart = kept.select("lang", "held").mapInArrow(add, "lang string, source string, item string, value long")
    names = groups.select("lang", "source")
    # Languages without kept terms have distances too: 0.
    zero = names.join(names.withColumnRenamed("source", "item"), "lang").withColumn("value", F.lit(0).cast("long"))
    return (apart.unionByName(zero).where("source != item")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))


def audit_sources(docs: DataFrame, lang_col: str = "lang", source_col: str = "source",
                  text_col: str = "text", documents: int = DOCUMENTS_WITH_TERM,
                  most: int = TERMS_PER_SOURCE) -> DataFrame:
    """``lang, source, part, item, value, rank`` with all pairs and each source's ``most`` terms."""
    folder = run_folder(docs.sparkSession, "audit_sources")
    rows = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in (
        (lang_col, "lang"), (source_col, "source"), (text_col, "text"))])
    kept = materialize(kept_terms(term_counts(rows), documents), f"{folder}/kept")
    terms = kept.select("lang", "term", "lang_count", F.inline("held")).select(
        "lang", "source", "term", "count", "lang_count")
    langs = materialize(rows.select("lang").distinct().join(
        kept.groupBy("lang").agg(F.count(F.lit(1)).alias("V"), F.sum("lang_count").alias("lang_N")), "lang", "left")
        .na.fill(0), f"{folder}/langs")
    groups = materialize(rows.select("lang", "source").distinct().join(
        terms.groupBy("lang", "source").agg(F.sum("count").alias("N")), ["lang", "source"], "left")
        .na.fill(0), f"{folder}/groups")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), F.asc("item"))
    pairs = source_distances(kept, groups, langs).withColumn("rank", F.row_number().over(order))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (pairs.withColumn("part", F.lit("pair")).select(*columns)
            .unionByName(distinctive_terms(terms, groups, langs, most)
                         .withColumn("part", F.lit("term")).select(*columns)))
