"""How the words of each source differ from those of the other sources in its language.

Texts are split by bytes: one ``translate`` lowers the letters A-Z and blanks every other ASCII
character, and ``split`` gives the terms, which are runs of letters and of characters beyond
ASCII.  Each document is counted on its own; a task adds its documents up by language and
source, and Spark sums the tasks' counts, which stay sparse.

Shares are whole numbers, in steps of one in a billion, so results do not depend on the order in
which counts are added.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from examlens.llm.workers import ship_package
from examlens.session import scratch_dir

Batches = Iterator[pa.RecordBatch]

LETTERS = bytes((c + 32 if 65 <= c <= 90 else c) if c >= 128 or chr(c).isalpha() else 32 for c in range(256))
TERMS_AT_A_TIME, BYTES_AT_A_TIME = 500_000, 64_000_000
SHARE_STEPS, SMOOTHING = 1_000_000_000, 5


def terms(text: str) -> list[bytes]:
    return text.encode().translate(LETTERS).split()


def term_counts(docs: DataFrame) -> DataFrame:
    """lang, source, term, n (its occurrences) and n_docs (documents that have it).

    Null texts, languages and sources count as ''.  Each lang and source that occurs also has a row
    without a term and with zeros, so that sources without any terms are not lost.
    """
    ship_package(docs.sparkSession)

    def run(batches: Batches) -> Batches:
        totals: dict[tuple[str, str], tuple[Counter, Counter]] = {}
        terms_held = bytes_held = 0

        def flushed() -> Batches:
            for (lang, source), (times, docs_with) in totals.items():
                found = [None, *times]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(found), pa.string()), pa.array([source] * len(found), pa.string()),
                     pa.array(found, pa.binary()).cast(pa.large_binary()).cast(pa.large_string()),
                     pa.array([0, *times.values()], pa.int64()), pa.array([0, *(docs_with[t] for t in times)], pa.int64())],
                    ["lang", "source", "term", "n", "n_docs"])
            totals.clear()

        for batch in batches:
            for lang, source, text in zip(*(batch.column(c) for c in ("lang", "source", "text"))):
                times, docs_with = totals.setdefault((lang.as_py(), source.as_py()), (Counter(), Counter()))
                known, counts = len(times), Counter(terms(text.as_py()))
                for term, n in counts.items():
                    if term not in times:
                        bytes_held += len(term)
                    times[term] += n
                    docs_with[term] += 1
                terms_held += len(times) - known
                if terms_held > TERMS_AT_A_TIME or bytes_held > BYTES_AT_A_TIME:
                    yield from flushed()
                    terms_held = bytes_held = 0
        yield from flushed()

    texts = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counted = texts.mapInArrow(run, "lang string, source string, term string, n long, n_docs long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))


def _share(count: str, total: str, kept: str) -> Column:
    """A smoothed share in whole steps; decimals keep counts of any corpus exact."""
    return F.expr(f"1 + (CAST({SHARE_STEPS} AS DECIMAL(19, 0)) * CAST({count} + {SMOOTHING} AS DECIMAL(19, 0)))"
                  f" div CAST({total} + {SMOOTHING} * {kept} AS DECIMAL(19, 0))")


def _distances(profiles: DataFrame) -> DataFrame:
    """lang, a, b and the summed difference between entries a and b of the language's ``shares`` arrays.

    Each task adds up its own terms in one table of all pairs of a language's sources, which is as
    large as the result for that language.
    """
    def run(batches: Batches) -> Batches:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column("lang").to_pylist()
            for lang, shares in zip(langs, batch.column("shares")):
                row = shares.values.to_numpy()
                table = totals.setdefault(lang, np.zeros((len(row), len(row)), np.int64))
                table += np.abs(row[:, None] - row)
        for lang, table in totals.items():
            a, b = np.nonzero(~np.eye(len(table), dtype=bool))
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(a), pa.string()), pa.array(a.astype(np.int32)),
                                              pa.array(b.astype(np.int32)), pa.array(table[a, b])], ["lang", "a", "b", "value"])

    return profiles.select("lang", "shares").mapInArrow(run, "lang string, a int, b int, value long").groupBy(
        "lang", "a", "b").agg(F.sum("value").alias("value"))


def audit_sources(docs: DataFrame, least_docs: int = 30, top_terms: int = 50) -> DataFrame:
    """Where each source's vocabulary departs from its language's, and from every other source's.

    ``docs`` has lang, source and text.  A language keeps the terms that occur in at least
    ``least_docs`` of its documents.  A term's share of a source is smoothed, so that no term has
    none.  Returns lang, source, part, item, value and rank (from 1 within lang, source and part, by
    falling value, then item):

    * part ``pair``: item is another source of the language, value the sum over all kept terms of
      how far the shares of the two are apart (0 without kept terms);
    * part ``term``: item is one of the ``top_terms`` terms whose share of the source exceeds their
      share of the language by most, value by how much.

    Nulls count as ''; repeated rows count as often as they occur; other columns are ignored; an
    empty table gives no rows.
    """
    spark = docs.sparkSession
    path = scratch_dir(spark, "term-counts")
    term_counts(docs).write.parquet(path)
    counts = spark.read.parquet(path)
    kept = counts.where("term IS NOT NULL").groupBy("lang", "term").agg(
        F.sum("n").alias("lang_n"), F.sum("n_docs").alias("n_docs")).where(F.col("n_docs") >= least_docs).drop("n_docs")
    of_langs = kept.groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("lang_n").alias("lang_total"))
    used = counts.join(kept, ["lang", "term"])
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = (counts.where("term IS NULL").select("lang", "source").join(totals, ["lang", "source"], "left")
               .join(of_langs, "lang", "left").fillna(0, ["total", "n_terms", "lang_total"]))

    shares = used.join(sources, ["lang", "source"]).select(
        "lang", "source", "term", _share("n", "total", "n_terms").alias("share"), _share("lang_n", "lang_total", "n_terms").alias("lang_share"))
    by_value = [F.desc("value"), F.col("item")]
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(*by_value))
    over = shares.where("share > lang_share").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                                     (F.col("share") - F.col("lang_share")).alias("value"))
    over = over.withColumn("rank", rank).where(F.col("rank") <= top_terms)

    # A source without a term still has its smoothed share of it, which is the same for all such terms.
    base = F.when(F.col("n_terms") > 0, _share("0", "total", "greatest(n_terms, 1)"))
    bases = sources.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("source", base.alias("share")))).alias("bases"))
    found = shares.groupBy("lang", "term").agg(F.map_from_entries(F.collect_list(F.struct("source", "share"))).alias("found"))
    profiles = found.join(bases, "lang").select("lang", F.transform(
        "bases", lambda s: F.coalesce(F.try_element_at("found", s["source"]), s["share"])).alias("shares"))
    numbered = bases.select("lang", F.posexplode("bases").alias("place", "s")).select("lang", "place", F.col("s.source").alias("source"))
    pairs = (numbered.withColumnRenamed("place", "a")
             .join(numbered.select("lang", F.col("place").alias("b"), F.col("source").alias("item")), "lang").where("a <> b")
             .join(_distances(profiles), ["lang", "a", "b"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).cast("long").alias("value"))
             .withColumn("rank", rank))
    return pairs.unionByName(over)
